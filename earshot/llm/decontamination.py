"""Find benchmark items inside documents by greedy string tiling, however their parts were reordered.

Runs of a few words that a document shares with an item are the seeds. Per
document and item, seeds on one diagonal grow into maximal matches, and the
longest match that overlaps nothing marked so far is marked, again and again.
The marked tiles tell how much of the item the document holds, in any order.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.text import LETTERS, hashed_words, ngram_hashes

#: Items sent to every task at once; more items are matched in further passes over the documents.
ITEMS_PER_PASS = 20_000
#: Letters, digits and characters beyond ASCII make up a word here.
WORD = LETTERS | np.isin(np.arange(256), np.arange(48, 58))


def tiles(item_at: np.ndarray, text_at: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from seeds: equal runs of ``width`` words at ``item_at`` and ``text_at``.

    Returns (place in item, place in text, words), longest first; of equally
    long matches the one earliest in the item, then in the text, is marked.
    """
    order = np.lexsort((item_at, text_at - item_at))
    item_at, text_at = item_at[order], text_at[order]
    first = np.flatnonzero((np.diff(text_at - item_at, prepend=np.iinfo(np.int64).min // 2) != 0) | (np.diff(item_at, prepend=-9) != 1))
    length = np.diff(first, append=len(item_at)) + width - 1
    heap = [(-int(n), int(i), int(t)) for n, i, t in zip(length, item_at[first], text_at[first])]
    heapq.heapify(heap)
    item_marked, text_marked, found = set(), set(), []
    while heap:
        size, i, t = heapq.heappop(heap)
        free = [k for k in range(-size) if i + k not in item_marked and t + k not in text_marked]
        if len(free) == -size:
            item_marked.update(range(i, i - size))
            text_marked.update(range(t, t - size))
            found.append((i, t, -size))
            continue
        for part in np.split(free, np.flatnonzero(np.diff(free) != 1) + 1):
            if len(part) >= width:
                heapq.heappush(heap, (-len(part), i + int(part[0]), t + int(part[0])))
    return found


class _Items:
    """Seeds of a set of benchmark items, sorted by hash."""

    def __init__(self, texts: pd.Series, width: int):
        words, owner = hashed_words(texts, WORD)
        self.words = np.bincount(owner, minlength=len(texts))
        hashes, item = ngram_hashes(words, owner, width)
        place = np.arange(len(item)) - np.searchsorted(item, item)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.place = hashes[order], item[order], place[order]
        self.marks = np.zeros(1 << 20, bool)
        self.marks[hashes % np.uint64(1 << 20)] = True


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, width: int = 4,
                 id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                 item_text_column: str = "text") -> DataFrame:
    """Documents that hold at least ``coverage`` of a benchmark item's words in tiles of ``width`` words or more.

    Returns one row per document and item: the id, ``item_id``, ``covered``
    (0 to 1), ``tiles`` and ``words`` matched. Words are lower-cased runs of
    letters and digits. NULL texts hold nothing, items of fewer than ``width``
    words are too common to be searched for, and repeated rows give repeated
    results. Only the named columns are read.
    """
    given = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).cast("string").alias("text"))
    given = given.where("item is not null and text is not null").distinct()
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    kinds = f"doc {rows.schema['doc'].dataType.simpleString()}, item {given.schema['item'].dataType.simpleString()}"
    passes = max(1, -(-given.count() // ITEMS_PER_PASS))
    result = None
    for k in range(passes):
        part = given.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).toPandas()
        found = rows.mapInPandas(_tiler(part, coverage, width), f"{kinds}, covered double, tiles int, words int")
        result = found if result is None else result.union(found)
    return result.withColumnsRenamed({"doc": id_column, "item": "item_id"})


def _tiler(given: pd.DataFrame, coverage: float, width: int):
    names = ["doc", "item", "covered", "tiles", "words"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = _Items(given["text"], width)
        for batch in batches:
            words, owner = hashed_words(batch["text"], WORD)
            hashes, text = ngram_hashes(words, owner, width)
            place = np.arange(len(text)) - np.searchsorted(text, text)
            seen = np.flatnonzero(items.marks[hashes % np.uint64(1 << 20)])
            low = np.searchsorted(items.hashes, hashes[seen])
            count = np.searchsorted(items.hashes, hashes[seen], side="right") - low
            seen, low, count = seen[count > 0], low[count > 0], count[count > 0]
            seed = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            at = np.repeat(seen, count)
            pair = text[at] * len(given) + items.item[seed]
            order = np.argsort(pair, kind="stable")
            pair, seed, at = pair[order], seed[order], at[order]
            first = np.flatnonzero(np.diff(pair, prepend=-1))
            rows = []
            for a, b in zip(first, np.append(first[1:], len(pair))):
                doc, item = divmod(int(pair[a]), len(given))
                needed = coverage * items.words[item]
                places = np.unique(items.place[seed[a:b]])
                reach = width + int(np.minimum(np.diff(places), width).sum())
                if reach >= needed:  # the seeds cover enough even before overlaps in the document are taken off
                    found = tiles(items.place[seed[a:b]], place[at[a:b]], width)
                    total = sum(n for *_, n in found)
                    if total >= needed:
                        rows.append((batch["doc"].iloc[doc], given["item"].iloc[item], total / items.words[item], len(found), total))
            yield pd.DataFrame(rows, columns=names)

    return scan
