"""Exact similarity join of documents on their sets of word shingles (T-occurrence search).

Two documents link when ``100 * |A and B| >= percent * |A or B|``. A document
of n shingles can then miss at most ``n - ceil(percent * n / 100)`` of them in
any partner, so a partner occurs in at least T of its inverted lists. As in
DivideSkip, only the short lists (the rarest shingles, one more than may be
missed) are merged; the long ones are never merged but probed by binary search
in the candidate's sorted shingles.

How the work stays small and spread out:

1. Documents with equal sets form one class; a class is searched once.
2. Shingles that occur in one class alone are certain misses. Counted over a
   fixed share of the hash range, and then over all shingles of the classes
   left, they rule most classes out before any list is merged.
3. Within each short list every class is first compared with one leader.
   Only lists whose classes are not yet connected are searched in full, so a
   large group of copies is never expanded into all its pairs, while every
   link that could join two components is tested.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.components import connected_components
from earshot.llm.text import hashed_words, ngram_hashes, scramble
from earshot.session import materialize

#: Hashes of one shard of the inverted lists that a single task sorts.
SHARD_HASHES = 1_000_000
LEAST_SHARDS = 12
#: Documents of one inverted list that are compared in one place.
TILE = 2048
#: Document ids up to this many are sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def shingle_arrays(texts: pd.Series, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text of fewer than ``width`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    words, owner = hashed_words(texts)
    counts = np.bincount(owner, minlength=len(texts))
    hashes, of = ngram_hashes(words, owner, width)
    ends = np.cumsum(np.bincount(of, minlength=len(texts)))
    word_ends = np.cumsum(counts)
    found, start = [], 0
    for k, end in enumerate(ends):
        if 0 < counts[k] < width:
            own = words[word_ends[k] - counts[k] : word_ends[k]]
            found.append(ngram_hashes(own, np.zeros(len(own), np.int64), len(own))[0])
        else:
            found.append(np.unique(hashes[start:end]))
        start = end
    return found


def _set_key(hashes: np.ndarray) -> int:
    """A 64-bit key of a whole set; equal sets have equal keys."""
    with np.errstate(over="ignore"):
        total = scramble(hashes + np.uint64(1)).sum(dtype=np.uint64) + scramble(np.array([len(hashes)], np.uint64))[0]
    return int(scramble(np.array([total], np.uint64)).view(np.int64)[0])


def shingle_sets(docs: DataFrame, width: int, share: float, id_column: str, text_column: str) -> DataFrame:
    """Per document: ``doc``, set size ``n``, key of the set, and the hashes in the lowest ``share`` of the range."""
    below = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_arrays(batch["text"], width)
            yield pd.DataFrame({
                "doc": batch["doc"], "n": [len(s) for s in sets],
                "key": pd.array([_set_key(s) if len(s) else None for s in sets], dtype="Int64"),
                "sample": [s[: np.searchsorted(s, below)].tobytes() for s in sets],
            })

    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInPandas(build, "doc long, n long, key long, sample binary")


#: A sampled hash and its class, or a marker that its classes in one batch are counted.
_ENTRY = np.dtype([("hash", np.uint64), ("key", np.int64), ("counted", np.bool_)])
#: A class and how many of its hashes other classes of one batch share.
_CREDIT = np.dtype([("key", np.int64), ("shared", np.int64)])


def _dealt_hashes(sets: DataFrame, shards: int) -> DataFrame:
    """Entries by hash, and the credits of each batch by class key, dealt over the shards.

    Hashes found in several classes of one batch are counted there, and only a
    marker of each goes on, so a hash that a large part of all documents holds
    costs one entry per batch.
    """

    def deal(rows: np.ndarray, by: np.ndarray) -> list[bytes]:
        shard = (scramble(by) % np.uint64(shards)).astype(np.int64)
        rows = rows[np.argsort(shard, kind="stable")]
        ends = np.cumsum(np.bincount(shard, minlength=shards))
        return [rows[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("key")
            arrays = [np.frombuffer(b, np.uint64) for b in batch["sample"]]
            if not arrays:
                continue
            rows = np.zeros(sum(map(len, arrays)), _ENTRY)
            rows["hash"] = np.concatenate(arrays)
            rows["key"] = np.repeat(batch["key"].to_numpy(np.int64), [len(a) for a in arrays])
            rows = rows[np.argsort(rows["hash"], kind="stable")]
            first = np.flatnonzero(np.diff(rows["hash"], prepend=~rows["hash"][:1]))
            count = np.diff(first, append=len(rows))
            keys, shared = np.unique(rows["key"][np.repeat(count > 1, count)], return_counts=True)
            credits = np.empty(len(keys), _CREDIT)
            credits["key"], credits["shared"] = keys, shared
            rows = rows[first]
            rows["counted"] = count > 1
            rows["key"][count > 1] = 0
            yield pd.DataFrame({"shard": range(shards), "entries": deal(rows, rows["hash"]),
                                "credits": deal(credits, keys.view(np.uint64))})

    return sets.where("key is not null").select("key", "sample").mapInPandas(split, "shard int, entries binary, credits binary")


def _shared_hashes(sets: DataFrame, shards: int) -> DataFrame:
    """Per class key: how many of its sampled hashes also occur in another class."""

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        rows = np.unique(np.frombuffer(b"".join(group["entries"]), _ENTRY))
        first = np.flatnonzero(np.diff(rows["hash"], prepend=~rows["hash"][:1])) if len(rows) else np.empty(0, np.int64)
        count = np.diff(first, append=len(rows))
        # A marker alone had its classes counted where it was made.
        found, number = np.unique(rows["key"][np.repeat(count > 1, count) & ~rows["counted"]], return_counts=True)
        credits = np.frombuffer(b"".join(group["credits"]), _CREDIT)
        return pd.DataFrame({"key": np.concatenate([found, credits["key"]]), "shared": np.concatenate([number, credits["shared"]])})

    return _dealt_hashes(sets, shards).groupBy("shard").applyInPandas(meet, "key long, shared long").groupBy("key").agg(
        F.sum("shared").alias("shared"))


def _possible(classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``classes`` (key, doc, n, sampled) that may have a partner: few enough sampled hashes are theirs alone."""
    total = classes.agg(F.sum("sampled")).first()[0] or 0
    shared = _shared_hashes(sets, max(LEAST_SHARDS, math.ceil(total / SHARD_HASHES)))
    return materialize(classes.join(shared, "key", "left").where(
        F.col("sampled") - F.coalesce("shared", F.lit(0)) <= _missable("n", percent)).select("key", "doc"), "possible")


def _missable(n, percent: int):
    """How many of ``n`` shingles a partner may lack."""
    return F.expr(f"{n} - cast(ceil({percent} * {n} / 100) as long)")


def _parity(hashes: np.ndarray) -> np.ndarray:
    """512 bits, each telling whether an odd number of hashes falls on it.

    Two sets differ in at least as many hashes as their bits differ.
    """
    odd = np.bincount((hashes >> np.uint64(7)) & np.uint64(511), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sizes and parity bits do not rule a link out."""
    left = sets.select(F.col("doc").alias("a"), "n", F.col("parity").alias("p"))
    right = sets.select(F.col("doc").alias("b"), F.col("n").alias("m"), F.col("parity").alias("q"))
    differing = " + ".join(f"bit_count(p[{k}] ^ q[{k}])" for k in range(8))
    return pairs.join(left, "a").join(right, "b").where(
        f"100 * least(n, m) >= {percent} * greatest(n, m) and "
        f"{100 + percent} * ({differing}) <= {100 - percent} * (n + m)").select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that link: the lists that were not merged are probed by binary search."""

    @F.pandas_udf("boolean")
    def links(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(left, right):
            short, long = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
            at = np.searchsorted(long, short)
            both = int(np.count_nonzero(long[np.minimum(at, len(long) - 1)] == short))
            found.append(100 * both >= percent * (len(short) + len(long) - both))
        return pd.Series(found)

    left = sets.select(F.col("doc").alias("a"), F.col("hashes").alias("left"))
    right = sets.select(F.col("doc").alias("b"), F.col("hashes").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(links("left", "right")).select("a", "b")


def _partner_lists(members: DataFrame, percent: int) -> DataFrame:
    """For documents of a short list, the other components' documents there that may link to them.

    ``members`` has ``hash``, ``tile``, ``doc``, ``component``, ``n`` and
    ``parity``; a list is compared within its tiles, by size and parity bits.
    Returns ``doc`` and ``partners``, ascending.
    """

    def compare(group: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        doc, component, n = (group[c].to_numpy(np.int64) for c in ("doc", "component", "n"))
        parity = np.stack(group["parity"].to_numpy()).view(np.uint64)
        for k in range(len(group) - 1):
            differing = np.bitwise_count(parity[k] ^ parity[k + 1 :]).sum(axis=1, dtype=np.int64)
            total, rest = n[k] + n[k + 1 :], n[k + 1 :]
            near = ((100 + percent) * differing <= (100 - percent) * total) & (component[k] != component[k + 1 :])
            near &= 100 * np.minimum(n[k], rest) >= percent * np.maximum(n[k], rest)
            if near.any():
                yield int(doc[k]), doc[k + 1 :][near]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            change = (batch["hash"].diff() != 0) | (batch["tile"].diff() != 0)
            first = np.flatnonzero(change.to_numpy())
            kept = batch.iloc[first[-1] :]
            found = [row for a, b in zip(first[:-1], first[1:]) if b - a > 1 for row in compare(batch.iloc[a:b])]
            yield pd.DataFrame(found, columns=["doc", "partners"])
        if kept is not None:
            yield pd.DataFrame(list(compare(kept)), columns=["doc", "partners"])

    dealt = members.repartition("hash", "tile").sortWithinPartitions("hash", "tile", "doc")
    return dealt.mapInPandas(search, "doc long, partners array<long>")


def _merged(lists: DataFrame) -> DataFrame:
    """Candidate pairs (``a``, ``b``): each document's short lists, merged with a heap."""

    @F.pandas_udf("array<long>")
    def merge(found: pd.Series) -> pd.Series:
        return pd.Series([pd.unique(pd.Series(heapq.merge(*one), dtype="int64")) for one in found], dtype=object)

    # Lists are gathered in blocks of partners, so one document's gathering stays small.
    cut = lists.withColumn("block", F.expr("shiftright(partners[0], 12)"))
    merged = cut.groupBy("doc", "block").agg(F.collect_set("partners").alias("lists"))
    return merged.select(F.col("doc").alias("a"), F.explode(merge("lists")).alias("b")).distinct()


def similar_classes(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Near-duplicate class of every document.

    Words are runs of anything but spaces and tabs to carriage returns, with
    A-Z lower-cased; a document's set holds its distinct runs of ``width``
    words (all its words as one shingle if it has fewer).

    Returns one row per input row: ``doc`` (the id), ``n`` (set size) and
    ``component``, the smallest id reachable over links, its own included.
    Texts that are NULL or without words have n = 0 and stand alone. Rows with
    equal ids count as copies of one document; a row with a NULL id keeps its
    n and has a NULL component unless another document has the same set. Only
    the two named columns are read. Sets are compared by 64-bit hashes of
    their shingles.
    """
    share = min(1.0, float(Fraction(8, 5) * Fraction(100 - percent, 100)))
    sets = materialize(shingle_sets(docs, width, share, id_column, text_column), "shingles")
    classes = materialize(sets.where("n > 0").groupBy("key").agg(
        F.min("doc").alias("doc"), F.max("n").alias("n"), F.max(F.length("sample") / 8).cast("long").alias("sampled")),
        "classes").where("doc is not null")
    ids = _possible(classes, sets, percent).select("doc")
    wanted = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").alias("text"))
    wanted = wanted.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc", "left_semi")

    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = shingle_arrays(batch["text"], width)
            yield pd.DataFrame({"key": batch["doc"], "n": [len(s) for s in found], "sample": [s.tobytes() for s in found],
                                "parity": [_parity(s) for s in found]})

    whole = materialize(wanted.mapInPandas(full, "key long, n long, sample binary, parity array<long>")
                        .dropDuplicates(["key"]), "sets")
    sized = whole.select("key", F.col("key").alias("doc"), "n", F.col("n").alias("sampled"))
    likely = _possible(sized, whole, percent).select("key")
    links = _links(materialize(whole.join(likely, "key").select(
        F.col("key").alias("doc"), "n", "parity", F.col("sample").alias("hashes")), "likely-sets"), percent)
    found = connected_components(links).withColumnRenamed("node", "doc")
    named = classes.select("key", "doc").join(found, "doc", "left").select(
        "key", F.coalesce("component", "doc").alias("component"))
    return sets.select("doc", "n", "key").join(named, "key", "left").select(
        "doc", "n", F.coalesce("component", "doc").alias("component"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect every component of the documents in ``sets`` (not all links within one)."""

    def unfold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            arrays = [np.frombuffer(b, np.uint64) for b in batch["hashes"]]
            number = [len(a) for a in arrays]
            if sum(number):
                yield pd.DataFrame({"hash": np.concatenate(arrays).view(np.int64), "doc": np.repeat(batch["doc"].to_numpy(), number),
                                    "n": np.repeat(number, number)})

    postings = materialize(sets.mapInPandas(unfold, "hash long, doc long, n long"), "postings")
    lengths = postings.groupBy("hash").agg(F.count("*").alias("length")).where("length > 1")
    ranked = postings.join(lengths, "hash").withColumns({
        "rank": F.expr("row_number() over (partition by doc order by length, hash)"),
        "common": F.expr("count(*) over (partition by doc)")})
    short = materialize(ranked.where(F.col("rank") <= _missable("n", percent) + 1 - (F.col("n") - F.col("common")))
                        .select("hash", "doc", (F.col("n") - F.col("common")).alias("private")), "short-lists")

    # Of a group of near copies the least edited one has the fewest shingles for itself, and links to most others.
    leaders = short.groupBy("hash").agg(F.min(F.struct("private", "doc"))["doc"].alias("a"))
    near_leader = short.join(leaders, "hash").where("doc <> a").select("a", F.col("doc").alias("b")).distinct()
    first = materialize(_verified(_plausible(near_leader, sets, percent), sets, percent), "links")

    component = connected_components(first).withColumnRenamed("node", "doc")
    placed = short.join(component, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    placed = materialize(placed.select("hash", "doc", "component"), "placed")
    apart = placed.groupBy("hash").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_lists = placed.join(apart.select("hash"), "hash")
    sketches = sets.select("doc", "n", "parity")
    sized = open_lists.join(open_lists.groupBy("hash").agg(F.count("*").alias("length")), "hash").withColumn(
        "tiles", F.expr(f"cast(ceil(length / {TILE}) as int)")).withColumn("own", F.expr("cast(pmod(xxhash64(doc), tiles) as int)"))
    # A list longer than a tile is cut into parts, and every two parts meet in one tile.
    members = sized.withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)"))).select(
        "hash", "doc", "component", F.expr("least(own, other) * tiles + greatest(own, other)").alias("tile"))
    rest = _merged(_partner_lists(members.join(sketches, "doc"), percent))
    return first.union(_verified(rest, sets, percent))
