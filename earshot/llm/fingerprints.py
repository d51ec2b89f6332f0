"""Document fingerprints: Merkle trees over phrases, paragraphs and sections.

Lines are paragraphs, and runs of paragraphs are sections. A paragraph's leaves
are phrases of about eight words whose borders depend on the words alone, so an
edit changes the leaves it touches and no others. Equal roots mean equal texts;
where roots differ, the differing branches lead to the edit.

A fingerprint is text: the root in 16 hex digits, a colon, and six digits for each
leaf, with ``.`` after a paragraph and ``/`` after a section.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One in so many words ends a leaf; one in so many paragraphs ends a section.
WORDS_PER_LEAF, PARAGRAPHS_PER_SECTION = 8, 4
LONGEST_LEAF = 12
#: Text of one range of neighbouring documents.
BYTES_PER_RANGE = 64_000_000


def _digest(parts: Iterable[bytes]) -> bytes:
    return hashlib.blake2b(b"".join(parts), digest_size=8).digest()


def fingerprint(text: str | None) -> str:
    """Fingerprint of one text; NULL counts as empty."""
    sections, paragraphs, shown = [], [], []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        leaves, start = [], 0
        data = np.frombuffer(line, np.uint8)
        ends = np.flatnonzero(data == 32)
        if len(ends):
            # The last two letters and the length of a word decide whether a leaf ends with it.
            length = np.diff(ends, prepend=-1)
            mixed = data[np.maximum(ends - 1, 0)].astype(np.int64) * 31 + data[np.maximum(ends - 2, 0)] * 7 + length
            cut = (mixed * 2654435761 >> 8) % WORDS_PER_LEAF == 0
            # Without such a word a leaf ends after LONGEST_LEAF words.
            place = np.arange(len(ends))
            since = place - np.maximum.accumulate(np.where(cut, place, -1))
            for end in ends[cut | (since % LONGEST_LEAF == LONGEST_LEAF - 1)].tolist():
                leaves.append(_digest([line[start : end + 1]]))
                start = end + 1
        leaves.append(_digest([line[start:]]))
        paragraphs.append(_digest(leaves))
        shown.append("".join(leaf[:3].hex() for leaf in leaves) + ".")
        if paragraphs[-1][0] % PARAGRAPHS_PER_SECTION == 0:
            sections.append(_digest(paragraphs))
            paragraphs = []
            shown.append("/")
    sections.append(_digest(paragraphs))
    return f"{_digest(sections).hex()}:{''.join(shown)}"


def _leaves(mark: str) -> Counter:
    flat = mark[17:].replace("/", "").replace(".", "")
    return Counter(flat[k : k + 6] for k in range(0, len(flat), 6))


def likeness(one: str, other: str) -> float:
    """Share of leaves that two fingerprints have in common, 0 to 1; 1 if their roots are equal."""
    if one[:16] == other[:16]:
        return 1.0
    a, b = _leaves(one), _leaves(other)
    return 2 * (a & b).total() / (a.total() + b.total())


def changed_paragraphs(one: str, other: str) -> list[int]:
    """Places of the paragraphs of ``one`` that ``other`` lacks; equal branches are not searched."""
    if one[:16] == other[:16]:
        return []
    known_sections = set(other[17:].split("/"))
    known = set(other[17:].replace("/", "").split("."))
    found, place = [], 0
    for section in one[17:].split("/"):
        inside = section.split(".")[:-1]
        if section not in known_sections:
            found += [place + k for k, p in enumerate(inside) if p not in known]
        place += len(inside)
    return found


def with_next(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Documents dealt into ranges of ascending ids: ``range``, ``doc``, ``text``, ``extra``.

    Each range ends with an ``extra`` row, the document that follows its last
    one (the very first after the very last), so neighbours can be read range
    by range. NULL ids come first.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = max(least, -(-size // BYTES_PER_RANGE))
    cuts = rows.agg(F.percentile_approx("doc", [k / count for k in range(1, count)] or [0.5], 100 * count)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("int")
    def place(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(cuts, ids.fillna(0).astype("int64"), side="right")))

    dealt = rows.withColumn("range", place("doc"))
    # One row per range: the first document of each, handed to the range before it.
    first = rows.select("doc").withColumn("range", place("doc")).groupBy("range").agg(
        F.min(F.coalesce("doc", F.lit(-(2**63)))).alias("first"))
    first = first.toPandas().sort_values("range", ignore_index=True)
    first["range"] = np.roll(first["range"], 1)
    heads = docs.sparkSession.createDataFrame(
        list(first[["range", "first"]].itertuples(index=False, name=None)), "before int, first long")
    extra = rows.join(F.broadcast(heads), F.coalesce("doc", F.lit(-(2**63))) == heads["first"]).select(
        "doc", "text", F.col("before").alias("range"), F.lit(True).alias("extra"))
    return dealt.withColumn("extra", F.lit(False)).unionByName(extra).repartition(count, "range").sortWithinPartitions(
        "range", "extra", "doc", "text")


def edit_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare them.

    The edited copy has the last quarter of the code points (rounded down)
    replaced by the first as many, or all, of the next document by id; the last
    document is followed by the first. Returns per row: the id, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next`` (likeness to the edited copy and to the next document).
    NULL texts count as empty; of repeated ids, texts follow in their order.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            found = []
            for span, doc, text, extra in zip(batch["range"], batch["doc"], batch["text"], batch["extra"]):
                mark = fingerprint(text)
                if last is not None and not last[3] and last[0] == span:
                    _, before, old, _, old_mark = last
                    cut = len(old) // 4
                    edited = old[: len(old) - cut] + text[:cut]
                    edited_mark = fingerprint(edited)
                    found.append((before, len(old), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), old_mark,
                                  edited_mark, likeness(old_mark, edited_mark), likeness(old_mark, mark)))
                last = span, doc, text, extra, mark
            result = pd.DataFrame(found, columns=["doc", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                                  "near_edited", "near_next"])
            yield result.astype({"doc": "Int64"})

    return with_next(docs, id_column, text_column).mapInPandas(
        compare, "doc long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double").withColumnRenamed("doc", id_column)
