"""Personal data: direct identifiers by pattern, and the terms that give them away by co-occurrence.

A term discloses an identifier as far as knowing the term tells that the
identifier is near: their pointwise mutual information over the whole corpus,
as a share of the identifier's own information. Terms above a first threshold
are generalised (replaced by their kind), above a second removed.

An ordinary word may stand near an identifier by chance. A term therefore counts
only if at least half of all its occurrences are near that identifier, in several
different texts; near copies are one text. What points to a person like that gives
them away wherever it stands, so it is replaced in all texts, also far from the
identifier and in texts without one.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.text import LETTERS, hashed_words, ngram_hashes
from earshot.session import materialize

KINDS = ("email", "ip", "card", "phone")
#: Every pattern takes time in proportion to the text, also on a megabyte of digits or letters.
_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DOMAIN, _NAME = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), re.compile(r"[A-Za-z0-9._%+-]*")
_DIGIT, _WORD = re.compile(r"[0-9]"), re.compile(r"[^\W\d_]+")
#: Words looked at on either side of an identifier, and the characters that are searched for them.
NEAR_WORDS, NEAR_CHARACTERS = 8, 120
_SLOTS = 1 << 20


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    digits = re.sub(r"[^0-9]", "", found) if kind in ("card", "phone") else ""
    return (kind == "ip" and all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in found.split("."))
            or kind == "card" and 13 <= len(digits) <= 19 and _luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: a domain and all characters of a name before it, back to the last address."""
    last = 0
    for domain in _DOMAIN.finditer(text):
        # Read backwards, the name is the run of its characters that ends at the @.
        name = _NAME.match(text[last : domain.start()][::-1]).end()
        if name:
            yield domain.start() - name, domain.end()
        last = domain.end() if name else domain.start() + 1


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """Direct identifiers as (kind, start, end), by kind and place; a match that fails its check is dropped."""
    found = [("email", a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [(k, m.start(), m.end()) for k in KINDS[1:] for m in _PATTERNS[k].finditer(text) if _valid(k, m[0])]
    return found


def _outside(spans: list[tuple[str, int, int]]) -> Callable[[re.Match], bool]:
    """Tells of a word whether it overlaps none of the spans."""
    taken = sorted((a, b) for _, a, b in spans)
    starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max, initial=0))
    return lambda m: reach[bisect_left(starts, m.end())] <= m.start()


def _neighbours(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[str, str]]:
    """Words near each identifier: the identifier and the word."""
    outside = _outside(spans)
    for _, start, end in spans:
        before = list(_WORD.finditer(text, max(0, start - NEAR_CHARACTERS), start))[-NEAR_WORDS:]
        after = list(_WORD.finditer(text, end, end + NEAR_CHARACTERS))[:NEAR_WORDS]
        for word in before + after:
            if outside(word):
                yield text[start:end].lower(), word[0]


def _likeness_key(text: str) -> int:
    """A number that most near copies of a text share: the smallest hash of its word triples."""
    words, owner = hashed_words([text])
    triples, _ = ngram_hashes(words, owner, min(3, len(words)))
    return int(triples.min().view(np.int64))


def _key(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _term_counts(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """How often each term of the corpus occurs, for terms whose slot is in ``wanted``, and all words under term 0."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        marks = np.zeros(_SLOTS, bool)
        marks[wanted] = True
        for batch in batches:
            words, _ = hashed_words(batch["text"], LETTERS)
            total += len(words)
            terms, number = np.unique(words[marks[words % np.uint64(_SLOTS)]], return_counts=True)
            yield pd.DataFrame({"term": terms.view(np.int64), "number": number})
        yield pd.DataFrame({"term": [0], "number": [total]})

    return texts.mapInPandas(count, "term long, number long").groupBy("term").agg(F.sum("number").alias("number"))


def _slots(terms: DataFrame) -> np.ndarray:
    return terms.select(F.expr(f"term & {_SLOTS - 1}").alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)


def _occurrences(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """All words whose slot is in ``wanted``, except within identifiers: the text's ``key``, the ``term`` and its place."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = np.zeros(_SLOTS, bool)
        marks[wanted] = True
        for batch in batches:
            words, owner = hashed_words([" ".join(_WORD.findall(t)) for t in batch["text"]], LETTERS)
            hits = np.flatnonzero(marks[words % np.uint64(_SLOTS)])
            rows, first = np.unique(owner[hits], return_index=True)
            found = []
            for row, own in zip(rows, np.split(hits, first[1:])):
                text, start = batch["text"].iloc[row], np.searchsorted(owner, row)
                places, outside = list(_WORD.finditer(text)), _outside(identifiers(text))
                found += [(batch["key"].iloc[row], int(words[k].view(np.int64)), *places[k - start].span())
                          for k in own if outside(places[k - start])]
            yield pd.DataFrame(found, columns=["key", "term", "start", "end"])

    # Without wanted terms no text is read.
    return texts.where(F.lit(len(wanted) > 0)).mapInPandas(search, "key long, term long, start int, end int")


def personal_spans(docs: DataFrame, generalise: float = 0.6, remove: float = 0.9, contexts: int = 3, certainty: float = 0.5,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of every text.

    Returns one row per input row: ``doc`` (the id), ``key`` (a hash of id and
    text), ``base``, the direct identifiers, and ``terms``, the disclosing
    terms wherever they stand, both arrays of (kind, start, end) in code points, end exclusive.
    Terms have the kind ``general`` or ``removed``. ``generalise`` and
    ``remove`` are shares of an identifier's information, ``certainty`` the share
    of a term's occurrences that must be near it, and ``contexts`` the different
    texts in which they must be; no text and its copies may hold most of them. NULL texts count as empty;
    rows with NULL ids are treated like others.
    """
    texts = docs.select(F.col(id_column).alias("doc"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    span = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"base {span}, near array<struct<entity:long,context:long,term:long>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            base, near = [], []
            for text in batch:
                spans = identifiers(text)
                found = list(_neighbours(text, spans))
                terms = hashed_words([w for _, w in found], LETTERS)[0].view(np.int64) if found else []
                context = _likeness_key(text) if found else 0
                base.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
                near.append([{"entity": _key(e), "context": context, "term": int(t)} for (e, _), t in zip(found, terms, strict=True)])
            yield pd.DataFrame({"base": base, "near": near})

    searched = materialize(texts.select("doc", F.xxhash64("doc", "text").alias("key"), search("text").alias("found"))
                           .select("doc", "key", "found.base", "found.near"), "identifiers")
    near = materialize(searched.select(F.explode("near").alias("n")).groupBy("n.entity", "n.term", "n.context").agg(
        F.count("*").alias("times")), "neighbours")
    together = near.groupBy("entity", "term").agg(F.count("*").alias("both"), F.sum("times").alias("near"), F.max("times").alias("most"))
    together = materialize(together.where((F.col("both") >= contexts) & (2 * F.col("most") <= F.col("near"))), "together")
    counts = materialize(_term_counts(texts, _slots(together)), "terms")
    total = counts.where("term = 0").agg(F.sum("number")).first()[0] or 1
    entities = near.groupBy("entity").agg(F.count_distinct("context").alias("mentions"))
    information = F.log2(F.lit(float(max(2, total))) / F.col("mentions"))
    shared = F.log2(F.col("both") * float(total) / (F.greatest("number", "both") * F.col("mentions")))
    disclosing = together.join(counts, "term").where(F.col("near") >= certainty * F.col("number")).join(entities, "entity").select(
        "term", (shared / information).alias("share")).where(F.col("share") >= generalise)
    disclosing = materialize(disclosing.groupBy("term").agg(F.max("share").alias("share")), "disclosing")
    places = _occurrences(texts.select(F.xxhash64("doc", "text").alias("key"), "text"), _slots(disclosing))
    terms = places.join(disclosing, "term").groupBy("key", "start", "end").agg(F.max("share").alias("share")).select(
        "key", F.struct(F.when(F.col("share") >= remove, "removed").otherwise("general").alias("kind"), "start", "end").alias("span"))
    terms = terms.groupBy("key").agg(F.sort_array(F.collect_list("span")).alias("terms"))
    return searched.select("doc", "key", "base").join(terms, "key", "left").withColumn(
        "terms", F.coalesce("terms", F.array().cast(span)))


def sanitised(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **thresholds: float) -> DataFrame:
    """``docs`` with personal data replaced in the text by its kind, such as ``[email]``; removed terms leave ``[...]``."""
    spans = personal_spans(docs, id_column=id_column, text_column=text_column, **thresholds).where("size(base) + size(terms) > 0")
    spans = spans.select(F.col("key").alias("_key"), F.concat("base", "terms").alias("_spans")).dropDuplicates(["_key"])

    @F.pandas_udf("string")
    def replace(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else redact(t, [(x["kind"], x["start"], x["end"]) for x in s]) for t, s in zip(texts, found)],
                         dtype=object)

    keyed = docs.select(F.struct("*").alias("_row"), F.xxhash64(id_column, F.coalesce(F.col(text_column).cast("string"), F.lit(""))).alias("_key"))
    text = replace(F.col("_row")[text_column].cast("string"), "_spans")
    return keyed.join(spans, "_key", "left").select(*(text.alias(c) if c == text_column else F.col("_row")[c].alias(c) for c in docs.columns))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace spans by their kinds; of overlapping spans the one that starts first, then the longest, counts."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], {"removed": "[...]", "general": "[term]"}.get(kind, f"[{kind}]")]
            at = end
        elif end > at:
            at = end
    return "".join([*parts, text[at:]])
