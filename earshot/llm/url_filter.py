"""Judge URLs by rules and, where no rule fits, by the words that their names are made of.

Host names run words together (``freecasinobonus``). A unigram model of the
pages' own text finds the most likely split (Viterbi), and multinomial naive
Bayes scores the words of host and path. It learns from the pages that rules
decide and from a short list of words that site owners block everywhere.

All counts stay in tables, however rare a word is: names are joined to the
words that they can hold, and URLs to the evidence of their tokens.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.session import materialize

BLOCKED_WORDS = ("ads", "adult", "bets", "betting", "casino", "escort", "gambling", "malware", "phishing", "pills", "porn", "sex",
                 "spam", "tracker", "warez", "xxx")
#: A verdict of ``block`` without a rule needs this chance.
BLOCK_FROM = 0.9
LONGEST_WORD = 24


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; without it, empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule (``host/path``) that fits: the host or a subdomain of it, with a path that starts like the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


class Segmenter:
    """Most likely split of a name into words, by how often each word occurs."""

    def __init__(self, counts: Mapping[str, int], total: int | None = None):
        """``total`` counts all words, if ``counts`` holds only those that the names can be made of."""
        self.total = total or sum(counts.values()) + 1
        self.cost = {w: math.log(self.total / n) for w, n in counts.items()}

    def split(self, name: str) -> list[str]:
        best, cut = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = []
            for start in range(max(0, end - LONGEST_WORD), end):
                word = name[start:end]
                # An unknown word is as unlikely as its letters: each costs more than a known short word's share.
                price = self.cost.get(word, math.log(self.total) + 2.5 * len(word))
                options.append((best[start] + price, start))
            value, start = min(options)
            best.append(value)
            cut.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[cut[end] : end])
            end = cut[end]
        return words[::-1]


def _names(hosts: pd.Series, paths: pd.Series) -> pd.Series:
    """Runs of letters in a host, its top-level domain (marked with a dot) and runs of letters in a path (with a slash)."""
    found = []
    for host, path in zip(hosts, paths):
        *labels, top = host.split(".")
        names = [("", p) for label in labels for p in re.findall(r"[^\W\d_]+", label)] + [(".", top)]
        names += [("/", p) for p in re.findall(r"[^\W\d_]+", path.lower())]
        found.append([{"mark": m, "name": n} for m, n in names])
    return pd.Series(found, dtype=object)


def _possible_words(names: pd.Series) -> pd.Series:
    return pd.Series([list({n[a:b] for a in range(len(n)) for b in range(a + 2, min(len(n), a + LONGEST_WORD) + 1)}) for n in names],
                     dtype=object)


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """How often each ``word`` occurs in a column of markup or text."""
    plain = F.regexp_replace(F.lower(F.col(column).cast("string")), r"<[^>]*>|&\w+;", " ")
    words = texts.select(F.explode(F.split(plain, r"[^\p{L}]+")).alias("word")).where(f"length(word) between 2 and {LONGEST_WORD}")
    return words.groupBy("word").agg(F.count("*").alias("number"))


def _split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """The most likely ``words`` of each distinct ``name``, by the ``counts`` of all words."""
    counts = materialize(counts, "words")
    total, most = counts.agg(F.sum("number"), F.max("number")).first()
    usual = max(10, (most or 0) // 100)
    known = dict(counts.where(F.col("word").isin(*BLOCKED_WORDS)).collect())
    blocked = {w: max(known.get(w, 0), usual) for w in BLOCKED_WORDS}
    total = (total or 0) + sum(blocked.values()) - sum(known.values()) + 1

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, words: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([Segmenter({**({} if w is None else dict(zip(w, k.tolist()))), **blocked}, total).split(n)
                          for n, w, k in zip(names, words, numbers)], dtype=object)

    possible = names.select("name", F.explode(F.pandas_udf(_possible_words, "array<string>")("name")).alias("word"))
    found = possible.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("word", "number")).alias("found"))
    return names.join(found, "name", "left").select("name", split("name", "found.word", "found.number").alias("words"))


def _tokens(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """``urls`` with one row per ``token``: a word of the host, the top-level domain, or a word of the path, marked as such."""
    names = F.pandas_udf(_names, "array<struct<mark:string,name:string>>")
    named = materialize(urls.select("*", F.explode(names("host", "path")).alias("part")).select("*", "part.*").drop("part"), "names")
    words = _split_names(named.where("mark <> '.'").select("name").distinct(), counts)
    word = F.explode(F.when(F.col("mark") == ".", F.array("name")).otherwise(F.col("words"))).alias("word")
    return named.join(words, "name", "left").select(*urls.columns, "mark", word).withColumn("token", F.concat("mark", "word"))


def judged_urls(pages: DataFrame, rules: Mapping[str, str], id_column: str = "page_id", url_column: str = "url",
                text_column: str = "html") -> DataFrame:
    """Verdict on every URL.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. Returns per row: the
    id, ``host``, ``path``, ``rule`` (NULL if none fits), ``verdict`` and
    ``block_score``, the words' chance of ``block``. URLs that are NULL or lack
    ``://`` have an empty host and path and are allowed unless the model knows
    better. Repeated rows are judged alike; ``text_column`` supplies the words.
    """
    url = F.col(url_column).cast("string")
    parts = pages.select(F.col(id_column), url_host(url).alias("host"), url_path(url).alias("path"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, verdict).otherwise(ruled)
    parts = parts.withColumn("ruled", ruled)

    urls = parts.groupBy("host", "path", "ruled").agg(F.count("*").alias("pages")).withColumn("asked", F.lit(False))
    asked = pages.sparkSession.createDataFrame([(*rule.split("/", 1), None, 0, True) for rule in rules], urls.schema)
    tokens = materialize(_tokens(urls.union(asked), word_counts(pages, text_column)), "tokens")
    learned = tokens.where("ruled is not null").groupBy("token").agg(
        *(F.sum(F.when(F.col("ruled") == v, F.col("pages")).otherwise(0)).alias(v) for v in ("allow", "block")))
    # What a rule itself asks for says nothing about the pages that no rule fits.
    plain = F.expr("trim(both './' from token)")
    requested = [r[0] for r in tokens.where("asked").select(plain).distinct().collect()]
    odds = _log_odds(learned).where(~plain.isin(requested))
    totals = dict(parts.where("ruled is not null").groupBy("ruled").count().collect())
    prior = math.log((totals.get("block", 0) + 1) / (totals.get("allow", 0) + 1))

    # Sorted first, so that the sum does not depend on the order of rows.
    evidence = F.aggregate(F.sort_array(F.collect_list("odds")), F.lit(0.0), lambda a, b: a + b)
    sums = tokens.where("not asked").join(odds, "token").groupBy("host", "path").agg(evidence.alias("evidence"))
    total = F.lit(prior) + F.coalesce("evidence", F.lit(0.0))
    scored = parts.join(sums, ["host", "path"], "left").withColumn(
        "block_score", 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), total)))))
    return scored.select(id_column, "host", "path", "rule", F.coalesce(
        "ruled", F.when(F.col("block_score") >= BLOCK_FROM, "block").otherwise("allow")).alias("verdict"), "block_score")


def _log_odds(counts: DataFrame) -> DataFrame:
    """How much each token speaks for ``block``; blocked words count as a twentieth of all blocked tokens each."""
    counts = materialize(counts, "token-counts")
    extra = max(10, (counts.agg(F.sum("block")).first()[0] or 0) // 20)
    assumed = counts.sparkSession.createDataFrame([(w, 0, extra) for w in BLOCKED_WORDS], "token string, allow long, block long")
    counts = counts.union(assumed).groupBy("token").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    number, allowed, blocked = counts.agg(F.count("*"), F.sum("allow"), F.sum("block")).first()
    return counts.select("token", (F.log((F.col("block") + 1) / (blocked + number))
                                   - F.log((F.col("allow") + 1) / (allowed + number))).alias("odds"))
