"""Document quality by a generalised additive model with pairwise interactions.

Each document becomes a dozen measurable traits (length, repetition, share of
capitals, symbols, ...). Shallow trees are boosted on one trait at a time, in
turns, and then on the pairs of traits that explain most of what is left. Every
tree only reads its own traits, so the trees of a trait add up to one lookup
table, and a score is a sum of table cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TRAITS = ("length", "word_length", "capitals", "digits", "symbols", "marks", "bars", "distinct_words", "repeated_words",
          "distinct_lines", "line_length", "beyond_ascii")
_CODE = np.arange(256)
_GROUPS = np.stack([
    (_CODE >= 65) & (_CODE <= 90), (_CODE >= 48) & (_CODE <= 57), np.isin(_CODE, list(b"#$%&*<>=~^\\{}[]@_+/")),
    np.isin(_CODE, list(b"!?")), _CODE == 124, _CODE > 127,
]).astype(float)


def traits(text: str | None) -> np.ndarray:
    """The traits of one text; NULL counts as empty."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    size, words, lines = max(1, len(data)), text.split(), text.split("\n")
    capitals, digits, symbols, marks, bars, beyond = _GROUPS @ np.bincount(data, minlength=256) / size
    count = max(1, len(words))
    return np.array([np.log1p(len(data)), len(data) / count, capitals, digits, symbols, marks, bars,
                     len(set(words)) / count, sum(map(eq, words, words[1:])) / count,
                     len(set(lines)) / len(lines), np.log1p(len(data) / len(lines)), beyond])


def _best_split(gain: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The cut of an ordered row of bins that lowers the squared error most: its gain and place."""
    g, w = np.cumsum(gain), np.cumsum(weight)
    left, right = g[:-1] ** 2 / (w[:-1] + 1), (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
    at = int(np.argmax(left + right))
    return float((left + right)[at] - g[-1] ** 2 / (w[-1] + 1)), at + 1


def _tree(gain: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf value of each bin for a tree of up to four leaves; two-dimensional bins are cut along both traits."""
    values = np.zeros(gain.shape)

    def grow(cells: tuple[slice, ...], depth: int) -> None:
        g, w = gain[cells], weight[cells]
        cuts = [(*_best_split(g.sum(axis=tuple(a for a in range(g.ndim) if a != axis)),
                              w.sum(axis=tuple(a for a in range(g.ndim) if a != axis))), axis)
                for axis in range(g.ndim) if g.shape[axis] > 1]
        best = max(cuts, default=(0.0, 0, 0))
        if depth == 0 or best[0] <= 1e-9:
            values[cells] = g.sum() / (w.sum() + 1)
            return
        _, at, axis = best
        start = cells[axis].start
        for part in (slice(start, start + at), slice(start + at, cells[axis].stop)):
            grow((*cells[:axis], part, *cells[axis + 1 :]), depth - 1)

    grow(tuple(slice(0, n) for n in gain.shape), 2)
    return values


class AdditiveModel:
    """Lookup tables per trait and per chosen pair of traits; their sum is the log-odds of label 1."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.15,
                 bins: int = 48, coarse: int = 10):
        if not len(labels):
            rows, labels = np.zeros((1, len(TRAITS))), np.array([0.5])
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.base = float(np.log(share / (1 - share)))
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in rows.T]
        self.coarse = [np.unique(np.quantile(c, np.linspace(0, 1, coarse + 1)[1:-1])) for c in rows.T]
        self.single = [((k,), np.zeros(len(c) + 1)) for k, c in enumerate(self.cuts)]
        self.double: list[tuple[tuple[int, int], np.ndarray]] = []
        odds = np.full(len(rows), self.base)
        fine, wide = self._bins(rows, self.cuts), self._bins(rows, self.coarse)
        self._boost(self.single, fine, labels, odds, rounds, rate)
        tables = [((a, b), np.zeros((len(self.coarse[a]) + 1, len(self.coarse[b]) + 1)))
                  for a, b in combinations(range(rows.shape[1]), 2)]

        def explained(table) -> float:
            gain, weight = self._sums(table, wide, labels, odds)
            return float((_tree(gain, weight) * gain).sum())

        self.double = sorted(tables, key=explained, reverse=True)[:pairs]
        self._boost(self.double, wide, labels, odds, rounds // 3, rate)

    @staticmethod
    def _bins(rows: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(c, x, side="right") for c, x in zip(cuts, rows.T)])

    @staticmethod
    def _sums(table, bins, labels, odds) -> tuple[np.ndarray, np.ndarray]:
        axes, values = table
        cell = np.ravel_multi_index(tuple(bins[a] for a in axes), values.shape)
        chance = 1 / (1 + np.exp(-odds))
        sums = [np.bincount(cell, x, minlength=values.size).reshape(values.shape) for x in (labels - chance, chance * (1 - chance))]
        return sums[0], sums[1]

    def _boost(self, tables, bins, labels, odds, rounds: int, rate: float) -> None:
        for _ in range(rounds):
            for table in tables:
                step = rate * _tree(*self._sums(table, bins, labels, odds))
                table[1][...] += step
                odds += step[tuple(bins[a] for a in table[0])]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of traits."""
        odds = np.full(len(rows), self.base)
        for tables, cuts in ((self.single, self.cuts), (self.double, self.coarse)):
            bins = self._bins(rows, cuts)
            for axes, values in tables:
                odds += values[tuple(bins[a] for a in axes)]
        return 1 / (1 + np.exp(-odds))


def fit_quality(sample: pd.DataFrame) -> AdditiveModel:
    """Learn from labelled texts (``text``, ``label`` 0 or 1); without any, every score is one half."""
    rows = np.array([traits(t) for t in sample["text"]]).reshape(-1, len(TRAITS))
    return AdditiveModel(rows, sample["label"].to_numpy(float))


def quality_score(model: AdditiveModel, text: Column | str) -> Column:
    """Quality of a text column, 0 to 1. NULL and empty texts get the score of an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(np.array([traits(t) for t in texts]).reshape(-1, len(TRAITS))))

    return score(text)
