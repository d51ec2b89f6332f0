"""Toxicity by logistic regression over hashed word n-grams and skip-grams, learned with FTRL-proximal.

Each weight has its own learning rate, and the L1 term keeps weights at exactly
zero until their feature proves useful, so the finished model is a short list
of (slot, weight) pairs that is cheap to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.llm.text import LETTERS, pieces, scramble

SLOTS = 1 << 20


#: Bytes of a word's beginning that stand for its stem, so that unseen inflections are recognised.
STEMS = (5, 6, 7)


def slots(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of each text and the index of their text.

    Features are the words, their stems, word pairs, and skip-grams (pairs one
    word apart).
    """
    found, owner = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for piece in pieces(texts, LETTERS):
        words, text = piece.words(), piece.text
        found.append(words)
        owner.append(text)
        for size in STEMS:
            long = piece.ends - piece.starts >= size
            found.append(scramble(piece.hashes(piece.starts[long], piece.starts[long] + size) + np.uint64(size)))
            owner.append(text[long])
        for gap in (1, 2):
            same = text[:-gap] == text[gap:]
            found.append(scramble(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[same])
            owner.append(text[:-gap][same])
    return (np.concatenate(found) % np.uint64(SLOTS)).astype(np.int64), np.concatenate(owner)


class ProximalModel:
    """Sparse weights of a logistic regression on the presence of features."""

    def __init__(self, examples: list[np.ndarray], labels: np.ndarray, passes: int = 5, alpha: float = 1.0,
                 beta: float = 1.0, l1: float = 5.0, l2: float = 0.1):
        z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

        def weights(at: np.ndarray) -> np.ndarray:
            pull = np.where(at == SLOTS, 0.0, l1)
            return np.where(np.abs(z[at]) <= pull, 0.0, (np.sign(z[at]) * pull - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

        order = np.random.default_rng(7)
        for _ in range(passes):
            for k in order.permutation(len(examples)):
                at = np.append(examples[k], SLOTS)
                w = weights(at)
                error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
                grown = np.sqrt(n[at] + error * error)
                z[at] += error - (grown - np.sqrt(n[at])) / alpha * w
                n[at] += error * error
        everything = weights(np.arange(SLOTS + 1))
        self.bias = float(everything[SLOTS])
        self.slots = np.flatnonzero(everything[:SLOTS])
        self.weights = everything[self.slots].astype(np.float32)

    def table(self) -> np.ndarray:
        dense = np.zeros(SLOTS, np.float32)
        dense[self.slots] = self.weights
        return dense


def fit_toxicity(sample: pd.DataFrame) -> ProximalModel:
    """Learn from labelled texts (``text``, ``label`` 0 or 1); without any, every score is one half."""
    examples = []
    for start in range(0, len(sample), 500):
        texts = sample["text"].iloc[start : start + 500]
        found, owner = slots(texts)
        pairs = np.unique(owner * SLOTS + found)
        ends = np.searchsorted(pairs, np.arange(1, len(texts)) * SLOTS)
        examples += np.split((pairs % SLOTS).astype(np.int32), ends)
    return ProximalModel(examples, sample["label"].to_numpy(float))


def toxicity_score(model: ProximalModel, text: Column | str) -> Column:
    """Toxicity of a text column, 0 to 1. NULL and wordless texts get the score of the bias alone."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = model.table()
        for texts in batches:
            found, owner = slots(texts)
            used = table[found] != 0
            pairs = np.unique(owner[used] * SLOTS + found[used])
            odds = model.bias + np.bincount(pairs // SLOTS, table[pairs % SLOTS], minlength=len(texts))
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return score(text)
