"""Language of documents by a linear-chain conditional random field over their words.

Every word is labelled, so text that switches languages is split correctly; a
document's language is the one with the largest share of its words. A word's
evidence comes from its affixes, inner n-grams and, for words seen often in
training, the word itself (the lexicon); learned transitions say how readily
one language follows another. Word chances come from the forward-backward
algorithm, run on many runs of words side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.llm.text import LETTERS, Piece, pieces

SLOTS = 1 << 16
#: Words of one chain; longer texts are cut into runs of this many.
RUN = 32
UNKNOWN = "und"


def features(piece: Piece) -> np.ndarray:
    """Feature slots of each word: affixes of one to three bytes, two inner trigrams, and the word."""
    starts, ends = piece.starts, piece.ends
    middle = (starts + ends) // 2
    spans = [(starts, np.minimum(starts + k, ends)) for k in (1, 2, 3)]
    spans += [(np.maximum(ends - k, starts), ends) for k in (1, 2, 3)]
    spans += [(np.maximum(middle - 2, starts), np.minimum(middle + 1, ends)), (np.maximum(middle - 1, starts), np.minimum(middle + 2, ends))]
    found = [(piece.hashes(a, b) ^ np.uint64(k * 0x9E3779B9)) % np.uint64(SLOTS) for k, (a, b) in enumerate(spans)]
    return np.stack([*found, piece.words() % np.uint64(SLOTS) + np.uint64(SLOTS)], axis=1).astype(np.int32)


def _runs(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and column of each word in a table of runs of at most RUN words of one text; the number of runs."""
    if not len(text):
        return text, text, 0
    first = np.flatnonzero(np.diff(text, prepend=-1))
    place = np.arange(len(text)) - np.repeat(first, np.diff(first, append=len(text)))
    row = np.cumsum((place % RUN) == 0) - 1
    return row, place % RUN, int(row[-1]) + 1


def _forward_backward(evidence: np.ndarray, length: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label chances of each word, and expected transitions, for runs (run, word, label) of the given lengths."""
    runs, steps, count = evidence.shape
    local = np.exp(evidence - evidence.max(axis=2, keepdims=True))
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        a = (ahead[:, t - 1] @ moves) * local[:, t]
        ahead[:, t] = a / a.sum(axis=1, keepdims=True)
    expected = np.zeros((count, count))
    for t in range(steps - 2, -1, -1):
        after = local[:, t + 1] * behind[:, t + 1]
        b = after @ moves.T
        more = (t + 1 < length)[:, None]
        behind[:, t] = np.where(more, b / b.sum(axis=1, keepdims=True), 1.0)
        both = ahead[:, t][:, :, None] * moves * after[:, None, :]
        expected += (both * more[:, :, None] / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    chances = ahead * behind
    return chances / chances.sum(axis=2, keepdims=True), expected


class LanguageModel:
    """Feature weights and transition weights of the random field."""

    def __init__(self, sample: pd.DataFrame, passes: int = 3, rate: float = 0.3, frequent: int = 5):
        sample = sample[sample["text"].notna()]
        self.labels = sorted(sample["label"].astype(str).unique()) or [UNKNOWN]
        count = len(self.labels)
        self.weights, self.moves = np.zeros((2 * SLOTS, count), np.float32), np.zeros((count, count), np.float32)
        order = np.random.default_rng(11)
        parts, owners, truth = [], [], np.searchsorted(self.labels, sample["label"].astype(str))
        for piece in pieces(sample["text"], LETTERS):
            parts.append(features(piece))
            owners.append(piece.text)
        if not parts or not sum(map(len, parts)):
            return
        slots, owner = np.concatenate(parts), np.concatenate(owners)
        seen = np.bincount(slots[:, -1], minlength=2 * SLOTS)
        self.lexicon = seen >= frequent
        # Runs of words from different documents are put one after the other, so the training text switches languages.
        cut = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (order.random(len(owner)) < 1 / 40))
        spans = np.split(np.arange(len(owner)), cut[1:])
        words = np.concatenate([spans[k] for k in order.permutation(len(spans))])
        words = words[: len(words) // RUN * RUN].reshape(-1, RUN)
        squares, move_squares = np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)
        full = np.full(256, RUN)
        for _ in range(passes):
            for rows in np.array_split(order.permutation(len(words)), max(1, len(words) // 256)):
                at, label = slots[words[rows]], truth[owner[words[rows]]]
                chances, expected = _forward_backward(
                    self._evidence(at), full[:1].repeat(len(rows)), np.exp(self.moves - self.moves.max()))
                chances[np.arange(len(rows))[:, None], np.arange(RUN), label] -= 1
                slope = chances.reshape(-1, count) / len(rows)
                flat = at.reshape(-1, at.shape[2])
                step = np.zeros_like(self.weights)
                for c in range(count):
                    step[:, c] = np.bincount(flat.ravel(), np.repeat(slope[:, c], flat.shape[1]), minlength=2 * SLOTS)
                moved = (expected - np.bincount((label[:, :-1] * count + label[:, 1:]).ravel(), minlength=count * count)
                         .reshape(count, count)) / len(rows)
                squares += step**2
                move_squares += moved**2
                self.weights -= rate * step / np.sqrt(squares)
                self.moves -= (rate * moved / np.sqrt(move_squares)).astype(np.float32)
        self.weights[SLOTS:][~self.lexicon[SLOTS:]] = 0

    def _evidence(self, slots: np.ndarray) -> np.ndarray:
        total = self.weights[slots[..., 0]]
        for k in range(1, slots.shape[-1]):
            total = total + self.weights[slots[..., k]]
        return total

    def shares(self, texts: pd.Series) -> np.ndarray:
        """Per text, the expected number of its words in each language."""
        found, moves = np.zeros((len(texts), len(self.labels))), np.exp(self.moves - self.moves.max())
        for piece in pieces(texts, LETTERS):
            row, column, runs = _runs(piece.text)
            if not runs:
                continue
            table = np.zeros((runs, RUN, len(self.labels)), np.float32)
            table[row, column] = self._evidence(features(piece))
            chances, _ = _forward_backward(table, np.bincount(row, minlength=runs), moves)
            for k in range(len(self.labels)):
                found[:, k] += np.bincount(piece.text, chances[row, column, k], minlength=len(texts))
        return found


def language(model: LanguageModel, text: Column | str) -> Column:
    """Struct ``lang`` and ``score`` (0 to 1, the share of words in that language).

    A text that is NULL or has no letter is ``und`` with score 0. Ties go to
    the first language in alphabetical order.
    """

    @F.pandas_udf("lang string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = model.shares(texts)
            known = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
            share = found.max(axis=1) / np.maximum(found.sum(axis=1), 1e-9)
            yield pd.DataFrame({"lang": np.where(known, np.array(model.labels, object)[found.argmax(axis=1)], UNKNOWN),
                                "score": np.where(known, np.clip(share, 0, 1), 0.0)})

    return label(text)
