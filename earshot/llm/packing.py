"""Pack documents into training sequences of several permitted lengths (variable-capacity best fit).

Documents longer than the largest sequence are first cut into full sequences
and a rest. Pieces are placed longest first, each into the open bin that it
fills best. When none has room, the bin size with the least cost per token that
the piece and the pieces still to come can use is opened. Finished bins shrink
to the smallest permitted length that holds their contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens that one task packs at a time; groups are dealt by a hash, so a hot id or source cannot fill one.
TOKENS_PER_GROUP = 50_000_000


def byte_tokens(text: str = "text") -> Column:
    """Tokens of a byte-level vocabulary: one per UTF-8 byte, and an end mark."""
    return F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)).cast("long") + 1


def sequence_cost(length: int) -> float:
    """Cost of training on one sequence: its tokens, attention that grows with its square, and a fixed part."""
    return length * (1 + length / 65536) + 512


def best_fit(sizes: np.ndarray, capacities: Sequence[int], cost: Callable[[int], float]) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each piece and final length of each bin. ``sizes`` must not exceed the largest capacity."""
    capacities = sorted(capacities)
    rising = np.sort(sizes)
    below = np.concatenate([[0], np.cumsum(rising)])
    bins, room, used, left = np.zeros(len(sizes), np.int64), [], [], int(sizes.sum())
    for k in np.argsort(-sizes, kind="stable"):
        size = int(sizes[k])
        left -= size
        at = bisect_left(room, (size, -1))
        if at < len(room):
            space, b = room.pop(at)
        else:
            def price(c: int) -> float:
                # What a bin can still take is limited by the pieces to come that fit beside this one.
                fill = min(c - size, left, int(below[np.searchsorted(rising, c - size, side="right")]))
                return cost(c) / (size + fill)

            space, b = min((c for c in capacities if c >= size), key=price), len(used)
            used.append(0)
        bins[k] = b
        used[b] += size
        if space > size:
            insort(room, (space - size, b))
    return bins, np.array([capacities[bisect_left(capacities, u)] for u in used], np.int64)


def packed(docs: DataFrame, tokens: Column | None = None, capacities: Sequence[int] = (2048, 4096, 8192, 16384),
           cost: Callable[[int], float] = sequence_cost, id_column: str = "doc_id") -> DataFrame:
    """Place every document: one row per piece.

    Columns: the id; ``piece`` (0 for whole documents); ``first_token`` and
    ``tokens``, the piece's span in its document; ``bin``, ``bin_length`` and
    ``position``, the piece's first place in its bin. ``tokens`` is the number
    of tokens per row, by default ``byte_tokens("text")``; rows with NULL or
    fewer than one count as one token. Repeated rows are packed as often as
    they occur, rows with a NULL id too. ``cost`` prices a sequence of a given
    length.
    """
    largest = max(capacities)
    count = F.greatest(F.coalesce(byte_tokens() if tokens is None else tokens, F.lit(1)).cast("long"), F.lit(1))
    sized = docs.select(F.col(id_column).alias("doc"), count.alias("total"))
    total = sized.agg(F.sum("total")).first()[0] or 0
    groups = max(1, -(-total // TOKENS_PER_GROUP))
    pieces = sized.select("doc", "total", F.posexplode(F.sequence(F.lit(0), F.col("total") - 1, F.lit(largest)))).select(
        "doc", F.col("pos").alias("piece"), F.col("col").alias("first_token"),
        F.least(F.col("total") - F.col("col"), F.lit(largest)).alias("tokens")).withColumn(
        "group", F.pmod(F.xxhash64("doc", "piece", "tokens"), F.lit(groups)))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["tokens", "doc", "piece"], ascending=[False, True, True], ignore_index=True)
        bins, lengths = best_fit(group["tokens"].to_numpy(np.int64), capacities, cost)
        group["bin_length"], group["number"] = lengths[bins], bins
        group["position"] = group.groupby("number")["tokens"].cumsum() - group["tokens"]
        group["bin"] = group["group"].astype(str) + "-" + group["number"].astype(str)
        return group[["doc", "piece", "first_token", "tokens", "bin", "bin_length", "position"]]

    kind = sized.schema["doc"].dataType.simpleString()
    return pieces.groupBy("group").applyInPandas(
        place, f"doc {kind}, piece int, first_token long, tokens long, bin string, bin_length long, position long"
    ).withColumnRenamed("doc", id_column)
