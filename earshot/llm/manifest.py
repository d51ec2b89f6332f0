"""Merkle manifest of a dataset: one root for all rows, and a proof for each row that it is part of it.

The rows of each shard are the leaves of a tree in which up to three neighbours
share a parent; the shards' roots are joined the same way. A row's proof lists
the siblings on its way to the root.

Proofs are made for blocks of neighbouring leaves, an octopus multiproof: a
block derives every node inside it from its own leaves, so all its proofs
together lack only the siblings of the block's own ancestors. That list is
fetched once for the block, and each proof is expanded in place. Blocks of
blocks are treated alike, so a node near the root is handed down through
levels of bounded size and never to all rows at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.session import materialize

FAN_OUT = 3
#: Levels of a tree that one block covers: 729 leaves.
BLOCK_LEVELS = 6


def joined_digest(*digests: str) -> str:
    """SHA-256 of the digests' hex text, one after another."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` for NULL."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree`` and the tree's ``count`` of nodes.

    A sort over ranges numbers each tree within each task; the sizes of the
    earlier tasks' parts are added to that. No tree is gathered in one task.
    """

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, seen = None, 0
        for batch in batches:
            if len(batch):
                place = batch.groupby("tree", sort=False).cumcount()
                place += (batch["tree"] == last) * seen
                last, seen = batch["tree"].iloc[-1], int(place.iloc[-1]) + 1
                yield batch.assign(part=TaskContext.get().partitionId(), within=place)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    placed = materialize(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).mapInPandas(
        number, f"{fields}, part int, within long"), "numbered-nodes")
    parts = placed.groupBy("tree", "part").agg(F.count("*").alias("size"))
    # One row per tree and task.
    parts = parts.selectExpr("tree", "part", "sum(size) over (partition by tree) as count",
                             "sum(size) over (partition by tree order by part) - size as before")
    return placed.join(parts, ["tree", "part"]).withColumn("place", F.col("within") + F.col("before")).drop(
        "part", "within", "before")


def _depth(count: int, most: int) -> int:
    """Levels that a block adds in a tree with ``count`` nodes: up to the root, but no more than ``most``."""
    depth = 0
    while count > 1 and depth < most:
        count, depth = -(-count // FAN_OUT), depth + 1
    return depth


def _levels(digests: list[str], depth: int) -> list[list[str]]:
    """The nodes of a block, from its leaves to its top."""
    levels = [digests]
    for _ in range(depth):
        below = levels[-1]
        levels.append([joined_digest(*below[k : k + FAN_OUT]) for k in range(0, len(below), FAN_OUT)])
    return levels


def _siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """Digests to the left and to the right of a leaf's ancestors inside its block, level by level."""
    left, right = [], []
    for level in levels[:-1]:
        start = place - place % FAN_OUT
        left.append("".join(level[start:place]))
        right.append("".join(level[place + 1 : start + FAN_OUT]))
        place //= FAN_OUT
    return left, right


def _block(most: int) -> Column:
    """Number of a node's block in its tree, for blocks of ``most`` levels."""
    return F.expr(f"place div {FAN_OUT**most}").alias("block")


def _tops(nodes: DataFrame, most: int) -> DataFrame:
    """The top node of every block: one level of blocks less for each tree."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        first = block.sort_values("place")
        count, depth = int(first["count"].iloc[0]), _depth(int(first["count"].iloc[0]), most)
        digest = _levels(first["digest"].tolist(), depth)[-1][0]
        return pd.DataFrame({"tree": first["tree"].iloc[:1], "place": first["place"].iloc[0] // FAN_OUT**most,
                             "count": -(-count // FAN_OUT**depth), "digest": digest})

    return nodes.select("tree", "place", "count", "digest").groupBy("tree", _block(most)).applyInPandas(
        top, "tree string, place long, count long, digest string")


def _tiers(leaves: DataFrame, most: int) -> list[DataFrame]:
    """Block levels of all trees, from the leaves to one node a tree."""
    tiers = [leaves]
    while not tiers[-1].where("count > 1").isEmpty():
        tiers.append(materialize(_tops(tiers[-1], most), "block-tops"))
    return tiers


PATH = "tree string, place long, left array<string>, right array<string>, subroot string"


def _paths(nodes: DataFrame, above: DataFrame, most: int) -> DataFrame:
    """Siblings from every node up to the root, given those of the blocks' tops."""

    def expand(block: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels = _levels(block["digest"].tolist(), _depth(int(block["count"].iloc[0]), most))
        missing = fetched.iloc[0]
        own = [_siblings(levels, k) for k in range(len(block))]
        return pd.DataFrame({"tree": block["tree"], "place": block["place"],
                             "left": [[*left, *missing["left"]] for left, _ in own],
                             "right": [[*right, *missing["right"]] for _, right in own], "subroot": missing["subroot"]})

    return nodes.groupBy("tree", _block(most)).cogroup(above.groupBy("tree", "place")).applyInPandas(expand, PATH)


def _tree_tops(tiers: list[DataFrame], above: DataFrame, most: int) -> DataFrame:
    """Paths of the second block level, from which the leaves' blocks take what they lack."""
    for nodes in reversed(tiers[1:]):
        above = materialize(_paths(nodes.select("tree", "place", "count", "digest"), above, most), "missing-nodes")
    return above


def inclusion_proofs(rows: DataFrame, shard: str, order: str, digest: str, presented: str,
                     block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Prove for every row that it belongs to the dataset, and check a presented copy of it.

    ``rows`` has a column for the shard (NULL is a shard, the first one), one
    that orders the rows of a shard (NULL first; ties by digest), the row's
    ``digest`` and the ``presented`` digest of the copy to check. Returns one row
    for each: the order column, ``leaf``, ``subroot`` (of the shard), ``root``,
    ``proof_sha256`` (of all siblings from the leaf to the root), ``folded_root``
    (from the presented digest and the proof) and ``verified``. Repeated rows are
    leaves of their own. An empty table gives no rows. A task works on a block of
    ``block_levels`` levels at a time.
    """
    most = block_levels
    tree = F.coalesce(F.concat(F.lit("="), F.col(shard).cast("string")), F.lit(""))
    leaves = materialize(rows.select(tree.alias("tree"), F.col(order).alias("id"), F.col(digest).alias("digest"),
                                     F.col(presented).alias("presented"), F.monotonically_increasing_id().alias("row")), "leaves")
    numbered = _numbered(leaves, ["id", "digest", "row"])
    tiers = _tiers(numbered, most)
    # The shards' roots are the leaves of one more tree.
    shards = _numbered(tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("shard"), "digest"), ["shard"])
    joined = _tiers(shards, most)
    top = joined[-1].first()
    root = top["digest"] if top else ""
    spark = rows.sparkSession
    start = spark.createDataFrame([("", 0, [], [], "")], PATH)
    ways = _paths(shards.select("tree", "place", "count", "digest"), _tree_tops(joined, start, most), most).drop("tree", "subroot")
    above = ways.join(shards.select("place", "shard", "digest"), "place").select(
        F.col("shard").alias("tree"), F.lit(0).cast("long").alias("place"), "left", "right", F.col("digest").alias("subroot"))
    above = _tree_tops(tiers, materialize(above, "shard-proofs"), most)

    def prove(block: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels = _levels(block["digest"].tolist(), _depth(int(block["count"].iloc[0]), most))
        missing = fetched.iloc[0]
        proofs, folded = [], []
        for k, node in enumerate(block["presented"]):
            left, right = _siblings(levels, k)
            steps = list(zip([*left, *missing["left"]], [*right, *missing["right"]], strict=True))
            proofs.append(joined_digest(*(a + b for a, b in steps)))
            for a, b in steps:
                node = joined_digest(a, node, b)
            folded.append(node)
        return pd.DataFrame({"id": block["id"], "leaf": block["digest"], "subroot": missing["subroot"], "root": root,
                             "proof_sha256": proofs, "folded_root": folded})

    kind = rows.schema[order].dataType.simpleString()
    return numbered.groupBy("tree", _block(most)).cogroup(above.groupBy("tree", "place")).applyInPandas(
        prove, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string",
    ).withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", order)
