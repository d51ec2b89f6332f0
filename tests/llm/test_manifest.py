"""Proofs against a tree that is built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from earshot.llm import manifest

ROWS = "id long, shard string, text string"


def plain_digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[list, list]]]]:
    """The root, and per leaf its siblings (left, right) on every level."""
    siblings, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        parents, families = [], []
        for start in range(0, len(nodes), 3):
            run = nodes[start : start + 3]
            for place, family in enumerate(members[start : start + 3]):
                for leaf in family:
                    siblings[leaf].append((run[:place], run[place + 1 :]))
            parents.append(plain_digest(*run))
            families.append(sum(members[start : start + 3], []))
        nodes, members = parents, families
    return nodes[0], siblings


def plain_proofs(leaves: list[tuple]) -> list[tuple]:
    """(id, shard, digest, presented) rows to what the operator returns."""
    shards = sorted({s for _, s, _, _ in leaves}, key=lambda s: (s is not None, (s or "").encode()))
    parts = [sorted((r for r in leaves if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for s in shards]
    trees = [plain_tree([r[2] for r in part]) for part in parts]
    root, above = plain_tree([subroot for subroot, _ in trees])
    found = []
    for part, (subroot, below), rest in zip(parts, trees, above):
        for (number, _, digest, node), steps in zip(part, below):
            way = steps + rest
            for left, right in way:
                node = plain_digest(*left, node, *right)
            found.append((number, digest, subroot, root, plain_digest(*(d for step in way for side in step for d in side)),
                          node, node == root))
    return sorted(found, key=repr)


def proofs(spark, rows: list[tuple], **options) -> tuple[list, list]:
    """What the operator returns, and what plain Python does; copies of even rows are presented changed."""
    leaf = manifest.row_digest(F.col("id"), F.col("shard"), F.col("text"))
    df = spark.createDataFrame(rows, ROWS).withColumn("leaf", leaf).withColumn(
        "presented", F.when(F.col("id") % 2 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    leaves = [(r.id, r.shard, r.leaf, r.presented) for r in df.collect()]
    found = manifest.inclusion_proofs(df, "shard", "id", "leaf", "presented", **options).collect()
    return sorted((tuple(r) for r in found), key=repr), plain_proofs(leaves)


@pytest.mark.parametrize("count", [1, 4, 28])
def test_trees_of_any_size(spark, count):
    found, expected = proofs(spark, [(k, "one" if k % 5 else "two", f"text {k}") for k in range(count)], block_levels=1)
    assert found == expected
    assert [r[-1] for r in sorted(found)] == [k % 2 == 1 for k in range(count)]


def test_missing_values_repeated_rows_and_long_texts(spark):
    rows = [(None, None, None), (None, "", ""), (7, None, "é" * 300_000), (7, None, "é" * 300_000), (7, "", None), (1, "Z", "\n"), (2, "é", "a")]
    found, expected = proofs(spark, rows * 2)
    assert found == expected


def test_a_row_is_digested_by_length_and_value(spark):
    row = spark.createDataFrame([(12, None, "né")], ROWS)
    found = row.select(manifest.row_digest(F.col("id"), F.col("shard"), F.col("text"))).first()[0]
    assert found == plain_digest("2:12", "-", "3:né")


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, shard string, leaf string, presented string")
    assert manifest.inclusion_proofs(df, "shard", "id", "leaf", "presented").collect() == []
