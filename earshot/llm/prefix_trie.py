"""Prefix trie of conversations: which opening turns are shared, by whom, and what sharing them saves.

Every distinct opening of a conversation is a node. A count-min sketch over
digests of all openings screens them first: where its estimate is one, a single
conversation has that opening and all longer ones, and the rest of that branch
is stated from the conversation alone. Only openings that may be shared are
shuffled and grouped exactly.

Sums over subtrees need no walk over the trie. A conversation stands for the
nodes whose smallest member it is, which are the last ones on its path; so it
knows what it adds to each node above, and one grouping adds that up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.session import materialize

#: Words are runs of anything but space and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Rows of the sketch. Each has four slots an opening, within these bounds; the largest sketch takes 32 MB.
SKETCH_ROWS, FEWEST_SLOTS, MOST_SLOTS = 4, 1 << 16, 1 << 26
#: Conversation ids joined into one text before a node's ids are digested.
IDS_PER_CHUNK = 1000


def _openings(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Per conversation, by depth: digest of each ``opening`` and words ``before`` the turn that ends it."""
    content = F.concat_ws("", F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    filled = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    short = filled.select("conv_id", F.struct("turn", "role", F.unhex(F.sha2(content, 256)).alias("digest"),
                                              F.regexp_count("text", F.lit(WORD)).alias("words")).alias("turn"))
    said = short.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if ids is not None:
        silent = ids.select("conv_id").where("conv_id is not null").distinct().join(said, "conv_id", "left_anti")
        said = said.unionByName(silent, allowMissingColumns=True)

    @F.pandas_udf("opening array<binary>, before array<long>")
    def chain(digests: pd.Series, words: pd.Series) -> pd.DataFrame:
        found = []
        for row in digests:
            path = [b""]
            for digest in row if row is not None else []:
                path.append(hashlib.blake2b(path[-1] + digest, digest_size=16).digest())
            found.append(path)
        before = [np.cumsum([0, 0, *(w if w is not None else [])]) for w in words]
        return pd.DataFrame({"opening": found, "before": before})

    return said.select("conv_id", chain("turns.digest", "turns.words").alias("path")).select("conv_id", "path.*")


def _screened(paths: DataFrame) -> DataFrame:
    """``paths`` with the depth from which the sketch proves a conversation to be ``alone`` (one below its end if never)."""
    total = paths.agg(F.sum(F.size("opening") - 1)).first()[0] or 0
    slots = min(MOST_SLOTS, max(FEWEST_SLOTS, 1 << (4 * total).bit_length()))

    def slots_of(opening):
        return F.array(*(F.pmod(F.xxhash64(opening, F.lit(k)), F.lit(slots)) + k * slots for k in range(SKETCH_ROWS)))

    places = F.flatten(F.transform(F.expr("slice(opening, 2, size(opening))"), slots_of))
    often = paths.select(F.explode(places).alias("slot")).groupBy((F.col("slot") + 1).alias("slot")).count().where("count > 1")
    # Only one bit a slot reaches the driver: whether it counted more than one.
    maps = often.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    sketch = {row["bucket"]: bytes(row["bits"]) for row in maps}

    @F.pandas_udf("int")
    def alone(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        packed = np.zeros(SKETCH_ROWS * slots // 8 + 4096, np.uint8)
        for bucket, bits in sketch.items():
            packed[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(bits, np.uint8)
        for batch in batches:
            found = []
            for slots_here in batch:
                slot = np.asarray(slots_here, np.int64)
                shared = (packed[slot >> 3] >> (slot & 7) & 1).reshape(-1, SKETCH_ROWS).all(axis=1)
                found.append(1 + int(np.argmin(np.append(shared, False))))
            yield pd.Series(found)

    return paths.withColumn("alone", alone(places))


def _digests_of_ids(enders: DataFrame) -> DataFrame:
    """SHA-256 of each opening's conversation ids, ascending and joined with commas.

    The ids of one opening may be a large share of all. They are sorted over
    many tasks and joined into chunks; one task then digests an opening's
    chunks as they stream by, holding none.
    """

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = batch.groupby("opening", sort=False).cumcount() // IDS_PER_CHUNK
            joined = batch.groupby(["opening", part], sort=False)["conv_id"]
            yield pd.DataFrame({"first": joined.first(), "ids": joined.agg(lambda ids: ",".join(map(str, ids)))}).reset_index(
                level=0).reset_index(drop=True)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for batch in batches:
            done = []
            for opening, ids in zip(batch["opening"], batch["ids"]):
                if opening == last:
                    state.update(b",")
                else:
                    if state:
                        done.append((last, state.hexdigest()))
                    last, state = opening, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["opening", "ends_sha256"])
        if state:
            yield pd.DataFrame({"opening": [last], "ends_sha256": [state.hexdigest()]})

    ordered = enders.repartitionByRange("opening", "conv_id").sortWithinPartitions("opening", "conv_id")
    parts = ordered.mapInPandas(chunks, "opening binary, first long, ids string")
    return parts.repartition("opening").sortWithinPartitions("opening", "first").mapInPandas(
        digest, "opening binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every node of the trie of ``turns`` (conv_id, turn, role, text).

    Returns per node: ``conv_id``, its smallest member; ``depth``, 0 for the root;
    ``parent_conv_id``, the parent's smallest member; ``n_convs``; ``n_children``;
    ``n_leaves``, the childless nodes of its subtree; ``saved_tokens``, the words
    that its subtree need not repeat; and ``ends_sha256``, a digest of the ids of
    the conversations that end there.

    NULL roles and texts count as empty. Turns follow by number, NULL first, and
    turns of one number by role and digest; repeated rows are turns of their own.
    Rows without a conversation id are left out. ``ids`` may name conversations
    that have no turn; they end at the root. Without conversations there is no node.
    """
    paths = materialize(_openings(turns, ids), "openings")
    paths = materialize(_screened(paths).withColumn("last", F.size("opening") - 1), "screened-openings")
    shared = paths.select("*", F.posexplode(F.expr("slice(opening, 1, alone)")).alias("depth", "node"))
    nodes = materialize(shared.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.max(F.col("depth") < F.col("last")).alias("continued"), F.count_if(F.col("depth") == F.col("last")).alias("enders"),
        F.min(F.when(F.col("depth") == F.col("last"), F.col("conv_id"))).alias("ender")), "shared-openings")

    # Where each conversation starts to be the smallest member, and whether others go on after its end.
    stands = nodes.groupBy("conv_id").agg(F.min("depth").alias("since"), F.max_by("continued", "depth").alias("continued"))
    standing = paths.join(stands, "conv_id", "left").withColumn("since", F.least(F.coalesce("since", F.col("last") + 1), "alone"))
    standing = standing.withColumn("leaf", (F.col("since") <= F.col("last")) & (
        (F.col("alone") <= F.col("last")) | ~F.coalesce("continued", F.lit(True))))
    # The smallest member of the last node above for which the conversation does not stand.
    above = standing.where("since between 1 and last").select("conv_id", F.expr("opening[since - 1]").alias("node"))
    parents = above.join(nodes.select("node", F.col("conv_id").alias("parent")), "node").select("conv_id", "parent")
    standing = materialize(standing.join(parents, "conv_id", "left"), "standing-conversations")

    added = standing.select("*", F.posexplode(F.expr("slice(opening, 1, alone)")).alias("depth", "node")).groupBy("node").agg(
        F.count_if(F.expr("depth + 1 between since and last")).alias("n_children"),
        F.count_if(F.col("leaf")).alias("n_leaves"),
        F.sum(F.expr("if(depth < since, before[since] - before[depth], 0)")).alias("saved_tokens"))
    parent = F.expr("if(depth > since, conv_id, parent)").alias("parent_conv_id")
    ends = _digests_of_ids(standing.where("alone > last").select(F.expr("opening[last]").alias("opening"), "conv_id")
                           .join(nodes.where("enders > 1").select(F.col("node").alias("opening")), "opening", "left_semi"))
    of_one, of_none = F.sha2(F.col("ender").cast("string"), 256), F.sha2(F.lit(""), 256)
    together = (nodes.join(added, "node").join(standing.select("conv_id", "since", "parent"), "conv_id")
                .join(ends.withColumnRenamed("opening", "node"), "node", "left")
                .select("conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", of_one, of_none).alias("ends_sha256")))
    single = standing.where("alone <= last").select("*", F.explode(F.expr("sequence(alone, last)")).alias("depth"))
    single = single.withColumn("ender", F.expr("if(depth = last, conv_id, null)"))
    tails = single.select("conv_id", "depth", parent, F.lit(1).alias("n_convs"), F.expr("int(depth < last)").alias("n_children"),
                          F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"), F.coalesce(of_one, of_none).alias("ends_sha256"))
    found = together.unionByName(tails)
    return found.select(*(F.col(c).cast("long") if c != "ends_sha256" else F.col(c) for c in found.columns))
