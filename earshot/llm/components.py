"""Connected components of a link table, without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of each linked node: columns ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``. Each pass hands every node the
    smallest label next to it and then that label's own label, so a chain
    shortens to a fraction per pass. Labels only ever fall; the passes end
    when none changes. Nodes without links do not appear. NULL ends are left out.
    """
    ends = links.where("a is not null and b is not null and a <> b")
    both = ends.select("a", "b").union(ends.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = materialize(both.distinct(), "edges")
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
                         "components")
    while True:
        near = (edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("low"))
        of_label = labels.select(F.col("node").alias("low"), F.col("component").alias("lowest"))
        after = materialize(lower.join(of_label, "low", "left").select(
            "node", "before", F.least("low", F.coalesce("lowest", "low")).alias("component")), "components")
        labels = after.select("node", "component")
        if after.where("before <> component").isEmpty():
            return labels
