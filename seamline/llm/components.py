"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamline.operators.joins import join_skewed
from seamline.scratch import release, stage, stage_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its component. The result is staged.

    Each input edge must satisfy ``root <= node``. In each iteration, a node's smallest root becomes its
    parent and is replaced by its own parent (pointer jumping), and the node's other roots are linked to the
    parent. This halves paths until only stars remain. The centre of a large star is a hot key, so it is salted.
    """
    edges = stage(edges.where("node != root").select("node", "root").distinct())
    changed = True
    while changed:
        parents = edges.groupBy(F.col("node").alias("child")).agg(
            F.min("root").alias("above")
        )
        edges_with_parent = edges.withColumn(
            "parent", F.min("root").over(Window.partitionBy("node"))
        )
        relinked = join_skewed(
            edges_with_parent, parents, {"root": "child"}, "left"
        ).selectExpr(
            "if(root = parent, node, parent) AS one",
            "nvl(above, root) AS other",
            "root != parent OR above IS NOT NULL AS moved",
        )
        endpoints = F.greatest("one", "other").alias("node"), F.least(
            "one", "other"
        ).alias("root")
        deduplicated = (
            relinked.where("one != other")
            .groupBy(*endpoints)
            .agg(F.bool_or("moved").alias("moved"))
        )
        next_edges, metrics = stage_with_metrics(deduplicated, moving="bool_or(moved)")
        release(edges)
        edges, changed = next_edges, metrics["moving"]
    return edges
