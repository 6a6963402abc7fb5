"""Connected components of a graph that is given as a table of edges.

Alternating large-star and small-star steps: each node's neighbours are hung
onto the smallest node it knows, first the larger neighbours, then the smaller
ones. Every step is one aggregate and one join over the edges, and the graph
becomes a set of stars after a number of rounds that grows with the logarithm
of the graph's size, not with the length of its longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours onto its smallest neighbour."""
    if larger:
        near = edges.union(edges.select("dst", "src")).toDF("src", "dst")
    else:
        near = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    lowest = near.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
    hung = near.join(lowest, "src")
    if larger:
        return hung.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
    itself = lowest.select("src", F.col("low").alias("dst"))
    return (hung.select(F.col("dst").alias("src"), F.col("low").alias("dst"))
            .union(itself).where("src != dst").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (src, dst) to the smallest node it is connected with.

    Returns (node, component) for every node that has an edge to another one.
    Edges with a null end and edges from a node to itself are ignored. Each
    round is checkpointed into the session's shared checkpoint folder.
    """
    work_dir(edges.sparkSession)
    graph = (edges.toDF("src", "dst").where("src != dst")
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint())
    state = None
    while True:
        now = graph.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == state:
            break
        state = now
        graph = _star(_star(graph, larger=True), larger=False).checkpoint()
    roots = graph.select(F.col("dst").alias("node")).distinct()
    return (graph.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
