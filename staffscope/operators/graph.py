"""Connected components of an undirected edge list, as iterative Spark joins.

Each vertex starts labelled with its own id. A round takes, for every vertex,
the smallest label among itself and its neighbours, then jumps each label to
its own label (pointer jumping), which shortens long chains quickly. Rounds
repeat until no label changes. Each round's labels are written to the shared
folder, so a lost executor never sends the work back more than one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.sources.scratch import discard, stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) for every vertex on an edge; component is the smallest vertex id."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = stored(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("vertex"))
                    .agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        via_neighbours = (both.join(labels.select(F.col("vertex").alias("b"), "component"), "b")
                          .select(F.col("a").alias("vertex"), "component", F.lit(None).cast("long").alias("was")))
        best = (labels.select("vertex", "component", F.col("component").alias("was")).unionByName(via_neighbours).groupBy("vertex")
                .agg(F.min("component").alias("component"), F.max("was").alias("was")))
        parent = labels.select(F.col("vertex").alias("component"), F.col("component").alias("up"))
        was = labels
        labels = stored(best.join(parent, "component", "left").select(
            "vertex", F.least("component", F.coalesce("up", "component")).alias("component"), "was"), "labels")
        discard(was)
        if labels.where(F.col("component") != F.col("was")).isEmpty():
            discard(both)
            return labels.drop("was")
