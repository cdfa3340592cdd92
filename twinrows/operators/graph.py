"""Connected components of an undirected graph held as an edge DataFrame.

Labels start as each vertex's own id and repeatedly take the smallest label
among the vertex and its neighbours (an aggregate, combined map-side for hub
vertices), followed by pointer jumping (a vertex takes the label of its label),
which shortens long chains geometrically. At the fixed point every vertex holds
the smallest id of its component. Each round is materialized to keep the lineage
short, and the loop ends when a round changes no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinrows.session import materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component): component is the smallest vertex id of each vertex's component."""
    both = edges.select(F.col(src).alias("v"), F.col(dst).alias("u")).unionByName(
        edges.select(F.col(dst).alias("v"), F.col(src).alias("u"))
    )
    both = materialize(both.where(F.col("v") != F.col("u")).distinct())
    labels = materialize(both.select("v").distinct().withColumn("label", F.col("v")))
    while True:
        neighbour_min = (
            both.join(labels.select(F.col("v").alias("u"), F.col("label").alias("ul")), "u")
            .groupBy("v")
            .agg(F.min("ul").alias("nl"))
        )
        hooked = labels.join(neighbour_min, "v", "left").select(
            "v", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")
        )
        jumped = hooked.alias("a").join(
            hooked.select(F.col("v").alias("lv"), F.col("label").alias("ll")), F.col("a.label") == F.col("lv")
        ).select(F.col("a.v").alias("v"), F.least(F.col("a.label"), F.col("ll")).alias("label"))
        jumped = materialize(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "v").where(F.col("label") != F.col("old"))
        done = changed.isEmpty()
        labels = jumped
        if done:
            return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))