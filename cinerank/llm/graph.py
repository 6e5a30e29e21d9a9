"""Connected components of a large graph by alternating star contractions.

Each step hangs a node's neighbours on the smallest node among them (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). Every intermediate edge list is a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them and it.

    edges: (a, b) with a > b. larger_only: only neighbours above the node move; otherwise those below."""
    near = edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
    down = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger_only:
        least = near.unionByName(down).groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        moved = near.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        least = down.groupBy("node").agg(F.min("other").alias("least"))
        moved = down.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """node and root (the smallest node of its component) of every node that has an edge, but roots.

    edges: (a, b) with a > b; folder: a new one for the intermediate tables."""
    spark = edges.sparkSession
    seen, step = None, 0
    while True:
        total = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == seen or total[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, step = total, step + 1
        _star(_star(edges, larger_only=True), larger_only=False).write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
