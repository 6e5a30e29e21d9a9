"""Numbering all rows of a table in an order, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, order: list[Column], folder: str) -> DataFrame:
    """Add ``rank`` = 1, 2, ... by an order that has no ties.

    The sorted parts are stored in ``folder``, a new one; only their sizes meet in one task."""
    place = F.monotonically_increasing_id()
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select("*", F.shiftright(place, 33).alias("_part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("_place")).write.parquet(folder)
    stored = df.sparkSession.read.parquet(folder)
    sizes = stored.groupBy("_part").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = stored.join(sizes.select("_part", before.alias("_before")), "_part")
    return ranked.select(*df.columns, (F.col("_before") + F.col("_place") + 1).cast("int").alias("rank"))
