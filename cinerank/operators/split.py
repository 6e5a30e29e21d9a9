"""Train/test splits of a ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import split_bucket


def hash_split(ratings: DataFrame, seed: int = 0, train_buckets: int = 8) -> DataFrame:
    """Add ``is_train``: a key's md5 bucket (0..9) is below ``train_buckets`` (8 gives 80/20).

    Reproducible: it depends on the key and seed only, never on order or partitioning, and it
    needs no shuffle.
    """
    return ratings.withColumn(
        "is_train", split_bucket(F.col("user_id"), F.col("movie_id"), seed) < F.lit(train_buckets)
    )


def random_split(ratings: DataFrame, weights: tuple[float, float] = (8.0, 2.0), seed: int = 0) -> DataFrame:
    """Add ``is_train`` by independent random draws with the given train:test weights.

    Like ``DataFrame.randomSplit`` it uses a seeded per-partition generator, so membership can
    change with partitioning; every row still lands on exactly one side.
    """
    share = weights[0] / (weights[0] + weights[1])
    return ratings.withColumn("is_train", F.rand(seed) < F.lit(share))
