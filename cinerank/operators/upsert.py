"""Keyed tables from landed rows: one row per key, the newest version wins.

Both rules are a ``max`` over a struct of ordering columns, grouped by the key. A max is
order-independent and idempotent, so repeated lines, files delivered twice and batches merged
in any order all give the same table, with no de-duplication pass first. Spark aggregates
partially before the shuffle, so a key that holds a large share of the rows is collapsed on
each mapper instead of landing whole in one task. Ratings are dealt out evenly before that, since
a task that reads a compressed file would have to sort far more of them than it should hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATINGS_TABLE_COLUMNS = ["user_id", "movie_id", "rating", "ts"]
MOVIES_TABLE_COLUMNS = ["movie_id", "title", "genres"]
# Provenance kept with each stored movie so later merges can apply the same rule.
MOVIE_VERSION_COLUMNS = ["loaded_at", "file", "line_no"]


def latest_ratings(rows: DataFrame) -> DataFrame:
    """One rating per (user_id, movie_id): greatest ts, then greatest rating.

    A late row (older ts) never replaces a newer one, whatever file or load time it came with.
    ``rows`` needs ``user_id, movie_id, rating, ts``; it may already be a ratings table.
    """
    winner = F.max(F.struct("ts", "rating")).alias("w")
    dealt = rows.select(*RATINGS_TABLE_COLUMNS).repartition(*RATINGS_TABLE_COLUMNS)
    return dealt.groupBy("user_id", "movie_id").agg(winner).select(
        "user_id", "movie_id", F.col("w.rating").alias("rating"), F.col("w.ts").alias("ts")
    )


def latest_movies(rows: DataFrame, keep_line: bool = False) -> DataFrame:
    """One row per movie_id from the latest landed version.

    Order: latest ``loaded_at``, then greater ``file`` (byte order), then greater ``line_no``.
    Title and genres come from that row, nulls included. The result keeps the winning
    ``loaded_at, file, line_no`` so a later merge can apply the same rule; with ``keep_line`` it
    also keeps the raw line.
    """
    payload = ["title", "genres"] + (["line"] if keep_line else [])
    winner = F.max(F.struct(*MOVIE_VERSION_COLUMNS, *payload)).alias("w")
    return rows.groupBy("movie_id").agg(winner).select(
        "movie_id", *[F.col(f"w.{c}").alias(c) for c in payload + MOVIE_VERSION_COLUMNS]
    )


def merge_ratings(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch of rating rows to an existing ratings table by the same newest-wins rule."""
    cols = RATINGS_TABLE_COLUMNS
    return latest_ratings(existing.select(*cols).unionByName(batch.select(*cols)))


def merge_movies(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch of parsed movie rows to an existing movies table (with provenance)."""
    cols = MOVIES_TABLE_COLUMNS + MOVIE_VERSION_COLUMNS
    return latest_movies(existing.select(*cols).unionByName(batch.select(*cols)))
