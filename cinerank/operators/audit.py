"""Data-quality audits of landed ratings and movies.

Per-key comparisons use an aggregate plus a join rather than a window over the key: the
aggregate is partial before its shuffle, and adaptive skew-join splitting handles a hot key on
the join, so no single task receives all rows of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import comma_piece, legacy_rating_key
from cinerank.session import enable_checkpointing
from cinerank.sources.landed import DROPPED, REJECTED, VALID


def conflicting_ratings(rows: DataFrame) -> DataFrame:
    """(user, movie) pairs whose landed ratings disagree.

    ``rows`` are distinct landed rating rows. Output: ``n_rows, n_values, min_rating,
    max_rating`` for pairs with at least two distinct ratings.
    """
    per_value = rows.groupBy("user_id", "movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    per_pair = per_value.groupBy("user_id", "movie_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_values"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    return per_pair.where(F.col("n_values") >= 2)


def late_ratings(rows: DataFrame, materialize: bool = True) -> DataFrame:
    """Rows that lost the upsert to a newer rating which had landed before them.

    The winner per key is the greatest (ts, rating); ``winner_loaded_at`` is the earliest load
    among rows equal to the winner. Negating the load time inside one ``max`` finds both in a
    single aggregation. ``rows`` is read twice (for the winners and to find the losers); with
    ``materialize`` it is checkpointed once to the session's checkpoint folder, so its lines
    are not scanned, parsed and de-duplicated a second time.
    """
    if materialize:
        enable_checkpointing(rows.sparkSession)
        rows = rows.checkpoint()
    neg_loaded = -F.unix_micros("loaded_at")
    winners = rows.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("ts", "rating", neg_loaded.alias("neg_loaded"))).alias("w")
    )
    winners = winners.select(
        "user_id",
        "movie_id",
        F.col("w.ts").alias("winner_ts"),
        F.col("w.rating").alias("winner_rating"),
        F.timestamp_micros(-F.col("w.neg_loaded")).alias("winner_loaded_at"),
    )
    loses = (F.col("ts") < F.col("winner_ts")) | (
        (F.col("ts") == F.col("winner_ts")) & (F.col("rating") < F.col("winner_rating"))
    )
    return (
        rows.join(winners, ["user_id", "movie_id"])
        .where(loses & (F.col("loaded_at") > F.col("winner_loaded_at")))
        .select("file", "line_no", "user_id", "movie_id", "rating", "ts", "winner_ts")
    )


def legacy_key_collisions(ratings: DataFrame) -> DataFrame:
    """Keys of the old separator-less scheme that more than one stored rating maps to."""
    keyed = ratings.select(legacy_rating_key(F.col("user_id"), F.col("movie_id")).alias("legacy_key"))
    return (
        keyed.groupBy("legacy_key")
        .agg(F.count(F.lit(1)).alias("n_pairs"))
        .where(F.col("n_pairs") >= 2)
    )


def legacy_title_cuts(movies_with_line: DataFrame) -> DataFrame:
    """Movies whose title or genres a quote-blind comma split would have stored differently.

    ``movies_with_line`` is a movies table carrying each winner's raw ``line``.
    """
    legacy = movies_with_line.select(
        "movie_id",
        "title",
        "genres",
        comma_piece(F.col("line"), 1).alias("legacy_title"),
        comma_piece(F.col("line"), 2).alias("legacy_genres"),
    )
    same = F.col("legacy_title").eqNullSafe(F.col("title")) & F.col("legacy_genres").eqNullSafe(F.col("genres"))
    return legacy.where(~same)


def ratings_unknown_movie(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Stored ratings whose movie is missing from the catalog (kept, but never recommended)."""
    return ratings.join(movies.select("movie_id"), "movie_id", "left_anti").select(
        "user_id", "movie_id", "rating", "ts"
    )


def file_report(classified: DataFrame, source: str) -> DataFrame:
    """Per landed file: distinct lines and how many were dropped, rejected or loaded.

    ``classified`` holds distinct lines with their ``status``. The per-file sums are partial
    aggregates, so a file holding most lines costs one row per mapper in the shuffle.
    """
    status = F.col("status")
    return classified.groupBy("file").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(status == DROPPED, 1)).alias("n_dropped"),
        F.count(F.when(status == REJECTED, 1)).alias("n_rejected"),
        F.count(F.when(status == VALID, 1)).alias("n_valid"),
    ).select(F.lit(source).alias("source"), "file", "loaded_at", "n_lines", "n_dropped", "n_rejected", "n_valid")
