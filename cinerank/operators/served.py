"""Judging served recommendation lists (``list_id, served_at, path, movie_ids``) by later ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.routes import route_requests


def showings(lists: DataFrame) -> DataFrame:
    """``list_id, served_at, user_id, movie_id, rank`` of every movie shown to a user.

    The rank counts all places of a list; a movie listed twice was shown at its first place."""
    shown = route_requests(lists).where("route = 'user'").select(
        "list_id", "served_at", F.col("target_id").alias("user_id"), "movie_ids", F.posexplode("movie_ids").alias("place", "movie_id")
    )
    first = F.col("place") + 1 == F.array_position("movie_ids", F.col("movie_id"))
    return shown.where(first).select("list_id", "served_at", "user_id", "movie_id", (F.col("place") + 1).alias("rank"))


def uptake_by_rank(shown: DataFrame, ratings: DataFrame, days: int = 30) -> DataFrame:
    """Per place in the list: how often a movie was shown, was known to the user, and was rated afterwards.

    ``ratings`` are landed rows. Only a user's first rating of a movie counts, and only for the latest
    showing before it, if that was at most ``days`` earlier."""
    first = ratings.groupBy("user_id", "movie_id").agg(F.min(F.struct("ts", (-F.col("rating")).alias("less"))).alias("first"))
    served = F.unix_seconds("served_at")
    rated = shown.join(first, ["user_id", "movie_id"], "left").withColumn("before", served < F.col("first.ts"))
    latest = F.max(F.when(F.col("before"), F.struct(served.alias("served"), F.unix_micros("served_at"), "list_id", "rank"))).alias("latest")
    credited = rated.where("before").groupBy("user_id", "movie_id").agg(latest, F.first("first").alias("first"))
    credited = credited.where(F.col("first.ts") <= F.col("latest.served") + days * 86_400)
    taken = credited.groupBy(F.col("latest.rank").alias("rank")).agg(F.count("*").alias("n_rated"), F.avg(-F.col("first.less")).alias("mean_rating"))
    counts = rated.groupBy("rank").agg(F.count("*").alias("n_shown"), F.count(F.when(~F.col("before"), 1)).alias("n_known"))
    return counts.join(taken, "rank", "left").select("rank", "n_shown", "n_known", F.coalesce("n_rated", F.lit(0)).alias("n_rated"), "mean_rating")


def catalog_gaps(shown: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``movie_id, n_users, n_raters, n_recommended`` of movies that users met but the catalog lacks.

    A user who rated a movie and was shown it counts once in ``n_users``."""
    rated = ratings.select(F.col("movie_id").cast("long"), "user_id", F.lit(1).alias("rated"), F.lit(0).alias("shown"))
    listed = shown.select(F.col("movie_id").cast("long"), "user_id", F.lit(0).alias("rated"), F.lit(1).alias("shown"))
    met = rated.unionByName(listed).join(movies.select("movie_id"), "movie_id", "left_anti")
    users = met.groupBy("movie_id", "user_id").agg(F.max("rated").alias("rated"), F.max("shown").alias("shown"))
    return users.groupBy("movie_id").agg(F.count("*").alias("n_users"), F.sum("rated").alias("n_raters"), F.sum("shown").alias("n_recommended"))
