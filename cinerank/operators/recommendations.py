"""Shaping ranked recommendation lists: catalog details, sets, flat rows and JSON bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECOMMENDATION_COLUMNS = ["user_id", "rank", "movie_id", "score", "title", "genres"]


def with_catalog(ranked: DataFrame, movies: DataFrame) -> DataFrame:
    """Add title and genres, keeping only movies present in the catalog.

    Ranking happens before this join, so a movie missing from the catalog leaves a gap in the
    ranks and the list can be shorter than k.
    """
    return ranked.join(movies.select("movie_id", "title", "genres"), "movie_id", "inner").select(
        *RECOMMENDATION_COLUMNS
    )


def recommendation_sets(ranked: DataFrame) -> DataFrame:
    """``user_id, movie_ids``: each user's recommended ids, distinct and ascending."""
    return ranked.groupBy("user_id").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.col("movie_id").cast("int")))).alias("movie_ids")
    )


def explode_sets(sets: DataFrame) -> DataFrame:
    """One ``user_id, movie_id`` row per element of ``movie_ids``."""
    return sets.select("user_id", F.explode("movie_ids").alias("movie_id"))


def first_n(ranked: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows ordered by user_id, then rank (a top-n sort, not a full sort)."""
    if n < 0:
        raise ValueError("n must be >= 0")
    return ranked.orderBy("user_id", "rank").limit(n)


def users_with_lists(ranked: DataFrame) -> DataFrame:
    """One row: how many distinct users received at least one recommendation."""
    return ranked.agg(F.count_distinct("user_id").alias("n_users"))


def movie_json(movie_id, title, genres):
    """A catalog entry as the JSON object ``{movieId, title, genres}``; nulls are kept."""
    return F.to_json(
        F.struct(movie_id.alias("movieId"), title.alias("title"), genres.alias("genres")),
        {"ignoreNullFields": "false"},
    )


def recommendations_json(decorated: DataFrame) -> DataFrame:
    """``user_id, json``: each user's list as a JSON array of movie objects in rank order.

    Each group holds one user's list (at most k rows), so per-group work is bounded.
    """
    items = F.sort_array(
        F.collect_list(F.struct("rank", F.struct(F.col("movie_id").alias("movieId"), "title", "genres").alias("m")))
    )
    grouped = decorated.groupBy("user_id").agg(items.alias("_items"))
    body = F.to_json(F.transform(F.col("_items"), lambda x: x["m"]), {"ignoreNullFields": "false"})
    return grouped.select("user_id", body.alias("json"))
