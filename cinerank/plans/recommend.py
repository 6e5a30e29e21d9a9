"""Recommendation jobs from the stored factor model (``user_vectors``, ``movie_vectors``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import recommendations as recs
from cinerank.operators import topk
from cinerank.operators.fold_in import fold_in_users
from cinerank.plans import inputs
from cinerank.plans.ingest import MOVIES_TABLE_SQL
from cinerank.session import scratch_location
from cinerank.sources.stored import publish, write_json_lines

DEFAULT_K = 10
# Default cohort: a few users, one listed twice, and an id no model holds.
DEFAULT_COHORT = [1, 2, 2, 3, 5, 8, 13, 2147483647]


def recommendations_for_users(users: DataFrame, movie_vectors: DataFrame, movies: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top-k lists of ``users`` with catalog details; ranks keep gaps where a movie is unknown."""
    return recs.with_catalog(topk.top_k_per_user(users, movie_vectors, k), movies)


def top_k_per_user(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Every stored user's k highest-scoring movies (exact)."""
    return topk.top_k_per_user(inputs.user_vectors(spark, data_dir), inputs.movie_vectors(spark, data_dir), k)


def approx_top_k_per_user(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Every stored user's top k movies without scoring every pair (bounded candidates)."""
    return topk.approx_top_k_per_user(inputs.user_vectors(spark, data_dir), inputs.movie_vectors(spark, data_dir), k)


def recommendation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return recs.users_with_lists(top_k_per_user(spark, data_dir))


def first_n_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n rows by user and rank. Every user has a list, so n users at most are scored."""
    first_users = inputs.user_vectors(spark, data_dir).orderBy("user_id").limit(n)
    return recs.first_n(topk.top_k_per_user(first_users, inputs.movie_vectors(spark, data_dir)), n)


def recommendation_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return recs.recommendation_sets(top_k_per_user(spark, data_dir))


def explode_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recs.explode_sets(recommendation_sets(spark, data_dir))


def recommend_for_user_list(spark: SparkSession, data_dir: str, user_ids: list[int] | None = None, k: int = DEFAULT_K, warehouse: str | None = None) -> DataFrame:
    """Top-k lists with details for a cohort of users; repeats count once, unknown ids give none."""
    ids = sorted({int(u) for u in (user_ids if user_ids is not None else DEFAULT_COHORT)})
    listed = spark.createDataFrame([(i,) for i in ids], "user_id BIGINT")
    users = inputs.user_vectors(spark, data_dir).join(listed, "user_id", "left_semi")
    return recommendations_for_users(users, inputs.movie_vectors(spark, data_dir), inputs.current_movies(spark, data_dir, warehouse), k)


def recommend_for_user_fixed(
    spark: SparkSession, data_dir: str, user_id: int = 1, k: int = DEFAULT_K, warehouse: str | None = None
) -> DataFrame:
    """One user's top-k movies with title and genres; ``k`` is a list length, never a user id."""
    return recommend_for_user_list(spark, data_dir, [user_id], k, warehouse)


def all_user_recommendations(spark: SparkSession, data_dir: str, warehouse: str | None = None, k: int = DEFAULT_K) -> DataFrame:
    """Every stored user's top-k list with catalog details, written as the recommendations table."""
    decorated = recommendations_for_users(
        inputs.user_vectors(spark, data_dir), inputs.movie_vectors(spark, data_dir), inputs.movies_table(spark, data_dir), k
    )
    root = f"{warehouse or scratch_location(spark, 'warehouse')}/recommendations"
    return spark.read.parquet(publish(decorated, root, sort_by=["user_id", "rank"]))


def recommendations_as_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each user's list as the JSON array body the service returns, exported as JSON lines."""
    decorated = recommendations_for_users(
        inputs.user_vectors(spark, data_dir), inputs.movie_vectors(spark, data_dir), inputs.movies_table(spark, data_dir)
    )
    return write_json_lines(recs.recommendations_json(decorated), out_dir or scratch_location(spark, "recommendations-json"))


def lists_from_ratings(ratings: DataFrame, movie_vectors: DataFrame, movies: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top-k lists with catalog details for the users of ``ratings``, from factors fitted to these
    ratings alone."""
    size = movie_vectors.select(F.size("features").alias("n")).first()
    users = fold_in_users(ratings.select("user_id", "movie_id", "rating"), movie_vectors, rank=size["n"] if size else 0)
    # Stored, since ranking reads the users several times and their sums may round differently each time.
    path = scratch_location(ratings.sparkSession, "fitted-users")
    users.write.parquet(path)
    stored = ratings.sparkSession.read.schema(users.schema).parquet(path)
    return recs.with_catalog(topk.top_k_per_user(stored, movie_vectors, k, decimals=6), movies)


def recommend_new_users(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, warehouse: str | None = None) -> DataFrame:
    """Top-k lists for users who rated movies but are unknown to the stored model."""
    ratings = inputs.current_ratings(spark, data_dir, warehouse)
    new = ratings.join(inputs.user_vectors(spark, data_dir).select("user_id"), "user_id", "left_anti")
    return lists_from_ratings(new, inputs.movie_vectors(spark, data_dir), inputs.current_movies(spark, data_dir, warehouse), k)


def similar_movies(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, warehouse: str | None = None) -> DataFrame:
    """For every catalog movie, the k movies whose factors point most nearly the same way.

    Similarities are exact; which movies are listed is approximate, as in approx_top_k_per_user."""
    catalog = inputs.current_movies(spark, data_dir, warehouse).select("movie_id", "title", "genres")
    unit = topk.unit_vectors(inputs.movie_vectors(spark, data_dir).join(catalog, "movie_id", "left_semi"))
    near = topk.approx_top_k_per_user(unit.withColumnRenamed("movie_id", "user_id"), unit, k + 1)
    others = topk.rank_candidates(near.where("user_id <> movie_id"), k)
    return recs.with_catalog(others, catalog).select(
        F.col("user_id").alias("movie_id"), "rank", F.col("movie_id").alias("similar_id"), F.col("score").alias("similarity"), "title", "genres"
    )


# Reference SQL (DuckDB) of the recommendation jobs with their default parameters. This SQL
# scores every pair with a cross join, which is fine for checking small tables; the jobs above
# never build pairs.
TOP_K_PER_USER_SQL = """
SELECT user_id, rank, movie_id, score FROM (
  SELECT CAST(u.user_id AS INTEGER) AS user_id, CAST(m.movie_id AS INTEGER) AS movie_id,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS score,
         CAST(row_number() OVER (PARTITION BY u.user_id
              ORDER BY list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) DESC,
                       m.movie_id ASC) AS INTEGER) AS rank
  FROM user_vectors u CROSS JOIN movie_vectors m)
WHERE rank <= 10
"""

RECOMMENDATION_COUNT_SQL = f"SELECT count(DISTINCT user_id) AS n_users FROM ({TOP_K_PER_USER_SQL})"

FIRST_N_RECOMMENDATIONS_SQL = f"SELECT * FROM ({TOP_K_PER_USER_SQL}) ORDER BY user_id, rank LIMIT 10"

RECOMMENDATION_SETS_SQL = f"""
SELECT user_id, list_sort(list_distinct(list(movie_id))) AS movie_ids FROM ({TOP_K_PER_USER_SQL}) GROUP BY user_id
"""

EXPLODE_RECOMMENDATIONS_SQL = f"SELECT DISTINCT user_id, movie_id FROM ({TOP_K_PER_USER_SQL})"

ALL_USER_RECOMMENDATIONS_SQL = f"""
SELECT t.user_id, t.rank, t.movie_id, t.score, m.title, m.genres
FROM ({TOP_K_PER_USER_SQL}) t JOIN ({MOVIES_TABLE_SQL}) m ON m.movie_id = t.movie_id
"""

RECOMMEND_FOR_USER_FIXED_SQL = f"SELECT * FROM ({ALL_USER_RECOMMENDATIONS_SQL}) WHERE user_id = 1"

RECOMMEND_FOR_USER_LIST_SQL = (
    f"SELECT * FROM ({ALL_USER_RECOMMENDATIONS_SQL}) WHERE user_id IN (1, 2, 3, 5, 8, 13, 2147483647)"
)

RECOMMENDATIONS_AS_JSON_SQL = f"""
SELECT user_id,
       '[' || string_agg(CAST(json_object('movieId', movie_id, 'title', title, 'genres', genres) AS VARCHAR), ','
                         ORDER BY rank) || ']' AS json
FROM ({ALL_USER_RECOMMENDATIONS_SQL}) GROUP BY user_id
"""
