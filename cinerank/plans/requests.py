"""Request-log jobs: routing logged paths and answering them in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.routes import route_requests
from cinerank.plans import inputs
from cinerank.plans.ingest import MOVIES_TABLE_SQL
from cinerank.plans.recommend import ALL_USER_RECOMMENDATIONS_SQL, recommendations_for_users


def request_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_requests(inputs.api_requests(spark, data_dir)).select("request_id", "route", "target_id")


def answer_user_requests(requests: DataFrame, users: DataFrame, movie_vectors: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Each 'user' request joined to that user's top-k list with catalog details.

    Lists are computed once per distinct requested user, then joined back to the requests, so a
    user requested many times is scored once.
    """
    routed = route_requests(requests).where(F.col("route") == "user")
    wanted = routed.select(F.col("target_id").alias("user_id")).distinct()
    lists = recommendations_for_users(users.join(wanted, "user_id", "left_semi"), movie_vectors, movies, k)
    return routed.select("request_id", "received_at", F.col("target_id").alias("user_id")).join(
        lists, "user_id"
    ).select("request_id", "received_at", "user_id", "rank", "movie_id", "score", "title", "genres")


def replay_user_requests(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Answer every logged recommendation request from the stored model and the catalog."""
    return answer_user_requests(
        inputs.api_requests(spark, data_dir),
        inputs.user_vectors(spark, data_dir),
        inputs.movie_vectors(spark, data_dir),
        inputs.current_movies(spark, data_dir, warehouse),
    )


def answer_movie_requests(requests: DataFrame, movies: DataFrame) -> DataFrame:
    routed = route_requests(requests).where(F.col("route") == "movie")
    return routed.select("request_id", "received_at", F.col("target_id").alias("movie_id")).join(
        movies.select("movie_id", "title", "genres"), "movie_id"
    ).select("request_id", "received_at", "movie_id", "title", "genres")


def replay_movie_requests(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Answer every logged movie lookup from the catalog; unknown movies give no row."""
    return answer_movie_requests(inputs.api_requests(spark, data_dir), inputs.current_movies(spark, data_dir, warehouse))


# Reference SQL (DuckDB) of the request jobs, over views named after the landed tables.
REQUEST_ROUTES_SQL = """
SELECT request_id,
       CASE WHEN path = '/train' THEN 'train'
            WHEN path = '/health' THEN 'health'
            WHEN regexp_full_match(path, '/user/[0-9]+') AND TRY_CAST(substr(path, 7) AS INTEGER) IS NOT NULL THEN 'user'
            WHEN regexp_full_match(path, '/movie/[0-9]+') AND TRY_CAST(substr(path, 8) AS INTEGER) IS NOT NULL THEN 'movie'
            ELSE 'invalid' END AS route,
       CASE WHEN regexp_full_match(path, '/user/[0-9]+') THEN TRY_CAST(substr(path, 7) AS INTEGER)
            WHEN regexp_full_match(path, '/movie/[0-9]+') THEN TRY_CAST(substr(path, 8) AS INTEGER) END AS target_id
FROM api_requests
"""

REPLAY_USER_REQUESTS_SQL = f"""
SELECT q.request_id, q.received_at, r.user_id, r.rank, r.movie_id, r.score, r.title, r.genres
FROM ({REQUEST_ROUTES_SQL}) rt JOIN api_requests q ON q.request_id = rt.request_id
JOIN ({ALL_USER_RECOMMENDATIONS_SQL}) r ON r.user_id = rt.target_id
WHERE rt.route = 'user'
"""

REPLAY_MOVIE_REQUESTS_SQL = f"""
SELECT q.request_id, q.received_at, m.movie_id, m.title, m.genres
FROM ({REQUEST_ROUTES_SQL}) rt JOIN api_requests q ON q.request_id = rt.request_id
JOIN ({MOVIES_TABLE_SQL}) m ON m.movie_id = rt.target_id
WHERE rt.route = 'movie'
"""
