"""Routing logged service requests (``request_id, received_at, path``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accepted paths, matched case-sensitively on the whole text (\z: nothing may follow).
USER_PATH = r"^/user/([0-9]+)\z"
MOVIE_PATH = r"^/movie/([0-9]+)\z"
TRAIN_PATH = "/train"
HEALTH_PATH = "/health"


def route_requests(requests: DataFrame) -> DataFrame:
    """Add ``route`` (train, health, user, movie or invalid) and ``target_id`` (INT).

    The id of a user or movie path is its digits with leading zeros ignored; a value over
    2147483647 makes the request invalid.
    """
    path = F.col("path")
    user_digits = F.when(path.rlike(USER_PATH), F.regexp_extract(path, USER_PATH, 1))
    movie_digits = F.when(path.rlike(MOVIE_PATH), F.regexp_extract(path, MOVIE_PATH, 1))
    user_id = user_digits.try_cast("int")
    movie_id = movie_digits.try_cast("int")
    route = (
        F.when(path == TRAIN_PATH, F.lit("train"))
        .when(path == HEALTH_PATH, F.lit("health"))
        .when(user_id.isNotNull(), F.lit("user"))
        .when(movie_id.isNotNull(), F.lit("movie"))
        .otherwise(F.lit("invalid"))
    )
    return requests.withColumn("route", route).withColumn(
        "target_id", F.coalesce(user_id, movie_id)
    )
