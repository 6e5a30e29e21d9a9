"""The landed tables of a data folder and the keyed tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.upsert import latest_movies, latest_ratings
from cinerank.sources.landed import (
    MOVIE_COLUMNS,
    RATING_COLUMNS,
    classify_movie_lines,
    classify_rating_lines,
    distinct_lines,
    read_lines,
    valid_rows,
)
from cinerank.sources.stored import read_table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path to read the table at as a stream, be it one file or a folder of files.

    A stream's source must be a folder or a pattern; this pattern matches the table's own name."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "movie_lines"))


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "rating_lines"))


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored user factors ``user_id, features ARRAY<FLOAT>``.

    The id keeps its stored type, so id filters reach the Parquet scan; scoring casts it to INT.
    """
    return spark.read.parquet(table_path(data_dir, "user_vectors")).select("user_id", "features")


def movie_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored movie factors as ``movie_id INT, features ARRAY<FLOAT>``."""
    df = spark.read.parquet(table_path(data_dir, "movie_vectors"))
    return df.select(F.col("movie_id").cast("int").alias("movie_id"), "features")


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "api_requests"))


def served_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "served_lists"))


def landed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed rating rows, one per (file, line_no).

    Lines are filtered to valid ones before de-duplication, so only they are shuffled.
    """
    classified = classify_rating_lines(rating_lines(spark, data_dir))
    return distinct_lines(valid_rows(classified, RATING_COLUMNS))


def landed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed movie rows, one per (file, line_no)."""
    classified = classify_movie_lines(movie_lines(spark, data_dir))
    return distinct_lines(valid_rows(classified, MOVIE_COLUMNS))


def ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed ratings table ``user_id, movie_id, rating, ts`` derived from landed lines.

    The newest-wins rule is idempotent, so repeated lines need no de-duplication pass.
    """
    classified = classify_rating_lines(rating_lines(spark, data_dir))
    return latest_ratings(valid_rows(classified, RATING_COLUMNS))


def current_ratings(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The ratings table stored in ``warehouse``; without one, derived from the landed lines."""
    return read_table(spark, f"{warehouse}/ratings") if warehouse else ratings_table(spark, data_dir)


def current_movies(spark: SparkSession, data_dir: str, warehouse: str | None = None, ids: list[int] | None = None) -> DataFrame:
    """The movies table stored in ``warehouse``; without one, derived from the landed lines.

    With ``ids``, only these movies are needed: of a stored table, other buckets aren't read."""
    if not warehouse:
        return movies_table(spark, data_dir)
    wanted = None if ids is None else spark.createDataFrame([(i,) for i in ids], "movie_id BIGINT")
    return read_table(spark, f"{warehouse}/movies", wanted)


def movies_table(spark: SparkSession, data_dir: str, keep_line: bool = False) -> DataFrame:
    """The keyed movies table ``movie_id, title, genres`` plus the winner's provenance."""
    classified = classify_movie_lines(movie_lines(spark, data_dir))
    cols = MOVIE_COLUMNS + (["line"] if keep_line else [])
    return latest_movies(valid_rows(classified, cols), keep_line=keep_line)
