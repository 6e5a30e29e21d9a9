"""Taking the files of a bad delivery period back out of the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.columns import rating_key
from cinerank.operators.upsert import latest_movies, latest_ratings
from cinerank.plans import inputs
from cinerank.plans.ingest import PARSED_MOVIE_LINES_SQL, PARSED_RATING_LINES_SQL, full_reload, parse_once
from cinerank.session import scratch_location
from cinerank.sources.landed import MOVIE_COLUMNS, RATING_COLUMNS, classify_movie_lines, classify_rating_lines, valid_rows
from cinerank.sources.stored import merge_into, publish, read_table

START = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
END = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def withdraw(root: str, rows: DataFrame, withdrawn: Column, build, key: list[str], values: list[str]) -> DataFrame:
    """Make the keyed table at ``root`` what it would be without the withdrawn lines.

    ``rows`` are the valid rows of all landed lines; ``build(rows)`` makes a keyed table.
    Only keys that the withdrawn lines hold can change, so only these are built again, and only their
    buckets are written. Returns the changed keys with ``removed`` and the values that now stand."""
    spark = rows.sparkSession
    folder = scratch_location(spark, "withdrawal")
    rows.where(withdrawn).select(*key).distinct().write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    build(rows.where(~withdrawn).join(keys, key, "left_semi")).write.parquet(f"{folder}/standing")
    standing = spark.read.parquet(f"{folder}/standing")
    before = read_table(spark, root).join(keys, key, "left_semi")
    merge_into(
        spark, root, keys, key[0], lambda table, keys: table.join(keys, key, "left_anti").unionByName(standing.select(*table.columns)), key
    )
    now = standing.select(*key, F.struct(*values).alias("now"))
    both = before.select(*key, F.struct(*values).alias("was")).join(now, key, "left")
    # A struct is null only where the key is gone; two null values are equal.
    return both.where(~F.col("was").eqNullSafe(F.col("now"))).select(*key, F.col("now").isNull().alias("removed"), "now.*")


def withdraw_loads(
    spark: SparkSession, data_dir: str, start: dt.datetime = START, end: dt.datetime = END, warehouse: str | None = None
) -> DataFrame:
    """Withdraw all lines landed from ``start`` until before ``end``; return the stored rows that changed.

    The tables of ``warehouse`` hold all landed lines; without one, they are loaded first. Withdrawn lines
    are kept in quarantine, and the previous tables stay readable until the new ones are complete."""
    ratings, movies = inputs.rating_lines(spark, data_dir), inputs.movie_lines(spark, data_dir)
    if warehouse is None:
        warehouse = scratch_location(spark, "warehouse")
        parsed = {"ratings": parse_once(ratings, classify_rating_lines), "movies": parse_once(movies, classify_movie_lines)}
        full_reload(spark, data_dir, warehouse, parsed)
        rating_rows, movie_rows = parsed["ratings"][0], parsed["movies"][0]
    else:
        rating_rows, movie_rows = valid_rows(classify_rating_lines(ratings), RATING_COLUMNS), valid_rows(classify_movie_lines(movies), MOVIE_COLUMNS)
    within = (F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end))
    for name, lines in (("ratings", ratings), ("movies", movies)):
        publish(lines.where(within), f"{warehouse}/withdrawn_{name}")
    changed_ratings = withdraw(f"{warehouse}/ratings", rating_rows, within, latest_ratings, ["user_id", "movie_id"], ["rating", "ts"])
    changed_movies = withdraw(f"{warehouse}/movies", movie_rows, within, latest_movies, ["movie_id"], ["title", "genres"])
    ratings = changed_ratings.withColumns({"source": F.lit("ratings"), "row_key": rating_key(F.col("user_id"), F.col("movie_id"))})
    movies = changed_movies.withColumns({"source": F.lit("movies"), "row_key": F.col("movie_id").cast("string")})
    columns = ["source", "row_key", "removed", "rating", "ts", "title", "genres"]
    return ratings.unionByName(movies, allowMissingColumns=True).select(*columns)


# Reference SQL (DuckDB) with the default period, over views named after the landed tables.
def _table_sql(parsed: str, key: str, values: str, newest: str, where: str) -> str:
    return f"""
SELECT {key}, {values} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {newest}) AS n
FROM ({parsed}) WHERE status = 'valid' AND {where}) WHERE n = 1"""


_KEPT_SQL = "NOT (loaded_at >= '2025-02-01 00:00:00' AND loaded_at < '2025-05-01 00:00:00')"
_RATINGS_SQL = (PARSED_RATING_LINES_SQL, "user_id, movie_id", "rating, ts", "ts DESC, rating DESC")
_MOVIES_SQL = (PARSED_MOVIE_LINES_SQL, "movie_id", "title, genres", "loaded_at DESC, file DESC, line_no DESC")
WITHDRAW_LOADS_SQL = f"""
SELECT 'ratings' AS source, o.user_id || ':' || o.movie_id AS row_key, s.user_id IS NULL AS removed,
       s.rating, s.ts, CAST(NULL AS VARCHAR) AS title, CAST(NULL AS VARCHAR) AS genres
FROM ({_table_sql(*_RATINGS_SQL, 'true')}) o LEFT JOIN ({_table_sql(*_RATINGS_SQL, _KEPT_SQL)}) s ON s.user_id = o.user_id AND s.movie_id = o.movie_id
WHERE s.user_id IS NULL OR s.rating <> o.rating OR s.ts <> o.ts
UNION ALL
SELECT 'movies', CAST(o.movie_id AS VARCHAR), s.movie_id IS NULL, NULL, NULL, s.title, s.genres
FROM ({_table_sql(*_MOVIES_SQL, 'true')}) o LEFT JOIN ({_table_sql(*_MOVIES_SQL, _KEPT_SQL)}) s ON s.movie_id = o.movie_id
WHERE s.movie_id IS NULL OR s.title IS DISTINCT FROM o.title OR s.genres IS DISTINCT FROM o.genres
"""
