"""Catalog lookups on a movies table (``movie_id, title, genres``)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.recommendations import movie_json

INT32_MAX = 2**31 - 1


def parse_movie_id(id_text: str) -> int | None:
    """The id named by caller text: ASCII digits only, fitting 32 bits ('007' is 7); else None."""
    if not isinstance(id_text, str) or not re.fullmatch(r"[0-9]+", id_text, flags=re.ASCII):
        return None
    digits = id_text.lstrip("0") or "0"
    return int(digits) if len(digits) <= 10 and int(digits) <= INT32_MAX else None


def movie_by_id(movies: DataFrame, id_text: str) -> DataFrame:
    """The catalog row for ``id_text``; an invalid or unknown id gives no rows, not an error.

    The integer equality is pushed to the Parquet scan when ``movies`` is a stored table.
    """
    movie_id = parse_movie_id(id_text)
    cols = movies.select("movie_id", "title", "genres")
    if movie_id is None:
        return cols.where(F.lit(False))
    return cols.where(F.col("movie_id") == F.lit(movie_id)).limit(1)


def movies_by_ids(movies: DataFrame, ids: list[int]) -> DataFrame:
    """Catalog rows for a list of ids; repeats give one row, unknown ids none."""
    wanted = sorted({int(i) for i in ids if i is not None and -(2**31) <= int(i) <= INT32_MAX})
    listed = movies.sparkSession.createDataFrame([(i,) for i in wanted], "movie_id INT")
    return movies.select("movie_id", "title", "genres").join(listed, "movie_id", "left_semi")


def movies_as_json(movies: DataFrame) -> DataFrame:
    """``movie_id, json`` with the object ``{movieId, title, genres}`` per movie."""
    return movies.select("movie_id", movie_json(F.col("movie_id"), F.col("title"), F.col("genres")).alias("json"))
