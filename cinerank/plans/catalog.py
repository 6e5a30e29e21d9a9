"""Catalog jobs: lookups and exports of the movies table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import catalog
from cinerank.plans import inputs
from cinerank.plans.ingest import MOVIES_TABLE_SQL
from cinerank.session import scratch_location
from cinerank.sources.stored import write_json_lines

# Default parameters: an id written with leading zeros, and a list with a repeat and an
# id no catalog holds.
DEFAULT_ID_TEXT = "0042"
DEFAULT_IDS = [1, 2, 2, 3, 7, 42, 2147483647]


def movie_by_id(spark: SparkSession, data_dir: str, id_text: str = DEFAULT_ID_TEXT, warehouse: str | None = None) -> DataFrame:
    """The movie named by the caller's id text ('007' is movie 7); no rows if invalid or unknown."""
    movie_id = catalog.parse_movie_id(id_text)
    return catalog.movie_by_id(inputs.current_movies(spark, data_dir, warehouse, [] if movie_id is None else [movie_id]), id_text)


def movies_by_ids(spark: SparkSession, data_dir: str, ids: list[int] | None = None, warehouse: str | None = None) -> DataFrame:
    """Catalog details for a list of ids, as used to decorate recommendation lists."""
    ids = [i for i in (DEFAULT_IDS if ids is None else ids) if i is not None]
    return catalog.movies_by_ids(inputs.current_movies(spark, data_dir, warehouse, sorted(set(ids))), ids)


def movies_as_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the catalog as JSON lines (one ``{movieId, title, genres}`` per movie)."""
    exported = catalog.movies_as_json(inputs.movies_table(spark, data_dir))
    return write_json_lines(exported, out_dir or scratch_location(spark, "movies-json"))


# Reference SQL (DuckDB) of the catalog jobs with their default parameters.
MOVIE_BY_ID_SQL = f"SELECT movie_id, title, genres FROM ({MOVIES_TABLE_SQL}) WHERE movie_id = 42"

MOVIES_BY_IDS_SQL = f"SELECT movie_id, title, genres FROM ({MOVIES_TABLE_SQL}) WHERE movie_id IN (1, 2, 3, 7, 42, 2147483647)"

MOVIES_AS_JSON_SQL = f"""
SELECT movie_id, CAST(json_object('movieId', movie_id, 'title', title, 'genres', genres) AS VARCHAR) AS json
FROM ({MOVIES_TABLE_SQL})
"""
