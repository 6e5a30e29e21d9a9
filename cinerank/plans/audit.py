"""Audit jobs over landed lines and the keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import audit, metrics
from cinerank.plans import inputs
from cinerank.plans.ingest import MOVIES_TABLE_SQL, MOVIES_TABLE_WITH_LINE_SQL, RATINGS_TABLE_SQL, READ_RATINGS_CSV_SQL


def conflicting_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.conflicting_ratings(inputs.landed_ratings(spark, data_dir))


def late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_ratings(inputs.landed_ratings(spark, data_dir))


def legacy_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.legacy_key_collisions(inputs.ratings_table(spark, data_dir))


def legacy_title_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.legacy_title_cuts(inputs.movies_table(spark, data_dir, keep_line=True))


def ratings_unknown_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.ratings_unknown_movie(inputs.ratings_table(spark, data_dir), inputs.movies_table(spark, data_dir))


def rating_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rating_matrix_stats(inputs.ratings_table(spark, data_dir))


def approx_rating_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_matrix_size(inputs.landed_ratings(spark, data_dir))


# Reference SQL (DuckDB) of the audit jobs, over views named after the landed tables.
CONFLICTING_RATINGS_SQL = f"""
SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT rating) AS n_values,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ({READ_RATINGS_CSV_SQL}) GROUP BY user_id, movie_id HAVING count(DISTINCT rating) >= 2
"""

LATE_RATINGS_SQL = f"""
WITH v AS ({READ_RATINGS_CSV_SQL}),
w AS (SELECT user_id, movie_id, ts AS winner_ts, rating AS winner_rating FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS n FROM v)
      WHERE n = 1),
wl AS (SELECT w.user_id, w.movie_id, w.winner_ts, w.winner_rating, min(v.loaded_at) AS winner_loaded_at
       FROM w JOIN v ON v.user_id = w.user_id AND v.movie_id = w.movie_id
                    AND v.ts = w.winner_ts AND v.rating = w.winner_rating
       GROUP BY w.user_id, w.movie_id, w.winner_ts, w.winner_rating)
SELECT v.file, v.line_no, v.user_id, v.movie_id, v.rating, v.ts, wl.winner_ts
FROM v JOIN wl ON v.user_id = wl.user_id AND v.movie_id = wl.movie_id
WHERE (v.ts < wl.winner_ts OR (v.ts = wl.winner_ts AND v.rating < wl.winner_rating))
  AND v.loaded_at > wl.winner_loaded_at
"""

LEGACY_KEY_COLLISIONS_SQL = f"""
SELECT CAST(user_id AS VARCHAR) || CAST(movie_id AS VARCHAR) AS legacy_key, count(*) AS n_pairs
FROM ({RATINGS_TABLE_SQL}) GROUP BY 1 HAVING count(*) >= 2
"""

LEGACY_TITLE_CUTS_SQL = f"""
SELECT movie_id, title, genres, legacy_title, legacy_genres FROM (
  SELECT movie_id, title, genres, string_split(line, ',')[2] AS legacy_title,
         string_split(line, ',')[3] AS legacy_genres
  FROM ({MOVIES_TABLE_WITH_LINE_SQL}))
WHERE legacy_title IS DISTINCT FROM title OR legacy_genres IS DISTINCT FROM genres
"""

RATINGS_UNKNOWN_MOVIE_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating, r.ts FROM ({RATINGS_TABLE_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM ({MOVIES_TABLE_SQL}) m WHERE m.movie_id = r.movie_id)
"""

RATING_MATRIX_STATS_SQL = f"""
WITH r AS ({RATINGS_TABLE_SQL}),
pm AS (SELECT movie_id, count(*) AS n FROM r GROUP BY movie_id),
top AS (SELECT movie_id, n FROM pm ORDER BY n DESC, movie_id ASC LIMIT 1),
c AS (SELECT (SELECT count(*) FROM r) AS n_ratings, (SELECT count(DISTINCT user_id) FROM r) AS n_users,
             (SELECT count(*) FROM pm) AS n_movies, (SELECT avg(rating) FROM r) AS mean_rating)
SELECT c.n_ratings, c.n_users, c.n_movies,
       CASE WHEN c.n_users * c.n_movies > 0 THEN c.n_ratings / (c.n_users * c.n_movies) END AS density,
       c.mean_rating, (SELECT movie_id FROM top) AS top_movie_id,
       CASE WHEN c.n_ratings > 0 THEN (SELECT n FROM top) / c.n_ratings END AS top_movie_share
FROM c
"""
