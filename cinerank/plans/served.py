"""Jobs over the log of served recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import served
from cinerank.operators.ranking import with_rank
from cinerank.plans import inputs
from cinerank.plans.ingest import MOVIES_TABLE_SQL, RATINGS_TABLE_SQL, READ_RATINGS_CSV_SQL
from cinerank.session import scratch_location


def recommendation_uptake(spark: SparkSession, data_dir: str, days: int = 30, warehouse: str | None = None) -> DataFrame:
    """How often users rated a movie after it was recommended to them, by its place in the list.

    Movies that the catalog lacks were never seen by the user and don't count."""
    shown = served.showings(inputs.served_lists(spark, data_dir))
    shown = shown.join(inputs.current_movies(spark, data_dir, warehouse).select("movie_id"), "movie_id", "left_semi")
    return served.uptake_by_rank(shown, inputs.landed_ratings(spark, data_dir), days)


def catalog_gaps(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Movies that users rated or were recommended but that the catalog lacks, by the users who met them."""
    gaps = served.catalog_gaps(
        served.showings(inputs.served_lists(spark, data_dir)), inputs.current_ratings(spark, data_dir, warehouse), inputs.current_movies(spark, data_dir, warehouse)
    )
    ranked = with_rank(gaps, [F.desc("n_users"), F.asc("movie_id")], scratch_location(spark, "gaps"))
    return ranked.select("rank", "movie_id", "n_users", "n_raters", "n_recommended")


# Reference SQL (DuckDB) of these jobs, over views named after the landed tables.
_SHOWN_SQL = r"""
SELECT list_id, served_at, user_id, movie_id, min(place) AS rank FROM (
  SELECT list_id, served_at, TRY_CAST(substr(path, 7) AS INTEGER) AS user_id,
         unnest(movie_ids) AS movie_id, generate_subscripts(movie_ids, 1) AS place
  FROM served_lists WHERE regexp_full_match(path, '/user/[0-9]+')
) WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY ALL
"""

RECOMMENDATION_UPTAKE_SQL = f"""
WITH shown AS (SELECT *, epoch_us(served_at) AS us FROM ({_SHOWN_SQL}) WHERE movie_id IN (SELECT movie_id FROM ({MOVIES_TABLE_SQL}))),
firsts AS (SELECT user_id, movie_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts, rating DESC) AS n FROM ({READ_RATINGS_CSV_SQL})) WHERE n = 1),
rated AS (SELECT s.*, f.rating, f.ts::HUGEINT * 1000000 AS rated_us FROM shown s LEFT JOIN firsts f ON f.user_id = s.user_id AND f.movie_id = s.movie_id),
credited AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY us DESC, list_id DESC) AS n FROM rated WHERE us < rated_us)
  WHERE n = 1 AND rated_us <= us + 30 * 86400000000)
SELECT r.rank, count(*) AS n_shown, count(*) FILTER (WHERE r.rated_us <= r.us) AS n_known, count(c.list_id) AS n_rated, avg(c.rating) AS mean_rating
FROM rated r LEFT JOIN credited c ON c.list_id = r.list_id AND c.movie_id = r.movie_id GROUP BY r.rank
"""

CATALOG_GAPS_SQL = f"""
WITH met AS (
  SELECT movie_id, user_id, 1 AS rated, 0 AS shown FROM ({RATINGS_TABLE_SQL}) UNION ALL SELECT movie_id, user_id, 0, 1 FROM ({_SHOWN_SQL})),
gaps AS (
  SELECT movie_id, count(DISTINCT user_id) AS n_users, count(DISTINCT user_id) FILTER (WHERE rated = 1) AS n_raters,
         count(DISTINCT user_id) FILTER (WHERE shown = 1) AS n_recommended
  FROM met WHERE movie_id NOT IN (SELECT movie_id FROM ({MOVIES_TABLE_SQL})) GROUP BY movie_id)
SELECT row_number() OVER (ORDER BY n_users DESC, movie_id) AS rank, movie_id, n_users, n_raters, n_recommended FROM gaps
"""
