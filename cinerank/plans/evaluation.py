"""Evaluation jobs: splits of the ratings table and held-out scoring of the stored model
(``user_vectors``, ``movie_vectors``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import metrics, scoring, split, topk
from cinerank.plans import inputs
from cinerank.plans.ingest import RATINGS_TABLE_SQL
from cinerank.plans.training import stored_ratings

SPLIT_SEED = 0


def train_test_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """The ratings table with ``is_train`` from the md5 key hash (80/20, reproducible)."""
    ratings = inputs.ratings_table(spark, data_dir)
    return split.hash_split(ratings, seed).select("user_id", "movie_id", "rating", "is_train")


def random_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """The ratings table with ``is_train`` drawn at random with weights 8:2."""
    ratings = inputs.ratings_table(spark, data_dir)
    return split.random_split(ratings, (8.0, 2.0), seed).select("user_id", "movie_id", "rating", "is_train")


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_test_split(spark, data_dir).where(~F.col("is_train")).drop("is_train")


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings of every scorable held-out pair from the stored model."""
    return scoring.predict_pairs(
        test_rows(spark, data_dir), inputs.user_vectors(spark, data_dir), inputs.movie_vectors(spark, data_dir)
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.actual_vs_predicted(
        test_rows(spark, data_dir), inputs.user_vectors(spark, data_dir), inputs.movie_vectors(spark, data_dir)
    )


def predictions_as_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.predictions_as_ratings(predict_ratings(spark, data_dir))


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the stored model with the number of test rows it could score."""
    return metrics.rmse_report(
        test_rows(spark, data_dir), inputs.user_vectors(spark, data_dir), inputs.movie_vectors(spark, data_dir)
    )


def cold_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.cold_pairs(
        test_rows(spark, data_dir), inputs.user_vectors(spark, data_dir), inputs.movie_vectors(spark, data_dir)
    )


def mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicting the training mean for every held-out rating."""
    return metrics.mean_baseline(train_test_split(spark, data_dir))


def recommendation_quality(spark: SparkSession, data_dir: str, min_like: float = 4.0, k: int = 10) -> DataFrame:
    """How many held-out likes the stored model's lists contain, and how many a list of the movies
    rated most often in training would. One row per list: n_users, n_hits and the mean hit_share."""
    # Stored, since both the lists and the likes found in them come from it.
    parts = split.hash_split(stored_ratings(spark, data_dir), SPLIT_SEED).select("user_id", "movie_id", "rating", "is_train")
    users = inputs.user_vectors(spark, data_dir).withColumn("user_id", F.col("user_id").cast("int"))
    liked = parts.where(~F.col("is_train") & (F.col("rating") >= min_like)).select("user_id", "movie_id")
    likes = liked.join(users.select("user_id"), "user_id", "left_semi")
    lists = topk.top_k_per_user(users.join(likes.select("user_id").distinct(), "user_id", "left_semi"), inputs.movie_vectors(spark, data_dir), k)
    popular = parts.where("is_train").groupBy("movie_id").count().orderBy(F.desc("count"), "movie_id").limit(k)
    judged = likes.join(lists.select("user_id", "movie_id", F.lit(1).alias("model")), ["user_id", "movie_id"], "left").join(
        F.broadcast(popular.select("movie_id", F.lit(1).alias("popular"))), "movie_id", "left"
    )
    names = ["model", "popular"]
    hits = [F.count(name).alias(name) for name in names]
    per_user = judged.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), *hits)
    totals = per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        *(F.struct(F.lit(c).alias("list_name"), F.coalesce(F.sum(c), F.lit(0)).alias("n_hits"), F.avg(F.col(c) / F.col("n")).alias("hit_share")).alias(c) for c in names),
    )
    return totals.select("n_users", F.inline(F.array(*names))).select("list_name", "n_users", "n_hits", "hit_share")


# Reference SQL (DuckDB) of the evaluation jobs, over views named after the landed tables.
TRAIN_TEST_SPLIT_SQL = f"""
SELECT user_id, movie_id, rating,
       (CAST('0x' || substr(md5('0:' || CAST(user_id AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR)), 1, 8) AS BIGINT) % 10) < 8
       AS is_train
FROM ({RATINGS_TABLE_SQL})
"""

_TEST_ROWS_SQL = f"SELECT user_id, movie_id, rating FROM ({TRAIN_TEST_SPLIT_SQL}) WHERE NOT is_train"

_SCORED_TEST_SQL = f"""
SELECT t.user_id, t.movie_id, t.rating, u.user_id IS NOT NULL AS has_user, m.movie_id IS NOT NULL AS has_movie,
       list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS prediction
FROM ({_TEST_ROWS_SQL}) t
LEFT JOIN user_vectors u ON u.user_id = t.user_id
LEFT JOIN movie_vectors m ON m.movie_id = t.movie_id
"""

PREDICT_RATINGS_SQL = f"SELECT user_id, movie_id, prediction FROM ({_SCORED_TEST_SQL}) WHERE has_user AND has_movie"

ACTUAL_VS_PREDICTED_SQL = (
    f"SELECT user_id, movie_id, rating, prediction FROM ({_SCORED_TEST_SQL}) WHERE has_user AND has_movie"
)

PREDICTIONS_AS_RATINGS_SQL = f"""
SELECT user_id, movie_id, prediction AS rating, CAST(1 AS BIGINT) AS ts
FROM ({_SCORED_TEST_SQL}) WHERE has_user AND has_movie
"""

RMSE_SQL = f"""
SELECT count(*) AS n_test, count(prediction) AS n_scored,
       avg((rating - prediction) * (rating - prediction)) AS mse,
       sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse
FROM ({_SCORED_TEST_SQL})
"""

COLD_TEST_PAIRS_SQL = f"""
SELECT user_id, movie_id, rating,
       CASE WHEN NOT has_user AND NOT has_movie THEN 'both' WHEN NOT has_user THEN 'user' ELSE 'movie' END AS missing
FROM ({_SCORED_TEST_SQL}) WHERE NOT (has_user AND has_movie)
"""

MEAN_BASELINE_RMSE_SQL = f"""
WITH s AS ({TRAIN_TEST_SPLIT_SQL}),
     m AS (SELECT avg(rating) AS mu FROM s WHERE is_train)
SELECT (SELECT count(*) FROM s WHERE is_train) AS n_train,
       (SELECT count(*) FROM s WHERE NOT is_train) AS n_test,
       m.mu AS train_mean,
       (SELECT sqrt(avg((rating - m.mu) * (rating - m.mu))) FROM s WHERE NOT is_train) AS rmse
FROM m
"""
