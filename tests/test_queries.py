"""Query-level properties that have no single reference result."""

import math

import pytest
from pyspark.sql import functions as F

from cinerank.operators import catalog, routes
from cinerank.plans import audit, evaluation, inputs


def test_random_split_share_and_coverage(spark, test_data_dir):
    d = f"{test_data_dir}/sf0.01"
    df = evaluation.random_split(spark, d)
    n = df.count()
    share = df.where("is_train").count() / n
    assert abs(share - 0.8) <= 3 * math.sqrt(0.16 / n)
    assert df.select("user_id", "movie_id").distinct().count() == n == inputs.ratings_table(spark, d).count()


def test_hash_split_is_reproducible_across_partitionings(spark, test_data_dir):
    d = f"{test_data_dir}/sf0.001"
    a = evaluation.train_test_split(spark, d)
    b = evaluation.train_test_split(spark, d).repartition(3)
    assert sorted(a.collect()) == sorted(b.collect())


def test_approx_matrix_size_within_three_percent(spark, test_data_dir):
    d = f"{test_data_dir}/odd"
    got = audit.approx_rating_matrix_stats(spark, d).first()
    rows = inputs.landed_ratings(spark, d)
    exact = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u"), F.count_distinct("movie_id").alias("m")).first()
    assert got.n_rows == exact.n
    assert abs(got.n_users_approx - exact.u) <= 0.03 * exact.u
    assert abs(got.n_movies_approx - exact.m) <= 0.03 * exact.m


@pytest.mark.parametrize(
    "text,expected",
    [("42", 42), ("007", 7), ("0", 0), ("2147483647", 2147483647), ("2147483648", None), ("-3", None),
     ("+5", None), (" 5", None), ("5 ", None), ("", None), ("1e3", None), ("٣", None)],
)
def test_movie_id_text(text, expected):
    assert catalog.parse_movie_id(text) == expected


def test_request_routes_edge_cases(spark):
    paths = ["/train", "/health", "/user/12", "/user/0012", "/movie/0042", "/user/", "/user/abc", "/movie/-3",
             "/MOVIE/5", "/user/12/", "/movies/7", "/favicon.ico", None, "/user/99999999999", "/train/",
             "/user/12\n", "/movie/2147483647"]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "request_id BIGINT, path STRING")
    got = {r.request_id: (r.route, r.target_id) for r in routes.route_requests(df).collect()}
    want = [("train", None), ("health", None), ("user", 12), ("user", 12), ("movie", 42), ("invalid", None),
            ("invalid", None), ("invalid", None), ("invalid", None), ("invalid", None), ("invalid", None),
            ("invalid", None), ("invalid", None), ("invalid", None), ("invalid", None), ("invalid", None),
            ("movie", 2147483647)]
    assert [got[i] for i in range(len(paths))] == want


def test_movies_by_ids_short_and_long_lists(spark):
    movies = spark.createDataFrame([(i, f"t{i}", None) for i in range(1, 50)], "movie_id INT, title STRING, genres STRING")
    short = catalog.movies_by_ids(movies, [3, 3, 7, 999, None])
    assert sorted(r.movie_id for r in short.collect()) == [3, 7]
    long_ids = list(range(-5, 20_000)) + [5, 5]
    long = catalog.movies_by_ids(movies, long_ids)
    assert sorted(r.movie_id for r in long.collect()) == list(range(1, 50))
    assert catalog.movies_by_ids(movies, []).count() == 0


def test_an_id_of_any_length_is_looked_up(spark):
    movies = spark.createDataFrame([(7, "t", None)], "movie_id INT, title STRING, genres STRING")
    assert catalog.movie_by_id(movies, "0" * 5000 + "7").count() == 1
    assert catalog.movie_by_id(movies, "7" * 5001).count() == 0


def test_exports_hold_one_json_body_per_line(spark, test_data_dir, scratch):
    import json

    from cinerank.plans import catalog as catalog_jobs
    from cinerank.plans import recommend

    d = f"{test_data_dir}/sf0.001"
    movies = catalog_jobs.movies_as_json(spark, d, f"{scratch}/movies").collect()
    lines = [json.loads(r.value) for r in spark.read.text(f"{scratch}/movies/lines").collect()]
    assert sorted(x["movieId"] for x in lines) == sorted(r.movie_id for r in movies)
    assert list(lines[0]) == ["movieId", "title", "genres"]
    lists = recommend.recommendations_as_json(spark, d, f"{scratch}/lists").collect()
    bodies = [r.value for r in spark.read.text(f"{scratch}/lists/lines").collect()]
    assert sorted(bodies) == sorted(r.json for r in lists) and isinstance(json.loads(bodies[0]), list)
