"""Scoring, ranking and error metrics on a hand-made two-factor model."""

import numpy as np
import pytest

from cinerank.operators import recommendations, topk
from fixtures import GOLDEN_MOVIES, GOLDEN_USERS, vectors


@pytest.fixture()
def model(spark):
    return vectors(spark, "user_id", GOLDEN_USERS), vectors(spark, "movie_id", GOLDEN_MOVIES)


def _lists(df):
    out = {}
    for r in df.orderBy("user_id", "rank").collect():
        out.setdefault(r.user_id, []).append((r.movie_id, r.score))
    return out


def test_top_k_golden_lists_and_ties(spark, model):
    users, movies = model
    got = _lists(topk.top_k_per_user(users, movies, k=3))
    assert got[1] == [(1, 4.0), (2, 3.0), (11, 2.0)]
    assert got[2] == [(99, 5.0), (10, 4.5), (2, 2.0)]
    assert got[11] == [(10, 5.5), (99, 5.5), (1, 5.0)]
    assert 7 not in got


def test_top_k_blocks_agree_with_single_block(spark, model):
    users, movies = model
    one = topk.top_k_per_user(users, movies, k=3).collect()
    many = topk.top_k_per_user(users, movies, k=3, user_block=2, movie_block=2, max_cells=3).collect()
    assert sorted(one) == sorted(many)


def test_top_k_against_brute_force(spark):
    rng = np.random.default_rng(7)
    # Multiples of 1/16 give exact sums and plenty of ties.
    u = {i: list(rng.integers(-32, 33, 4) / 16) for i in range(1, 60)}
    m = {i: list(rng.integers(-8, 9, 4) / 16) for i in range(1, 80)}
    got = _lists(topk.top_k_per_user(vectors(spark, "user_id", u), vectors(spark, "movie_id", m), k=7, user_block=7, movie_block=25))
    for uid, uv in u.items():
        scores = sorted(((-float(np.dot(uv, mv)), mid) for mid, mv in m.items()))[:7]
        assert [(mid, -s) for s, mid in scores] == got[uid]


def test_top_k_scores_few_of_all_pairs(monkeypatch):
    rng = np.random.default_rng(3)
    users, movies = rng.normal(size=(3000, 4)), rng.normal(size=(6000, 4))
    expected = topk.top_indices(topk._scores(users, movies), 10)
    scored, plain = [], topk._scores
    monkeypatch.setattr(topk, "_scores", lambda u, m: scored.append(len(u) * len(m)) or plain(u, m))
    found, _ = topk._best_movies(users, movies, 10, topk.DEFAULT_MAX_CELLS, None)
    assert (found == expected).all()
    assert sum(scored) < len(users) * len(movies) / 10


def test_top_k_passes_on_few_movies_with_equal_vectors():
    # Made-up vectors: 50 different ones, each of 200 movies.
    ids = np.random.default_rng(0).permutation(10_000)
    matrix = (ids % 50)[:, None] * np.array([1.0, 0.5])
    kept = topk.listable(ids, matrix, 3)
    assert ids[kept].tolist() == list(range(150))
    np.testing.assert_array_equal(matrix[kept, 0], np.arange(150) % 50)


@pytest.mark.parametrize("decimals", [None, 1])
def test_top_k_of_users_in_all_directions(spark, decimals):
    rng = np.random.default_rng(8)
    # Zero vectors and very short ones have no direction to speak of; scores at one decimal tie often.
    u = {i: list(rng.normal(size=3) * (i % 7 > 0) * (1e-5 if i % 11 == 0 else 1)) for i in range(300)}
    m = {i: list(rng.normal(size=3) / 2) for i in range(400)}
    ranked = topk.top_k_per_user(vectors(spark, "user_id", u), vectors(spark, "movie_id", m), 5, user_block=32, movie_block=90, decimals=decimals)
    got = _lists(ranked)
    matrix = np.array(list(m.values()), np.float32).astype(float)
    for uid, vector in u.items():
        scores = topk._scores(np.array([vector], np.float32).astype(float), matrix)
        best = topk.top_indices(scores if decimals is None else scores.round(decimals) + 0.0, 5)[0]
        assert [movie for movie, _ in got[uid]] == list(best)


def test_top_k_broadcasts_no_movies(spark, model):
    plan = topk.top_k_per_user(*model, k=3)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan


def test_k_larger_than_catalog(spark, model):
    users, movies = model
    got = _lists(topk.top_k_per_user(users, movies, k=50))
    assert all(len(v) == len(GOLDEN_MOVIES) for v in got.values())


def test_with_catalog_keeps_rank_gaps(spark, model):
    users, movies = model
    catalog = spark.createDataFrame(
        [(1, "A", "x"), (2, "B", None), (10, "C", "y"), (11, "D", "z")], "movie_id INT, title STRING, genres STRING"
    )
    ranked = topk.top_k_per_user(users.where("user_id = 2"), movies, k=3)
    rows = [(r["rank"], r.movie_id) for r in recommendations.with_catalog(ranked, catalog).orderBy("rank").collect()]
    assert rows == [(2, 10), (3, 2)]


def test_sets_explode_and_json(spark, model):
    users, movies = model
    ranked = topk.top_k_per_user(users, movies, k=3)
    sets = {r.user_id: r.movie_ids for r in recommendations.recommendation_sets(ranked).collect()}
    assert sets[11] == [1, 10, 99]
    flat = recommendations.explode_sets(recommendations.recommendation_sets(ranked))
    assert sorted(flat.collect()) == sorted(ranked.select("user_id", "movie_id").collect())
    assert recommendations.users_with_lists(ranked).first().n_users == 3
    first = recommendations.first_n(ranked, 4).collect()
    assert [(r.user_id, r["rank"]) for r in first] == [(1, 1), (1, 2), (1, 3), (2, 1)]
    catalog = spark.createDataFrame([(1, "A", None), (99, 'Q "x"', "y")], "movie_id INT, title STRING, genres STRING")
    body = recommendations.recommendations_json(recommendations.with_catalog(ranked, catalog))
    import json

    got = {r.user_id: json.loads(r.json) for r in body.collect()}
    assert got[11] == [{"movieId": 99, "title": 'Q "x"', "genres": "y"}, {"movieId": 1, "title": "A", "genres": None}]
    assert list(got[11][0].keys()) == ["movieId", "title", "genres"]


def test_approx_top_k_quality(spark, test_data_dir):
    from cinerank.plans import inputs

    d = f"{test_data_dir}/sf0.01"
    users, movies = inputs.user_vectors(spark, d), inputs.movie_vectors(spark, d)
    exact = topk.top_k_per_user(users, movies, 10)
    approx = topk.approx_top_k_per_user(users, movies, 10)
    kth = exact.where("rank = 10").selectExpr("user_id", "score AS kth")
    joined = approx.join(kth, "user_id")
    frac = joined.groupBy("user_id").agg({"*": "count"})
    good = joined.where("score >= kth - 1e-9").groupBy("user_id").count()
    per_user = frac.join(good, "user_id", "left").selectExpr("coalesce(`count`, 0) / `count(1)` AS f")
    assert per_user.agg({"f": "avg"}).first()[0] >= 0.9
    counts = approx.groupBy("user_id").count().where("`count` <> 10").count()
    assert counts == 0
    assert approx.select("user_id").distinct().count() == users.count()


def test_approx_top_k_on_tiny_input_with_a_zero_vector(spark, model):
    users, movies = model
    users = users.unionByName(vectors(spark, "user_id", {5: [0.0, 0.0]}))
    approx = topk.approx_top_k_per_user(users, movies, 3, candidates=3).collect()
    exact = topk.top_k_per_user(users, movies, 3).collect()
    assert sorted(approx) == sorted(exact)


def test_approx_top_k_keeps_its_quality_on_a_larger_catalog(spark):
    """Made-up factors: a catalog ten times the size of the given one, in random directions."""
    rng = np.random.default_rng(21)
    users = vectors(spark, "user_id", {i: rng.normal(0, 1, 4).tolist() for i in range(1, 400)})
    movies = vectors(spark, "movie_id", {i: rng.normal(0, 1, 4).tolist() for i in range(1, 30_000)})
    exact = {(r.user_id, r.movie_id) for r in topk.top_k_per_user(users, movies, 10).collect()}
    approx = {(r.user_id, r.movie_id) for r in topk.approx_top_k_per_user(users, movies, 10).collect()}
    assert len(exact & approx) >= 0.95 * len(exact) and len(approx) == len(exact)
