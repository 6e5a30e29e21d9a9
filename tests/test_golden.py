"""Jobs over hand-written landed files, with results worked out by hand. All content is made up."""

import datetime as dt
import json

import pytest

from cinerank.plans import audit, catalog, evaluation, recommend, requests
from fixtures import GOLDEN_MOVIES, GOLDEN_USERS, MOVIES_CSV, RATINGS_CSV, SECOND_RATINGS_CSV, T0, landed, vectors

HOUR = dt.timedelta(hours=1)
SECOND_MOVIES_CSV = ["movieId,title,genres", "1,Paper Harbour (1995),Adventure|Comedy", "2,Short,"]
PATHS = ["/user/1", "/user/011", "/user/5", "/movie/0010", "/movie/99", "/movie/x", "/train", None]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder as the jobs receive it; the last rating file was delivered twice."""
    path = str(tmp_path_factory.mktemp("golden") / "data")
    ratings = landed(spark, {"r1.csv": RATINGS_CSV, "r2.csv": SECOND_RATINGS_CSV})
    ratings = ratings.unionByName(ratings.where("file = 'r2.csv'"))
    at = [(i, T0, p) for i, p in enumerate(PATHS)]
    tables = {
        "movie_lines": landed(spark, {"m1.csv": MOVIES_CSV, "m2.csv": SECOND_MOVIES_CSV}),
        "rating_lines": ratings,
        "user_vectors": vectors(spark, "user_id", GOLDEN_USERS).selectExpr("cast(user_id as bigint) user_id", "features"),
        "movie_vectors": vectors(spark, "movie_id", GOLDEN_MOVIES).selectExpr("cast(movie_id as bigint) movie_id", "features"),
        "api_requests": spark.createDataFrame(at, "request_id BIGINT, received_at TIMESTAMP, path STRING"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_conflicting_and_late_ratings(spark, folder):
    assert rows(audit.conflicting_ratings(spark, folder)) == [(1, 1, 2, 2, 2.0, 4.0), (1, 2, 2, 2, 0.5, 3.5), (2, 1, 2, 2, 3.0, 4.5)]
    # Only (1, 2) was rated again in a later file with an older timestamp.
    assert rows(audit.late_ratings(spark, folder)) == [("r2.csv", 2, 1, 2, 0.5, 900, 1001)]


def test_legacy_audits(spark, folder):
    assert rows(audit.legacy_key_collisions(spark, folder)) == [("111", 2)]
    cut = {r.movie_id: tuple(r) for r in audit.legacy_title_cuts(spark, folder).collect()}
    assert cut == {
        2: (2, "Short", None, "Short", ""),
        10: (10, 'Say "When" (1987)', "Comedy|Romance", '"Say ""When"" (1987)"', "Comedy|Romance"),
        12: (12, "No Genre", None, "No Genre", ""),
    }


def test_ratings_of_unknown_movies(spark, folder):
    assert rows(audit.ratings_unknown_movie(spark, folder)) == [(3, 99, 4.0, 1007)]


def test_split_follows_the_key_hash(spark, folder):
    """The first eight hex digits of md5('0:1:11') end in 9 as a decimal number, those of '0:11:1' in 2."""
    split = {(r.user_id, r.movie_id): r.is_train for r in evaluation.train_test_split(spark, folder).collect()}
    assert split[(1, 11)] is False and split[(11, 1)] is True


def test_predictions_as_ratings(spark, folder):
    """Of the held-out pairs only (1, 11) has both factors: [1, 0] . [2, 2] = 2."""
    scored = {tuple(r) for r in evaluation.predictions_as_ratings(spark, folder).collect()}
    assert (1, 11, 2.0, 1) in scored and all(ts == 1 for *_, ts in scored)


def test_movies_as_json(spark, folder):
    bodies = {r.movie_id: json.loads(r.json) for r in catalog.movies_as_json(spark, folder).collect()}
    assert bodies[1] == {"movieId": 1, "title": "Paper Harbour (1995)", "genres": "Adventure|Comedy"}
    assert bodies[13] == {"movieId": 13, "title": None, "genres": None}


def test_requests_are_answered(spark, folder):
    answers = rows(requests.replay_user_requests(spark, folder).select("request_id", "user_id", "rank", "movie_id", "score"))
    # Movie 99 is in no catalog, so its rank stays empty; user 5 is unknown.
    assert answers == [
        (0, 1, 1, 1, 4.0), (0, 1, 2, 2, 3.0), (0, 1, 3, 11, 2.0), (0, 1, 4, 10, 1.0),
        (1, 11, 1, 10, 5.5), (1, 11, 3, 1, 5.0), (1, 11, 4, 2, 5.0), (1, 11, 5, 11, 4.0),
    ]
    assert rows(requests.replay_movie_requests(spark, folder)) == [(3, T0, 10, 'Say "When" (1987)', "Comedy|Romance")]


def test_lists_are_judged_by_held_out_likes(spark, folder):
    """User 1's rating of movie 11 is held out and a like; the model lists all five movies."""
    found = {r.list_name: r for r in evaluation.recommendation_quality(spark, folder).collect()}
    assert (found["model"].n_users, found["model"].n_hits, found["model"].hit_share) == (1, 1, 1.0)
    assert found["popular"].n_users == 1


def test_judging_lists_reads_stored_ratings(spark, folder):
    plan = evaluation.recommendation_quality(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_csv" not in plan  # the lines were parsed into a stored table before


def test_new_users_get_lists_from_their_ratings(spark, folder):
    """User 4 rated movie 1 ([4, 1]) with 3: x = 3 y / (|y|^2 + 0.1)."""
    found = recommend.recommend_new_users(spark, folder).where("user_id = 4 and movie_id = 1").first()
    assert found.score == pytest.approx(3 * 17 / 17.1, abs=1e-6)
    assert {r.user_id for r in recommend.recommend_new_users(spark, folder).collect()} == {3, 4}


def test_similar_movies_point_the_same_way(spark, folder):
    found = recommend.similar_movies(spark, folder).where("movie_id = 1").orderBy("rank").collect()
    assert [r.similar_id for r in found] == [2, 11, 10]
    assert found[0].similarity == pytest.approx(14 / (17 * 13) ** 0.5, abs=1e-6)
