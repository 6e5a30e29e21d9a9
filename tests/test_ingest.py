"""Parsing, validation and upserts of landed lines on hand-written files."""

from pyspark.sql import functions as F

from cinerank.operators.upsert import latest_movies, latest_ratings, merge_ratings
from cinerank.sources.landed import (
    MOVIE_COLUMNS,
    RATING_COLUMNS,
    classify_movie_lines,
    classify_rating_lines,
    distinct_lines,
    rejected_rows,
    valid_rows,
)
from fixtures import MOVIES_CSV, RATINGS_CSV, SECOND_RATINGS_CSV, landed


def test_movie_lines_parse_with_quotes_and_nulls(spark):
    lines = landed(spark, {"movies.csv": MOVIES_CSV})
    classified = classify_movie_lines(lines)
    rows = {r.movie_id: (r.title, r.genres) for r in valid_rows(classified, MOVIE_COLUMNS).collect()}
    assert rows == {
        1: ("Paper Harbor (1995)", "Adventure|Comedy"),
        2: ("Quiet Orchard, The (2001)", "Drama"),
        10: ('Say "When" (1987)', "Comedy|Romance"),
        11: ("Été à Lyon (2010)", "(no genres listed)"),
        12: ("No Genre", None),
        7: ("Leading Zeros", " Blank "),
        13: (None, None),
    }
    rejects = [r.line for r in rejected_rows(classified).collect()]
    assert rejects == ["99999999999,Too Big,Drama"]
    statuses = classified.groupBy("status").count().collect()
    assert {r.status: r["count"] for r in statuses} == {"valid": 7, "rejected": 1, "dropped": 4}


def test_rating_lines_validate_and_reject(spark):
    classified = classify_rating_lines(landed(spark, {"ratings.csv": RATINGS_CSV}))
    valid = valid_rows(classified, RATING_COLUMNS)
    assert valid.count() == 8
    rejects = sorted(r.line for r in rejected_rows(classified).collect())
    assert rejects == sorted(["3,2,bad,1009", "3,10", "3,11,NaN,1011"])
    dropped = classified.where(F.col("status") == "dropped").count()
    assert dropped == 2


def test_rating_upsert_newest_wins_and_keys_do_not_collide(spark):
    rows = valid_rows(classify_rating_lines(landed(spark, {"ratings.csv": RATINGS_CSV})), RATING_COLUMNS)
    table = {(r.user_id, r.movie_id): (r.rating, r.ts) for r in latest_ratings(rows).collect()}
    assert len(table) == 7
    assert table[(2, 1)] == (3.0, 1010)
    assert (1, 11) in table and (11, 1) in table
    assert table[(3, 99)] == (4.0, 1007)


def test_late_rating_never_replaces_newer_and_merge_is_order_free(spark):
    first = valid_rows(classify_rating_lines(landed(spark, {"a.csv": RATINGS_CSV})), RATING_COLUMNS)
    second = valid_rows(classify_rating_lines(landed(spark, {"b.csv": SECOND_RATINGS_CSV})), RATING_COLUMNS)
    merged = merge_ratings(latest_ratings(first), second)
    table = {(r.user_id, r.movie_id): r.rating for r in merged.collect()}
    assert len(table) == 8
    assert table[(1, 1)] == 2.0
    assert table[(1, 2)] == 3.5
    assert table[(4, 1)] == 3.0
    reversed_order = merge_ratings(latest_ratings(second), first)
    assert sorted(merged.collect()) == sorted(reversed_order.collect())
    again = latest_ratings(merged)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_movie_upsert_latest_file_wins_with_nulls(spark):
    lines = landed(spark, {"m1.csv": ["5,Old Title,Drama"], "m2.csv": ["5,New Title,", "6,Added,Comedy"]})
    table = {r.movie_id: (r.title, r.genres) for r in latest_movies(valid_rows(classify_movie_lines(lines), MOVIE_COLUMNS)).collect()}
    assert table == {5: ("New Title", None), 6: ("Added", "Comedy")}


def test_repeated_lines_count_once(spark):
    lines = landed(spark, {"r.csv": RATINGS_CSV})
    doubled = lines.unionByName(lines)
    assert distinct_lines(doubled).count() == len(RATINGS_CSV)
    once = latest_ratings(valid_rows(classify_rating_lines(lines), RATING_COLUMNS))
    twice = latest_ratings(valid_rows(classify_rating_lines(doubled), RATING_COLUMNS))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_a_merge_writes_only_the_buckets_it_touches(spark, scratch):
    from cinerank.operators.upsert import merge_ratings
    from cinerank.sources import stored

    columns = "user_id INT, movie_id INT, rating DOUBLE, ts BIGINT"
    ratings = spark.createDataFrame([(u, m, 3.0, 10) for u in range(500) for m in range(3)], columns)
    stored.publish_buckets(ratings, scratch, "user_id", ["user_id", "movie_id"])
    before = stored.latest_entry(spark, scratch)["buckets"]
    rows = spark.createDataFrame([(7, 1, 5.0, 20), (7, 2, 5.0, 5), (7, 9, 1.0, 1), (10_000, 1, 2.0, 1)], columns)
    stored.merge_into(spark, scratch, rows, "user_id", merge_ratings, ["user_id", "movie_id"])
    after = stored.latest_entry(spark, scratch)["buckets"]
    written = {bucket for bucket in after if after[bucket] != before.get(bucket)}
    assert len(before) == stored.BUCKETS and written == set(stored._buckets_of(rows, "user_id", stored.BUCKETS)) and len(written) <= 2

    table = stored.read_table(spark, scratch)
    assert sorted(table.collect()) == sorted(merge_ratings(ratings, rows).collect())
    users = spark.createDataFrame([(7,), (999_999,)], "user_id INT")
    found = stored.read_table(spark, scratch, users)
    assert sorted(found.collect()) == sorted(table.where("user_id = 7").collect())
    assert len({f.rsplit("/", 1)[0] for f in found.inputFiles()}) <= 2


def test_publishing_does_not_read_the_rows_back(spark, scratch, monkeypatch):
    from cinerank.sources import stored

    rows = [(u, 1, 3.0, 10) for u in range(9)] + [(None, 1, 2.0, 5), (3, 1, 3.0, 10)]
    ratings = spark.createDataFrame(rows, "user_id INT, movie_id INT, rating DOUBLE, ts BIGINT")
    with monkeypatch.context() as patched:
        patched.setattr(type(ratings), "collect", None)
        stored.publish_buckets(ratings, scratch, "user_id", ["user_id", "movie_id"])
    buckets = stored.latest_entry(spark, scratch)["buckets"]
    assert set(buckets) == set(stored._buckets_of(ratings, "user_id", stored.BUCKETS))
    assert sorted(map(str, stored.read_table(spark, scratch).collect())) == sorted(map(str, ratings.collect()))


def test_merging_nothing_and_into_nothing(spark, scratch):
    from cinerank.operators.upsert import merge_ratings
    from cinerank.sources import stored

    none = spark.createDataFrame([], "user_id INT, movie_id INT, rating DOUBLE, ts BIGINT")
    for _ in range(2):
        stored.merge_into(spark, scratch, none, "user_id", lambda old, new: new if old is None else merge_ratings(old, new), ["user_id"])
        assert stored.read_table(spark, scratch).collect() == []


def test_fields_after_the_schema_are_ignored(spark):
    lines = landed(spark, {"r.csv": ["1,2,3.5,100,extra", '1,3,"4.0","101","x,y",z'], "m.csv": ['6,"A, B","C""D",x,y']})
    ratings = valid_rows(classify_rating_lines(lines.where("file = 'r.csv'")), RATING_COLUMNS).collect()
    assert sorted((r.movie_id, r.rating, r.ts) for r in ratings) == [(2, 3.5, 100), (3, 4.0, 101)]
    movies = valid_rows(classify_movie_lines(lines.where("file = 'm.csv'")), MOVIE_COLUMNS).collect()
    assert [(m.movie_id, m.title, m.genres) for m in movies] == [(6, "A, B", 'C"D')]


def _below_shuffles(df):
    """The part of the physical plan that runs before any shuffle."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]


def test_distinct_lines_are_grouped_behind_the_shuffle_only(spark):
    lines = landed(spark, {"a.csv": RATINGS_CSV, "b.csv": RATINGS_CSV})
    once = distinct_lines(lines.unionByName(lines))
    assert "Aggregate" not in _below_shuffles(once)
    assert once.columns == lines.columns
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, lines.collect()))


def test_ratings_are_dealt_out_before_they_are_grouped(spark):
    rows = spark.createDataFrame(
        [(1, 2, 3.0, 10), (1, 2, 4.0, 10), (1, 2, 5.0, 9), (None, 2, 1.0, 1), (None, 2, 2.0, 1)],
        "user_id INT, movie_id INT, rating DOUBLE, ts BIGINT",
    )
    table = latest_ratings(rows)
    assert "Aggregate" not in _below_shuffles(table)
    assert {tuple(r) for r in table.collect()} == {(1, 2, 4.0, 10), (None, 2, 2.0, 1)}
