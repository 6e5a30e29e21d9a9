"""Streamed ingest equals batch ingest for any batch split, also across a stop and restart."""

import os

from pyspark.sql import functions as F

from cinerank.plans import inputs
from cinerank.streaming import replay


def _drop_file(df, folder, name):
    """Land ``df`` in ``folder`` as one Parquet file: written aside, then moved in whole."""
    staging = os.path.join(os.path.dirname(folder), "staging", name)
    df.coalesce(1).write.mode("errorifexists").parquet(staging)
    [part] = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(staging, part), os.path.join(folder, name))


def _land(lines, folder, files, start=0):
    """Land each group of source files as its own arrival file."""
    for i, names in enumerate(files, start=start):
        _drop_file(lines.where(F.col("file").isin(names)), folder, f"arrival-{i:03d}.parquet")


def test_request_stream_answers_each_request_once(spark, test_data_dir, scratch):
    from cinerank.plans.requests import replay_user_requests

    d = f"{test_data_dir}/sf0.001"
    reqs = inputs.api_requests(spark, d)
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "answers")
    # Out-of-order arrival: the later half of the log lands first.
    _drop_file(reqs.where(F.col("request_id") % 2 == 1), landing, "a.parquet")
    args = (inputs.user_vectors(spark, d), inputs.movie_vectors(spark, d), inputs.movies_table(spark, d))
    replay.start_request_replay(spark, landing, root, *args, compact_every=1).awaitTermination()
    _drop_file(reqs.where(F.col("request_id") % 2 == 0), landing, "b.parquet")
    replay.start_request_replay(spark, landing, root, *args, compact_every=1).awaitTermination()
    got = sorted(replay.answers(spark, root).collect())
    assert got == sorted(replay_user_requests(spark, d).collect())


def test_a_compaction_during_a_read_counts_no_answer_twice(spark, scratch, monkeypatch):
    from cinerank.sources import stored

    rows = spark.createDataFrame([(1,), (2,)], "x INT")
    stored.commit_batch(rows, f"{scratch}/log", 0)
    read_entry = stored.latest_entry

    def compacted_meanwhile(spark, root):
        entry = read_entry(spark, root)
        stored.publish(rows, root, note="0")
        return entry

    monkeypatch.setattr(stored, "latest_entry", compacted_meanwhile)
    found = stored.current_contents(spark, scratch, "x INT", lambda new: new, lambda base, new: base.unionByName(new))
    assert sorted(r.x for r in found.collect()) == [1, 2]


def test_live_lists_do_not_depend_on_the_batches(spark, test_data_dir, scratch):
    from cinerank.plans.recommend import lists_from_ratings
    from cinerank.streaming import live

    d = f"{test_data_dir}/sf0.001"
    lines = inputs.rating_lines(spark, d)
    files = sorted(r.file for r in lines.select("file").distinct().collect())
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "live")
    args = (inputs.movie_vectors(spark, d), inputs.movies_table(spark, d))
    # The newest half arrives first, and the stream is stopped and started in between.
    for start, part in enumerate((files[len(files) // 2 :], files[: len(files) // 2])):
        _land(lines, landing, [part], start=start)
        live.start_live_lists(spark, landing, root, *args, compact_every=1).awaitTermination()
    expected = lists_from_ratings(inputs.ratings_table(spark, d), *args)
    key = lambda rows: {(r.user_id, r["rank"], r.movie_id): round(r.score, 6) for r in rows}
    assert key(live.live_lists(spark, root).collect()) == key(expected.collect()) != {}


def test_newest_lists_are_found_in_one_pass(spark):
    from cinerank.streaming import live

    old, new = (0, 1, 1, 7, 0.5, "Old", None), (2, 1, 1, 8, 0.4, None, "Drama")
    emptied = (1, 2, None, None, None, None, None)
    rows = spark.createDataFrame([old, new, new, (0, 2, 1, 7, 0.3, "Old", None), emptied, (0, 3, 1, 9, 0.1, "Only", "")], live.LISTS_SCHEMA)
    newest = live._newest(rows)
    assert "Join" not in newest._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, newest.collect())) == sorted(map(str, rows.where("batch = 2 or user_id = 3 or rank is null").collect()))
