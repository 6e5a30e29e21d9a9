"""Answering recommendation requests as they arrive, from a fixed model and catalog.

The catalog and the users' vectors are stored once when the stream starts, the latter in buckets, so a
batch reads only the buckets of the users who ask. Each
micro-batch routes its requests, scores each distinct requested user once, and commits the
answers exactly once per batch id; a restart resumes from the checkpoint, so no request is
answered twice or missed, and out-of-order arrival times are answered like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinerank.operators.routes import route_requests
from cinerank.plans import inputs
from cinerank.plans.requests import answer_user_requests
from cinerank.session import scratch_location
from cinerank.sources.stored import commit_batch, compact_batches, current_contents, latest_version, publish, publish_buckets, read_table
from cinerank.streaming.ingest import file_stream

REQUESTS_SCHEMA = "request_id BIGINT, received_at TIMESTAMP, path STRING"
ANSWERS_SCHEMA = (
    "request_id BIGINT, received_at TIMESTAMP, user_id INT, rank INT, movie_id INT, score DOUBLE, "
    "title STRING, genres STRING"
)


def start_request_replay(
    spark: SparkSession,
    source: str,
    root: str,
    users: DataFrame,
    movie_vectors: DataFrame,
    movies: DataFrame,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    k: int = 10,
    compact_every: int = 10,
) -> StreamingQuery:
    """Start answering arriving request files; answers accumulate under ``root``.

    Every ``compact_every`` batches the answers so far are compacted into one table version,
    so reading them touches a bounded number of batch folders.
    """
    catalog_root = f"{root}/catalog"
    if latest_version(spark, catalog_root) is None:
        publish(movies.select("movie_id", "title", "genres"), catalog_root, sort_by=["movie_id"], cluster=True)
    if latest_version(spark, f"{root}/users") is None:
        publish_buckets(users, f"{root}/users", "user_id", ["user_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        catalog = read_table(spark, catalog_root)
        asked = route_requests(batch).where("route = 'user'").select(F.col("target_id").alias("user_id")).distinct()
        answered = answer_user_requests(batch, read_table(spark, f"{root}/users", asked), movie_vectors, catalog, k)
        commit_batch(answered, f"{root}/answers", batch_id)
        compact_batches(
            spark, root, batch_id, ANSWERS_SCHEMA, _as_is, _append, None, compact_every,
            table="answers_table", log="answers",
        )

    writer = file_stream(spark, source, REQUESTS_SCHEMA, max_files_per_trigger).writeStream.foreachBatch(process).option(
        "checkpointLocation", f"{root}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _as_is(rows: DataFrame) -> DataFrame:
    return rows


def _append(base: DataFrame, rows: DataFrame) -> DataFrame:
    # Each batch is committed once and holds distinct requests, so a plain union is exact.
    return base.unionByName(rows)


def answers(spark: SparkSession, root: str) -> DataFrame:
    """All answers committed so far: the compacted answers plus the batches after them."""
    current = current_contents(spark, root, ANSWERS_SCHEMA, _as_is, _append, table="answers_table", log="answers")
    return current if current is not None else spark.createDataFrame([], ANSWERS_SCHEMA)


def stream_replay_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the request log of ``data_dir`` through the answering job; return all answers."""
    root = root or scratch_location(spark, "stream-requests")
    query = start_request_replay(
        spark,
        inputs.stream_path(data_dir, "api_requests"),
        root,
        inputs.user_vectors(spark, data_dir),
        inputs.movie_vectors(spark, data_dir),
        inputs.movies_table(spark, data_dir),
    )
    query.awaitTermination()
    return answers(spark, root)
