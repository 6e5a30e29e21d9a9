"""Renewing users' top-k lists as their ratings arrive, between two trainings.

Each micro-batch is ingested as by the rating ingest. Then every user in it gets a new list, from
factors fitted to all of that user's current ratings against a fixed set of movie factors. The newest
list of a user replaces earlier ones, so the result doesn't depend on how the input was split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinerank.plans import inputs
from cinerank.plans.recommend import lists_from_ratings
from cinerank.session import scratch_location
from cinerank.sources.landed import LINES_SCHEMA
from cinerank.sources.stored import batch_path, commit_batch, current_contents, latest_version, merge_batches, publish, read_table
from cinerank.streaming.ingest import RATING_LOG_SCHEMA, VALID_LOGGED, file_stream, rating_batch_writer, ratings_table

LIST_COLUMNS = ["user_id", "rank", "movie_id", "score", "title", "genres"]
LISTS_SCHEMA = "batch BIGINT, user_id INT, rank INT, movie_id INT, score DOUBLE, title STRING, genres STRING"


def _newest(rows: DataFrame) -> DataFrame:
    # A user has one short list per batch, so the window of a user stays small.
    newest = F.max("batch").over(Window.partitionBy("user_id"))
    return rows.withColumn("newest", newest).where("batch = newest").select("batch", *LIST_COLUMNS)


def _replace(base: DataFrame, rows: DataFrame) -> DataFrame:
    return _newest(base.unionByName(rows))


def start_live_lists(
    spark: SparkSession, source: str, root: str, movie_vectors: DataFrame, movies: DataFrame, available_now: bool = True,
    max_files_per_trigger: int | None = None, k: int = 10, compact_every: int = 10,
) -> StreamingQuery:
    """Start renewing lists under ``root`` as rating files arrive at ``source``."""
    if latest_version(spark, f"{root}/catalog") is None:
        publish(movies.select("movie_id", "title", "genres"), f"{root}/catalog", sort_by=["movie_id"])
    ingest = rating_batch_writer(f"{root}/ingest", compact_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest(batch, batch_id)
        logged = spark.read.schema(RATING_LOG_SCHEMA).parquet(batch_path(spark, f"{root}/ingest/log", batch_id))
        arrived = logged.where(VALID_LOGGED).select("user_id").distinct()
        ratings = ratings_table(spark, f"{root}/ingest", arrived)
        lists = lists_from_ratings(ratings, movie_vectors, read_table(spark, f"{root}/catalog"), k)
        # A row without a rank stands for each user, so that an empty list replaces an older one too.
        rows = lists.unionByName(arrived, allowMissingColumns=True).select(F.lit(batch_id).cast("bigint").alias("batch"), *LIST_COLUMNS)
        commit_batch(rows, f"{root}/lists", batch_id)
        merge_batches(
            spark, root, batch_id, LISTS_SCHEMA, _newest, _replace, "user_id", ["user_id", "rank"], compact_every, table="lists_table", log="lists"
        )

    writer = file_stream(spark, source, LINES_SCHEMA, max_files_per_trigger).writeStream.foreachBatch(process)
    writer = writer.option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def live_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every user's current list."""
    current = current_contents(spark, root, LISTS_SCHEMA, _newest, _replace, table="lists_table", log="lists")
    rows = current if current is not None else spark.createDataFrame([], LISTS_SCHEMA)
    return rows.where("rank is not null").select(*LIST_COLUMNS)


def stream_live_recommendations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the landed rating lines of ``data_dir`` and return every rating user's current list."""
    root = root or scratch_location(spark, "stream-lists")
    movies, movie_vectors = inputs.movies_table(spark, data_dir), inputs.movie_vectors(spark, data_dir)
    start_live_lists(spark, inputs.stream_path(data_dir, "rating_lines"), root, movie_vectors, movies).awaitTermination()
    return live_lists(spark, root)
