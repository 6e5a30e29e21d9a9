"""Versioned Parquet tables.

A table lives under a root folder. Each publish writes a complete new version folder and only
then appends one row to the table's manifest (``<root>/_versions``), so readers always see the
last complete version and a table is never overwritten while someone reads it. Every file
operation goes through Spark's writers and readers, so any Hadoop-compatible store works.

A keyed table can be dealt to buckets by the hash of a key column. Its manifest rows name the folder of
every bucket, so a merge writes only the buckets that its rows fall into and takes over the others, and a
lookup of some keys reads only theirs.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "_versions"
#: Buckets of a keyed table. More of them make small merges and lookups cheaper, and add files.
BUCKETS = 32


def _new_version_id() -> str:
    # Sortable by publish time; the random tail keeps concurrent writers apart.
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def latest_entry(spark: SparkSession, root: str) -> Row | None:
    """Manifest row of the newest complete version at ``root``, or None."""
    manifest = _manifest(spark, root, TABLE_MANIFEST_SCHEMA)
    return None if manifest is None else manifest.orderBy(F.desc("version")).first()


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version of the table at ``root``, or None if none exists."""
    entry = latest_entry(spark, root)
    return entry["path"] if entry else None


def read_table(spark: SparkSession, root: str, keys: DataFrame | None = None) -> DataFrame:
    """The newest version of the table at ``root``; with ``keys`` (one column, the key), its rows for these."""
    entry = latest_entry(spark, root)
    if entry is None:
        raise FileNotFoundError(f"no published version under {root}")
    return _contents(spark, entry, keys)


def _contents(spark: SparkSession, entry: Row, keys: DataFrame | None = None) -> DataFrame:
    if entry["buckets"] is None:
        table = spark.read.parquet(entry["path"])
    else:
        wanted = entry["buckets"]
        if keys is not None:
            met = _buckets_of(keys, keys.columns[0], entry["n_buckets"])
            wanted = {bucket: wanted[bucket] for bucket in met if bucket in wanted}
        schema = StructType.fromJson(json.loads(entry["columns"]))
        table = spark.read.schema(schema).parquet(*wanted.values()) if wanted else spark.createDataFrame([], schema)
    return table if keys is None else table.join(keys, keys.columns[0], "left_semi")


def _bucket(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(n_buckets)).cast("int")


def _buckets_of(rows: DataFrame, key: str, n_buckets: int) -> list[int]:
    """The buckets that the rows fall into: never more numbers than there are buckets."""
    return [row.bucket for row in rows.select(_bucket(key, n_buckets).alias("bucket")).distinct().collect()]


def publish_buckets(
    df: DataFrame, root: str, key: str, sort_by: list[str], note: str = "", n_buckets: int = BUCKETS, others: dict[int, str] | None = None
) -> str:
    """Write ``df`` in buckets as a new version of the table at ``root`` and return the version's path.

    ``others``: folders of buckets to take over from an earlier version. Adaptive execution splits a large
    bucket over several tasks and lets small ones share a task."""
    spark, version = df.sparkSession, _new_version_id()
    path = f"{root}/v={version}"
    dealt = df.withColumn("bucket", _bucket(key, n_buckets)).hint("rebalance", "bucket").sortWithinPartitions("bucket", *sort_by)
    dealt.write.mode("errorifexists").partitionBy("bucket").parquet(path)
    # The names of the files tell which buckets have rows, so the rows just written needn't be read.
    folders = {file.split("/")[-2] for file in spark.read.schema(dealt.schema).parquet(path).inputFiles()}
    buckets = (others or {}) | {int(folder.removeprefix("bucket=")): f"{path}/{folder}" for folder in folders}
    _append_version(spark, root, version, path, note, n_buckets, buckets, df.schema.json())
    return path


def merge_into(
    spark: SparkSession, root: str, rows: DataFrame, key: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame], sort_by: list[str], note: str = ""
) -> None:
    """Merge ``rows`` into the table at ``root``, which need not exist yet; only their buckets are read and written.

    ``merge(existing, rows)`` gives the new contents; both sides hold whole keys."""
    entry = latest_entry(spark, root)
    if entry is None or entry["buckets"] is None:
        publish_buckets(merge(_contents(spark, entry) if entry else None, rows), root, key, sort_by, note)
        return
    touched = set(_buckets_of(rows, key, entry["n_buckets"]))
    old = {bucket: path for bucket, path in entry["buckets"].items() if bucket in touched}
    existing = _contents(spark, Row(**entry.asDict() | {"buckets": old}))
    others = {bucket: path for bucket, path in entry["buckets"].items() if bucket not in touched}
    publish_buckets(merge(existing, rows), root, key, sort_by, note, entry["n_buckets"], others)


def _append_version(
    spark: SparkSession, root: str, version: str, path: str, note: str, n_buckets: int | None = None, buckets: dict[int, str] | None = None, columns: str | None = None
) -> None:
    entry = spark.createDataFrame([(version, path, note, None, n_buckets, buckets, columns)], TABLE_MANIFEST_SCHEMA)
    entry.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{root}/{MANIFEST}")


def publish(
    df: DataFrame,
    root: str,
    sort_by: list[str] | None = None,
    cluster: bool = False,
    note: str = "",
) -> str:
    """Write ``df`` as a new version of the table at ``root`` and return the version's path.

    With ``sort_by`` each file is sorted on those columns, so Parquet row-group statistics let
    key filters skip row groups; this keeps the partitioning the rows already have (no extra
    shuffle). ``cluster`` also range-partitions on them, so each file holds one key range and
    whole files are skipped; it costs a sampling pass and a shuffle, worth it for small,
    often-searched tables such as the catalog.
    """
    version = _new_version_id()
    path = f"{root}/v={version}"
    out = df
    if sort_by:
        if cluster:
            out = out.repartitionByRange(*sort_by)
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("errorifexists").parquet(path)
    _append_version(df.sparkSession, root, version, path, note)
    return path


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Export the ``json`` column of ``df`` as text, one body per line; return the exported rows.

    The rows are stored first (``<path>/rows``), so they and the lines (``<path>/lines``) agree.
    """
    df.write.mode("errorifexists").parquet(f"{path}/rows")
    rows = df.sparkSession.read.parquet(f"{path}/rows")
    rows.select("json").write.mode("errorifexists").text(f"{path}/lines")
    return rows


BATCH_MANIFEST_SCHEMA = "batch_id BIGINT, path STRING, committed_at TIMESTAMP"
TABLE_MANIFEST_SCHEMA = (
    "version STRING, path STRING, note STRING, published_at TIMESTAMP, n_buckets INT, buckets MAP<INT, STRING>, columns STRING"
)


def _manifest(spark: SparkSession, root: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(f"{root}/{MANIFEST}")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":  # nothing was committed yet
            return None
        raise


def committed_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """Manifest of a batch sink (``batch_id, path``), one row per committed batch, or None.

    A batch is only ever committed once, so the manifest holds no repeated batch ids.
    """
    manifest = _manifest(spark, root, BATCH_MANIFEST_SCHEMA)
    return None if manifest is None else manifest.select("batch_id", "path")


def batch_path(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """Folder holding the committed output of ``batch_id`` in a batch sink, if any."""
    manifest = committed_batches(spark, root)
    if manifest is None:
        return None
    row = manifest.where(F.col("batch_id") == batch_id).first()
    return row["path"] if row else None


def commit_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one micro-batch's output exactly once and return its folder.

    Each attempt writes a fresh folder; the batch counts only once its manifest row is appended,
    and a replayed batch that is already committed is not written again. Nothing is deleted.
    """
    spark = df.sparkSession
    existing = batch_path(spark, root, batch_id)
    if existing is not None:
        return existing
    path = f"{root}/batch={batch_id}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    entry = spark.createDataFrame([(int(batch_id), path)], "batch_id BIGINT, path STRING").withColumn(
        "committed_at", F.current_timestamp()
    )
    entry.coalesce(1).write.mode("append").parquet(f"{root}/{MANIFEST}")
    return path


def version_note(spark: SparkSession, root: str) -> str | None:
    """The note stored with the newest version of a versioned table, or None."""
    entry = latest_entry(spark, root)
    return entry["note"] if entry else None


def current_contents(
    spark: SparkSession, root: str, log_schema: str, fresh, merge, table: str = "table", log: str = "log", keys: DataFrame | None = None,
    logged: str = "true",
) -> DataFrame | None:
    """Merge-on-read contents under ``root``: the newest compacted base (``root/<table>``) merged
    with the batches committed to ``root/<log>`` after it. ``fresh(rows)`` builds contents from
    batch rows alone, ``merge(base, rows)`` adds batch rows to a base; None if nothing exists.
    ``keys`` (one column) restricts the result to these keys; a base in buckets is read only there.
    ``logged`` is the condition that batch rows must meet to count."""
    # The base and the last batch in it come from one manifest row: a compaction that ends
    # meanwhile must not count its batches twice.
    compacted = latest_entry(spark, f"{root}/{table}")
    manifest = committed_batches(spark, f"{root}/{log}")
    if manifest is None:
        return _contents(spark, compacted, keys) if compacted else None
    if compacted:
        manifest = manifest.where(F.col("batch_id") > int(compacted["note"]))
    # One row per logged batch: a small list, however large the batches are.
    paths = [r["path"] for r in manifest.orderBy("batch_id").collect()]
    rows = spark.read.schema(log_schema).parquet(*paths).where(logged) if paths else None
    if rows is not None and keys is not None:
        rows = rows.join(keys, keys.columns[0], "left_semi")
    if not compacted:
        return None if rows is None else fresh(rows)
    base = _contents(spark, compacted, keys)
    return base if rows is None else merge(base, rows)


def compact_batches(
    spark: SparkSession, root: str, batch_id: int, log_schema: str, fresh, merge, sort_by, every: int,
    table: str = "table", log: str = "log",
) -> None:
    """Publish a new compacted base every ``every`` batches, so readers of ``current_contents``
    read a bounded number of batch folders; a replayed batch already compacted is skipped."""
    base_batch = version_note(spark, f"{root}/{table}")
    if base_batch is not None and (int(base_batch) >= batch_id or batch_id - int(base_batch) < every):
        return
    current = current_contents(spark, root, log_schema, fresh, merge, table, log)
    if current is not None:
        publish(current, f"{root}/{table}", sort_by=sort_by, note=str(batch_id))


def merge_batches(
    spark: SparkSession, root: str, batch_id: int, log_schema: str, fresh, merge, key: str, sort_by: list[str], every: int,
    table: str = "table", log: str = "log", logged: str = "true",
) -> None:
    """Every ``every`` batches, merge those logged since the last merge into the keyed table ``root/<table>``.

    Only the buckets that these batches fall into are rewritten. ``logged`` is as in ``current_contents``."""
    done = version_note(spark, f"{root}/{table}")
    if done is not None and batch_id - int(done) < every:
        return
    new = committed_batches(spark, f"{root}/{log}").where((F.col("batch_id") > int(done or -1)) & (F.col("batch_id") <= batch_id))
    rows = spark.read.schema(log_schema).parquet(*(row["path"] for row in new.collect())).where(logged)
    merge_into(
        spark, f"{root}/{table}", rows, key, lambda base, rows: fresh(rows) if base is None else merge(base, rows), sort_by, note=str(batch_id)
    )
