"""Landed CSV lines: reading, de-duplication and parsing into typed rows.

Files land as text; each row of a landed-line table is one line of one file
(``file, line_no, loaded_at, line``). A line repeated under the same ``(file, line_no)`` is a
copy from a file delivered twice and counts once.

Parsing is by position with a fixed schema. The first field decides whether a line is data:
only an optional sign and ASCII digits qualify, so headers, blanks, comments and junk anywhere in
a file are dropped. A data line that cannot be typed is a reject and goes to quarantine, so no
bad line is silently lost. Each line gets a ``status`` of ``dropped``, ``rejected`` or ``valid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.columns import (
    csv_fields,
    finite_double_of,
    int32_of,
    int64_of,
    is_integer_text,
)

LINES_SCHEMA = "file STRING, line_no INT, loaded_at TIMESTAMP, line STRING"
LINE_COLUMNS = ["file", "line_no", "loaded_at", "line"]
# Rows sort faster by the number first: the paths of most files begin alike.
LINE_KEY = ["line_no", "file"]

DROPPED, REJECTED, VALID = "dropped", "rejected", "valid"

RATING_COLUMNS = ["file", "line_no", "loaded_at", "user_id", "movie_id", "rating", "ts"]
MOVIE_COLUMNS = ["file", "line_no", "loaded_at", "movie_id", "title", "genres"]
REJECT_COLUMNS = ["file", "line_no", "line"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed-line table (Parquet) with its fixed schema."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file, line_no)``.

    Hash-partitions on both columns, so even a file holding most of the lines spreads evenly. Few lines
    have copies, so grouping them before the shuffle would only fill a task's memory with its whole share
    of a compressed file. Behind it, a task holds one sorted partition.
    """
    others = [c for c in lines.columns if c not in LINE_KEY]
    rows = lines.repartition(*LINE_KEY).groupBy(*LINE_KEY).agg(F.max(F.struct(*others)).alias("_row"))
    return rows.select(*[c if c in LINE_KEY else F.col(f"_row.{c}").alias(c) for c in lines.columns])


def _parse_once(parsed: DataFrame, fields: list) -> DataFrame:
    """Attach parsed fields through a one-row generator.

    A filter on a parsed column (such as ``status``) would otherwise be pushed below the
    projection and inline the CSV parse once per referenced field; filters stay above a
    generator, so each line is parsed exactly once however the result is filtered.
    """
    return parsed.select(*LINE_COLUMNS, F.inline(F.array(F.struct(*fields))))


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse rating lines ``userId,movieId,rating,timestamp``.

    Adds ``status`` and the typed ``user_id INT, movie_id INT, rating DOUBLE, ts BIGINT``
    (null unless valid). A data line is valid when it has four fields, both ids are 32-bit
    integers, the rating is a finite number and the timestamp a 64-bit integer.
    """
    f = csv_fields("line", ["f_user", "f_movie", "f_rating", "f_ts"])
    parsed = lines.withColumn("_f", f)
    user_id = int32_of(F.col("_f.f_user"))
    movie_id = int32_of(F.col("_f.f_movie"))
    rating = finite_double_of(F.col("_f.f_rating"))
    ts = int64_of(F.col("_f.f_ts"))
    typed = parsed.select(
        *LINE_COLUMNS,
        is_integer_text(F.col("_f.f_user")).alias("_data"),
        user_id.alias("user_id"),
        movie_id.alias("movie_id"),
        rating.alias("rating"),
        ts.alias("ts"),
    )
    ok = (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("ts").isNotNull()
    )
    status = F.when(~F.col("_data"), F.lit(DROPPED)).when(ok, F.lit(VALID)).otherwise(F.lit(REJECTED))
    return _parse_once(
        typed,
        [status.alias("status"), *[F.when(ok, F.col(c)).alias(c) for c in ["user_id", "movie_id", "rating", "ts"]]],
    )


def classify_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse movie lines ``movieId,title,genres``.

    Adds ``status`` and ``movie_id INT, title STRING, genres STRING``. A data line whose id does
    not fit 32 bits is a reject; a missing or empty title or genres is null; extra fields are
    ignored.
    """
    parsed = lines.withColumn("_f", csv_fields("line", ["f_id", "f_title", "f_genres"]))
    data = is_integer_text(F.col("_f.f_id"))
    movie_id = int32_of(F.col("_f.f_id"))
    status = (
        F.when(~data, F.lit(DROPPED)).when(movie_id.isNotNull(), F.lit(VALID)).otherwise(F.lit(REJECTED))
    )
    valid = status == F.lit(VALID)
    return _parse_once(
        parsed,
        [
            status.alias("status"),
            F.when(valid, movie_id).alias("movie_id"),
            F.when(valid, F.col("_f.f_title")).alias("title"),
            F.when(valid, F.col("_f.f_genres")).alias("genres"),
        ],
    )


def valid_rows(classified: DataFrame, columns: list[str]) -> DataFrame:
    return classified.where(F.col("status") == VALID).select(*columns)


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == REJECTED).select(*REJECT_COLUMNS)


# Reference SQL (DuckDB) of the same parsing, over views named ``rating_lines`` and
# ``movie_lines``. A CSV field is a quoted run with doubled quotes inside, or a run of non-commas.
_CSV_FIELDS_SQL = "regexp_extract_all(',' || line, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1)"
_INTEGER_SQL = "'[+-]?[0-9]+'"
_NUMBER_SQL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _field_sql(i: int) -> str:
    raw = f"raw[{i}]"
    return (
        f"CASE WHEN {raw} IS NULL OR {raw} = '' THEN NULL "
        f"WHEN length({raw}) >= 2 AND starts_with({raw}, '\"') AND ends_with({raw}, '\"') "
        f"THEN nullif(replace({raw}[2:-2], '\"\"', '\"'), '') ELSE {raw} END"
    )


def _int_sql(field: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, {_INTEGER_SQL}) THEN TRY_CAST({field} AS {sql_type}) END"


PARSED_RATING_LINES_SQL = f"""
SELECT file, line_no, loaded_at, line,
       CASE WHEN NOT coalesce(regexp_full_match(f1, {_INTEGER_SQL}), false) THEN 'dropped'
            WHEN user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
            THEN 'valid' ELSE 'rejected' END AS status,
       user_id, movie_id, rating, ts
FROM (
  SELECT *, {_int_sql('f1', 'INTEGER')} AS user_id, {_int_sql('f2', 'INTEGER')} AS movie_id,
         CASE WHEN regexp_full_match(f3, {_NUMBER_SQL}) AND isfinite(TRY_CAST(f3 AS DOUBLE))
              THEN TRY_CAST(f3 AS DOUBLE) END AS rating,
         {_int_sql('f4', 'BIGINT')} AS ts
  FROM (
    SELECT *, {_field_sql(1)} AS f1, {_field_sql(2)} AS f2, {_field_sql(3)} AS f3, {_field_sql(4)} AS f4
    FROM (SELECT *, {_CSV_FIELDS_SQL} AS raw FROM (SELECT DISTINCT file, line_no, loaded_at, line FROM rating_lines))
  )
)
"""

PARSED_MOVIE_LINES_SQL = f"""
SELECT file, line_no, loaded_at, line,
       CASE WHEN NOT coalesce(regexp_full_match(f1, {_INTEGER_SQL}), false) THEN 'dropped'
            WHEN movie_id IS NOT NULL THEN 'valid' ELSE 'rejected' END AS status,
       movie_id, title, genres
FROM (
  SELECT *, {_int_sql('f1', 'INTEGER')} AS movie_id, f2 AS title, f3 AS genres
  FROM (
    SELECT *, {_field_sql(1)} AS f1, {_field_sql(2)} AS f2, {_field_sql(3)} AS f3
    FROM (SELECT *, {_CSV_FIELDS_SQL} AS raw FROM (SELECT DISTINCT file, line_no, loaded_at, line FROM movie_lines))
  )
)
"""
