"""Small hand-written landed files and factors. All content is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cinerank.sources.landed import LINES_SCHEMA

MOVIES_CSV = [
    "movieId,title,genres",
    "1,Paper Harbor (1995),Adventure|Comedy",
    '2,"Quiet Orchard, The (2001)",Drama',
    '10,"Say ""When"" (1987)",Comedy|Romance',
    "11,Été à Lyon (2010),(no genres listed)",
    "",
    "x,junk,junk",
    "12,No Genre,",
    "1.5,Bad Id,Drama",
    "99999999999,Too Big,Drama",
    "007,Leading Zeros, Blank ,x",
    "13",
]

RATINGS_CSV = [
    "userId,movieId,rating,timestamp",
    "1,1,4.0,1000",
    "1,2,3.5,1001",
    "1,11,5.0,1002",
    "11,1,2.0,1003",
    "2,1,3.0,1010",
    "2,1,4.5,1005",
    "2,10,1.0,1006",
    "3,99,4.0,1007",
    "x,1,3.0,1008",
    "3,2,bad,1009",
    "3,10",
    "3,11,NaN,1011",
]

SECOND_RATINGS_CSV = [
    "1,1,2.0,2000",
    "1,2,0.5,900",
    "4,1,3.0,2001",
]

T0 = dt.datetime(2025, 1, 2, 1, 0, 0)


def landed(spark: SparkSession, files: dict[str, list[str]], start: dt.datetime = T0) -> DataFrame:
    """Landed-line rows for the given files; each file loads one hour after the previous one."""
    rows = []
    for i, (name, lines) in enumerate(files.items()):
        at = start + dt.timedelta(hours=i)
        rows += [(name, n + 1, at, line) for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def vectors(spark: SparkSession, id_col: str, table: dict[int, list[float]]) -> DataFrame:
    return spark.createDataFrame(
        [(k, [float(x) for x in v]) for k, v in table.items()], f"{id_col} INT, features ARRAY<FLOAT>"
    )


# Golden two-factor model: movie and user vectors with known top-3 lists.
GOLDEN_MOVIES = {1: [4, 1], 2: [3, 2], 10: [1, 4.5], 11: [2, 2], 99: [0.5, 5]}
GOLDEN_USERS = {1: [1, 0], 2: [0, 1], 11: [1, 1]}
