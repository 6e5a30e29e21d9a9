"""Exact top-k search by inner product, over vectors in order of descending length.

Components are rounded down to multiples of 1/64 and kept as whole numbers, so scores are exact.

1. The longest vectors, a bounded number, give every query a first list; its last score is a floor
   that any later candidate must reach.
2. Candidates are stored in blocks by descending length, and blocks in groups of like length. Queries
   that need candidates of like length share smaller blocks, which only go to the groups that are
   long enough: |q||c| below the floor rules out all shorter candidates.
3. Both sides are rotated to the singular directions of the data, where the first few coordinates
   hold most of the product. What the others can add is at most the product of their lengths
   (Cauchy-Schwarz); only pairs that can still reach the floor are computed in full.

Rows without an id, and those whose vector is null or has a null, NaN or infinite component, take no
part. Shorter vectors
count as if they ended in zeros.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SCALE = 64
BLOCK_ROWS, QUERY_ROWS = 2048, 512
#: How many of the longest vectors make the first lists, and how many rows the rotation is fitted on.
#: Neither changes the result.
LONGEST, ROTATION_ROWS = 4096, 20_000
LEADING = 16
#: Blocks in a group of candidates, and how finely lengths are counted to form the groups.
GROUP_BLOCKS, BANDS_PER_DOUBLING = 8, 32


def _whole_numbers(vectors: DataFrame, vector: str) -> DataFrame:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    return vectors.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("v")).withColumn("length", F.sqrt(length)).withColumn("band", F.floor(F.log2(F.col("length") + 1) * BANDS_PER_DOUBLING))


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Rows of a list column; short rows are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


@dataclass
class Groups:
    """Groups of candidates by descending length: a band of lengths lies in one or several of them."""

    bands: np.ndarray  # descending
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> Groups:
        """From the number of candidates in each band; there are some thousand bands at most."""
        counts = rows.groupBy("band").count().orderBy(F.desc("band")).toArrow()
        n = counts.column("count").to_numpy()
        end, size = np.cumsum(n), GROUP_BLOCKS * BLOCK_ROWS
        return cls(counts.column("band").to_numpy(), (end - n) // size, (end - 1) // size)

    def of_block(self, band: int, ids: bytes) -> int:
        at = np.searchsorted(-self.bands, -band)
        return int(self.first[at] + crc32(ids) % (self.last[at] - self.first[at] + 1))

    def needed(self, length: np.ndarray) -> np.ndarray:
        """The last group that may hold candidates of at least these lengths."""
        band = np.floor(np.log2(np.maximum(length, 0) + 1) * BANDS_PER_DOUBLING - 1e-6)
        return self.last[np.maximum(np.searchsorted(-self.bands, -band, "right") - 1, 0)]


def candidate_blocks(rows: DataFrame, groups: Groups, dims: int) -> DataFrame:
    """Candidates by descending length in blocks (ids and values as bytes), with the group of each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                ids = part.column(0).to_numpy().tobytes()
                group = groups.of_block(part.column(2)[0].as_py(), ids)
                yield pa.record_batch([pa.array([group]), pa.array([ids], pa.binary()), pa.array([_matrix(part.column(1), dims).tobytes()], pa.binary())], ["group", "ids", "block"])

    ordered = rows.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
    return ordered.select("vec_id", "v", "band").mapInArrow(pack, "group long, ids binary, block binary")


def query_blocks(rows: DataFrame, groups: Groups, searcher: Broadcast[Searcher], dims: int) -> DataFrame:
    """Blocks of queries with their floors, and the last group of candidates that each has to meet."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, queries = batch.column(0).to_numpy(), _matrix(batch.column(1), dims)
            floors = searcher.value.floors(ids, queries)
            needed = groups.needed(searcher.value.least_length(queries, floors))
            order = np.argsort(needed, kind="stable")
            for first in range(0, len(order), QUERY_ROWS):
                part = order[first : first + QUERY_ROWS]
                values = [pa.array([x[part].tobytes()], pa.binary()) for x in (ids, queries, floors)]
                yield pa.record_batch([*values, pa.array([needed[part[-1]]], pa.int64())], ["query_ids", "queries", "floors", "last_group"])

    return rows.select("vec_id", "v").mapInArrow(pack, "query_ids binary, queries binary, floors binary, last_group long")


def best_of(query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Which cells of a score matrix are among the k best of their row; ties go to smaller ids."""
    scores = np.where(query_ids[:, None] == ids, -np.inf, scores)
    if scores.shape[1] > k:
        floor = np.partition(scores, -k, 1)[:, -k]
        scores = np.where(scores >= floor[:, None], scores, -np.inf)
    row, column = np.nonzero(scores > -np.inf)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return np.stack([row[rank < k], column[rank < k]])


class Searcher:
    """Scores a block of queries against a block of candidates."""

    def __init__(self, rotation: np.ndarray, longest: np.ndarray, longest_ids: np.ndarray, k: int):
        self.rotation, self.longest, self.longest_ids, self.k = rotation, longest, longest_ids, k

    def floors(self, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """A score that the k-th best candidate of each query reaches at least."""
        scores = np.where(ids[:, None] == self.longest_ids, -np.inf, queries @ self.longest.T)
        return np.partition(scores, -self.k, 1)[:, -self.k] if scores.shape[1] >= self.k else np.full(len(ids), -np.inf)

    def least_length(self, queries: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """How long a candidate must be to reach each query's floor."""
        own = np.linalg.norm(queries, axis=1)
        slack = 1e-9 * (1 + own * np.linalg.norm(self.longest, axis=1).max(initial=0))
        return (floor - slack) / np.maximum(own, 1e-300)

    def search(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, other_ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, ...]:
        """(query id, candidate id, score) of candidates that may be among the k best."""
        own, lengths = np.linalg.norm(queries, axis=1), np.linalg.norm(others, axis=1)
        slack = 1e-9 * (1 + own.max() * lengths.max())
        reach = (own[:, None] * lengths.max() + slack >= floor[:, None]).ravel()
        ids, queries, floor, own = ids[reach], queries[reach], floor[reach], own[reach]
        if not len(ids):
            return ids, ids, floor
        last = len(others) - np.searchsorted(lengths[::-1], ((floor - slack) / np.maximum(own, 1e-300)).min())
        others, other_ids = others[:last], other_ids[:last]
        turned, turned_others = queries @ self.rotation, others @ self.rotation
        bound = turned[:, :LEADING] @ turned_others[:, :LEADING].T
        bound += np.outer(np.linalg.norm(turned[:, LEADING:], axis=1), np.linalg.norm(turned_others[:, LEADING:], axis=1))
        possible = bound + slack >= floor[:, None]
        if possible.mean() > 0.05:
            scores = np.where(possible, queries @ others.T, -np.inf)
        else:
            row, column = np.nonzero(possible)
            scores = np.full(possible.shape, -np.inf)
            scores[row, column] = np.einsum("ij,ij->i", queries[row], others[column])
        row, column = best_of(ids, np.where(scores >= floor[:, None], scores, -np.inf), other_ids, self.k)
        return ids[row], other_ids[column], scores[row, column]


def top_products(vectors: DataFrame, is_query: Column, k: int, vector: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score of the k best candidates of every query row but itself."""
    rows = _whole_numbers(vectors, vector)
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("dims")).first()
    dims = size.dims or 1
    longest = rows.orderBy(F.desc("length"), "vec_id").limit(LONGEST).select("vec_id", "v").toArrow()
    sample = _matrix(rows.sample(min(1.0, ROTATION_ROWS / max(1, size.n)), seed=3).select("v").toArrow().column("v"), dims)
    rotation = np.linalg.svd(sample.T @ sample)[0]
    searcher = Searcher(rotation, _matrix(longest.column("v"), dims), longest.column("vec_id").to_numpy(), k)
    shared = vectors.sparkSession.sparkContext.broadcast(searcher)

    groups = Groups.of(rows)
    candidates = candidate_blocks(rows, groups, dims)
    each_group = F.explode(F.sequence(F.lit(0).cast("long"), "last_group")).alias("group")
    queries = query_blocks(rows.where(is_query), groups, shared, dims).select("query_ids", "queries", "floors", each_group)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block, query_ids, query_block, floors in zip(*(batch.column(c) for c in ("ids", "block", "query_ids", "queries", "floors"))):
                own, own_ids = np.frombuffer(query_block.as_py()).reshape(-1, dims), np.frombuffer(query_ids.as_py(), np.int64)
                others, other_ids = np.frombuffer(block.as_py()).reshape(-1, dims), np.frombuffer(ids.as_py(), np.int64)
                found = shared.value.search(own_ids, own, np.frombuffer(floors.as_py()), other_ids, others)
                yield pa.record_batch([found[0], found[1], found[2].astype(np.int64)], ["query_id", "vec_id", "score"])

    pairs = candidates.join(queries, "group").select("ids", "block", "query_ids", "queries", "floors")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
