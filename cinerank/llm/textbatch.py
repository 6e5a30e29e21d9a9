"""Texts of an Arrow batch as one byte array, with word, line and span hashes over it.

Operators that must look at every byte of every text do so here, a few megabytes at a time, with
array operations instead of a Python loop per word. A null text counts as empty.

Spark keeps its Python processes, so what they hold adds up over a job. Chunks are small enough that the
arrays over them don't matter, and a text of many chunks is worked off in blocks of that size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK_BYTES = 512 << 10

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
IS_WORD_BYTE = np.ones(256, bool)
IS_WORD_BYTE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


@lru_cache(2)
def _powers_of(base: int) -> np.ndarray:
    """Powers for every place of the longest array that is hashed at once."""
    steps = np.full(2 * CHUNK_BYTES + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def runs(sorted_values: np.ndarray) -> np.ndarray:
    """Start of each run of equal values."""
    if not len(sorted_values):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1]])


@dataclass
class Texts:
    """Some texts, one after the other in `data`; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lowered(self) -> Texts:
        """With A-Z in lower case."""
        return Texts(LOWER_ASCII[self.data], self.offsets)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending positions lie in each text."""
        return np.diff(np.searchsorted(positions, self.offsets))

    @property
    def long(self) -> bool:
        """Whether one text is so long that it has to be worked off in blocks."""
        return len(self.data) > 2 * CHUNK_BYTES

    @cached_property
    def _prefix(self) -> np.ndarray:
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _powers_of(_MULTIPLIER)[: len(self.data)], out=out[1:])
        return out

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of the bytes of each span; equal bytes give equal hashes.

        In a long text, neither starts nor ends may descend."""
        if not self.long:
            return mix((self._prefix[ends] - self._prefix[starts]) * _powers_of(_INVERSE)[starts] + (ends - starts).astype(np.uint64))
        out, first = np.empty(len(starts), np.uint64), 0
        while first < len(starts):
            begin = int(starts[first])
            last = max(first + 1, int(np.searchsorted(ends, begin + CHUNK_BYTES, "right")))
            end = int(ends[last - 1])
            if end - begin <= 2 * CHUNK_BYTES:
                block = Texts(self.data[begin:end], np.array([0, end - begin]))
                out[first:last] = block.hash_spans(starts[first:last] - begin, ends[first:last] - begin)
            else:
                out[first] = self._hash_long(begin, end)
            first = last
        return out

    def _hash_long(self, start: int, end: int) -> np.uint64:
        total = end - start
        for at in range(start, end, CHUNK_BYTES):
            values = _BYTE_VALUES[self.data[at : min(at + CHUNK_BYTES, end)]]
            total += int((values * _powers_of(_MULTIPLIER)[: len(values)]).sum()) * pow(_MULTIPLIER, at - start, 1 << 64)
        return mix(np.array([total % (1 << 64)], np.uint64))[0]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every maximal run of non-blank bytes."""
        inside = np.r_[False, IS_WORD_BYTE[self.data], False]
        cut = np.zeros(len(self.data) + 1, bool)
        cut[self.offsets] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
        return starts, ends


def split(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into (first row, end row, texts) of about chunk_bytes each.

    Texts are never cut: a longer one makes a chunk of its own."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        yield first, end, Texts(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
        first = end


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches that are sorted by whole-number keys."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        columns = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], 1)
        cuts = np.r_[0, np.flatnonzero((columns[1:] != columns[:-1]).any(1)) + 1, len(columns)] if len(columns) else [0]
        for first, end in zip(cuts[:-1], cuts[1:]):
            key = columns[first].tolist()
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(first, end - first))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def map_texts(
    df: DataFrame, fn: Callable[[pa.RecordBatch, Texts], pa.RecordBatch | None], schema: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Apply fn to (kept columns, texts) of every chunk of the table; fn returns rows of the schema."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in split(batch.column(0)):
                out = fn(batch.slice(first, end - first), texts)
                if out is not None:
                    yield out

    return df.select(df[text].alias("_text"), *(df[c] for c in keep)).mapInArrow(over, schema)
