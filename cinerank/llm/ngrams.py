"""Hashed character trigrams of whole texts, as dense counts for small numpy models."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.textbatch import CHUNK_BYTES, Texts
from cinerank.session import scratch_location

ROWS_AT_ONCE = 256


@lru_cache(1)
def _letters() -> np.ndarray:
    """Codepoint to its lower-case letter; a space for anything but letters."""
    out = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        if not 0xD800 <= code < 0xE000 and (c := chr(code)).isalpha():
            low = c.lower()
            out[code] = ord(low) if len(low) == 1 else code
    return out


def trigrams(texts: Texts, dims: int, letters_only: bool = False) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first text, end text, counts of each text's trigrams in dims buckets), some texts at a time.

    Every text has a space put before and after it. letters_only: lower-case letters; everything
    else counts as a space, and three spaces in a row don't count. dims is a power of two."""
    for first in range(0, len(texts), ROWS_AT_ONCE):
        end = min(first + ROWS_AT_ONCE, len(texts))
        offsets = texts.offsets[first : end + 1]
        data = np.insert(texts.data[offsets[0] : offsets[-1]], np.repeat(offsets - offsets[0], 2)[1:-1], 32)
        spaced = Texts(data, offsets - offsets[0] + 2 * np.arange(end - first + 1))
        yield first, end, sum(_count(part, dims, letters_only) for part in _blocks(spaced))


def _blocks(texts: Texts) -> Iterator[Texts]:
    """The texts as they are, or one long text in blocks, each with the last two characters before it."""
    if not texts.long:
        yield texts
        return
    begins = np.flatnonzero((texts.data & 0xC0) != 0x80)
    step = CHUNK_BYTES // 4
    for first in range(0, len(begins), step):
        start, end = begins[max(0, first - 2)], begins[first + step] if first + step < len(begins) else len(texts.data)
        yield Texts(texts.data[start:end], np.clip(texts.offsets, start, end) - start)


def _count(texts: Texts, dims: int, letters_only: bool) -> np.ndarray:
    shift = np.uint32(33 - dims.bit_length())
    code = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    if letters_only:
        code = _letters()[code]
    begins = np.cumsum(np.r_[0, (texts.data & 0xC0) != 0x80])[texts.offsets]
    owner = np.repeat(np.arange(len(texts)), np.diff(begins))
    mixed = code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA6B) ^ code[2:] * np.uint32(0xC2B2AE35)
    bucket = (mixed * np.uint32(0x27D4EB2F) >> shift).astype(np.int64)
    same = owner[: len(bucket)] == owner[2 : len(bucket) + 2]
    if letters_only:
        same &= (code[:-2] != 32) | (code[1:-1] != 32) | (code[2:] != 32)
    counts = np.bincount((owner[: len(bucket)] * dims + bucket)[same], minlength=len(texts) * dims)
    return counts.reshape(-1, dims)


def sample_of_each(labelled: DataFrame, kind: str, rows: int) -> DataFrame:
    """About this many rows of each kind at most, so that rare kinds are learned too, and `share`:
    the part of its kind that was drawn. The same rows on every run."""
    shares = labelled.groupBy(kind).agg(F.least(F.lit(1.0), rows / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    return labelled.join(F.broadcast(shares), kind).where(place < F.col("share") * (1 << 40))


def stored_sample(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """The sampled rows with their documents' text, stored so that several passes read only them.

    The sample is bounded, so it goes to the documents and no text is shuffled."""
    spark = docs.sparkSession
    path = scratch_location(spark, "sample")
    docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").write.parquet(path)
    return spark.read.parquet(path)
