"""Exact removal of long repeated strings with a sparse, range-partitioned suffix array.

A byte is removed when it lies in a string of `length` bytes that also starts anywhere else, in the
same text or another. All suffixes of a corpus are many times its size, so only suffixes at anchors
are sorted. The anchor of a window of `length` bytes is the place in it whose 32-byte hash is
smallest. It depends on the window's bytes alone, so two equal windows have the same anchor at the
same place, and comparing anchors finds every repeat.

1. Consecutive windows with one anchor form a segment. Segments whose anchor string is unique end
   here; equal segments repeat in full.
2. For the others, sampled splitters range-partition the suffixes by their leading bytes. Each
   bucket sorts the suffixes, and the texts leading up to them backwards, by multikey quicksort, and
   compares neighbours. Two windows are equal when they share enough bytes on both sides of the
   anchor.
3. An anchor string with too many different surroundings for one bucket crosses its boundaries:
   fingerprints of its windows are compared across all buckets.

Null and empty texts hold nothing to remove. Repeated rows are copies of each other. A row without an
id keeps its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.textbatch import CHUNK_BYTES, Texts, map_texts, runs, sorted_groups
from cinerank.session import scratch_location

ANCHOR_BYTES = 32
#: Suffixes that a bucket compares at once.
BUCKET_SUFFIXES = 8_000
#: Copies of a segment from which it counts as frequent.
FREQUENT = 1_000

KEY = ("doc_id", "text_key")
SAME = ["core", "lead", "print_a", "print_b"]


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a fingerprint of the text, which tells apart rows that share an id."""
    return docs.withColumn("text_key", F.xxhash64("text"))


def segments(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, anchor, hash of the anchor string) of every segment.

    A long text is cut into blocks that overlap, so that each window lies in one; a cut ends a segment."""
    if texts.long:
        parts = []
        for begin in range(0, len(texts.data) - length + 1, CHUNK_BYTES):
            end = min(begin + CHUNK_BYTES + length - 1, len(texts.data))
            start, windows, anchor, core = segments(Texts(texts.data[begin:end], np.clip(texts.offsets, begin, end) - begin), length)
            parts.append((start + begin, windows, anchor + begin, core))
        return tuple(map(np.concatenate, zip(*parts)))
    size = len(texts.data)
    none = np.zeros(0, np.int64)
    if size < length:
        return none, none, none, none
    at = np.arange(size - ANCHOR_BYTES + 1)
    core = texts.hash_spans(at, at + ANCHOR_BYTES)
    low = np.uint64((1 << size.bit_length()) - 1)
    least = core & ~low | at.astype(np.uint64)
    width, reach = 1, length - ANCHOR_BYTES + 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = reach - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    inside = np.flatnonzero(np.repeat(texts.offsets[1:], texts.lengths)[: len(least)] - np.arange(len(least)) >= length)
    anchor = (least[inside] & low).astype(np.int64)
    first = runs(anchor)
    return inside[first], np.diff(np.r_[first, len(anchor)]), anchor[first], core[anchor[first]].view(np.int64)


def find_segments(docs: DataFrame, length: int) -> DataFrame:
    """One row per segment: its place, its anchor string's hash and a fingerprint of all its bytes."""

    def find(rows: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        start, windows, anchor, core = segments(texts, length)
        owner, data = texts.owner(start), memoryview(texts.data)
        prints = np.frombuffer(b"".join([xxhash.xxh3_128_digest(data[s:e]) for s, e in zip(start.tolist(), (start + windows - 1 + length).tolist())]), np.int64).reshape(-1, 2)
        ids = rows.select([1, 2]).take(pa.array(owner)) if len(owner) else rows.select([1, 2]).slice(0, 0)
        columns = [*ids.columns, start - texts.offsets[owner], windows, core, anchor - start, prints[:, 0].copy(), prints[:, 1].copy()]
        return pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [*KEY, "start", "windows", *SAME])

    return map_texts(docs, find, "doc_id long, text_key long, start long, windows long, core long, lead long, print_a long, print_b long", keep=KEY)


def repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """The hashes of anchor strings that more than one segment has."""

    def find(_: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        return pa.record_batch([pa.array(segments(texts, length)[3])], ["core"])

    return map_texts(docs, find, "core long").groupBy("core").count().where("count > 1").select("core")


def multikey_order(rows: np.ndarray) -> np.ndarray:
    """Order of equally long byte strings by multikey quicksort: sort by eight bytes at a time, and
    go on only with strings that are still tied."""
    words = rows.view(">u8")
    order, tie = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    tied = np.arange(len(rows))
    for depth in range(words.shape[1]):
        key = words[order[tied], depth].astype(np.uint64)
        by = np.lexsort((key, tie[tied]))
        order[tied], key, group = order[tied][by], key[by], tie[tied]
        new = np.ones(len(tied), bool)
        new[1:] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        first = np.flatnonzero(new)
        sizes = np.diff(np.r_[first, len(tied)])
        tie[tied] = np.repeat(tied[first], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        if len(tied) < 2:
            break
    return order


def shared_with_previous(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many leading bytes each string, in order, shares with the one before it."""
    differ = rows[order[1:]] != rows[order[:-1]]
    return np.r_[0, np.where(differ.any(1), differ.argmax(1), rows.shape[1])]


def repeated_offsets(contexts: list[bytes], lead: np.ndarray, windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each segment, the least and greatest distance from a repeated window's start to the
    anchor; least > greatest if none repeats."""
    n, before = len(contexts), length - ANCHOR_BYTES
    ahead = np.zeros((n, -(-length // 8) * 8), np.uint8)
    back = np.zeros((n, -(-before // 8) * 8), np.uint8)
    for i, (text, a) in enumerate(zip(contexts, lead.tolist())):
        data = np.frombuffer(text, np.uint8)
        right = data[a : a + length]
        ahead[i, : len(right)] = right
        back[i, :a] = data[:a][::-1]
    sorted_ahead, sorted_back = multikey_order(ahead), multikey_order(back)
    shared_ahead, shared_back = shared_with_previous(ahead, sorted_ahead), shared_with_previous(back, sorted_back)
    least, greatest = np.full(n, length), np.full(n, -1)
    run_ahead, run_back = np.empty(n, np.int64), np.empty(n, np.int64)
    for offset in range(int((lead - windows + 1).min()), int(lead.max()) + 1):
        run_ahead[sorted_ahead] = np.cumsum(shared_ahead < length - offset)
        run_back[sorted_back] = np.cumsum(shared_back < offset) if offset else 0
        here = np.flatnonzero((lead >= offset) & (lead - windows < offset))
        if not len(here):
            continue
        key = run_ahead[here] * (n + 1) + run_back[here]
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        twice = here[order[np.r_[False, same] | np.r_[same, False]]]
        least[twice] = np.minimum(least[twice], offset)
        greatest[twice] = offset
    return least, greatest


SPAN = "doc_id long, text_key long, first long, end long"


def compare_in_buckets(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated spans around anchors whose surroundings differ, from sorted buckets of suffixes."""

    def spans(group: list[pa.Table]) -> pa.RecordBatch:
        rows = pa.concat_tables(group).combine_chunks()
        lead, windows, start = (rows.column(c).to_numpy() for c in ("lead", "windows", "start"))
        least, greatest = repeated_offsets(rows.column("context").to_pylist(), lead, windows, length)
        found = np.flatnonzero(greatest >= 0)
        ids = rows.select(list(KEY)).take(pa.array(found)).combine_chunks()
        anchor = (start + lead)[found]
        columns = [*(c.combine_chunks() for c in ids.columns), pa.array(anchor - greatest[found]), pa.array(anchor - least[found] + length)]
        return pa.record_batch(columns, [*KEY, "first", "end"])

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for group in sorted_groups(batches, ["core"]):
            if held and sum(map(len, held)) + len(group) > BUCKET_SUFFIXES:
                yield spans(held)
                held = []
            held.append(group)
        if held:
            yield spans(held)

    return contexts.repartitionByRange("leading").sortWithinPartitions("leading", "core").drop("leading").mapInArrow(over, SPAN)


def compare_across_buckets(contexts: DataFrame, length: int) -> DataFrame:
    """The same for anchor strings with too many surroundings for one bucket: count the
    fingerprints of their windows over all tasks."""
    place = [*KEY, "start", "lead"]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                counts = rows.column("windows").to_numpy()
                prints = b"".join(xxhash.xxh3_128_digest(text[w : w + length]) for text, n in zip(rows.column("context").to_pylist(), counts.tolist()) for w in range(n))
                owner = pa.array(np.repeat(np.arange(len(counts)), counts))
                step = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                ids = rows.select(place).take(owner)
                pair = np.frombuffer(prints, np.int64).reshape(-1, 2)
                yield pa.record_batch([*ids.columns, pa.array(step), pa.array(pair[:, 0].copy()), pa.array(pair[:, 1].copy())], [*place, "step", "print_a", "print_b"])

    every = contexts.select(*place, "windows", "context").mapInArrow(windows, "doc_id long, text_key long, start long, lead long, step long, print_a long, print_b long")
    twice = every.groupBy("print_a", "print_b").count().where("count > 1").drop("count")
    found = every.join(twice, ["print_a", "print_b"]).groupBy(*place).agg(F.min("step").alias("low"), F.max("step").alias("high"))
    return found.select(*KEY, (F.col("start") + F.col("low")).alias("first"), (F.col("start") + F.col("high") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, text_key and the spans [first, end) of bytes that repeat elsewhere, one row per text
    that has any. Spans may overlap."""
    spark, folder = docs.sparkSession, scratch_location(docs.sparkSession, "suffixes")
    docs = _keyed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    # Segments are found twice: storing them all would take more room than the texts. The anchors are
    # stored, so that the join deals both sides anew and can split one that a third of all texts share.
    repeated_anchors(docs, length).write.parquet(f"{folder}/cores")
    find_segments(docs, length).join(spark.read.parquet(f"{folder}/cores"), "core").write.parquet(f"{folder}/repeated")
    found = spark.read.parquet(f"{folder}/repeated")

    kinds = found.groupBy(*SAME).agg(F.count("*").alias("copies"), F.min(F.struct(*KEY, "start", "windows")).alias("sample"))
    kinds.write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")
    # Few segments can be frequent, so as a rule Spark sends these to the copies instead of gathering
    # the copies of each in one task.
    kinds.where(F.col("copies") >= FREQUENT).select(*SAME).write.parquet(f"{folder}/frequent")
    frequent = spark.read.parquet(f"{folder}/frequent")
    others = found.join(frequent, SAME, "left_anti").join(kinds.where((F.col("copies") > 1) & (F.col("copies") < FREQUENT)).select(*SAME), SAME)
    whole = found.join(frequent, SAME).unionByName(others)
    whole = whole.select(*KEY, F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1 + length).alias("end"))

    mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = kinds.join(mixed, "core").select("core", "kinds", "lead", "sample.*")
    wanted = wanted.groupBy(*KEY).agg(F.collect_list(F.struct("core", "kinds", "lead", "start", "windows")).alias("segments"))
    piece = F.col("segment")
    begin = piece["start"].cast("int") + 1
    contexts = (
        docs.join(wanted, list(KEY)).select(*KEY, F.encode("text", "UTF-8").alias("data"), F.explode("segments").alias("segment"))
        .select(
            *KEY, "segment.*",
            F.substring("data", begin, (piece["windows"] - 1 + length).cast("int")).alias("context"),
            F.substring("data", begin + piece["lead"].cast("int"), F.lit(ANCHOR_BYTES)).alias("leading"),
        )
    )
    contexts.write.parquet(f"{folder}/contexts")
    contexts = spark.read.parquet(f"{folder}/contexts")
    partly = compare_in_buckets(contexts.where(F.col("kinds") <= BUCKET_SUFFIXES), length)
    across = compare_across_buckets(contexts.where(F.col("kinds") > BUCKET_SUFFIXES), length)
    spans = whole.unionByName(partly).unionByName(across)
    return spans.groupBy(*KEY).agg(F.collect_list(F.struct("first", "end")).alias("spans"))


def merge_spans(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join spans that overlap or touch."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(end[order]) if len(end) else end
    new = np.ones(len(first), bool)
    new[1:] = first[1:] > reach[:-1]
    return first[new], reach[np.r_[new[1:], True]] if len(first) else reach


def wordy_passages(data: bytes, first: np.ndarray, end: np.ndarray, length: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The passages of least_words whole words or more, all of whose strings of `length` bytes repeat.

    Repeats that only touch, or overlap by less than a string, are passages of their own."""
    first, end = merge_spans(first, end - length + 1)
    end = end + length - 1
    starts, ends = Texts(np.frombuffer(data, np.uint8), np.array([0, len(data)])).words
    wordy = np.searchsorted(ends, end, "right") - np.searchsorted(starts, first) >= least_words
    return first[wordy], end[wordy]


def whole_characters(data: bytes, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans, widened so that none begins or ends within a character."""
    inside = np.r_[(np.frombuffer(data, np.uint8) & 0xC0) == 0x80, False]
    for _ in range(3):
        first, end = first - inside[first], end + inside[end]
    return first, end


def without_repeats(
    docs: DataFrame, length: int = 400, keep: tuple[str, ...] = ("doc_id",), least_words: int = 0, characters: bool = False
) -> DataFrame:
    """The kept columns, left (the remaining bytes), n_bytes, n_removed and n_spans of every document.

    least_words: repeated passages of fewer words stay. characters: a character that is cut goes whole."""
    counts = ["n_bytes", "n_removed", "n_spans"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(0), batch.column(1)):
                data = (text.as_py() or "").encode()
                pairs = np.array([(s["first"], s["end"]) for s in spans.as_py() or ()], np.int64).reshape(-1, 2)
                first, end = pairs[:, 0], pairs[:, 1]
                if least_words and len(pairs):
                    first, end = wordy_passages(data, first, end, length, least_words)
                if characters:
                    first, end = whole_characters(data, first, end)
                first, end = merge_spans(first, end)
                rest = b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*first.tolist(), len(data)]))
                out.append((rest, len(data), len(data) - len(rest), len(first)))
            left, *numbers = zip(*out) if out else ((), (), (), ())
            yield pa.record_batch([*batch.columns[2:], pa.array(left, pa.binary()), *(pa.array(n, pa.int64()) for n in numbers)], [*keep, "left", *counts])

    places = repeated_spans(docs, length).select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), F.col("spans").alias("_spans"))
    own_place = (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_key"))
    schema = docs.select(*keep).schema.add("left", "binary")
    for name in counts:
        schema = schema.add(name, "long")
    return docs.join(places, own_place, "left").select("text", "_spans", *(docs[c] for c in keep)).mapInArrow(cut, schema)
