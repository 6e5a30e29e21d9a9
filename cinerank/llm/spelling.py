"""Grouping of spelling variants: words one letter apart, each led to the commoner form.

Two words that differ by one edit agree in at least half of their letters on one side of it. So the
vocabulary is dealt into parts whose words begin alike, and again into parts whose words end alike.
In a part, what is left of the words is scanned as one sorted list: a row of the edit matrix that
belongs to a common prefix is worked out once for all words behind it, only the three cells of a row
that can hold at most one edit are kept, and a range whose prefix has two edits is skipped whole.

No part is larger than PART_WORDS: a larger one is dealt again by more letters on either side.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.tokens import LOWER_ASCII, pieces
from cinerank.session import scratch_location

#: Letters are A-Z and the range that holds the accented letters of western Europe.
WORD = re.compile("[a-zÀ-ÿ]+")
_LETTERS_ONLY = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in LOWER_ASCII)

PART_WORDS = 20_000
WORDS_AT_ONCE = 50_000
QUERIES_AT_ONCE = 10_000
COUNTED_AT_ONCE = 300_000


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n, its occurrences in all texts. Only A-Z are lower-cased. Null texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for piece in pieces((text.as_py() or "").encode("utf-8", "replace").translate(_LETTERS_ONLY)):
                    seen.update(WORD.findall(piece.decode()))
                if len(seen) > COUNTED_AT_ONCE:
                    yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.string()), "n": pa.array(list(seen.values()), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _dealt(rows: DataFrame) -> DataFrame:
    """Deal words to parts by half of the letters in which they may still differ, from either side.

    size: length of the shorter words of a part, the others have one letter more; head, tail: how many
    letters the words of a part share at either end."""
    half = F.expr("(size - head - tail) div 2")
    sides = F.explode(F.array(F.struct((F.col("head") + half).alias("head"), "tail"), F.struct("head", (F.col("tail") + half).alias("tail"))))
    dealt = rows.select("word", "n", "size", sides.alias("side")).select("word", "n", "size", "side.head", "side.tail")
    begins, ends = F.expr("left(word, head)"), F.expr("right(word, tail)")
    return dealt.withColumn("part", F.concat_ws(" ", "size", "head", "tail", begins, ends))


def _parts(words: DataFrame, folder: str) -> DataFrame:
    """Every word in all parts where it can meet a word that is one edit away."""
    length = F.length("word")
    sizes = F.explode(F.array(length, length - 1)).alias("size")
    rows = _dealt(words.select("word", "n", sizes).withColumns({"head": F.lit(0), "tail": F.lit(0)}))
    finished, step = [], 0
    while True:
        rows.write.parquet(f"{folder}/{step}")
        rows = words.sparkSession.read.parquet(f"{folder}/{step}")
        large = rows.where("size - head - tail > 1").groupBy("part").count().where(F.col("count") > PART_WORDS).select("part")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, finished, rows)
        finished.append(rows.join(large, "part", "left_anti"))
        rows, step = _dealt(rows.join(large, "part", "left_semi")), step + 1


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by part, some whole parts at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(len(b) for b in held) >= WORDS_AT_ONCE:
            table = pa.Table.from_batches(held)
            starts = np.flatnonzero(_changes(table["part"]))
            yield table.slice(0, starts[-1])
            held = table.slice(starts[-1]).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _changes(column: pa.ChunkedArray) -> np.ndarray:
    """Where a value differs from the one before it; the first always does."""
    return np.r_[[True] * min(1, len(column)), pc.not_equal(column[1:], column[:-1]).to_numpy()]


def _letters(words: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All code points, one word after the other, and where each word begins."""
    lengths = pc.utf8_length(words).to_numpy()
    text = "".join(words.to_pylist())
    return np.frombuffer(text.encode("utf-32-le"), np.uint32), np.r_[0, np.cumsum(lengths)]


def _common_prefixes(points: np.ndarray, begin: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Letters that each word shares with the one before it; -1 for the first of a part."""
    lcp = np.where(first, -1, 0)
    open_ = np.flatnonzero(~first)
    depth = 0
    while len(open_):
        open_ = open_[(length[open_] > depth) & (length[open_ - 1] > depth)]
        open_ = open_[points[begin[open_] + depth] == points[begin[open_ - 1] + depth]]
        depth += 1
        lcp[open_] = depth
    return lcp


def one_edit_apart(words: pa.ChunkedArray, first: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query row, other row) of words in one part that are exactly one edit apart.

    words: sorted within each part; first: True where a part begins; queries: rows to search for, whose
    words are as long as the others of their part or one letter shorter."""
    points, begin = _letters(words)
    length, begin = np.diff(begin), begin[:-1]
    lcp = _common_prefixes(points, begin, length, first)
    part_starts = np.r_[np.flatnonzero(first), len(first)]
    # Ranges of words that share depth + 1 letters start at `nodes`; `cuts` end them.
    levels = []
    for depth in range(int(length.max(initial=0))):
        cuts = np.flatnonzero(lcp <= depth)
        nodes = cuts[length[cuts] > depth]
        levels.append((nodes, np.r_[cuts, len(first)][np.searchsorted(cuts, nodes, "right")]))
    found = []
    for block in range(0, len(queries), QUERIES_AT_ONCE):
        query = queries[block : block + QUERIES_AT_ONCE]
        part = np.searchsorted(part_starts, query, "right")
        low, high = part_starts[part - 1], part_starts[part]
        # Edits between the shared prefix and the query's first depth - 1, depth and depth + 1 letters.
        short, even, long_ = np.full(len(query), 2, np.int8), np.zeros(len(query), np.int8), np.ones(len(query), np.int8)
        for depth, (nodes, ends) in enumerate(levels):
            start = np.searchsorted(nodes, low)
            count = np.searchsorted(nodes, high) - start
            row = np.repeat(np.arange(len(query)), count)
            node = np.arange(len(row)) + np.repeat(start - np.cumsum(count) + count, count)
            low, high, query = nodes[node], ends[node], query[row]
            letter = points[begin[low] + depth]

            def differs(place: int) -> np.ndarray:
                at = np.minimum(begin[query] + max(place, 0), len(points) - 1)
                return (points[at] != letter) | (length[query] <= place)

            old_short, old_even, old_long = short[row], even[row], long_[row]
            short = np.minimum(old_short + differs(depth - 1), old_even + 1)
            even = np.minimum(np.minimum(old_even + differs(depth), old_long + 1), short + 1)
            long_ = np.minimum(old_long + differs(depth + 1), even + 1)
            ended = length[low] == depth + 1
            edits = np.where(length[query] == depth, short, np.where(length[query] == depth + 1, even, 2))
            hit = ended & (edits == 1)
            found.append((query[hit], low[hit]))
            low = low + ended
            alive = (np.minimum(np.minimum(short, even), long_) <= 1) & (low < high)
            low, high, query = low[alive], high[alive], query[alive]
            short, even, long_ = short[alive].astype(np.int8), even[alive].astype(np.int8), long_[alive].astype(np.int8)
            if not len(query):
                break
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n for all pairs of distinct words (word, n) exactly one edit apart, both ways round."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_parts(batches):
            queries = np.flatnonzero(pc.equal(pc.utf8_length(table["word"]), table["size"]).to_numpy())
            query, other = one_edit_apart(table["middle"], _changes(table["part"]), queries)
            # Words of equal length find each other; a longer one is only found.
            back = table["size"].to_numpy()[other] < pc.utf8_length(table["word"]).to_numpy()[other]
            word, near = np.r_[query, other[back]], np.r_[other, query[back]]
            out = pa.table({"word": table["word"].take(word), "near": table["word"].take(near), "near_n": table["n"].take(near)})
            yield from out.combine_chunks().to_batches(max_chunksize=WORDS_AT_ONCE)

    middle = F.expr("substring(word, head + 1, length(word) - head - tail)").alias("middle")
    parts = _parts(words, scratch_location(words.sparkSession, "spelling-parts")).select("part", middle, "word", "n", "size")
    sorted_parts = parts.repartition("part").sortWithinPartitions("part", "middle")
    # A pair that agrees on both sides of its edit meets in more than one part.
    return sorted_parts.mapInArrow(scan, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """word and root, the last of its forms, for words that have one. Each step doubles the way looked ahead."""
    spark = forms.sparkSession
    links, step = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        links.write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = links.join(onward, "root", "left")
        if ahead.where("next is not null").isEmpty():
            return links
        links, step = ahead.select("word", F.coalesce("next", "root").alias("root")), step + 1


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every word of at least so many letters and occurrences, with the form it is a variant of.

    form: of the words one letter away the commonest (of equals the first in code-point order), if it is at
    least ratio times as common; else null. root: where following the forms ends, the word itself if it has
    none. n, form_n: occurrences; n_near: words one letter away. No texts or no such words give no rows."""
    spark = docs.sparkSession
    folder = scratch_location(spark, "spelling")
    word_counts(docs).where((F.col("n") >= least_count) & (F.length("word") >= least_letters)).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    leads = -F.col("best.less") >= ratio * F.col("n")
    words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, -F.col("best.less")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _roots(forms, f"{folder}/roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
