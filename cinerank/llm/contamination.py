"""Finding and removing benchmark passages in a corpus, with built-in functions only.

Benchmark items are cut into windows of some consecutive words. Wherever a document holds a window of
ten words, one of its own blocks of five words, taken at every sixth word, lies inside that window. So
only these blocks are looked up in the set of all blocks of the benchmark, which is sent to every
executor while it is small (see BROADCAST_BYTES; a larger one is joined by shuffling). Documents with a
block in common are then searched window by window. Both lookups compare words, not hashes.
Overlapping hits are merged into spans, which are counted, or cut out of the text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.session import scratch_location

#: Words are made of a-z (A-Z count as these), digits and any characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A set of windows up to this size is sent whole to every executor.
BROADCAST_BYTES = 64 << 20
#: Long texts are cut into parts of so many words (and the rest of the last window) before windows are made.
PART_WORDS = 4096

#: Rows that are equal in id and text have equal results, so these two tell rows apart.
_ROW = ["doc_id", "text_hash"]


def words_of(text: Column | str) -> Column:
    lowered = F.translate(F.col(text) if isinstance(text, str) else text, UPPER, LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _runs(words: str, length: int, step: int = 1, count: Column | str = "size(words)") -> Column:
    """Rows (start, run): `length` consecutive words, joined by blanks, from every step-th place below count."""
    places = F.expr(f"if(size({words}) < {length}, array(), sequence(0, least({count}, size({words}) - {length} + 1) - 1, {step}))")
    run = lambda i: F.concat_ws(" ", *(F.get(words, i + k) for k in range(length)))
    return F.inline(F.transform(places, lambda i: F.struct(i.alias("start"), run(i).alias("run"))))


def _bounded(known: DataFrame) -> DataFrame:
    """The distinct runs of the benchmark, marked for broadcast if their measured size allows it."""
    size = known.agg(F.sum(F.length("run") + 32)).first()[0] or 0
    return F.broadcast(known) if size <= BROADCAST_BYTES else known


def item_windows(items: DataFrame, width: int = 10) -> DataFrame:
    """item_id, length and run of every window of every item. A shorter item is one window, an empty one none."""
    words = items.select("item_id", words_of("text").alias("words")).where("size(words) > 0")
    lengths = words.withColumn("length", F.least(F.size("words"), F.lit(width)))
    parts = [lengths.where(F.col("length") == n).select("item_id", "length", _runs("words", n)).drop("start") for n in range(1, width + 1)]
    return reduce(DataFrame.unionByName, parts).distinct()


def find_windows(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """doc_id, text_hash, start, length and run of each place where a document has one of the windows.

    windows: different ones, in a column `run`; lengths: the numbers of words they have."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = []
    for length in lengths:
        block = (length + 1) // 2
        these = windows.where(F.col("length") == length).select("run")
        blocks = these.select(F.split("run", " ").alias("words")).select(_runs("words", block)).select("run").distinct()
        near = texts.select(*_ROW, words_of("text").alias("words")).select(*_ROW, _runs("words", block, step=length + 1 - block))
        near = near.join(_bounded(blocks), "run", "left_semi").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
        searched = texts.join(near, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left_semi")
        words = searched.select(*_ROW, words_of("text").alias("words"))
        firsts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(PART_WORDS))
        parts = F.transform(firsts, lambda i: F.struct(i.alias("first"), F.slice("words", i + 1, PART_WORDS + length - 1).alias("part")))
        runs = words.select(*_ROW, F.inline(parts)).select(*_ROW, "first", _runs("part", length, count=str(PART_WORDS)))
        found.append(runs.join(_bounded(these), "run").select(*_ROW, (F.col("first") + F.col("start")).alias("start"), F.lit(length).alias("length"), "run"))
    return reduce(DataFrame.unionByName, found)


def _spans(hits: DataFrame) -> DataFrame:
    """doc_id, text_hash, start and end of each run of words that hits cover without a gap."""
    in_order = Window.partitionBy(*_ROW).orderBy("start", "end")
    hits = hits.select(*_ROW, "start", (F.col("start") + F.col("length")).alias("end"))
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > F.col("before"), F.lit(True)).cast("int")
    numbered = hits.withColumn("before", before).withColumn("span", F.sum(opens).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*_ROW, "span").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("span")


def benchmark_hits(docs: DataFrame, items: DataFrame, width: int = 10, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns of every document, with n_words, n_hit, spans and item_ids.

    A word is hit if it lies in a window of `width` words that an item has too; an item with fewer words
    counts if all of them occur in a row. n_hit: words hit; spans: their runs as (start, end), in order,
    counted in words; item_ids: the items met, sorted, as text. Null texts have no words. An item without an
    id counts for the words hit, but can't be named. Rows that are equal in doc_id and text each have the
    same result."""
    spark = docs.sparkSession
    folder = scratch_location(spark, "contamination")
    item_windows(items, width).write.parquet(f"{folder}/items")
    of_items = spark.read.parquet(f"{folder}/items")
    of_items.select("run", "length").distinct().write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())
    none = "doc_id long, text_hash long, start int, length int, run string"
    hits = find_windows(docs, windows, lengths) if lengths else spark.createDataFrame([], none)
    hits.write.parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")

    spans = _spans(hits).groupBy(*_ROW).agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"), F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    met = hits.select(*_ROW, "run").distinct().join(of_items.select("run", F.col("item_id").cast("string").alias("item")), "run")
    met = met.groupBy(*_ROW).agg(F.array_sort(F.collect_set("item")).alias("item_ids"))
    found = spans.join(met, (spans.doc_id.eqNullSafe(met.doc_id)) & (spans.text_hash == met.text_hash)).select(
        spans.doc_id.alias("_id"), spans.text_hash.alias("_hash"), F.struct("n_hit", "spans", "item_ids").alias("_found")
    )
    counted = docs.select(
        F.struct(*(docs[c] for c in keep)).alias("_kept"), F.col("doc_id").alias("_own_id"), F.xxhash64("text").alias("_own_hash"),
        F.greatest(F.size(F.array_remove(F.split("text", SEPARATORS), "")), F.lit(0)).cast("long").alias("_words"),
    )
    joined = counted.join(found, F.col("_own_id").eqNullSafe(F.col("_id")) & (F.col("_own_hash") == F.col("_hash")), "left")
    return joined.select(
        "_kept.*", F.col("_words").alias("n_words"), F.coalesce("_found.n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("_found.spans", F.expr("cast(array() as array<struct<start:int,end:int>>)")).alias("spans"),
        F.coalesce("_found.item_ids", F.expr("cast(array() as array<string>)")).alias("item_ids"),
    )


def without_benchmark(docs: DataFrame, items: DataFrame, width: int = 10, whole_documents: bool = False) -> DataFrame:
    """The documents without the passages that benchmark items share with them.

    Each word hit goes, with the separators behind it; a document may end up empty, but stays. With
    whole_documents, every document with a hit goes instead, and the others are untouched."""
    plain = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    found = benchmark_hits(plain, items, width, keep=("row", "text"))
    if whole_documents:
        return found.where("n_hit = 0").select("row.*")
    # Each word with the separators behind it; what stands before the first word is kept apart.
    tokens = F.split(F.regexp_replace("text", f"^{SEPARATORS}", ""), f"(?<={SEPARATORS[:-1]})(?!{SEPARATORS[:-1]})")
    lead = F.regexp_extract("text", f"^{SEPARATORS}", 0)
    # What stays lies between one span's end and the next one's start.
    ends = F.concat(F.array(F.lit(0)), "spans.end")
    starts = F.concat("spans.start", F.array(F.col("n_words").cast("int")))
    between = F.zip_with(ends, starts, lambda end, start: F.array_join(F.slice(F.col("tokens"), end + 1, start - end), ""))
    cut = found.withColumn("tokens", tokens).withColumn("left", F.concat(lead, F.array_join(between, "")))
    text = F.when(F.col("n_hit") > 0, F.col("left")).otherwise(F.col("text"))
    return cut.select(F.col("row").withField("text", text).alias("row")).select("row.*")
