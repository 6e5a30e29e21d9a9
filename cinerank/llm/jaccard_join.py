"""Exact near-duplicate groups: a metric-space join of documents under Jaccard distance.

A document is the set of its distinct word shingles. Two documents link when their sets' similarity
reaches a threshold; groups are the connected components of these links. No link between different
sets is lost, and equal sets are joined once.

1. *Regions.* Unrelated documents all lie at distance 1 from each other, where the triangle
   inequality excludes nothing. So the first pivots are single shingles: two sets within the radius
   share at least one of the few shingles that come first in a fixed order (most frequent last).
   Every such shingle is a region, named by its smallest member; regions with the same pivot merge.
2. *Profiles.* Counts of a set's shingles in some hundred parts of all shingles bound the difference of two
   sets from below. Members without any possible partner leave their region, before texts move.
3. *Recursion.* Inside a region, distant pivots create Voronoi cells. A set also enters the cell of
   another pivot when that one is at most twice the radius farther than its own (triangle
   inequality). Cells are joined the same way until they are small or stop shrinking, then exactly.
   A region sends on the links that connect its members, never all pairs.

A region of many members is never in one task. All its sets are compared with that of its smallest
member first. Those that link to it are connected already, so only the others still have to meet
every set. Sets that don't fit a task are cut into blocks, and pairs of blocks are joined.

Null and blank texts have an empty set and link with nothing. Repeated rows are copies. A row without
an id gets the group of its copies, or none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.graph import connected_components
from cinerank.llm.textbatch import Texts, map_texts, mix, runs, sorted_groups
from cinerank.session import scratch_location

#: Parts of all shingles that a profile counts; sets of LONG shingles or more have the finer one too.
PARTS, LONG, FINE_PARTS = 256, 4096, 2048
#: Documents sampled to learn which shingles are frequent, and how many of these to put last. They
#: only set the order of the shingles: the result is the same for any order.
ORDER_SAMPLE, ORDER_SHINGLES = 20_000, 100_000
#: Shingles of a region's sets that a task holds at once.
BLOCK_SHINGLES = 1_500_000
#: Members up to which a region's profiles are compared in one task.
REGION_MEMBERS = 4_000
#: Shingles of all regions' smallest members up to which these sets go to every executor.
SENT_SHINGLES = 1_000_000
#: Bits of the id bitmap, 32 in a row of it: at most 262,144 small rows go to every executor.
BITMAP_BITS = 1 << 23


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of the distinct shingles, text by text, in ascending order; number per text).

    A text of fewer words than width is one shingle; a text without words has none."""
    low = texts.lowered()
    starts, ends = low.words
    word = low.hash_spans(starts, ends)
    first = np.searchsorted(starts, low.offsets)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint16 if len(texts) < 1 << 16 else np.int64), np.diff(first))
    hashes, owners = [], []
    for size in range(1, width + 1):
        if size == width:
            at = np.flatnonzero(owner[: len(owner) - width + 1] == owner[width - 1 :]) if len(owner) >= width else np.zeros(0, int)
        else:
            at = first[:-1][np.diff(first) == size]
        code = np.full(len(at), size, np.uint64)
        for k in range(size):
            code = mix(code + word[at + k])
        hashes.append(code)
        owners.append(owner[at])
    code, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(code)
    order = order[np.argsort(owner[order], kind="stable")]
    code, owner = code[order], owner[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
    return code[new], np.bincount(owner[new], minlength=len(texts))


def least_shared(size: np.ndarray, percent: int) -> np.ndarray:
    """Fewest shingles that a set of this size shares with any set it links to."""
    return -(-size * percent // 100)


def frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """The most frequent shingles of a sample of documents, rarest first; at most ORDER_SHINGLES."""

    def shingles(_: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        return pa.record_batch([pa.array(shingle_sets(texts, width)[0].view(np.int64))], ["shingle"])

    share = min(1.0, ORDER_SAMPLE / max(1, docs.count()))
    counts = map_texts(docs.sample(share, seed=5), shingles, "shingle long").groupBy("shingle").count().where("count > 2")
    top = counts.orderBy(F.desc("count"), "shingle").limit(ORDER_SHINGLES).toArrow()
    return top.column("shingle").to_numpy().view(np.uint64)[::-1]


def signatures(docs: DataFrame, width: int, percent: int, last: np.ndarray) -> DataFrame:
    """Per document: the size of its set, a fingerprint and a profile of it, and the shingles that
    come first in the order, of which any linked set shares one."""
    by_hash = np.argsort(last)
    last_sorted = last[by_hash]

    def sign(rows: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        code, size = shingle_sets(texts, width)
        ends = np.cumsum(size)
        owner = np.repeat(np.arange(len(texts), dtype=np.uint16 if len(texts) < 1 << 16 else np.int64), size)
        sums = [np.r_[np.uint64(0), np.cumsum(mix(code ^ np.uint64(salt)))] for salt in (1, 2)]
        prints = [(x[ends] - x[ends - size]).view(np.int64) for x in sums]
        part = (code & np.uint64(FINE_PARTS - 1)).astype(np.int64)
        coarse = np.minimum(np.bincount(owner.astype(np.int64) * PARTS + part % PARTS, minlength=len(texts) * PARTS), 255).astype(np.uint8)
        profile = [row.tobytes() for row in coarse.reshape(-1, PARTS)]
        for i in np.flatnonzero(size >= LONG).tolist():
            profile[i] = np.minimum(np.bincount(part[ends[i] - size[i] : ends[i]], minlength=FINE_PARTS), 255).astype(np.uint8).tobytes()
        rank = code >> np.uint64(1)
        if len(last):
            at = np.minimum(np.searchsorted(last_sorted, code), len(last) - 1)
            rank = np.where(last_sorted[at] == code, np.uint64(1 << 63) + by_hash[at].astype(np.uint64), rank)
        order = np.argsort(rank)
        order = order[np.argsort(owner[order], kind="stable")]
        leading = np.where(size > 0, size - least_shared(size, percent) + 1, 0)
        chosen = np.arange(len(code)) - np.repeat(ends - size, size) < np.repeat(leading, size)
        columns = [
            rows.column(1),
            pa.array(size, pa.int64()),
            *map(pa.array, prints),
            pa.array(profile, pa.binary()),
            pa.ListArray.from_arrays(np.r_[0, np.cumsum(leading)].astype(np.int32), code[order][chosen].view(np.int64)),
        ]
        return pa.record_batch(columns, ["doc_id", "n_shingles", "print_a", "print_b", "profile", "leading"])

    return map_texts(docs, sign, "doc_id long, n_shingles long, print_a long, print_b long, profile binary, leading array<long>")


def possible_partners(size: np.ndarray, profiles: list[bytes], percent: int) -> np.ndarray:
    """Which sets may link to another one of them, judged by sizes and profiles."""
    order = np.argsort(size, kind="stable")
    size = size[order]
    profiles = [np.frombuffer(profiles[i], np.uint8) for i in order.tolist()]
    first_long = int(np.searchsorted(size, LONG))
    fine = np.array(profiles[first_long:], np.int16).reshape(-1, FINE_PARTS)
    coarse = np.concatenate([np.array(profiles[:first_long], np.int16).reshape(-1, PARTS), fine.reshape(-1, FINE_PARTS // PARTS, PARTS).sum(1)])
    found = np.zeros(len(size), bool)
    last = np.searchsorted(size, size * 100 // percent, "right")
    for i in np.flatnonzero(last > np.arange(1, len(size) + 1)).tolist():
        # No later set is smaller, so a long one is compared with long ones only.
        profile, skip = (fine, first_long) if i >= first_long else (coarse, 0)
        apart = np.abs(profile[i + 1 - skip : last[i] - skip] - profile[i - skip]).sum(1, dtype=np.int64)
        near = apart * (100 + percent) <= (100 - percent) * (size[i + 1 : last[i]] + size[i])
        found[i + 1 : last[i]] |= near
        found[i] |= near.any()
    out = np.empty(len(size), bool)
    out[order] = found
    return out


class Region:
    """The sets of one region, and which of them are known to be connected."""

    CELLS, SMALL = 6, 48

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, percent: int):
        self.values, self.codes = np.unique(codes, return_inverse=True)
        self.sizes, self.percent = sizes, percent
        self.starts = np.cumsum(sizes) - sizes
        self.group = np.arange(len(sizes))

    def shared(self, i: int, members: np.ndarray) -> np.ndarray:
        """How many shingles set i shares with each member."""
        mark = np.zeros(len(self.values), np.int32)
        mark[self.codes[self.starts[i] : self.starts[i] + self.sizes[i]]] = 1
        return np.add.reduceat(mark[self.codes], self.starts)[members]

    def link(self, i: int, members: np.ndarray) -> np.ndarray:
        """Connect set i with the members it links to; return its distance to each member."""
        both = self.shared(i, members)
        either = self.sizes[i] + self.sizes[members] - both
        linked = np.unique(self.group[np.r_[i, members[both * 100 >= either * self.percent]]])
        if len(linked) > 1:
            self.group[np.isin(self.group, linked)] = linked[0]
        return 1 - both / either

    def connect(self, members: np.ndarray) -> None:
        """Find the links that connect the members."""
        if len(np.unique(self.group[members])) == 1:
            return
        if len(members) > self.SMALL:
            pivots, distance = [members[0]], [self.link(members[0], members)]
            while len(pivots) < self.CELLS and (nearest := np.min(distance, 0)).max() > 0:
                pivots.append(members[nearest.argmax()])
                distance.append(self.link(pivots[-1], members))
            window = np.min(distance, 0) + 2 * (1 - self.percent / 100) + 1e-9
            cells = [members[d <= window] for d in distance]
            if max(map(len, cells)) < 0.7 * len(members):
                for cell in cells:
                    self.connect(cell)
                return
        groups, counts = np.unique(self.group[members], return_counts=True)
        for i in members[self.group[members] != groups[counts.argmax()]]:
            self.link(i, members)


def probable_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Documents whose id is among the members', and a few others.

    The ids are hashed to a bitmap of fixed size, so most other texts need not be shuffled to find
    out. With more members than it has room for, it lets more others pass."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_BITS))
    bit = F.pow(F.lit(2.0), place % 32).cast("long")
    bitmap = members.groupBy(F.shiftright(place, 5).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    passed = docs.join(F.broadcast(bitmap), F.shiftright(place, 5) == F.col("_word")).where(F.col("_bits").bitwiseAND(bit) != 0)
    return passed.select(*docs.columns)


def with_smallest(texts: DataFrame, smallest: DataFrame) -> DataFrame:
    """Give each member's text the set of its region's smallest member.

    Few sets go to every executor. Otherwise each region is dealt to parts of REGION_MEMBERS
    members, and each part gets a copy of the set."""
    if (smallest.agg(F.sum(F.size("smallest"))).first()[0] or 0) <= SENT_SHINGLES:
        return texts.join(F.broadcast(smallest.select("region", "smallest")), "region")
    part = F.pmod(F.xxhash64("doc_id"), "parts").alias("part")
    dealt = texts.join(smallest.select("region", "parts"), "region").select(*texts.columns, part)
    copies = smallest.select("region", "smallest", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    return dealt.join(copies.hint("merge"), ["region", "part"])


def compare_with_smallest(docs: DataFrame, members: DataFrame, large: DataFrame, folder: str, width: int, percent: int) -> DataFrame:
    """The members (region, doc_id, n_shingles) and near: whether each links to its region's smallest.

    large has each region and its number of parts."""

    def sets(rows: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        code, size = shingle_sets(texts, width)
        return pa.record_batch([rows.column(1), pa.ListArray.from_arrays(np.r_[0, np.cumsum(size)].astype(np.int32), code.view(np.int64))], ["region", "smallest"])

    def compare(rows: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        code, size = shingle_sets(texts, width)
        near, ends = [], np.cumsum(size)
        for smallest, first, end in zip(rows.column(4), ends - size, ends):
            other = smallest.values.to_numpy()
            both = np.isin(code[first:end].view(np.int64), other, assume_unique=True).sum()
            near.append(bool(both * 100 >= (end - first + len(other) - both) * percent))
        return pa.record_batch([*rows.columns[1:4], pa.array(near, pa.bool_())], ["region", "doc_id", "n_shingles", "near"])

    docs = docs.select("doc_id", "text")
    regions = large.select(F.col("region").alias("doc_id"))
    first = probable_members(docs, regions).join(regions, "doc_id").dropDuplicates(["doc_id"])
    map_texts(first, sets, "region long, smallest array<long>").join(large, "region").write.parquet(f"{folder}/smallest")
    texts = with_smallest(probable_members(docs, members).join(members, "doc_id"), docs.sparkSession.read.parquet(f"{folder}/smallest"))
    return map_texts(texts, compare, "region long, doc_id long, n_shingles long, near boolean", keep=("region", "doc_id", "n_shingles", "smallest"))


def region_links(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b), a > b, that connect the documents of each region; members has region, doc_id,
    n_shingles and near. Near members are connected already and don't meet each other."""
    blocks = [F.ceil(F.sum(F.when(F.col("near") == near, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES).cast("int") for near in (False, True)]
    weight = members.groupBy("region").agg(blocks[0].alias("blocks"), blocks[1].alias("near_blocks")).where("blocks > 0")
    place = F.xxhash64("doc_id")
    own = F.when(F.col("near"), F.col("blocks") + F.pmod(place, F.greatest("near_blocks", F.lit(1)))).otherwise(F.pmod(place, F.col("blocks"))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") + F.when(F.col("near"), 0).otherwise(F.col("near_blocks")) - 1))
    placed = (
        members.join(weight, "region").select("region", "doc_id", own.alias("own"), other.alias("other"))
        .select("region", "doc_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def sets(rows: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        code, size = shingle_sets(texts, width)
        return pa.record_batch([*rows.columns[1:], pa.ListArray.from_arrays(np.r_[0, np.cumsum(size)].astype(np.int32), code.view(np.int64))], ["region", "low", "high", "doc_id", "shingles"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for region in sorted_groups(batches, ["region", "low", "high"]):
            ids, column = region.column("doc_id").to_numpy(), region.column("shingles").combine_chunks()
            found = Region(column.flatten().to_numpy(), column.value_lengths().to_numpy().astype(np.int64), percent)
            found.connect(np.arange(len(ids)))
            order = np.lexsort((ids, found.group))
            root = np.repeat(ids[order][runs(found.group[order])], np.diff(np.r_[runs(found.group[order]), len(ids)]))
            linked = ids[order] != root
            yield pa.record_batch([ids[order][linked], root[linked]], ["a", "b"])

    texts = probable_members(docs.select("doc_id", "text"), members).join(placed, "doc_id")
    shipped = map_texts(texts, sets, "region long, low int, high int, doc_id long, shingles array<long>", keep=("region", "low", "high", "doc_id"))
    keys = ["region", "low", "high"]
    return shipped.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(join, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id of its group) of every document.

    Documents link when percent of their distinct shingles of width words are shared."""
    spark = docs.sparkSession
    folder = scratch_location(spark, "jaccard")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures(docs, width, percent, frequent_shingles(docs, width)).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    prints = ["n_shingles", "print_a", "print_b"]
    classes = signed.where("n_shingles > 0").groupBy(*prints).agg(F.min("doc_id").alias("first_id"))
    firsts = signed.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    leading = firsts.select("doc_id", F.explode("leading").alias("shingle"))
    pivots = leading.groupBy("shingle").agg(F.min("doc_id").alias("region"), F.count("*").alias("n")).where("n > 1").drop("n")
    leading.join(pivots, "shingle").select("region", "doc_id").distinct().write.parquet(f"{folder}/regions")
    regions = spark.read.parquet(f"{folder}/regions")
    parts = F.ceil(F.count("*") / REGION_MEMBERS).alias("parts")
    regions.groupBy("region").agg(parts).where("parts > 1").write.parquet(f"{folder}/large")
    large = spark.read.parquet(f"{folder}/large")

    def keep_possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for region in sorted_groups(batches, ["region"]):
            near = possible_partners(region.column("n_shingles").to_numpy(), region.column("profile").to_pylist(), percent)
            if near.any():
                yield from region.select(["region", "doc_id", "n_shingles"]).filter(pa.array(near)).to_batches()

    profiled = regions.join(large, "region", "left_anti").join(firsts.select("doc_id", "n_shingles", "profile"), "doc_id")
    profiled.repartition("region").sortWithinPartitions("region").mapInArrow(keep_possible, "region long, doc_id long, n_shingles long").write.parquet(f"{folder}/members")
    crowd = regions.join(large, "region", "left_semi").join(firsts.select("doc_id", "n_shingles"), "doc_id").select("region", "doc_id", "n_shingles")
    crowd.write.parquet(f"{folder}/crowd")
    compare_with_smallest(docs, spark.read.parquet(f"{folder}/crowd"), large, folder, width, percent).write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")
    members = spark.read.parquet(f"{folder}/members").withColumn("near", F.lit(False)).unionByName(compared)
    region_links(docs, members, width, percent).write.parquet(f"{folder}/links")

    near = compared.where("near and doc_id > region").select(F.col("doc_id").alias("a"), F.col("region").alias("b"))
    roots = connected_components(spark.read.parquet(f"{folder}/links").unionByName(near).distinct(), f"{folder}/components")
    grouped = classes.join(roots.withColumnRenamed("node", "first_id"), "first_id", "left").select(*prints, F.coalesce("root", "first_id").alias("component"))
    own = signed.select("doc_id", *prints)
    return own.join(grouped, prints, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
