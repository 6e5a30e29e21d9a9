"""Quality rules from how a public vocabulary takes to a text.

Ordinary prose falls into few, varied pieces. Markup, encoded data and broken text fall into many
short pieces, into single bytes, or into the same pieces again and again. Three figures show it:
characters per token, the share of byte pieces, and the entropy of a text's tokens. Each language
(or script, where the language isn't known) has its own band for each figure, set from all of its
texts of like length; a text outside any band is rejected. Where these are too few, texts of the
nearest lengths count too; where the language has too few, those of its script, or else all texts.

A plain base rule comes first: texts with very few words, or that repeat themselves, fail.
Null and empty texts have no words and fail.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.piece_codec import codec_of
from cinerank.llm.textbatch import IS_WORD_BYTE, Texts, map_texts, mix, runs
from cinerank.session import scratch_location

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
#: How far each figure's band reaches below and above the median, in distances to the quartiles, and
#: the least such distance, so that a figure which hardly varies still has a band.
#: Texts in two languages have high entropy, so that side is wide.
BANDS = {"chars_per_token": (8, 15, 0.02), "byte_share": (10, 10, 0.003), "entropy": (3.5, 25, 0.1)}
FIGURES = tuple(BANDS)
#: Shorter texts tell nothing; a band is set from so many texts at least, if the table has them.
LEAST_TOKENS, LEAST_TEXTS = 50, 50
#: First codepoints of scripts, in order, and their names; what lies between is told by the start.
SCRIPTS = ((0x0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "other"), (0x590, "hebrew"), (0x600, "arabic"), (0x900, "indic"), (0xE00, "other"), (0x3040, "kana"), (0x3400, "han"), (0xAC00, "hangul"), (0xD7B0, "other"))


def repeated_words(texts: Texts) -> np.ndarray:
    """Words of each text that lie in a window of eight words found twice or more in that text."""
    starts, ends = texts.words
    owner = texts.owner(starts)
    n = len(starts) - WINDOW + 1
    if n < 1:
        return np.zeros(len(texts), np.int64)
    word = texts.hash_spans(starts, ends)
    window = owner[:n].astype(np.uint64)
    for k in range(WINDOW):
        window = mix(window + word[k : n + k])
    at = np.flatnonzero(owner[:n] == owner[WINDOW - 1 :])
    order = at[np.argsort(window[at])]
    same = window[order][1:] == window[order][:-1]
    twice = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + WINDOW, -1)
    return np.bincount(owner[np.cumsum(covered[:-1]) > 0], minlength=len(texts))


def repeated_lines(texts: Texts) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.r_[texts.offsets[:-1][texts.lengths > 0], breaks + 1])
    starts = starts[starts < len(texts.data)]
    ends = np.minimum(np.r_[breaks, len(texts.data)][np.searchsorted(breaks, starts)], texts.offsets[1:][texts.owner(starts)])
    filled = np.r_[0, np.cumsum(IS_WORD_BYTE[texts.data])]
    worded = filled[ends] > filled[starts]
    starts, ends = starts[worded], ends[worded]
    owner = texts.owner(starts)
    line = mix(texts.hash_spans(starts, ends) + owner.astype(np.uint64))
    distinct = np.unique(line, return_index=True)[1]
    return np.bincount(owner, minlength=len(texts)) - np.bincount(owner[distinct], minlength=len(texts))


def base_counts(texts: Texts) -> dict[str, np.ndarray]:
    starts, _ = texts.words
    begins = (texts.data & 0xC0) != 0x80
    symbol = np.isin(texts.data, np.frombuffer(SYMBOLS, np.uint8))
    return {
        "n_words": texts.per_text(starts),
        "word_chars": texts.per_text(np.flatnonzero(begins & IS_WORD_BYTE[texts.data])),
        "n_symbols": texts.per_text(np.flatnonzero(symbol)),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated_words(texts),
    }


def scripts(texts: Texts) -> list[str]:
    """The script that most non-ASCII letters of each text belong to; latin if there are few."""
    bounds, names = np.array([s for s, _ in SCRIPTS]), np.array([n for _, n in SCRIPTS], object)
    code = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    place = np.cumsum(np.r_[0, (texts.data & 0xC0) != 0x80])[texts.offsets]
    kind = np.searchsorted(bounds, code, "right") - 1
    owner = np.repeat(np.arange(len(texts)), np.diff(place))
    counts = np.bincount((owner * len(bounds) + kind)[(code > 127) | ((code | 32) >= 97) & ((code | 32) <= 122)], minlength=len(texts) * len(bounds))
    return names[counts.reshape(len(texts), -1).argmax(1)].tolist()


def token_figures(texts: Texts, model: bytes) -> dict[str, np.ndarray]:
    """Characters per token, share of byte pieces, and entropy of the tokens in bits."""
    codec = codec_of(model)
    ids, counts = codec.encode(texts)
    n = np.maximum(counts, 1)
    chars = texts.per_text(np.flatnonzero((texts.data & 0xC0) != 0x80))
    owner = np.repeat(np.arange(len(texts)), counts)
    is_byte = np.isin(np.arange(len(codec.surface_ends)), codec.byte_ids)
    pair = np.sort(owner * len(codec.surface_ends) + ids)
    first = runs(pair)
    times = np.diff(np.r_[first, len(pair)])
    kind_owner = pair[first] // len(codec.surface_ends)
    share = times / n[kind_owner]
    entropy = np.bincount(kind_owner, -share * np.log2(share), len(texts))
    return {
        "n_tokens": counts,
        "chars_per_token": chars / n,
        "byte_share": np.bincount(owner[is_byte[ids]], minlength=len(texts)) / n,
        "entropy": entropy,
    }


def measure(docs: DataFrame, model: bytes) -> DataFrame:
    """All counts and figures of every document, the group whose bands hold for it, and its script."""
    numbers = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]

    def judge(rows: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        found = base_counts(texts) | token_figures(texts, model)
        script = scripts(texts)
        group = [lang or own for lang, own in zip(rows.column(2).to_pylist(), script)]
        columns = [pa.array(found[c].astype(np.int64)) for c in numbers] + [pa.array(found[c].astype(float)) for c in FIGURES]
        return pa.record_batch([rows.column(1), pa.array(group, pa.string()), pa.array(script, pa.string()), *columns], ["doc_id", "group", "script", *numbers, *FIGURES])

    schema = ", ".join(["doc_id long", "group string", "script string", *(f"{c} long" for c in numbers), *(f"{c} double" for c in FIGURES)])
    return map_texts(docs, judge, schema, keep=("doc_id", "lang"))


def band_sources(counts: list[tuple[str, str, int, int]]) -> dict[tuple[str, str, int], tuple[str, int, int]]:
    """Which texts set the band of each (group, script, length class): a scope, and the least and
    greatest length class in it. counts has the number of texts of each."""
    sizes: dict[str, dict[int, int]] = {}
    for group, script, length, n in counts:
        for scope in scopes(group, script):
            own = sizes.setdefault(scope, {})
            own[length] = own.get(length, 0) + n
    out = {}
    for group, script, length, _ in counts:
        scope = next((s for s in scopes(group, script) if sum(sizes[s].values()) >= LEAST_TEXTS), "all")
        own, reach = sizes[scope], 0
        farthest = max(abs(other - length) for other in own)
        while reach < farthest and sum(n for other, n in own.items() if abs(other - length) <= reach) < LEAST_TEXTS:
            reach += 1
        out[group, script, length] = scope, length - reach, length + reach
    return out


def scopes(group: str, script: str) -> tuple[str, str, str]:
    """The sets of texts that may set a text's band, narrowest first."""
    return f"group {group}", f"script {script}", "all"


def judge_quality(docs: DataFrame, model: bytes) -> DataFrame:
    """All figures of every document, base_failed, and kept."""
    spark = docs.sparkSession
    path = scratch_location(spark, "fertility")
    measure(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang"), model).write.parquet(path)
    measured = spark.read.parquet(path).withColumn("length_class", F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))))
    marks = [F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"{c}_marks") for c in FIGURES]
    keys, source = ["group", "script", "length_class"], ["scope", "shortest", "longest"]
    telling = measured.where(F.col("n_tokens") >= LEAST_TOKENS)
    sources = band_sources([tuple(r) for r in telling.groupBy(*keys).count().collect()])
    wanted = spark.createDataFrame([(*k, *s) for k, s in sources.items()], "group string, script string, length_class long, scope string, shortest long, longest long")
    scope = F.explode(F.array(F.concat(F.lit("group "), "group"), F.concat(F.lit("script "), "script"), F.lit("all"))).alias("scope")
    members = telling.select(scope, "length_class", *FIGURES).join(F.broadcast(wanted.select(*source).distinct()), "scope")
    bands = members.where("length_class between shortest and longest").groupBy(*source).agg(*marks).join(wanted, source).drop(*source)
    inside = F.lit(True)
    for c, (below, above, least) in BANDS.items():
        low, middle, high = (F.col(f"{c}_marks")[i] for i in range(3))
        inside &= F.col(c).between(middle - below * F.greatest(middle - low, F.lit(least)), middle + above * F.greatest(high - middle, F.lit(least)))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    told = F.col("n_tokens") >= LEAST_TOKENS
    judged = measured.join(F.broadcast(bands), keys, "left").withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (~told | inside)).drop("script", "length_class", *(f"{c}_marks" for c in FIGURES))
