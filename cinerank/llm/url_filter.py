"""Filtering URLs with two character language models.

Listed hosts and paths decide first; the longest rule wins. Rules cover few of the URLs of a crawl,
so the URLs that they do decide train two smoothed Markov models, one of accepted and one of
rejected URLs. All others are judged by the difference of their log-likelihoods per character,
against a threshold calibrated on URLs that were held back from training.

The models have variable order: how far a character's three predecessors are trusted depends on how
often and how variedly they were seen (Witten-Bell), down to the single character. With 40 symbols
each model is a table of fixed size, however large the crawl. A null or empty URL names nothing to
fetch and is blocked.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.textbatch import Texts, map_texts

SYMBOLS = 40
ORDER = 3
#: Letters, one symbol for all digits, and the signs of URLs; 0 stands before the first character
#: and 39 for all others.
SYMBOL_OF = np.full(256, SYMBOLS - 1, np.int64)
SYMBOL_OF[np.arange(97, 123)] = SYMBOL_OF[np.arange(65, 91)] = np.arange(1, 27)
SYMBOL_OF[np.arange(48, 58)] = 27
for _number, _sign in enumerate(b"./-_?=&%#:~"):
    SYMBOL_OF[_sign] = 28 + _number


def host_of(url: Column) -> Column:
    """What lies between the first :// and the next /, ? or #, in lower case; else empty."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the next ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """The longest (rule, verdict) that fits, as a struct; null if none does.

    A rule is a host and the start of a path, like `example.com/de/`; it fits subdomains too."""
    fitting = []
    for rule, verdict in rules:
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting, F.lit(None)))


def _contexts(texts: Texts) -> np.ndarray:
    """For every character, the number that it and the three before it make; starts are padded."""
    padded = np.insert(SYMBOL_OF[texts.data], np.repeat(texts.offsets[:-1], ORDER), 0)
    code = padded[ORDER:]
    for back in range(1, ORDER + 1):
        code = code + padded[ORDER - back : len(padded) - back] * SYMBOLS**back
    own = np.ones(len(padded), bool)
    own[(texts.offsets[:-1] + ORDER * np.arange(len(texts)))[:, None] + np.arange(ORDER)] = False
    return code[own[ORDER:]]


def count_contexts(urls: DataFrame) -> DataFrame:
    """accepted, context and n: how often each character follows each context, by label."""

    def count(rows: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        code = _contexts(texts) * 2 + np.repeat(rows.column(1).to_numpy(zero_copy_only=False), texts.lengths)
        code, n = np.unique(code, return_counts=True)
        return pa.record_batch([pa.array(code % 2 == 1), code // 2, n], ["accepted", "context", "n"])

    counted = map_texts(urls, count, "accepted boolean, context long, n long", text="url", keep=("accepted",))
    return counted.groupBy("accepted", "context").agg(F.sum("n").alias("n"))


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Smoothed log-probability of each character after each context of three."""
    counts = counts.reshape(-1, SYMBOLS).astype(np.float64)
    tables = [counts]
    for _ in range(ORDER):
        tables.append(tables[-1].reshape(SYMBOLS, -1, SYMBOLS).sum(0))
    lower = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for table in reversed(tables):
        kinds, total = (table > 0).sum(1, keepdims=True), table.sum(1, keepdims=True)
        below = np.tile(lower, (len(table) // len(lower), 1))
        lower = np.where(total > 0, (table + kinds * below) / np.maximum(total + kinds, 1), below)
    return np.log(lower).ravel()


def train(urls: DataFrame) -> np.ndarray:
    """From url and accepted (boolean): for each context and character, the log-likelihood ratio."""
    rows = count_contexts(urls).toArrow()
    accepted, context, n = (rows.column(c).to_numpy() for c in ("accepted", "context", "n"))
    size = SYMBOLS ** (ORDER + 1)
    good, bad = (np.bincount(context[accepted == label], n[accepted == label], size) for label in (True, False))
    return (log_probabilities(good) - log_probabilities(bad)).astype(np.float32)


def score(urls: DataFrame, ratio: np.ndarray, keep: tuple[str, ...]) -> DataFrame:
    """The kept columns and score: the mean log-likelihood ratio of a URL's characters; 0 if empty."""
    shared = urls.sparkSession.sparkContext.broadcast(ratio)

    def judge(rows: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        sums = np.r_[0, np.cumsum(shared.value[_contexts(texts)], dtype=np.float64)]
        mean = (sums[texts.offsets[1:]] - sums[texts.offsets[:-1]]) / np.maximum(texts.lengths, 1)
        return pa.record_batch([*rows.columns[1:], mean], [*keep, "score"])

    return map_texts(urls, judge, urls.select(*keep).schema.add("score", "double"), text="url", keep=keep)


def calibrate(scored: DataFrame, bins: int = 2000, reach: float = 5.0) -> float:
    """The threshold with the fewest errors on labelled scores, both labels weighing the same."""
    cell = F.floor((F.greatest(F.lit(-reach), F.least(F.lit(reach), "score")) + reach) / (2 * reach) * bins)
    counts = {(r.accepted, r.cell): r["count"] for r in scored.groupBy("accepted", cell.alias("cell")).count().collect()}
    good, bad = (np.array([counts.get((label, i), 0) for i in range(bins + 1)], float) for label in (True, False))
    if not good.sum() or not bad.sum():
        return 0.0
    errors = np.r_[0, np.cumsum(good)] / good.sum() + 1 - np.r_[0, np.cumsum(bad)] / bad.sum()
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    return float(best.mean() / bins * 2 * reach - reach)


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", key: str = "page_id") -> DataFrame:
    """key, host, path, the rule that fits, the verdict (allow or block) and the models' score."""
    address = F.col("url")
    ruled = (
        pages.select(F.col(key), F.col(url).alias("url"))
        .withColumns({"host": host_of(address), "path": path_of(address)})
        .withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
        .select(key, "url", "host", "path", "fit.rule", "fit.verdict")
    )
    labelled = ruled.where("verdict is not null").select("url", (F.col("verdict") == "allow").alias("accepted"))
    held_back = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    ratio = train(labelled.where(~held_back))
    threshold = calibrate(score(labelled.where(held_back), ratio, ("accepted",)))
    judged = score(ruled, ratio, (key, "url", "host", "path", "rule", "verdict"))
    method = F.when((F.col("score") >= threshold) & (F.length("url") > 0), "allow").otherwise("block")
    return judged.select(key, "host", "path", "rule", F.coalesce("verdict", method).alias("verdict"), "score")
