"""Mixing documents so that each domain gets its share of the training tokens.

Nobody knows the domain of most documents, and many belong to several. A classifier trained on
labelled documents gives each document a probability for every domain. A document's tokens count for
each domain by that probability, and the fit looks for one rate per document, not below zero, at
which the expected tokens of every domain meet their targets.

The fit is a projected gradient descent on the squared misses, starting from rate 1. A step needs
the expected totals only, one small sum over all documents; its direction, a number per domain, is
all that the driver keeps. Rates are computed where the documents are.

Null and empty texts have no tokens; they keep rate 1. Without labelled documents nobody can be told
apart, and all rates are 1.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.ngrams import sample_of_each, stored_sample, trigrams
from cinerank.llm.textbatch import Texts, map_texts
from cinerank.session import scratch_location

log = logging.getLogger(__name__)

DIMS = 2048


@dataclass
class DomainClassifier:
    """Softmax regression on the trigrams of a text."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, counts: np.ndarray) -> np.ndarray:
        z = features(counts) @ self.weights + self.bias
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)


def features(counts: np.ndarray) -> np.ndarray:
    out = np.sqrt(counts.astype(np.float32))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def train_classifier(docs: DataFrame, labels: DataFrame, sample_rows: int = 2000, steps: int = 600) -> DomainClassifier:
    """Learn from documents (doc_id, text) and labels (doc_id, domain); sample_rows bounds the
    documents of each domain that are used.

    A domain that was sampled more thinly than others is more likely than the sample says; the bias
    makes up for it. A fifth of the sample is held back to calibrate the probabilities."""

    def vectors(rows: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        counts = np.concatenate([np.minimum(c, 65535).astype(np.uint16) for _, _, c in trigrams(texts, DIMS)])
        return pa.record_batch([*rows.columns[1:], pa.array([row.tobytes() for row in counts], pa.binary())], ["domain", "share", "counts"])

    sample = stored_sample(docs, sample_of_each(labels.select("doc_id", "domain").where("domain is not null"), "domain", sample_rows))
    rows = map_texts(sample, vectors, "domain string, share double, counts binary", keep=("domain", "share")).toArrow()
    names = np.array(rows.column("domain").to_pylist(), object)
    domains = sorted(set(names)) or ["all"]
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.uint16).reshape(-1, DIMS)
    x, lengths = features(counts), counts.sum(1)
    y = (names[:, None] == np.array(domains, object)).astype(np.float32)
    share = y.sum(0) / max(1, len(y))
    held = np.arange(len(y)) % 5 == 4
    every_x, every_y = x, y
    x, y = x[~held], y[~held]
    model = DomainClassifier(domains, np.zeros((DIMS, len(domains)), np.float32), np.log(np.maximum(share, 1e-6)).astype(np.float32))
    speed_w, speed_b = np.zeros_like(model.weights), np.zeros_like(model.bias)
    for _ in range(steps if len(y) else 0):
        z = x @ model.weights + model.bias
        p = np.exp(z - z.max(1, keepdims=True))
        miss = (p / p.sum(1, keepdims=True) - y) / len(y)
        speed_w = 0.9 * speed_w - 10.0 * (x.T @ miss + 1e-5 * model.weights)
        speed_b = 0.9 * speed_b - 0.5 * miss.sum(0)
        model.weights += speed_w
        model.bias += speed_b
    if len(y):
        drawn = np.array([rows.column("share").to_numpy()[names == d][0] for d in domains])
        model.bias -= np.log(drawn).astype(np.float32)
        weight = lengths[held] * (every_y[held] / drawn).sum(1)
        scale, shift = calibration(every_x[held] @ model.weights + model.bias, every_y[held], weight)
        model.weights *= scale
        model.bias = model.bias * scale + shift
    return model


def calibration(scores: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A scale and a shift per domain that make probabilities mean what they say on texts not learned from.

    Each shift makes a domain's expected weight equal its true one; of the scales, the likeliest is taken.
    Too few texts, or a domain without any, leave the scores as they are."""
    true = (weight[:, None] * y).sum(0)
    best = (np.inf, 1.0, np.zeros(y.shape[1], np.float32))
    if len(y) < 50 or not true.all():
        return best[1:]
    for scale in np.geomspace(0.2, 10, 40):
        shift = np.zeros(y.shape[1])
        for _ in range(60):
            z = scores * scale + shift
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            shift += np.log(true / np.maximum((weight[:, None] * p).sum(0), 1e-300))
        loss = -(weight * np.log(np.maximum((p * y).sum(1), 1e-12))).sum()
        if loss < best[0]:
            best = (loss, float(scale), shift.astype(np.float32))
    return best[1:]


def memberships(docs: DataFrame, model: DomainClassifier) -> DataFrame:
    """doc_id, n_tokens (words) and posteriors, one per domain, of every document."""

    def judge(rows: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        found = np.concatenate([model.posteriors(c) for _, _, c in trigrams(texts, DIMS)]).astype(np.float64)
        lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(model.domains), dtype=np.int32), found.ravel())
        return pa.record_batch([rows.column(1), pa.array(texts.per_text(texts.words[0])), lists], ["doc_id", "n_tokens", "posteriors"])

    return map_texts(docs, judge, "doc_id long, n_tokens long, posteriors array<double>")


def rate(steps: list[np.ndarray]) -> Column:
    """A document's rate after these steps, none of which takes it below 0."""
    moves = F.array(*(F.array(*(F.lit(float(x)) for x in step)) for step in steps)) if steps else F.array().cast("array<array<double>>")

    def move(so_far: Column, step: Column) -> Column:
        along = F.aggregate(F.zip_with("posteriors", step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(0.0), so_far - along)

    return F.when(F.col("n_tokens") > 0, F.aggregate(moves, F.lit(1.0), move)).otherwise(1.0)


def fit_rates(members: DataFrame, targets: np.ndarray, rounds: int = 12, close: float = 0.002) -> list[np.ndarray]:
    """Steps whose rates bring each domain's expected tokens to its target, or as near as possible.

    Ends after the given rounds, or when the misses are below a share `close` of all tokens."""
    k = len(targets)
    tokens, posterior = F.col("n_tokens"), [F.col("posteriors")[i] for i in range(k)]
    steps: list[np.ndarray] = []
    for _ in range(rounds):
        # Only documents that a step can still move tell how far it should go.
        free = F.when(F.col("rate") > 0, tokens).otherwise(0)
        sums = [F.sum(F.col("rate") * tokens * p) for p in posterior] + [F.sum(free * p * q) for p in posterior for q in posterior]
        found = np.array([x or 0.0 for x in members.select("n_tokens", "posteriors", rate(steps).alias("rate")).agg(*sums).first()])
        log.info("expected tokens of each domain after %d steps: %s, wanted: %s", len(steps), found[:k].round(), targets.round())
        miss, curve = found[:k] - targets, found[k:].reshape(k, k)
        if np.abs(miss).max() <= close * max(targets.sum(), 1e-9):
            break
        # Damped by each domain's own weight, so that a rare one gets as far as a frequent one.
        steps.append(np.linalg.solve(curve + np.diag(1e-3 * curve.diagonal() + 1e-9 * max(curve.trace(), 1e-9)), miss))
    return steps


def mix(docs: DataFrame, labels: DataFrame, shares: dict[str, float], growth: float = 1.0, whole: str | None = None) -> DataFrame:
    """doc_id, n_tokens, posteriors, domain (the likeliest) and rate of every document.

    shares: the wanted share of each domain in all tokens. The mix holds growth times the tokens of
    the documents; a domain too small for its share is repeated.

    whole: a domain to take once as a whole. It sets the size of the mix instead of growth; the other
    domains are thinned to their shares beside it, and none is repeated."""
    spark = docs.sparkSession
    model = train_classifier(docs, labels)
    path = scratch_location(spark, "memberships")
    memberships(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model).write.parquet(path)
    members = spark.read.parquet(path)
    wanted = np.array([shares.get(d, 0.0) for d in model.domains])
    held = np.array([x or 0.0 for x in members.agg(*(F.sum(F.col("n_tokens") * F.col("posteriors")[i]) for i in range(len(wanted)))).first()])
    targets = wanted * held.sum() * growth
    if whole in model.domains:
        targets = np.minimum(wanted * held[model.domains.index(whole)] / shares[whole], held)
    steps = fit_rates(members, targets) if len(model.domains) > 1 else []
    names = F.array(*(F.lit(d) for d in model.domains))
    likeliest = names[F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1]
    return members.withColumns({"domain": likeliest, "rate": rate(steps)})
