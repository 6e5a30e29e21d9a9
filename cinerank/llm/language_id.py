"""Language identification by the nearest of several centroids per language.

A text is the TF-IDF vector of its letter trigrams, of length one. Each language's training vectors
are clustered by cosine (spherical k-means), so that one language may hold several kinds of text. A
text gets the language of the centroid nearest to it; beyond that centroid's radius the answer is
marked as rejected.

Null texts and texts without a letter are `und`. A model without training rows calls everything so.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinerank.llm.ngrams import sample_of_each, trigrams
from cinerank.llm.textbatch import Texts, map_texts
from cinerank.session import scratch_location

DIMS = 2048


@dataclass
class Centroids:
    """languages[i] owns vectors[i]; texts farther than radius[i] from it are rejected."""

    weights: np.ndarray
    languages: np.ndarray
    vectors: np.ndarray
    radius: np.ndarray


def unit_vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    out = np.log1p(counts.astype(np.float32)) * weights
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of length one; the first seeds are spread far apart."""
    seeds = [vectors.mean(0)]
    while len(seeds) < min(k, len(vectors)):
        seeds.append(vectors[(vectors @ np.array(seeds).T).max(1).argmin()])
    centres = np.array(seeds)
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.array([vectors[nearest == i].sum(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def fit(labelled: DataFrame, per_language: int = 4, sample_rows: int = 1500, rejected: float = 0.002) -> Centroids:
    """Learn from doc_id, text and lang; sample_rows bounds how many rows of each language the fit uses.

    rejected: the share of a centroid's own training texts that lie beyond its radius. Each language is
    clustered in a task of its own; only centroids and the number of texts with each trigram are gathered."""

    def vectors(rows: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        counts = np.concatenate([np.minimum(c, 65535).astype(np.uint16) for _, _, c in trigrams(texts, DIMS, letters_only=True)])
        return pa.record_batch([rows.column(1), pa.array([row.tobytes() for row in counts], pa.binary())], ["lang", "counts"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, with_trigram = 0, np.zeros(DIMS, np.int64)
        for batch in batches:
            rows += batch.num_rows
            with_trigram += (_matrix(batch.column(0)) > 0).sum(0)
        yield pa.record_batch([pa.array([rows]), pa.array([with_trigram.tobytes()], pa.binary())], ["n", "with_trigram"])

    spark, path = labelled.sparkSession, scratch_location(labelled.sparkSession, "languages")
    usable = labelled.select("doc_id", "text", "lang").where("lang is not null")
    map_texts(sample_of_each(usable, "lang", sample_rows), vectors, "lang string, counts binary", keep=("lang",)).write.parquet(path)
    sample = spark.read.parquet(path)
    seen = sample.select("counts").mapInArrow(spread, "n long, with_trigram binary").collect()
    with_trigram = sum((np.frombuffer(r.with_trigram, np.int64) for r in seen), np.zeros(DIMS, np.int64))
    weights = np.log((1 + sum(r.n for r in seen)) / (1 + with_trigram)).astype(np.float32) + 1

    def centroids(rows: pa.Table) -> pa.Table:
        own = unit_vectors(_matrix(rows["counts"].combine_chunks()), weights)
        found = cluster(own, per_language).astype(np.float32)
        near = own @ found.T
        members = [near[near.argmax(1) == i, i] for i in range(len(found))]
        radius = [float(1 - np.quantile(m, rejected)) if len(m) else 1.0 for m in members]
        names = pa.array([rows["lang"][0].as_py()] * len(found), pa.string())
        return pa.table({"lang": names, "vector": pa.array([v.tobytes() for v in found], pa.binary()), "radius": radius})

    found = sample.groupBy("lang").applyInArrow(centroids, "lang string, vector binary, radius double").orderBy("lang").collect()
    matrix = np.frombuffer(b"".join(r.vector for r in found), np.float32).reshape(-1, DIMS)
    return Centroids(weights, np.array([r.lang for r in found], object), matrix, np.array([r.radius for r in found]))


def _matrix(counts: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(counts.to_pylist()), np.uint16).reshape(-1, DIMS)


def identify(docs: DataFrame, model: Centroids, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns, lang_pred, score (cosine to the nearest centroid) and rejected (too far)."""

    def judge(rows: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        names, scores, far = [], [], []
        for _, _, counts in trigrams(texts, DIMS, letters_only=True):
            if len(model.languages):
                near = unit_vectors(counts, model.weights) @ model.vectors.T
                best = near.argmax(1)
                score = np.clip(near[np.arange(len(near)), best], 0, 1).astype(float)
                known = counts.any(1)
                names += np.where(known, model.languages[best], "und").tolist()
                scores.append(np.where(known, score, 0.0))
                far.append(~known | (1 - score > model.radius[best]))
            else:
                names += ["und"] * len(counts)
                scores.append(np.zeros(len(counts)))
                far.append(np.ones(len(counts), bool))
        return pa.record_batch([*rows.columns[1:], pa.array(names, pa.string()), np.concatenate(scores), np.concatenate(far)], [*keep, "lang_pred", "score", "rejected"])

    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return map_texts(docs, judge, schema, keep=keep)
