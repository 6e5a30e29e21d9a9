"""The text-preparation jobs over a data folder: read its tables, apply an operator, return its result.

Each job is a function of (spark, data_dir). Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import (
    contamination, divergence, fertility, jaccard_join, language_id, masked_lm, mixing, piece_codec, product_search, suffix_dedup,
    toxicity, url_filter,
)


#: Whole top-level domains that the crawl doesn't want, or languages of a site, and exceptions.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

#: Tokens that each kind of text should hold in a training mix.
DOMAIN_SHARES = {"good": 0.92, "poor": 0.05, "toxic": 0.03}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def id_bucket(buckets: int) -> Column:
    """A reproducible bucket of each document, for holding some back from training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(buckets))


def piece_model() -> bytes:
    """The vocabulary that texts are encoded with."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests show whether two runs agree."""
    return piece_codec.encoded_digests(read(spark, data_dir, "documents"), piece_model())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85 percent of their distinct four-word shingles."""
    return jaccard_join.near_duplicate_groups(read(spark, data_dir, "documents"), width=4, percent=85)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere."""
    left = suffix_dedup.without_repeats(read(spark, data_dir, "documents"), length=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled URL, by rule where one fits and else by its spelling."""
    return url_filter.filter_urls(read(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a lexicon learned from four fifths of the labels."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    lexicon = toxicity.learn(docs, labels.where(id_bucket(5) != 0))
    held_out = (id_bucket(5) == 0).alias("held_out")
    return toxicity.score(docs, lexicon).select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name every document's language with centroids learned from three quarters of the documents."""
    docs = read(spark, data_dir, "documents")
    found = language_id.identify(docs, language_id.fit(docs.where(id_bucket(4) != 2)))
    return found.select("doc_id", (id_bucket(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def token_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by repetition and by how a public vocabulary takes to it."""
    judged = fertility.judge_quality(read(spark, data_dir, "documents"), piece_model())
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "n_tokens", *fertility.FIGURES)


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well a network trained on the corpus foresees every document's words."""
    docs = read(spark, data_dir, "documents")
    return masked_lm.pseudo_likelihood(docs, masked_lm.train(docs))


def document_domains(labels: DataFrame) -> DataFrame:
    """The kind of text that each label row speaks of."""
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", kind.alias("domain"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to draw each document so that good, poor and toxic text get their shares."""
    domains = document_domains(read(spark, data_dir, "labels"))
    return mixing.mix(read(spark, data_dir, "documents"), domains, DOMAIN_SHARES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the greatest inner product for every twentieth vector."""
    return product_search.top_products(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of ten words that the benchmark has too."""
    found = contamination.benchmark_hits(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items, (F.col("n_hit") > 0).alias("contaminated"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the terms that mark each source."""
    return divergence.source_divergence(read(spark, data_dir, "documents"))
