"""Search by inner product, mixing to target weights and the masked language model."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.llm import masked_lm, mixing, product_search
from tests.llm.texts import ODD_TEXTS, prose, table


def best_by_brute_force(vectors, k):
    whole = {i: np.floor(64 * np.array(v, float)) for i, v in vectors if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    width = max(map(len, whole.values()), default=0)
    whole = {i: np.pad(v, (0, width - len(v))) for i, v in whole.items()}
    out = []
    for q in sorted(i for i in whole if i % 20 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return out


@pytest.mark.parametrize("longest, rows", [(4096, 900), (50, 900), (50, 12), (50, 1)])
def test_search_equals_brute_force(spark, monkeypatch, longest, rows):
    monkeypatch.setattr(product_search, "LONGEST", longest)
    monkeypatch.setattr(product_search, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(12)
    values = rng.normal(0, 1, (rows, 24)) * (0.7 ** np.arange(24)) * rng.gamma(2, 1, (rows, 1))
    vectors = [(i, v.tolist()) for i, v in enumerate(values.astype(np.float32))]
    vectors += [(1000 + i, vectors[0][1]) for i in range(30)]
    vectors += [(2000, None), (2020, [None, 1.0]), (2040, [float("nan")]), (2060, [float("inf")]), (2080, [0.5]), (2100, [])]
    found = product_search.top_products(spark.createDataFrame([*vectors, (None, [9.0])], "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 20)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == best_by_brute_force(vectors, 20)


def test_queries_skip_candidates_that_are_too_short(spark, monkeypatch):
    """Each vector is a twentieth shorter than the one before, so only the first few groups matter."""
    monkeypatch.setattr(product_search, "LONGEST", 50)
    monkeypatch.setattr(product_search, "BLOCK_ROWS", 8)
    monkeypatch.setattr(product_search, "GROUP_BLOCKS", 2)
    sent = []

    def count(*args, known=product_search.query_blocks):
        blocks = known(*args)
        sent.extend((r.last_group, int(args[1].last.max())) for r in blocks.collect())
        return blocks

    monkeypatch.setattr(product_search, "query_blocks", count)
    rng = np.random.default_rng(25)
    vectors = [(i, ((1 + rng.random(6)) * 1e5 * 0.95**i).tolist()) for i in range(200)]
    found = product_search.top_products(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5)
    assert [r[:3] for r in sorted(map(tuple, found.collect()))] == [r[:3] for r in best_by_brute_force(vectors, 5)]
    assert all(last < groups / 2 for last, groups in sent)


def test_search_over_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert product_search.top_products(none, F.lit(True), 5).collect() == []


def test_rates_meet_the_targets(spark):
    rng = random.Random(13)
    kinds = {"news": "abcdef", "code": "(){};=", "chat": "uvwxyz"}
    texts, labels = [], []
    for i in range(600):
        kind = ["news", "news", "code", "chat"][i % 4]
        texts.append(" ".join("".join(rng.choice(kinds[kind]) for _ in range(4)) for _ in range(rng.randint(20, 80))))
        labels.append((i, kind if i < 400 else None))
    docs = table(spark, texts + ODD_TEXTS)
    shares = {"news": 0.3, "code": 0.6, "chat": 0.1}
    rows = mixing.mix(docs, spark.createDataFrame(labels, "doc_id long, domain string"), shares, growth=1.5).collect()
    assert len(rows) == len(texts) + len(ODD_TEXTS)
    assert np.mean([r.domain == ["news", "news", "code", "chat"][r.doc_id % 4] for r in rows if 400 <= r.doc_id < 600]) > 0.97
    got = sum(r.rate * r.n_tokens * np.array(r.posteriors) for r in rows)
    assert min(r.rate for r in rows) >= 0
    assert np.allclose(got / got.sum(), [shares[d] for d in ("chat", "code", "news")], atol=0.01)


def test_a_rare_domain_is_learned_and_reaches_its_share(spark):
    rng = random.Random(18)
    texts = [" ".join("".join(rng.choice("uvwxyz" if i % 100 == 0 else "abcdef") for _ in range(4)) for _ in range(30)) for i in range(3000)]
    labels = spark.createDataFrame([(i, "chat" if i % 100 == 0 else "news") for i in range(3000)], "doc_id long, domain string")
    model = mixing.train_classifier(table(spark, texts), labels, sample_rows=25)
    assert model.domains == ["chat", "news"]
    rows = mixing.mix(table(spark, texts), labels, {"news": 0.8, "chat": 0.2}).collect()
    total = sum(r.rate * r.n_tokens for r in rows)
    assert abs(sum(r.rate * r.n_tokens for r in rows if r.doc_id % 100 == 0) / total - 0.2) < 0.02


def test_without_labels_every_rate_is_one(spark):
    rows = mixing.mix(table(spark, ["a b", None]), spark.createDataFrame([], "doc_id long, domain string"), {"x": 1.0}).collect()
    assert [r.rate for r in rows] == [1.0, 1.0]


def test_the_network_uses_both_sides(spark):
    """Every third word is told by its neighbours on either side, so the trained network must
    foresee words far better than their frequency does."""
    rng = random.Random(14)
    texts = []
    for _ in range(300):
        topics = [rng.randrange(20) for _ in range(60)]
        texts.append(" ".join(f"left{t} mid{t} right{t}" for t in topics))
    docs = table(spark, texts)
    trained = masked_lm.train(docs, passes=6, parts=1)
    plain = masked_lm.Network.start(masked_lm.word_counts(docs))
    fresh = table(spark, texts[:20] + ODD_TEXTS)
    mean = {name: masked_lm.pseudo_likelihood(fresh, model).orderBy("doc_id").collect() for name, model in (("trained", trained), ("plain", plain))}
    for a, b in zip(mean["trained"][:20], mean["plain"][:20]):
        assert a.mean_log_likelihood > b.mean_log_likelihood + 0.3
    shuffled = texts[0].split()
    rng.shuffle(shuffled)
    garbled = masked_lm.pseudo_likelihood(table(spark, [" ".join(shuffled)]), trained).first()
    assert garbled.mean_log_likelihood < mean["trained"][0].mean_log_likelihood
    empty = [r for r in mean["trained"][20:] if r.n_words == 0]
    assert len(empty) == 4 and all(r.log_likelihood == 0 and r.mean_log_likelihood is None for r in empty)


def test_every_window_is_learned_once_a_pass():
    texts = ["the same sentence stands here"] * 30 + [prose(random.Random(19), 50), *ODD_TEXTS]
    data = "".join(t or "" for t in texts).encode()
    offsets = np.cumsum([0, *(len((t or "").encode()) for t in texts)])
    whole = masked_lm.Texts(np.frombuffer(data, np.uint8), offsets)
    parts = [masked_lm.part_of_windows(whole, part, 2) for part in range(2)]
    assert min(map(len, parts)) > 0
    assert sorted(map(tuple, np.concatenate(parts))) == sorted(map(tuple, masked_lm.windows(whole)))


def test_copies_are_averaged_by_their_windows(spark, monkeypatch):
    """Each of 40 tasks trains a copy for every text; the levels must give the plain weighted mean."""
    monkeypatch.setattr(masked_lm, "COPY_WINDOWS", 1)
    monkeypatch.setattr(masked_lm, "LEVELS", (8, 2, 1))
    rng = random.Random(24)
    texts = [prose(rng, rng.randint(1, 90)) for _ in range(80)]
    start = masked_lm.Network.start(np.ones(masked_lm.WORDS))
    total, n = 0.0, 0
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        seen = masked_lm.part_of_windows(masked_lm.Texts(data, np.array([0, len(data)])), 0, 1)
        copy = start.with_numbers(start.numbers())
        copy.learn(seen, 0.5)
        total, n = total + len(seen) * copy.numbers().astype(float), n + len(seen)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        trained = masked_lm.train_round(table(spark, texts + ODD_TEXTS[:4]).repartition(40), start, 0.5, batch=1000)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert np.allclose(trained.numbers(), total / n, atol=1e-6)


def test_probabilities_of_all_words_sum_to_one():
    network = masked_lm.Network.start(np.random.default_rng(15).integers(0, 50, masked_lm.WORDS))
    for _ in range(20):
        network.learn(np.random.default_rng(16).integers(0, 99, (64, 5)).astype(np.int32), 0.5)
    seen = np.tile(np.array([1, 2, 3, 4, 0], np.int32), (masked_lm.WORDS, 1))
    seen[:, -1] = np.arange(masked_lm.WORDS)
    assert np.isclose(np.exp(network.log_probabilities(seen)).sum(), 1, atol=1e-3)


def test_no_documents(spark):
    docs = table(spark, [None]).where("false")
    assert masked_lm.pseudo_likelihood(docs, masked_lm.train(docs)).collect() == []
    assert mixing.mix(docs, spark.createDataFrame([], "doc_id long, domain string"), {"x": 1.0}).collect() == []


def test_calibrated_probabilities_add_up():
    """Scores that are far too sure of themselves, over texts of unlike lengths."""
    rng = np.random.default_rng(8)
    true = rng.normal(size=(4000, 3)) + [2, 0, -1]
    p = np.exp(true) / np.exp(true).sum(1, keepdims=True)
    y = np.eye(3)[(p.cumsum(1) > rng.random((4000, 1))).argmax(1)]
    weight = rng.integers(1, 100, 4000).astype(float)
    scale, shift = mixing.calibration(5 * true + [0, 3, 1], y, weight)
    assert 0.15 < scale < 0.25
    z = np.exp((5 * true + [0, 3, 1]) * scale + shift)
    expected = weight @ (z / z.sum(1, keepdims=True))
    assert np.allclose(expected, weight @ y, rtol=0.01)
    few = mixing.calibration(true[:10], y[:10], weight[:10])
    assert few[0] == 1 and not few[1].any()
