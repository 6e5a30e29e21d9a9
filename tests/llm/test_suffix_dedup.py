import random
from collections import Counter

import numpy as np
import pytest

from cinerank.llm import suffix_dedup
from tests.llm.texts import ODD_TEXTS, prose, table


def by_brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for at in range(len(d) - length + 1):
            if seen[d[at : at + length]] > 1:
                gone[at : at + length] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone[:-1]])
        out.append((i, kept, len(d), int(gone.sum()), int((gone[:-1] & ~np.r_[False, gone[:-2]][: len(d)]).sum())))
    return out


def sharing_texts(rng):
    """Texts that quote the same passages, whole or from within, some at their edges."""
    passages = [prose(rng, 60) for _ in range(4)] + ["ha " * 80]
    texts = []
    for _ in range(40):
        quotes = [p[rng.randint(0, 60) : len(p) - rng.randint(0, 60)] for p in rng.choices(passages, k=rng.randint(0, 3))]
        texts.append(prose(rng, rng.randint(0, 40), 5000) + "".join(q + prose(rng, rng.randint(0, 30), 5000) for q in quotes))
    return texts + texts[:3]


@pytest.mark.parametrize(("bucket", "frequent"), [(suffix_dedup.BUCKET_SUFFIXES, suffix_dedup.FREQUENT), (3, 3)])
def test_removes_what_brute_force_removes(spark, monkeypatch, bucket, frequent):
    monkeypatch.setattr(suffix_dedup, "BUCKET_SUFFIXES", bucket)
    monkeypatch.setattr(suffix_dedup, "FREQUENT", frequent)
    texts = [*ODD_TEXTS, *sharing_texts(random.Random(5))]
    found = suffix_dedup.without_repeats(table(spark, texts), length=100).collect()
    expected = by_brute_force(texts, 100)
    assert sum(n > 0 for *_, n, _ in expected) > 20
    assert sorted((r.doc_id, bytes(r.left), r.n_bytes, r.n_removed, r.n_spans) for r in found) == expected


def test_rows_that_share_an_id_keep_their_own_text(spark):
    rng = random.Random(6)
    shared, other = prose(rng, 80), prose(rng, 80, 5000)
    rows = spark.createDataFrame([(1, shared), (1, other), (2, shared), (None, shared)], "doc_id long, text string")
    found = suffix_dedup.without_repeats(rows, length=100).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (1, 0), (1, len(shared.encode())), (2, len(shared.encode()))]


def test_multikey_order_sorts_byte_strings():
    rng = np.random.default_rng(7)
    rows = rng.integers(0, 3, (500, 16)).astype(np.uint8)
    rows[:, :9] = rows[rng.integers(0, 5, 500), :9]
    order = suffix_dedup.multikey_order(rows)
    assert [bytes(r) for r in rows[order]] == sorted(map(bytes, rows))


def test_no_documents(spark):
    assert suffix_dedup.without_repeats(table(spark, [None]).where("false")).collect() == []
