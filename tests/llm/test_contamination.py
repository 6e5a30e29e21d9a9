"""Benchmark passages in documents, against a plain search for every window."""

import random
import re

import pytest

from cinerank.llm import contamination
from tests.llm.texts import ODD_TEXTS, prose, table

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, width=10):
    windows: dict[tuple, set] = {}
    for name, text in items:
        item = words(text)
        length = min(width, len(item))
        for i in range(len(item) - length + 1 if item else 0):
            windows.setdefault(tuple(item[i : i + length]), set()).add(name)
    out = []
    for text in texts:
        own, hit, met = words(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(own) - length + 1):
                if (names := windows.get(tuple(own[i : i + length]))) is not None:
                    hit.update(range(i, i + length))
                    met |= names
        out.append((len(own), len(hit), sorted(str(m) for m in met if m is not None)))
    return out


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'x' as run", "1 as length")


@pytest.fixture()
def rows():
    """Invented documents that hold whole items, parts of them, or nothing of them."""
    rng = random.Random(5)
    items = [(i, prose(rng, rng.choice([3, 9, 10, 11, 30]))) for i in range(20)] + [(7, prose(rng, 12)), (None, prose(rng, 15)), (30, None), (31, " ..."), (32, "One TWO")]
    texts = []
    for i in range(120):
        item = words(items[i % len(items)][1])
        part = item[rng.randrange(3) : len(item) - rng.randrange(3)]
        texts.append(f"{prose(rng, rng.randrange(40))} - {'; '.join(part).upper()}! {prose(rng, rng.randrange(40))}")
    return texts + ODD_TEXTS + [texts[0]], items


@pytest.mark.parametrize(("part_words", "broadcast"), [(4096, 64 << 20), (7, -1)])
def test_equals_a_search_for_every_window(spark, monkeypatch, rows, part_words, broadcast):
    monkeypatch.setattr(contamination, "PART_WORDS", part_words)
    monkeypatch.setattr(contamination, "BROADCAST_BYTES", broadcast)
    texts, items = rows
    found = contamination.benchmark_hits(table(spark, texts), benchmark(spark, items)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.item_ids) for r in found] == expected(texts, items)
    assert all(r.n_hit == sum(s.end - s.start for s in r.spans) for r in found)


def test_only_hit_words_go(spark, rows):
    texts, items = rows
    docs = table(spark, texts)
    counts = expected(texts, items)
    left = contamination.without_benchmark(docs, benchmark(spark, items)).orderBy("doc_id").collect()
    for before, after, (n_words, n_hit, _) in zip(docs.orderBy("doc_id").collect(), left, counts, strict=True):
        assert len(words(after.text)) == n_words - n_hit
        assert after == before if n_hit == 0 else after.doc_id == before.doc_id
    clean = contamination.without_benchmark(docs, benchmark(spark, items), whole_documents=True)
    assert {r.doc_id for r in clean.collect()} == {i for i, (_, n_hit, _) in enumerate(counts) if n_hit == 0}


def test_text_around_a_passage_stays(spark):
    passage = "a b c d e f g h i j"
    docs = table(spark, [f"  (One) two, {passage.upper()}. Three!  "])
    left = contamination.without_benchmark(docs, benchmark(spark, [(1, passage)])).first()
    assert left.text == "  (One) two, Three!  "


def test_nothing_to_find(spark):
    docs = table(spark, ["one two", None])
    for items in ([], [(1, None)], [(1, "three")]):
        found = contamination.benchmark_hits(docs, benchmark(spark, items)).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r.spans, r.item_ids) for r in found] == [(2, 0, [], []), (0, 0, [], [])]
    assert contamination.benchmark_hits(docs.limit(0), benchmark(spark, [(1, "one")])).collect() == []


def test_a_very_long_text(spark):
    rng = random.Random(9)
    item = prose(rng, 14, vocabulary=10**6)
    text = prose(rng, 300_000) + " " + item + " " + prose(rng, 1000)
    found = contamination.benchmark_hits(table(spark, [text]), benchmark(spark, [(1, item)])).first()
    assert [found.n_words, found.n_hit, found.item_ids] == [len(words(text)), len(words(item)), ["1"]]
