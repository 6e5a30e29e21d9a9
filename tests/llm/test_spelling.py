"""Spelling variants against a plain comparison of all words."""

import random
from collections import Counter

import pytest

from cinerank.llm import spelling
from tests.llm.texts import ODD_TEXTS, table


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: Counter, ratio: int = 2) -> dict:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in best.items()}
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts[form[word]] if form[word] else None)
    return out


def found(docs) -> dict:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}


@pytest.mark.parametrize("part_words", [20_000, 25])
def test_equals_a_comparison_of_all_words(spark, monkeypatch, part_words):
    """Also where parts are dealt again because they are large."""
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    rng = random.Random(3)
    counts = Counter({"".join(rng.choice("abé") for _ in range(rng.randrange(4, 9))): rng.choice([1, 2, 3, 3, 4, 6, 20]) for _ in range(900)})
    words = list(counts.elements())
    rng.shuffle(words)
    docs = table(spark, [", ".join(words[i : i + 20]) for i in range(0, len(words), 20)])
    assert found(docs) == expected(Counter({w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}))


def test_what_counts_as_a_word(spark):
    texts = ["Straße STRASSE straße x÷yzab", "straße Élan élanx élanx élanx", "x÷yzab,x÷yzab 日本語日本語 abcd abcd abcd"]
    assert found(table(spark, texts)) == {"straße": (None, "straße", 3, 0, None), "x÷yzab": (None, "x÷yzab", 3, 0, None), "élanx": (None, "élanx", 3, 0, None)}


def test_chains_ties_and_long_words(spark):
    long_word = "ab" * 3000
    counts = Counter({"aaaaa": 4, "aaaab": 8, "aaabb": 16, "aabbb": 32, "baaaa": 8, long_word: 3, long_word[1:]: 6})
    result = found(table(spark, [" ".join(counts.elements())]))
    assert result == expected(counts)
    assert result["aaaaa"][:2] == ("aaaab", "aabbb")
    assert result[long_word][0] == long_word[1:]


def test_odd_and_missing_texts(spark):
    assert found(table(spark, ODD_TEXTS * 3)) == expected(Counter({"a" * 3000: 3, "three": 3}))
    assert found(table(spark, ["x"]).limit(0)) == {}


def test_words_across_pieces_of_a_long_text(spark):
    text = "somewhere elsewhere " * 150_000
    assert found(table(spark, [text])) == expected(Counter({"somewhere": 150_000, "elsewhere": 150_000}))
