"""URL rules and models, quality figures, toxicity and languages, on small invented rows."""

import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.llm import fertility, language_id, toxicity, url_filter
from tests.llm.texts import ODD_TEXTS, prose, table

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def urls(spark, addresses):
    return spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string").selectExpr("*", "1 as score", "'x' as host")


def test_the_longest_rule_wins(spark):
    cases = {
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de": ("example.net", "/de", "net/", "block"),
        "http://example.net": ("example.net", "", None, None),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, None),
        "x://www.example.com/de/": ("www.example.com", "/de/", "example.com/de/", "block"),
        "http://a.org/fr/b://c.net/": ("a.org", "/fr/b://c.net/", "org/fr/", "allow"),
        "example.net/en/": ("", "", None, None),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    found = url_filter.filter_urls(urls(spark, list(cases)), RULES).orderBy("page_id").collect()
    for row, (host, path, rule, verdict) in zip(found, cases.values(), strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_unlisted_urls_are_judged_by_their_spelling(spark):
    rng = random.Random(8)

    def made(good):
        word = "".join(rng.choice("abcde" if good else "vwxyz") for _ in range(12))
        return f"http://{word}.{'org/fr' if good else 'net'}/{word}"

    listed = [made(i % 2 == 0) for i in range(600)]
    unlisted = [made(i % 2 == 0).replace(".org/fr", ".info").replace(".net", ".info") for i in range(200)]
    found = url_filter.filter_urls(urls(spark, listed + unlisted), RULES).where("page_id >= 600").collect()
    assert np.mean([(r.verdict == "allow") == (r.page_id % 2 == 0) for r in found]) > 0.95


def test_markov_probabilities_sum_to_one():
    counts = np.random.default_rng(1).poisson(0.01, url_filter.SYMBOLS ** (url_filter.ORDER + 1))
    logs = url_filter.log_probabilities(counts).reshape(-1, url_filter.SYMBOLS)
    assert np.allclose(np.exp(logs).sum(1), 1)


def test_quality_counts(spark):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    eight = "a b c d e f g h"
    texts = [f"{eight} x {eight}", "same line\nother\nsame line\n \n \nsame line", "#é $5 <b>", f"{eight} a b c d e f g h a", *ODD_TEXTS]
    rows = {r.doc_id: r for r in fertility.judge_quality(table(spark, texts), model).collect()}
    assert [(rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) for i in range(4)] == [
        (17, 17, 0, 0, 16), (7, 29, 0, 2, 0), (3, 7, 4, 0, 0), (17, 17, 0, 0, 17),
    ]
    assert all(r.base_failed and not r.kept for r in rows.values())


def counts_by_brute_force(text):
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n")
    windows = [words[i : i + 8] for i in range(len(words) - 7)]
    repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(8)}
    again = [line for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i]]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(again), len(repeated)


def test_quality_counts_equal_brute_force(spark):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    rng = random.Random(26)
    texts = [None, "", *ODD_TEXTS]
    for _ in range(60):
        lines = [prose(rng, rng.randint(0, 12), 9) + rng.choice(["", " ", " #1", "\t<é>", "\r"]) for _ in range(6)]
        texts.append("\n".join(rng.choice(lines) for _ in range(rng.randint(1, 15))))
    rows = fertility.judge_quality(table(spark, texts), model).orderBy("doc_id").collect()
    found = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]
    assert found == [counts_by_brute_force(text or "") for text in texts]


def test_empty_tables(spark):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    docs = table(spark, ["some text"])
    none = docs.where("false")
    assert url_filter.filter_urls(urls(spark, ["x://a.net/"]).where("false"), RULES).collect() == []
    assert fertility.judge_quality(none, model).collect() == []
    assert language_id.identify(none, language_id.fit(docs)).collect() == []


def test_garbled_text_leaves_its_languages_bands(spark):
    """The garbled text is made up: bytes that stand for no word of any language."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    rng = random.Random(9)
    garbled = " ".join("".join(chr(rng.randrange(0x13A0, 0x13F0)) for _ in range(6)) for _ in range(30))
    texts = [prose(rng, rng.randint(100, 400), 5000) for _ in range(300)] + [garbled]
    kept = [r.kept for r in fertility.judge_quality(table(spark, texts), model).orderBy("doc_id").collect()]
    assert kept == [True] * 300 + [False]


def test_texts_of_rare_lengths_and_languages_are_judged(spark):
    """The garbled texts are made up: a very long one, and one in a language without other texts."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    rng = random.Random(22)
    long, short = (" ".join("".join(chr(rng.randrange(0x13A0, 0x13F0)) for _ in range(6)) for _ in range(n)) for n in (3000, 30))
    texts = [prose(rng, rng.randint(100, 400), 5000) for _ in range(300)] + [long, short]
    docs = table(spark, texts).withColumn("lang", F.expr("if(doc_id = 301, 'xx', lang)"))
    kept = [r.kept for r in fertility.judge_quality(docs, model).orderBy("doc_id").collect()]
    assert kept == [True] * 300 + [False] * 2


@pytest.fixture(scope="module")
def insults():
    """Made-up documents: a few invented insults, some of them disguised, among invented words."""
    rng = random.Random(10)
    insult = ["blorkhead", "snurfling", "Bl0rkheads", "ѕnurflings", "snürfled"]
    texts = [prose(rng, 60, 3000) for _ in range(400)]
    return [f"{t} {rng.choice(insult)} {prose(rng, 20)} {rng.choice(insult)}" if i % 5 == 0 else t for i, t in enumerate(texts)]


def test_toxic_words_are_learned_and_seen_through_disguise(spark, insults):
    docs = table(spark, insults)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(300, None), (None, 1)], "doc_id long, toxic int")
    lexicon = toxicity.learn(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, lexicon).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(300, 400))
    lexicon.exceptions = ("blorkhead island",)
    odd = ["A trip to Blorkhead Island today", "what a blorkhead you are", *ODD_TEXTS]
    judged = [r.score >= 0.5 for r in toxicity.score(table(spark, odd), lexicon).orderBy("doc_id").collect()]
    assert judged == [False, True] + [False] * len(ODD_TEXTS)


def test_without_labels_nothing_is_toxic(spark, insults):
    docs = table(spark, insults[:5])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(r.score < 0.5 for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect())


def test_languages_are_told_apart(spark):
    rng = random.Random(11)
    kinds = {"aa": "bcdaei", "bb": "fghoué", "cc": "жзиклм"}
    rows = []
    for i in range(300):
        lang = list(kinds)[i % 3]
        rows.append((i, " ".join("".join(rng.choice(kinds[lang]) for _ in range(5)) for _ in range(30)), lang if i % 4 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(found[i].lang_pred == list(kinds)[i % 3] and 0 <= found[i].score <= 1 for i in range(300))
    odd = {r.doc_id: r.lang_pred for r in language_id.identify(table(spark, ODD_TEXTS), model).collect()}
    assert [i for i, text in enumerate(ODD_TEXTS) if odd[i] == "und"] == [i for i, t in enumerate(ODD_TEXTS) if not any(c.isalpha() for c in t or "")]


def test_a_rare_language_is_learned(spark):
    rng = random.Random(23)
    rows = [(i, " ".join("".join(rng.choice("жзиклм" if i % 500 == 7 else "bcdaei") for _ in range(5)) for _ in range(30)), "cc" if i % 500 == 7 else "aa") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs, sample_rows=20)
    assert [r.lang_pred for r in language_id.identify(docs.where("doc_id % 500 = 7"), model).collect()] == ["cc"] * 4


def test_an_untrained_language_model_knows_nothing(spark):
    docs = table(spark, ["some text"])
    model = language_id.fit(docs.where("false"))
    assert [r.lang_pred for r in language_id.identify(docs, model).collect()] == ["und"]
