"""Differences between sources, against whole-number arithmetic over plain counters."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cinerank.llm import divergence
from tests.llm.texts import ODD_TEXTS, prose

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def expected(rows, least_docs=3, top=200):
    counts, spread, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in spread[lang].items() if n >= least_docs]
        sources = [s for l, s in counts if l == lang]

        def shares(seen):
            total = sum(seen[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (seen[t] + 1) // total for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s)
            terms = sorted((-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t])
            for part, ranked in (("pair", pairs), ("term", terms[:top])):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


def found(spark, rows, **more):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 as term", "2 as n", "3 as p")
    return [tuple(r) for r in divergence.source_divergence(docs, **more).collect()]


@pytest.mark.parametrize("cells", [2_000_000, 100])
def test_equals_plain_counters(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)
    monkeypatch.setattr(divergence, "COUNTED_AT_ONCE", cells)
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randrange(60), 90) + " The the", rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "é", None])) for i in range(200)]
    rows += [(500 + i, text, "odd", str(i % 3)) for i, text in enumerate(ODD_TEXTS * 3)] + [(900, "alone", "one", "x"), (901, None, "two", "x"), (902, "", "two", "y")]
    result = found(spark, rows, top=20)
    assert len(result) == len(set(result))
    assert set(result) == expected(rows, top=20)
    assert ("two", "x", "pair", "y", 0, 1) in result


def test_no_documents(spark):
    assert found(spark, []) == []


def test_counts_beyond_32_bits_stay_exact(spark):
    n, total = 9 * 10**12, 10**13 + 7
    share = spark.range(1).selectExpr(f"{n}L as n", f"{total}L as total").select(divergence._share("n", "total")).first()[0]
    assert share == 1 + 10**9 * (n + 1) // total
