import random
import re

import numpy as np
import pytest

from cinerank.llm import jaccard_join
from cinerank.llm.graph import connected_components
from tests.llm.texts import ODD_TEXTS, prose, table


def groups_by_brute_force(texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), root[i]) for i, s in enumerate(sets)]


def near_copies(rng):
    """Families of texts of which each differs from another in a few words."""
    texts = []
    for _ in range(12):
        words = prose(rng, rng.randint(5, 120)).split()
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = prose(rng, 1)
    return texts


@pytest.mark.parametrize("block", [jaccard_join.BLOCK_SHINGLES, 150])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    rng = random.Random(2)
    texts = [*ODD_TEXTS, *near_copies(rng), *ODD_TEXTS, "ONE two three", "one TWO three four five", "one two three four five"]
    found = jaccard_join.near_duplicate_groups(table(spark, texts), width=4, percent=85).collect()
    assert sorted(map(tuple, found)) == groups_by_brute_force(texts, 4, 85)


@pytest.mark.parametrize("block, sent", [(jaccard_join.BLOCK_SHINGLES, jaccard_join.SENT_SHINGLES), (150, 0)])
def test_large_regions_are_never_gathered(spark, monkeypatch, block, sent):
    monkeypatch.setattr(jaccard_join, "REGION_MEMBERS", 2)
    monkeypatch.setattr(jaccard_join, "SENT_SHINGLES", sent)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    filtered = spark.sparkContext.accumulator(0)

    def count(size, profiles, percent, known=jaccard_join.possible_partners):
        filtered.add(int(len(size) > 2))
        return known(size, profiles, percent)

    monkeypatch.setattr(jaccard_join, "possible_partners", count)
    texts = [*ODD_TEXTS, *near_copies(random.Random(20)), *near_copies(random.Random(21))]
    found = jaccard_join.near_duplicate_groups(table(spark, texts), width=4, percent=85).collect()
    assert sorted(map(tuple, found)) == groups_by_brute_force(texts, 4, 85)
    assert filtered.value == 0


def test_a_large_region_is_connected_exactly():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 60, 60)
    sets = []
    for _ in range(400):
        own = base.copy()
        own[rng.choice(60, rng.integers(0, 9), replace=False)] = rng.integers(0, 1 << 60)
        sets.append(np.unique(own))
    region = jaccard_join.Region(np.concatenate(sets), np.array([len(s) for s in sets]), 90)
    region.connect(np.arange(len(sets)))
    root = np.arange(len(sets))
    for i in range(len(sets)):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if both * 100 >= 90 * (len(sets[i]) + len(sets[j]) - both):
                root[root == max(root[i], root[j])] = min(root[i], root[j])
    assert len(np.unique(region.group)) == len(np.unique(root)) > 1
    assert len(np.unique(np.stack([region.group, root]), axis=1).T) == len(np.unique(root))


def test_rows_without_an_id(spark):
    rows = spark.createDataFrame([(None, "a b c d e"), (7, "a b c d e"), (None, "only here")], "doc_id long, text string")
    found = jaccard_join.near_duplicate_groups(rows).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 7), (7, 7)]


def test_no_documents(spark):
    assert jaccard_join.near_duplicate_groups(table(spark, [None]).where("false")).collect() == []


def test_components_of_a_long_chain(spark, scratch):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(101, 100)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges, scratch + "/graph").collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}
