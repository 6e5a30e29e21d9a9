"""Toxicity scores from a weighted lexicon that sees through disguised spelling.

Texts are folded first: accents go, look-alike letters of other alphabets and the digits and signs
that stand for letters become plain letters, and everything else becomes a space. The lexicon holds
word beginnings and whole words with the evidence that each gives, learned from labelled texts. An
Aho-Corasick automaton finds all of them in one pass; hits within an exception phrase don't count.
The evidence of a text is divided by the square root of its length and turned into a probability.

Null and empty texts hold no evidence. Without a toxic training text, or words that mark such texts,
nothing counts as toxic.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.ngrams import sample_of_each, stored_sample
from cinerank.llm.textbatch import Texts, map_texts

#: Cyrillic and Greek letters that look like Latin ones, and what they look like.
LOOK_ALIKES = dict(zip("авекмнорстухѕіјԁԛԝ" + "αβεικνορτυχ", "abekmhopctyxsijdqw" + "abeikvoptux"))
#: Digits and signs written in place of letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Phrases in which a listed word insults nobody.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "idiot proof", "sore loser")

PREFIX_LENGTHS = (4, 5, 6, 7)


@lru_cache(1)
def _fold_table() -> np.ndarray:
    """Codepoint to the plain letter it stands for; a space for anything else."""
    out = np.full(0x110000, 32, np.uint8)
    for code in range(0x30000):
        c = chr(code)
        base = unicodedata.normalize("NFKD", c)[0].lower() if not 0xD800 <= code < 0xE000 else " "
        base = STAND_INS.get(base, LOOK_ALIKES.get(base, "s" if base == "ß" else base))
        if "a" <= base <= "z" and len(base) == 1:
            out[code] = ord(base)
        elif c.isalpha():
            out[code] = ord("?")
    return out


def fold(texts: Texts) -> Texts:
    """One byte for each character: a plain letter, ? for other letters, or a space."""
    code = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    return Texts(_fold_table()[code], np.cumsum(np.r_[0, (texts.data & 0xC0) != 0x80])[texts.offsets])


@dataclass
class Lexicon:
    """Evidence per entry. An entry starts at a word's beginning; one that ends in a space is a
    whole word. score = 1 / (1 + exp(-(intercept + slope * evidence / sqrt(words))))."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    intercept: float = -3.0
    slope: float = 1.0


def _evidence(lexicon: Lexicon, texts: Texts) -> np.ndarray:
    """Summed weight of the entries in each text, divided by the square root of its words."""
    out = np.zeros(len(texts))
    if not lexicon.weights:
        return out
    automaton = ahocorasick.Automaton()
    for entry, weight in lexicon.weights.items():
        automaton.add_word(f" {entry}", (len(entry) + 1, weight))
    for phrase in lexicon.exceptions:
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
    automaton.make_automaton()
    folded = fold(texts)
    for i in range(len(texts)):
        text = f" {folded.text(i).decode('latin-1')} "
        hits = [(end + 1 - size, end + 1, weight) for end, (size, weight) in automaton.iter(text)]
        if hits:
            spared = [(a, b) for a, b, weight in hits if weight is None]
            best: dict[int, float] = {}  # of the entries that start one word, the strongest counts
            for a, b, weight in hits:
                if weight is not None and not any(x <= a and b <= y for x, y in spared):
                    best[a] = max(weight, best.get(a, 0.0))
            blank = np.frombuffer(text.encode("latin-1"), np.uint8) == 32
            out[i] = sum(best.values()) / np.sqrt(np.count_nonzero(blank[:-1] & ~blank[1:]))
    return out


def _entries(labelled: DataFrame, known: list[str] | None = None) -> DataFrame:
    """entry and n, the number of texts that it occurs in; only known entries, if given."""

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if known is None else set(known)
        for batch in batches:
            counts: dict[str, int] = {}
            for text in batch.column(0).to_pylist():
                data = np.frombuffer((text or "").encode(), np.uint8)
                words = set(fold(Texts(data, np.array([0, len(data)]))).data.tobytes().decode("latin-1").split())
                found = {w[:n] for w in words for n in PREFIX_LENGTHS if len(w) >= n} | {f"{w} " for w in words if 3 <= len(w) <= 24}
                for entry in found if wanted is None else found & wanted:
                    counts[entry] = counts.get(entry, 0) + 1
            yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["entry", "n"])

    return labelled.select("text").mapInArrow(list_entries, "entry string, n long").groupBy("entry").agg(F.sum("n").alias("n"))


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000, candidates: int = 20_000, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn a lexicon from documents (doc_id, text) and labels (doc_id, toxic: 0 or 1).

    sample_rows bounds the documents used of each label, candidates the entries that are weighed."""
    sample = stored_sample(docs, sample_of_each(labels.select("doc_id", "toxic").where("toxic in (0, 1)"), "toxic", sample_rows))
    toxic, clean = (sample.where(F.col("toxic") == label) for label in (1, 0))
    n_toxic, n_clean = toxic.count(), clean.count()
    least = max(2, n_toxic // 500)
    frequent = _entries(toxic).where(F.col("n") >= least).orderBy(F.desc("n"), "entry").limit(candidates)
    counts = {r.entry: r.n for r in frequent.collect()}
    in_clean = {r.entry: r.n for r in _entries(clean, list(counts)).collect()} if counts else {}
    odds = {e: float(np.log((n + 0.5) / (n_toxic + 1)) - np.log((in_clean.get(e, 0) + 0.5) / (n_clean + 1))) for e, n in counts.items()}
    weights: dict[str, float] = {}
    for entry in sorted(odds, key=lambda e: (len(e), e)):
        covered = any(weights.get(entry[:n], 0) > odds[entry] - 1 for n in PREFIX_LENGTHS if n < len(entry))
        if odds[entry] > 3 and not covered:
            weights[entry] = odds[entry]
    lexicon = Lexicon(weights, exceptions)
    if n_toxic and n_clean and weights:
        fitted = _with_evidence(sample, lexicon, ("toxic",)).toArrow()
        lexicon.intercept, lexicon.slope = _logistic(fitted.column("evidence").to_numpy(), fitted.column("toxic").to_numpy().astype(float))
    return lexicon


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Intercept and slope of a logistic fit by Newton's method, both labels weighing the same."""
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, len(y) - y.sum()))
    features, beta = np.c_[np.ones(len(x)), x], np.zeros(2)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + ridge * np.eye(2)
        beta += np.linalg.solve(curve, features.T @ (weight * (y - p)) - ridge * beta)
    return float(beta[0]), float(max(beta[1], 0.0))


def _with_evidence(docs: DataFrame, lexicon: Lexicon, keep: tuple[str, ...]) -> DataFrame:
    def weigh(rows: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        return pa.record_batch([*rows.columns[1:], pa.array(_evidence(lexicon, texts))], [*keep, "evidence"])

    return map_texts(docs, weigh, docs.select(*keep).schema.add("evidence", "double"), keep=keep)


def score(docs: DataFrame, lexicon: Lexicon, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns, the evidence of each text and its score between 0 and 1."""
    logit = F.lit(lexicon.intercept) + F.lit(lexicon.slope) * F.col("evidence")
    return _with_evidence(docs, lexicon, keep).withColumn("score", 1 / (1 + F.exp(-logit)))
