"""Texts that the tests make up: prose of invented words, and rows that real tables hold by accident."""

from __future__ import annotations

import random

SYLLABLES = ["ka", "lo", "mir", "ten", "su", "ra", "vel", "do", "pin", "gor", "é", "ß"]

#: Invented rows for every operator: nothing, blanks, one long word, other scripts, bytes that are rare.
ODD_TEXTS = [None, "", " ", "\n\n \t", "x", "a" * 3000, "日本語 のテキスト", "🙂🙂 ok", "▁ ▁▁", "one two three", "\x00 nul", "tab\tand\x0bvt"]


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    """Words drawn from an invented vocabulary."""
    return " ".join("".join(SYLLABLES[(n * k + k) % 12] for k in range(1, 2 + n % 4)) + str(n % 7) * (n % 3 == 0) for n in (rng.randrange(vocabulary) for _ in range(words)))


def table(spark, texts, **more):
    """documents rows; columns with names that operators use inside must do no harm."""
    rows = [(i, text, "en", "src", len(text or ""), -1, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n int, spans string")
