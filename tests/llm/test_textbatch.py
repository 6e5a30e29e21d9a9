"""Texts of many chunks give the same results as short ones."""

import os
import random
from pathlib import Path

import numpy as np
import pytest

from cinerank.llm import jaccard_join, ngrams, piece_codec, textbatch
from cinerank.llm.textbatch import Texts
from tests.llm.texts import prose


def texts_of(*texts: str) -> Texts:
    data = [t.encode() for t in texts]
    return Texts(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))


@pytest.fixture(scope="module")
def parts():
    """Texts that together are as long as several chunks, one of them a single long word."""
    rng = random.Random(1)
    return [prose(rng, 30_000) for _ in range(9)] + ["é" * textbatch.CHUNK_BYTES * 2 + "x", prose(rng, 30_000)]


def test_words_hash_alike_in_long_and_short_texts(parts):
    together = texts_of(" ".join(parts))
    assert together.long
    hashes = together.hash_spans(*together.words)
    apart = np.concatenate([t.hash_spans(*t.words) for t in map(texts_of, parts)])
    assert np.array_equal(hashes, apart)
    assert len(np.unique(hashes)) < 1000


def test_shingles_and_trigrams_of_a_long_text(parts):
    long_text = " ".join(parts)
    words = long_text.lower().split()
    assert jaccard_join.shingle_sets(texts_of(long_text), 3)[1].tolist() == [len({tuple(words[i : i + 3]) for i in range(len(words) - 2)})]
    (_, _, counts), = ngrams.trigrams(texts_of(long_text), 64)
    apart = sum(next(ngrams.trigrams(texts_of(p), 64))[2].astype(int) for p in parts)
    # Joined by one blank instead of two, each seam has a trigram more; all others are the same.
    assert counts.sum() == len(long_text) and np.abs(counts - apart).sum() <= 3 * len(parts)


def test_a_long_text_is_encoded_like_its_parts(parts):
    codec = piece_codec.PieceCodec(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes())
    few = parts[:9]
    ids, counts = codec.encode(texts_of(" ".join(few)))
    expected = [i for part in few for i in codec.encode(texts_of(part))[0].tolist()]
    assert ids.tolist() == expected and counts.tolist() == [len(expected)]
