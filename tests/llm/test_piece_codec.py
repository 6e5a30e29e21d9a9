import os
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from cinerank.llm import piece_codec
from tests.llm.texts import ODD_TEXTS, prose, table


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def test_encodes_and_decodes_like_the_library(spark, model):
    rng = random.Random(1)
    noise = ["".join(rng.choice("ab the  in▁erot\n\t.é日🙂ß0") for _ in range(rng.randint(1, 90))) for _ in range(300)]
    texts = [*ODD_TEXTS, *ODD_TEXTS, *noise, prose(rng, 3000), " " * 70 + "end"]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = piece_codec.encode(table(spark, texts), model)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    decoded = {r.doc_id: r.decoded for r in piece_codec.decode(encoded, model).collect()}
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_eos=True)
        assert ids[i] == expected
        assert decoded[i] == library.decode(expected)


def test_decodes_ids_that_spell_no_text(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [[3 + 0xE6, 300, 2], [], None, [1, 2], [3 + 0xFF] * 3]
    rows = spark.createDataFrame(list(enumerate(ids)), "doc_id long, ids array<int>")
    decoded = {r.doc_id: r.decoded for r in piece_codec.decode(rows, model).collect()}
    assert decoded == {i: library.decode(x or []) for i, x in enumerate(ids)}


def test_a_wrong_encoding_of_ordinary_text_is_noticed(model):
    codec = piece_codec.PieceCodec(model)
    texts = ["", "a", "b", *(prose(random.Random(i), 40) for i in range(6))]
    data = "".join(texts).encode()
    batch = piece_codec.Texts(np.frombuffer(data, np.uint8), np.cumsum([0, *(len(t.encode()) for t in texts)]))
    assert batch.lengths[piece_codec.probe(batch)] > 100


def test_no_documents(spark, model):
    assert piece_codec.encoded_digests(table(spark, [None]).where("false"), model).collect() == []
