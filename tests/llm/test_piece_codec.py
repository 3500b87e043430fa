import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from fieldcatalog.llm.piece_codec import Decoder, Encoder, PieceTable, decode_pieces, encode_documents, encode_pieces, model_bytes
from fieldcatalog.sources.tables import read_table

# Texts made up for the test: runs of spaces, controls, rare scripts, marker strings.
ODD = ["", " ", "  a  b ", "a\tb\nc\r\n", "\x00a", "<s> </s> <0x41> <unk>", "▁x ▁", "é ﬁ 　", "日本語 テスト 😀😀", " " * 77 + "x" + " " * 40, "aaaa" * 50, "x__y_1 22 3.14", "don't I'll"]


@pytest.fixture(scope="module")
def model():
    return model_bytes()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def test_ids_equal_the_library(model, library):
    encoder, decoder = Encoder(PieceTable(model)), Decoder(PieceTable(model))
    rng = random.Random(5)
    letters = "etaoin shrdlu  \n.,'-_0123éüß中the ing tion▁"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(3000)]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), np.int32).tolist()
        assert ids == library.encode(text), text
        assert decoder.decode(ids) == library.decode(ids)


def test_documents_equal_the_library(spark, sf_medium, model, library):
    docs = read_table(spark, sf_medium, "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in decode_pieces(encode_pieces(docs, model), model).collect():
        assert row.ids == library.encode(texts[row.doc_id], add_eos=True)
        assert row.text == texts[row.doc_id]


def test_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None, 5), (1, None, 5), (2, "", 6), (3, "a" * 100_000, 7)], "doc_id long, text string, ids int")
    rows = encode_documents(docs, model).collect()
    assert sorted(r.n_tokens for r in rows)[:3] == [1, 1, 1] and len(rows) == 4
    assert encode_documents(docs.limit(0), model).count() == 0
