import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldcatalog.llm import token_counts as T
from fieldcatalog.session import work_path
from fieldcatalog.sources.tables import read_table

FOLDER = os.environ["TOKENIZER_DIR"]
# Texts made up for the test; one holds the string of a special token.
TEXTS = ["", None, " ", "a b", "a  b", "<|endoftext|> x", "é😀\r\n\t" * 300, "word " * 300_000, "x" * 5000, "a b"]


def plain(name, texts):
    path = os.path.join(FOLDER, name)
    if name.endswith(".model"):
        return [len(x) for x in SentencePieceProcessor(model_file=path).encode(texts)]
    return [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, name):
    rows = [(i if i else None, t, "n", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string, n_tokens int")
    found = T.token_counts(docs, os.path.join(FOLDER, name), work_path(spark, "counts")).collect()
    want = plain(name, [t or "" for t in TEXTS])
    assert {r.doc_id: tuple(r)[1:] for r in found} == {i if i else None: (len((t or "").encode()), n) for i, (t, n) in enumerate(zip(TEXTS, want))}
    assert len(found) == len(TEXTS)


def test_only_new_texts_are_encoded(spark, monkeypatch):
    encoded = []
    encode = T.encode_counts
    monkeypatch.setattr(T, "encode_counts", lambda texts, path: (encoded.append(sorted(r.text for r in texts.collect())), encode(texts, path))[1])
    cache, path = work_path(spark, "counts"), os.path.join(FOLDER, T.VOCABULARY_FILE)
    docs = lambda *texts: spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    count = lambda df, file=path: sorted((r.doc_id, r.n_tokens) for r in T.token_counts(df, file, cache).collect())
    count(docs("a", "b c", "a", None))
    assert count(docs("d", "a", "")) == [(0, 1), (1, 1), (2, 0)]
    monkeypatch.setattr(T, "BROADCAST_ROWS", 0)
    count(docs("e", "d"))
    count(docs("e", "d"))
    count(docs("a"), os.path.join(FOLDER, "word_bpe_49k.json"))
    assert encoded == [["", "a", "b c"], ["d"], ["e"], ["a"]]
    assert T.token_counts(docs("a").limit(0), path, cache).count() == 0


def test_every_document(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    found = T.count_tokens_job(spark, sf_small).orderBy("doc_id").collect()
    texts = [r.text or "" for r in docs.orderBy("doc_id").select(F.col("text")).collect()]
    want = plain(T.VOCABULARY_FILE, texts)
    assert [(r.n_bytes, r.n_tokens, r.over_limit) for r in found] == [(len(t.encode()), n, n > 1024) for t, n in zip(texts, want)]
