"""Token counts of texts, remembered by digest.

Counting tokens is slow and corpora are counted again and again with small
changes. So counts are kept in a stored table under the digest of the text and
the digest of the tokenizer's file. Only texts that the table lacks are encoded,
each different text once, and their counts are appended.

A text is normalised no further than by taking a null as empty: one space or
accent more can change its count. Digests are SHA-256, so equal digests mean
equal texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcatalog.session import materialize, work_path
from fieldcatalog.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Longest text, in tokens, that fits a training sequence.
LIMIT = 1024
#: Characters of texts encoded at once; a longer text is encoded alone.
CHUNK_CHARS = 1_000_000
#: Up to so many missing digests are sent to all tasks.
BROADCAST_ROWS = 200_000
#: Setting that names a folder where counts outlast the session.
CACHE_SETTING = "spark.fieldcatalog.tokenCounts"
COUNTS = "content binary, n_tokens long"


@lru_cache(1)
def _counter(kind: str, data: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts, without those that mark a
    beginning or end."""
    if kind == "model":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(data)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def encode_counts(texts: DataFrame, path: str) -> DataFrame:
    """(content, n_tokens) of a table (content, text), by the tokenizers library
    for a ``.json`` file and by sentencepiece for a ``.model`` file."""
    with open(path, "rb") as file:
        sent = texts.sparkSession.sparkContext.broadcast((path.rsplit(".", 1)[-1], file.read()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*sent.value)
        for batch in batches:
            found = [n for chunk in _chunks(batch.column(1).to_pylist()) for n in counter(chunk)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["content", "n_tokens"])

    return texts.select("content", "text").mapInArrow(count, COUNTS)


def stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per digest stored in a folder; none if nothing was stored yet.
    Runs side by side may have appended the same texts."""
    try:
        return spark.read.schema(COUNTS).parquet(folder).groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COUNTS)


def token_counts(docs: DataFrame, path: str, cache: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_bytes, n_tokens) of every row, repeated rows and null keys too.

    ``path`` is the tokenizer's file and ``cache`` the folder of stored counts,
    which may be new. Special strings inside a text count as the library takes
    them by default.
    """
    spark = docs.sparkSession
    with open(path, "rb") as file:
        folder = f"{cache}/tokenizer={hashlib.sha256(file.read()).hexdigest()}"
    whole = F.coalesce(F.col(text), F.lit(""))
    content = F.unhex(F.sha2(whole, 256)).alias("content")
    keys = materialize(docs.select(F.col(key), content, F.octet_length(whole).cast("long").alias("n_bytes")), "text-digests")
    missing = materialize(keys.select("content").distinct().join(stored_counts(spark, folder), "content", "left_anti"), "missing-counts")
    n_missing = missing.count()
    if n_missing:
        texts = docs.select(content, whole.alias("text"))
        if n_missing <= BROADCAST_ROWS:
            texts = texts.join(F.broadcast(missing), "content", "left_semi")
        # Copies are merged before the shuffle, so that a common text can't crowd one task.
        texts = texts.groupBy("content").agg(F.any_value("text").alias("text")).join(missing, "content", "left_semi")
        encode_counts(texts, path).write.mode("append").parquet(folder)
    return keys.join(stored_counts(spark, folder), "content").select(key, "n_bytes", "n_tokens")


def count_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it is too long
    for one training sequence. The setting ``spark.fieldcatalog.tokenCounts``
    names a lasting folder for the counts; without it, this run has its own."""
    cache = spark.conf.get(CACHE_SETTING, None) or work_path(spark, "token-counts")
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return token_counts(read_table(spark, data_dir, "documents"), path, cache).withColumn("over_limit", F.col("n_tokens") > LIMIT)
