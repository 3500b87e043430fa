"""Classes of near-duplicate documents.

Documents are near duplicates if their sets of five-word shingles have a
Jaccard similarity of at least 0.8, and so are those that a chain of such pairs
connects. Texts with the same words are one text from the start. Candidates
share a band of their ProbMinHash signatures, with shingles weighted by how
often a text holds them or all alike; the similarity of candidate pairs is
computed exactly.

Many variants of one text share their bands, and most pairs of them say
nothing new. So a large group is first compared with one center. Then every text
outside of the group's largest class is compared with all texts of the
other classes, in blocks of bounded size. No link between two classes is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcatalog.llm.links import candidate_pairs, divided_groups, in_blocks, shared_keys
from fieldcatalog.llm.shingles import band_keys, normal_words, shingle_sets, shingles, signatures, similarities
from fieldcatalog.operators.components import component_labels
from fieldcatalog.session import materialize
from fieldcatalog.sources.tables import read_table

SIMILARITY = 0.8
CHUNK = 256
#: Characters on either side of a block of texts that are compared in one go.
BLOCK_CHARS = 2_000_000


def text_keys(texts: list[list[str]]) -> list[np.ndarray]:
    """Keys of each text's bands. The similarity is one of sets, so a text that
    repeats shingles also has the bands of its set; for others they are the same."""
    owner, value, weight = shingles(texts)
    keys = list(band_keys(signatures(owner, value, weight, len(texts))))
    again = np.unique(owner[weight > 1])
    if len(again):
        part = np.isin(owner, again)
        sets = band_keys(signatures(np.searchsorted(again, owner[part]), value[part], np.ones(part.sum(), np.int64), len(again)))
        for i, found in zip(again, sets):
            keys[i] = np.union1d(keys[i], found)
    return keys


def signed(docs: DataFrame) -> DataFrame:
    """(doc_id, words, keys): a digest of the text's words and the keys of
    its signature's bands. Both are null for a text without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, CHUNK) for k in range(0, len(batch), CHUNK)):
                texts = [normal_words(t) for t in part.column(1).to_pylist()]
                keys = text_keys(texts)
                digests = [hashlib.blake2b(" ".join(t).encode(), digest_size=16).digest() if t else None for t in texts]
                rows = pa.array([k if t else None for t, k in zip(texts, keys)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(digests, pa.binary()), rows], names=["doc_id", "words", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, words binary, keys array<long>")


def close_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of ids (a, b) whose texts (id, text) are near duplicates."""
    sides = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, CHUNK) for k in range(0, len(batch), CHUNK)):
                left, right = ([normal_words(t) for t in part.column(k).to_pylist()] for k in (2, 3))
                yield part.select(["a", "b"]).filter(pa.array(similarities(left, right) >= SIMILARITY))

    return sides.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def joined_classes(block: pd.DataFrame) -> pd.DataFrame:
    """(a, b): labels of the classes that near duplicates in a block connect.
    Each text that is ``outside`` is compared with all others that aren't."""
    block = block.sort_values("outside")
    label, n = block["label"].to_numpy(), int((~block["outside"]).sum())
    value, size = shingle_sets([normal_words(t) for t in block["text"]])
    value = np.unique(value, return_inverse=True)[1]
    start = np.cumsum(size) - size
    inside = value[: size[:n].sum()]
    held, found = np.zeros(len(value), np.int32), set()
    for i in range(n, len(block)) if n else ():
        own = value[start[i] : start[i] + size[i]]
        held[own] = 1
        shared = np.add.reduceat(held[inside], start[:n])
        held[own] = 0
        close = shared / (size[:n] + size[i] - shared) >= SIMILARITY
        found.update((label[i], other) for other in np.unique(label[:n][close]) if other != label[i])
    return pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")


def near_duplicate_classes(shared: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, label): the classes that chains of near duplicates connect among
    texts (id, text) with ``shared`` keys, without texts that have none."""
    pairs = materialize(close_texts(candidate_pairs(shared), texts), "close-texts")
    labels = component_labels(pairs)
    groups = materialize(divided_groups(shared, labels), "divided-groups")
    if groups.isEmpty():
        return labels
    lengths = texts.select("id", F.length("text").alias("load"))
    blocks = in_blocks(groups.join(lengths, "id"), BLOCK_CHARS).join(texts, "id")
    # Blocks are small but take long to compare, so they mustn't be put together in few tasks.
    tasks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * texts.sparkSession.sparkContext.defaultParallelism)
    joined = blocks.repartition(tasks, "key", "row", "column").groupBy("key", "row", "column").applyInPandas(joined_classes, "a long, b long")
    known = labels.select(F.col("id").alias("a"), F.col("label").alias("b"))
    return component_labels(known.union(materialize(joined, "joined-classes")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, class_id) of every row.

    ``text_id`` is the smallest id with the same words, ``class_id`` the
    smallest id of the near-duplicate class. A null text or one without words
    is a class of its own, and so is a row without an id.
    """
    rows = materialize(signed(docs), "signed")
    texts = rows.where("words is not null and doc_id is not null").groupBy("words").agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"))
    texts = materialize(texts, "texts")
    shared = materialize(shared_keys(texts.select(F.explode("keys").alias("key"), "id")), "shared")
    wanted = shared.select(F.col("id").alias("doc_id")).distinct()
    full = materialize(docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id"), "candidates")
    classes = near_duplicate_classes(shared, full)
    known = texts.join(classes, "id", "left").select("words", F.col("id").alias("text_id"), F.coalesce("label", "id").alias("class_id"))
    return rows.join(known, "words", "left").select(
        "doc_id", F.coalesce("text_id", "doc_id").alias("text_id"), F.coalesce("class_id", "doc_id").alias("class_id")
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
