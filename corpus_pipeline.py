"""From raw documents to token ids for training a language model.

Every stage takes the documents that the one before it left, whole, and a
folder of further tables. Its result is stored before the next stage reads it,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcatalog.llm.decontamination import SHORT, benchmark_matches
from fieldcatalog.llm.line_dedup import without_repeated_lines
from fieldcatalog.llm.near_duplicates import near_duplicates
from fieldcatalog.llm.piece_codec import encode_pieces, model_bytes
from fieldcatalog.llm.quality import document_quality
from fieldcatalog.session import materialize
from fieldcatalog.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` isn't among the rejected."""
    return docs.join(rejected.select(F.col("doc_id").alias("_rejected")).distinct(), F.col("doc_id") == F.col("_rejected"), "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return _without(docs, document_quality(docs, read_table(spark, data_dir, "labels")).where("predicted = 0"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves one copy of every repeated line."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every near-duplicate class."""
    return _without(docs, near_duplicates(docs).where("doc_id != class_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark. Short ones recur
    by chance, so they count only if the document is nothing else."""
    found = benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, found.where((F.col("length") >= SHORT) | F.col("alone")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, ids, text): the token ids of every document and the text that
    they spell."""
    return encode_pieces(docs, model_bytes(), decoded=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_passages),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
