"""Exact top-k search by inner product over quantized vectors.

Every component x becomes the integer floor(256 x). For each of a few
resolutions a vector is cut into equal segments, and the mean and deviation of
every segment are kept. Within a segment the product of two vectors is at most
``length * (mean * mean' + deviation * deviation')``, so the statistics bound
the squared distance ``|q|^2 + |x|^2 - 2 q.x`` from below and the inner product
from above. Bounds are tested from coarse to fine against the k-th best score
found so far, and exact products are computed only for what survives.

Queries and candidates are dealt into blocks of bounded size. Each pair of
blocks is one piece of work, and each leaves at most k rows for a query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcatalog.sources.tables import read_table

QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 16384
SEGMENTS = (4, 16)
HITS = "query_id long, vec_id long, score long"


def quantized(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, q): the integer vectors. Rows that are null, empty or hold a
    null, infinite or undefined component take no part, nor do rows without
    an id."""
    values = F.col(vector).cast("array<double>")
    usable = F.coalesce(F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.lit(False))
    return vectors.where(F.col(key).isNotNull() & usable & (F.size(values) > 0)).select(
        F.col(key).cast("long").alias("id"), F.transform(values, lambda x: F.floor(x * 256)).cast("array<long>").alias("q")
    )


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Per row the means and deviations of its segments, scaled by the root
    of the segment's length: their inner product bounds that of two rows."""
    parts = np.array_split(x, min(segments, x.shape[1]), axis=1)
    mean = np.stack([p.mean(axis=1) * math.sqrt(p.shape[1]) for p in parts], axis=1)
    deviation = np.stack([p.std(axis=1) * math.sqrt(p.shape[1]) for p in parts], axis=1)
    return np.concatenate([mean, deviation], axis=1)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """(query id, ids, scores) with each query's k best rows of the block."""
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    exact = rows.astype(np.float64)  # products of integers below 2**53 are exact
    if float(np.abs(exact).max()) * float(np.abs(queries).max()) * rows.shape[1] >= 2**53:
        exact = rows.astype(object)
    levels = [(segment_statistics(queries, s), segment_statistics(rows, s)) for s in SEGMENTS]
    coarse = levels[0][0] @ levels[0][1].T
    for i, own in enumerate(query_ids):
        bound = coarse[i] + 1e-6 * (1 + np.abs(coarse[i]))
        others = ids != own
        first = np.argpartition(-bound, min(4 * k, len(ids) - 1))[: 4 * k + 1]
        first = first[others[first]]
        scores = exact[first] @ queries[i].astype(exact.dtype)
        least = np.sort(scores)[-k] if len(first) >= k else -np.inf
        left = np.flatnonzero(others & (bound >= least))
        for of_queries, of_rows in levels[1:]:
            finer = of_rows[left] @ of_queries[i]
            left = left[finer + 1e-6 * (1 + np.abs(finer)) >= least]
        scores = exact[left] @ queries[i].astype(exact.dtype)
        best = np.lexsort((ids[left], -scores))[:k]
        yield own, ids[left][best], scores[best]


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products
    with rows other than its own id, ties to the smaller id; fewer if there
    are fewer. Vectors of another length than the query's are not compared.
    Repeated rows of one id count once."""
    rows = quantized(candidates, key, vector).dropDuplicates(["id"]).withColumn("size", F.size("q"))
    asked = quantized(queries, key, vector).dropDuplicates(["id"]).withColumn("size", F.size("q"))
    n_rows = max(1, math.ceil(rows.count() / CANDIDATE_BLOCK))
    n_asked = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("asked_block", block(n_asked)).withColumn("row_block", every(n_rows))
    right = rows.withColumn("row_block", block(n_rows)).withColumn("asked_block", every(n_asked))

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and rows.num_rows:
            matrix = lambda t: t["q"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
            for own, ids, scores in best_in_block(matrix(asked), asked["id"].to_numpy(), matrix(rows), rows["id"].to_numpy(), k):
                found.append((np.full(len(ids), own), ids, scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    keys = ("size", "asked_block", "row_block")
    hits = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every 50th vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
