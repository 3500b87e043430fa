"""Document quality from a conditional random field over lines.

A linear-chain field labels every line of a text good or bad. The evidence for
a line are its own features and those of the lines before and after it. The
quality of a document is the average probability that its lines are good,
weighted by their length.

The field learns from documents with a known label, which counts for each of
their lines. It is fitted on a sample of at most ``SAMPLE`` of them, the ones
with the smallest hash of their id, and scores every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcatalog.sources.tables import read_table

SAMPLE = 4000
STEPS = 150
PLAIN = {ord(c) for c in " .,;:'\"()-?\t\r"}


def _character_classes() -> np.ndarray:
    """1: upper case, 2: other letter, 3: digit, 4: plain punctuation or
    space, 5: exclamation mark, 0: any other sign; by code point."""
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        c = chr(code)
        kinds[code] = 1 if c.isupper() else 2 if c.isalpha() else 3 if c.isdigit() else 4 if code in PLAIN else 5 if c == "!" else 0
    return kinds


class LineFeatures:
    """Turns texts into one row of numbers a line."""

    def __init__(self) -> None:
        self.kinds = _character_classes()

    def _own(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        lines = text.split("\n")
        codes = np.frombuffer((text + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.flatnonzero(codes == 10)
        starts = np.concatenate([[0], ends[:-1] + 1])
        length = ends - starts
        kinds = self.kinds[codes]
        size = np.maximum(length, 1)
        share = [np.diff(np.concatenate([[0], np.cumsum(kinds == k)])[np.append(starts, len(codes))]) / size for k in (1, 3, 5, 0)]
        share[3] = share[3] - 1 / size  # the line break itself
        words = [line.split() for line in lines]
        count = np.array([len(w) for w in words])
        distinct = np.array([len(set(w)) for w in words]) / np.maximum(count, 1)
        return length, np.stack(
            [
                share[0] > 0.3, np.minimum(share[0] * 4, 2), share[1] * 4, np.minimum(share[2] * 10, 1), np.clip(share[3] * 8, 0, 1), share[3] > 0.02,
                (distinct < 0.5) & (count > 4), (distinct < 0.25) & (count > 4), 1 - distinct, length < 30, length == 0, np.log1p(length) / 8, np.ones(len(length)),
            ],
            axis=1,
        ).astype(np.float64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features with those of both neighbours, lengths in characters, and
        the number of lines of each text."""
        own = [self._own(t) for t in texts]
        sides = [np.concatenate([x, np.vstack([0 * x[:1], x[:-1]]), np.vstack([x[1:], 0 * x[:1]])], axis=1) for _, x in own]
        return np.concatenate(sides), np.concatenate([n for n, _ in own]), np.array([len(x) for _, x in own])


@dataclass
class LineField:
    """Weights of the features for "good" and of staying with or leaving a
    label; ``marginals`` runs the forward-backward algorithm."""

    weights: np.ndarray
    moves: np.ndarray  # moves[a, b]: from label a to b, 1 is good

    def marginals(self, x: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and the expected number of
        each move in each text."""
        order = np.argsort(-lines, kind="stable")
        start = (np.cumsum(lines) - lines)[order]
        active = np.searchsorted(-lines[order], -np.arange(int(lines.max())), side="left")
        node = np.zeros((len(x), 2))
        node[:, 1] = x @ self.weights
        ahead, back = node.copy(), np.zeros_like(node)
        for t in range(1, len(active)):
            now = start[: active[t]] + t
            ahead[now] += np.logaddexp(ahead[now - 1, :1] + self.moves[0], ahead[now - 1, 1:] + self.moves[1])
        for t in range(len(active) - 1, 0, -1):
            now = start[: active[t]] + t
            later = node[now] + back[now]
            back[now - 1] = np.logaddexp(self.moves[:, 0] + later[:, :1], self.moves[:, 1] + later[:, 1:])
        both = ahead + back
        total = np.logaddexp(both[:, 0], both[:, 1])
        good = np.exp(both[:, 1] - total)
        text = np.repeat(np.arange(len(lines)), lines)
        follows = np.flatnonzero(text[1:] == text[:-1]) + 1
        pair = ahead[follows - 1, :, None] + self.moves + (node + back)[follows, None, :] - total[follows, None, None]
        moved = np.zeros((len(lines), 2, 2))
        np.add.at(moved, text[follows], np.exp(pair))
        return good, moved

    def score(self, x: np.ndarray, length: np.ndarray, lines: np.ndarray) -> np.ndarray:
        good, _ = self.marginals(x, lines)
        weight = length + 1.0
        at = np.cumsum(lines) - lines
        return np.clip(np.round(np.add.reduceat(good * weight, at) / np.add.reduceat(weight, at), 9), 0.0, 1.0)


def fit(texts: list[str], labels: np.ndarray, steps: int = STEPS, ridge: float = 1e-3) -> LineField:
    """Maximum likelihood with every text counted alike, by Adam steps over
    the whole sample. Without texts all scores are one half."""
    if not texts:
        return LineField(np.zeros(39), np.zeros((2, 2)))
    x, _, lines = LineFeatures()(texts)
    field = LineField(np.zeros(x.shape[1]), np.zeros((2, 2)))
    share = 1 / (lines * len(texts))
    truth, by_line = np.repeat(labels, lines), np.repeat(share, lines)
    seen = np.zeros((len(texts), 2, 2))
    seen[np.arange(len(texts)), labels, labels] = lines - 1
    mean, spread = np.zeros(x.shape[1] + 4), np.zeros(x.shape[1] + 4)
    for step in range(1, steps + 1):
        good, moved = field.marginals(x, lines)
        slope = np.concatenate([x.T @ ((truth - good) * by_line), ((seen - moved) * share[:, None, None]).sum(axis=0).ravel()])
        slope -= ridge * np.concatenate([field.weights, field.moves.ravel()])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        change = 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
        field = LineField(field.weights + change[:-4], field.moves + change[-4:].reshape(2, 2))
    return field


def held_out(doc_id: Column) -> Column:
    """Whether a document takes no part in learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineField:
    """Fit the field on at most ``sample`` labelled documents. Rows without
    an id, label or text teach nothing; of repeated ids one counts."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    return fit([r.text for r in rows], np.array([r.quality for r in rows], np.int64))


_features: list[LineFeatures] = []


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """(doc_id, score) of every row, from 0 to 1. A null text counts as
    empty; repeated rows stay."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not _features:
            _features.append(LineFeatures())
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            found = [field.score(*_features[0](texts[k : k + 256])) for k in range(0, len(texts), 256)]
            scores = np.concatenate(found) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document."""
    return score_quality(docs, learn_quality(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the labelled documents and score all."""
    return document_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
