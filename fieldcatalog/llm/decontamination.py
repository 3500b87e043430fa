"""Documents that hold passages of a benchmark.

A passage may differ from its benchmark item by a few edits, a share
``ERRORS`` of the item's length. The item is cut into one piece more than it
may have edits, so that every such passage holds at least one piece unchanged.
An automaton finds all pieces in a text in one pass, and the edit distance of
the item to the text around a hit decides. Short items are found where a text
holds them exactly, as whole words.

Texts and items are compared in lower case, without punctuation and with
single spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcatalog.llm.edit_distance import closest_match
from fieldcatalog.llm.shingles import normal_words
from fieldcatalog.sources.tables import read_table

ERRORS = 0.05
#: Items of fewer characters match exactly and as whole words only. Texts may hold them by chance.
SHORT = 40
#: Benchmark text that one scan of the documents carries along.
BLOCK_CHARS = 20_000_000


def edit_budget(item: str) -> int:
    return int(len(item) * ERRORS)


class PieceScanner:
    """Finds benchmark items, (id, text) pairs, in texts."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.items = [(i, t) for i, t in ((i, " ".join(normal_words(t))) for i, t in items) if t]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(self.items):
            parts = edit_budget(item) + 1 if len(item) >= SHORT else 1
            cuts = [len(item) * k // parts for k in range(parts + 1)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(item[start:end], []).append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()
        self.empty = not pieces

    def find(self, text: str | None) -> list[tuple[int, int, int, bool]]:
        """(item id, edit distance, length of the item, whether the text is
        nothing else) of the items that the text holds."""
        text = " ".join(normal_words(text))
        found: dict[int, int] = {}
        checked: set[tuple[int, int]] = set()
        if not self.empty:
            for end, (size, places) in self.automaton.iter(text):
                for number, start in places:
                    item = self.items[number][1]
                    first = end + 1 - size - start
                    if len(item) < SHORT:
                        if text[max(0, first - 1) : first] in ("", " ") and text[end + 1 : end + 2] in ("", " "):
                            found[number] = 0
                        continue
                    # A passage starts up to ``most`` characters from where a hit
                    # suggests. Hits that suggest nearly the same start share one look.
                    most = edit_budget(item)
                    look = first // (most + 1)
                    if found.get(number) == 0 or (number, look) in checked:
                        continue
                    checked.add((number, look))
                    low = look * (most + 1) - most
                    distance, _ = closest_match(item, text[max(0, low) : low + len(item) + 4 * most])
                    if distance <= most:
                        found[number] = min(distance, found.get(number, distance))
        return [(self.items[k][0], distance, len(self.items[k][1]), text == self.items[k][1]) for k, distance in sorted(found.items())]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, distance, length, alone): the closest match of each
    item that a document holds, the item's length in characters as compared,
    and whether the document is nothing else. If an item has several texts,
    the length is that of the longest one found. Null and empty texts match nothing; a repeated document
    or item gives one row. The documents are scanned once for every
    ``BLOCK_CHARS`` characters of benchmark text."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) + 1
    return reduce(DataFrame.union, (_scan(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)) for k in range(blocks))).groupBy(
        "doc_id", "item_id"
    ).agg(F.min("distance").alias("distance"), F.max("length").alias("length"), F.max("alone").alias("alone"))


def _scan(docs: DataFrame, items: DataFrame) -> DataFrame:
    rows = [(r.item_id, r.text) for r in items.collect()]
    sent = docs.sparkSession.sparkContext.broadcast(rows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = PieceScanner(sent.value)
        for batch in batches:
            hits = [(d, *hit) for d, t in zip(*(c.to_pylist() for c in batch.columns)) for hit in scanner.find(t)]
            columns = list(zip(*hits)) or [[]] * 5
            types = [pa.int64()] * 4 + [pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "item_id", "distance", "length", "alone"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, item_id long, distance long, length long, alone boolean")


def benchmark_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
