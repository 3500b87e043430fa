"""Grouping of words that are spelled almost alike.

Two words are near if one inserted, deleted or replaced character turns one
into the other. One of a word's halves is then unchanged. An index over many
words finds all that share a half and differ once in the rest: it matches the
half exactly and extends the match over the other half, allowing one error.

The index is an FM-index of the words with a delimiter between them. All places
where a piece of text goes on in the same way are one interval of the sorted
suffixes, and one more character to the left narrows the interval. Words are
indexed forwards, to extend their right half leftwards, and reversed, to extend
their left half rightwards.

Words are dealt to blocks by their halves, so that a word and those near to it
meet, and each block has an index of its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcatalog.session import materialize

LETTERS = "[a-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST = 5
RAREST = 3
#: A word is a variant of one that is so many times as frequent.
DOMINANCE = 2
#: Words in one block's index, about, and words searched at once.
BLOCK, CHUNK = 100_000, 5_000
#: Up to so many suffixes are looked at singly for the characters before them.
NARROW = 64

#: Matches in progress: number of the searched word, and interval of suffixes.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class WordIndex:
    """FM-index over different words in the order of their code points."""

    def __init__(self, words: list[str]) -> None:
        codes = _codes("\0" + "\0".join(words) + "\0")
        self.size = n = len(codes)
        # Delimiters rank by their place, before all letters: so suffixes of
        # different words never tie. Ranks by ever longer prefixes sort them.
        rank = np.where(codes == 0, np.cumsum(codes == 0) - 1, codes + len(words))
        width = 1
        while True:
            ranks, rank = np.unique(rank, return_inverse=True)
            if len(ranks) == n:
                break
            rank = rank * (n + 1) + np.append(rank[width:], np.zeros(min(width, n), np.int64))[:n]
            width *= 2
        order = np.empty(n, np.int64)
        order[rank] = np.arange(n)
        self.before = codes[order - 1]
        self.sorted = np.sort(self.before * n + np.arange(n))
        self.letters = np.unique(codes)[1:]
        self.ends = len(words) + 1

    def extend(self, chars: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Border of an interval after adding a character on the left."""
        return np.searchsorted(self.sorted, chars * self.size + at)

    def narrowed(self, chars: np.ndarray, found: Matches) -> Matches:
        which, low, high = found
        low, high = self.extend(chars, low), self.extend(chars, high)
        keep = low < high
        return which[keep], low[keep], high[keep]

    def branches(self, found: Matches) -> tuple[np.ndarray, Matches]:
        """Every character that can come next on the left, with its match."""
        which, low, high = found
        few = high - low <= NARROW
        some = np.flatnonzero(few)
        count = (high - low)[some]
        row = np.repeat(low[some] - np.cumsum(count) + count, count) + np.arange(count.sum())
        pairs = np.unique(np.repeat(some, count) << 32 | self.before[row])
        many = np.flatnonzero(~few)
        source = np.concatenate([pairs >> 32, np.repeat(many, len(self.letters))])
        chars = np.concatenate([pairs & 0xFFFFFFFF, np.tile(self.letters, len(many))])
        low, high = self.extend(chars, low[source]), self.extend(chars, high[source])
        keep = (low < high) & (chars > 0)
        return chars[keep], (which[source][keep], low[keep], high[keep])

    def one_error(self, words: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, word): rows of a matrix of equally long words, and the indexed
        words that end in the row's last ``exact`` characters and differ from it
        by one error before them."""
        rows, length = words.shape
        right: Matches = (np.arange(rows), np.zeros(rows, np.int64), np.full(rows, self.ends))
        for at in range(length - 1, length - exact - 1, -1):
            right = self.narrowed(words[right[0], at], right)
        wrong: Matches = tuple(np.zeros(0, np.int64) for _ in range(3))
        for at in range(length - exact - 1, -1, -1):
            chars, longer = self.branches(right)
            inserted = _joined(wrong, longer)
            expected = chars == words[longer[0], at]
            replaced = tuple(x[~expected] for x in longer)
            wrong = _joined(self.narrowed(words[inserted[0], at], inserted), replaced, right)
            right = tuple(x[expected] for x in longer)
        wrong = _joined(wrong, self.branches(right)[1])
        which, low, high = self.narrowed(np.zeros(len(wrong[0]), np.int64), wrong)
        # The first delimiter ends the whole text, the next one opens word 0.
        count = high - low
        return np.repeat(which, count), np.repeat(low - 1 - np.cumsum(count) + count, count) + np.arange(count.sum())


def _joined(*parts: Matches) -> Matches:
    return tuple(np.concatenate(x) for x in zip(*parts))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Searches the words of one block (side, word, n, searched) in its index."""
    indexed, by_length, reverse = {}, defaultdict(list), False
    for batch in batches:
        for reverse, word, n, searched in zip(*(batch.column(c).to_pylist() for c in ("side", "word", "n", "searched"))):
            turned = word[::-1] if reverse else word
            if searched:
                by_length[len(word)].append(turned)
            else:
                indexed[turned] = n
    turn = -1 if reverse else 1
    words = sorted(indexed)
    counts = np.array([indexed[w] for w in words], np.int64)
    names = np.array([w[::turn] for w in words], object)
    index = WordIndex(words)
    for length, group in by_length.items():
        for start in range(0, len(group), CHUNK):
            some = group[start : start + CHUNK]
            which, found = index.one_error(_codes("".join(some)).reshape(-1, length), length // 2)
            pairs = np.unique(which * len(words) + found)
            which, found = np.divmod(pairs, max(1, len(words)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([some[i][::turn] for i in which], pa.string()), pa.array(names[found], pa.string()), pa.array(counts[found])], names=["word", "near", "near_n"]
            )


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every two different words of a table (word, n) that
    are one error apart, in both orders. Words have two characters or more."""
    length = F.length("word")
    halves = F.array_distinct(F.array(*(F.floor((length + d) / 2).cast("int") for d in (-1, 0, 1))))
    sides = words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    turned = F.when(F.col("side") == 1, F.reverse("word")).otherwise(F.col("word"))
    key = F.xxhash64("half", F.expr("right(turned, half)"))
    # A word is indexed under the halves of all lengths that one error can give.
    indexed = sides.withColumn("turned", turned).withColumn("half", F.explode(halves)).select("side", key.alias("key"), "word", "n")
    searched = sides.withColumn("turned", turned).withColumn("half", F.floor(length / 2).cast("int")).select("side", key.alias("key"), "word", "n")
    indexed = materialize(indexed, "indexed-words")
    n_blocks = 1 + indexed.count() // BLOCK
    # A half that too many words share gets several blocks, and is searched in all.
    crowded = indexed.groupBy("side", "key").agg(F.floor(F.count("word") / BLOCK).cast("int").alias("more")).where("more > 0")
    dealt = indexed.join(crowded, ["side", "key"], "left").withColumn("part", F.pmod(F.xxhash64("word"), F.coalesce("more", F.lit(0)) + 1)).withColumn("searched", F.lit(False))
    asked = searched.join(crowded, ["side", "key"], "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("more", F.lit(0))))).withColumn("searched", F.lit(True))
    block = F.pmod(F.xxhash64("key", F.col("part").cast("long")), F.lit(n_blocks)).alias("block")
    rows = dealt.unionByName(asked).select(block, "side", "word", "n", "searched")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search(batches)

    return rows.groupBy("block", "side").applyInArrow(search, "word string, near string, near_n long").distinct()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each word of at least ``SHORTEST`` characters occurs
    in all texts, if ``RAREST`` times or more. Words are runs of Latin letters;
    only A to Z are lower-cased. A null text has none."""
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).where(F.length("word") >= SHORTEST)
    return words.groupBy("word").agg(F.count("word").alias("n")).where(F.col("n") >= RAREST)


def spelling_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word in a table (word, n).

    ``n_near`` is the number of near words. ``form`` is the most frequent of
    them, of equals the smallest, if it is at least ``DOMINANCE`` times as
    frequent as the word; else it is null. ``root`` is where following the forms
    ends. Forms grow more frequent at each step, so they never lead in a circle.
    """
    words = materialize(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(F.count("near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    wins = -F.col("best.col1") >= DOMINANCE * F.col("n")
    found = materialize(
        words.join(best, "word", "left").select(
            "word", F.when(wins, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(wins, -F.col("best.col1")).alias("form_n")
        ),
        "word-forms",
    )
    roots = found.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(
            roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots"
        )
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
