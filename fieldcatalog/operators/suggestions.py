"""Suggestions for typed words that a dictionary doesn't have.

A word may differ from its suggestion by one edit for every three characters.
Cut into one piece more than it may have edits, it shares a piece with the
suggestion, at most so many places away. So words meet on pieces of one to three
characters and their places, and only those that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcatalog.functions.text import fold_ascii, text_terms
from fieldcatalog.session import materialize

#: Characters for each edit, and the longest piece.
SHARE = 3


def _pieces(text: str) -> Column:
    """(place, piece) of all pieces of up to ``SHARE`` characters."""
    sizes = F.sequence(F.lit(1), F.least(F.lit(SHARE), F.length(text)))
    starts = lambda n: F.sequence(F.lit(1), F.length(text) - n + 1)
    return F.flatten(F.transform(sizes, lambda n: F.transform(starts(n), lambda i: F.struct(i.alias("place"), F.substring(F.col(text), i, n).alias("piece")))))


def dictionary_words(entries: DataFrame, texts: list[str]) -> DataFrame:
    """(word, n): the words of the text columns, and how many rows hold each."""
    none = F.array().cast("array<string>")
    words = F.array_distinct(F.concat(*(F.coalesce(text_terms(t), none) for t in texts)))
    return entries.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("word").alias("n"))


def typed_words(requests: DataFrame) -> DataFrame:
    """(word, n_requests): the words of all keyword groups, and how many
    different requests use each."""
    groups = requests.select("request_id", F.explode("groups").alias("group"))
    words = groups.select("request_id", F.explode(text_terms("group")).alias("word"))
    return words.groupBy("word").agg(F.count_distinct("request_id").alias("n_requests"))


def suggest_words(typed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(word, n_requests, suggestion, distance) of the typed words that no word
    of the dictionary contains.

    The suggestion is the nearest word by edit distance, accents aside; of
    equally near ones that in most rows, then the smallest. Both are null if
    none is near enough. Words without any ASCII form are left out.
    """
    folded = lambda df: materialize(df.withColumn("folded", fold_ascii("word")).where("folded != ''"), "folded-words")
    typed, dictionary = folded(typed), folded(dictionary)
    parts = dictionary.select(F.col("word").alias("whole"), F.explode(F.array_distinct(F.transform(_pieces("word"), lambda p: p["piece"]))).alias("piece"))
    known = typed.select("word", F.substring("word", 1, SHARE).alias("piece")).join(parts, "piece").where(F.contains("whole", "word"))
    missing = materialize(typed.join(known.select("word").distinct(), "word", "left_anti"), "unknown-words")

    size = F.length("folded")
    most = F.floor(size / SHARE).cast("int")
    cut = lambda k: F.floor(size * k / (most + 1)).cast("int")
    own = F.transform(F.sequence(F.lit(0), most), lambda k: F.struct((cut(k) + 1).alias("place"), F.substring(F.col("folded"), cut(k) + 1, cut(k + 1) - cut(k)).alias("piece")))
    asked = missing.select("word", "folded", most.alias("most"), F.explode(own).alias("own")).select(
        "word", "folded", "most", "own.piece", F.explode(F.sequence(F.col("own.place") - F.col("most"), F.col("own.place") + F.col("most"))).alias("place")
    )
    offered = dictionary.select(F.col("word").alias("suggestion"), F.col("folded").alias("other"), "n", F.inline(_pieces("folded")))
    met = asked.join(offered, ["piece", "place"]).where(F.abs(F.length("folded") - F.length("other")) <= F.col("most"))
    near = met.select("word", "folded", "most", "suggestion", "other", "n").distinct().withColumn("distance", F.levenshtein("folded", "other")).where("distance <= most")
    best = near.groupBy("word").agg(F.min(F.struct("distance", (-F.col("n")).alias("rows"), "suggestion")).alias("best"))
    return missing.join(best, "word", "left").select("word", "n_requests", "best.suggestion", "best.distance")
