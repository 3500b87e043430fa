"""Approximate statistics and similarity over dictionary text.

Sketches (HyperLogLog++, the frequent-items sketch, quantile summaries) are
built per partition and merged, so every aggregation runs in one pass with
memory bounded by the sketch size rather than by the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcatalog.functions.text import fold_ascii, text_terms
from fieldcatalog.session import materialize

TOP_TERMS = 20
# Items tracked by the frequent-items sketch; its count error is about
# 3.5 / TRACKED of all occurrences, far under 1% of any top-20 count.
TRACKED = 100_000
#: Names of more different words have too many choices of words to leave out.
LONG_NAME = 14


def approx_distinct_terms(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct description terms per functional group."""
    return (
        entries.select(
            F.col("functional_grouping_of_physical_fields_level_1").alias("group"),
            F.explode_outer(text_terms("field_description_spa")).alias("term"),
        )
        .groupBy("group")
        .agg(F.approx_count_distinct("term", rsd).cast("double").alias("approx_terms"))
    )


def approx_length_quantiles(catalog: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """n and approximate 50th/90th/99th percentile description lengths per
    type suffix (rank error at most 1/accuracy of n)."""
    lengths = catalog.where(F.col("field_description_spa").isNotNull()).select(
        "type_naming", F.length("field_description_spa").alias("len")
    )
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy("type_naming").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "type_naming", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_terms(entries: DataFrame, k: int = TOP_TERMS, tracked: int = TRACKED) -> DataFrame:
    """The ``k`` most frequent description terms with estimated counts from
    one pass of the frequent-items sketch."""
    terms = entries.select(F.explode(text_terms("field_description_spa")).alias("term"))
    top = terms.agg(F.call_function("approx_top_k", F.col("term"), F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("term"), F.col("count").cast("double").alias("approx_occurrences")
    )


def normalized_names(entries: DataFrame) -> DataFrame:
    """Distinct normalized logical names with their word sets: folded to
    ASCII, lowercased, words of ASCII letters and digits joined by spaces."""
    words = F.regexp_extract_all(F.lower(fold_ascii("logical_name_of_the_field_spa")), F.lit("[a-z0-9]+"), 0)
    return (
        entries.select(words.alias("words"))
        .where(F.size("words") > 0)
        .select(F.array_join("words", " ").alias("name"), F.array_sort(F.array_distinct("words")).alias("set"))
        .distinct()
    )


def _kept_words(sets: DataFrame, threshold: float) -> DataFrame:
    """(set, size, kept): each word set, and what is left of it without a few
    of its words, as long as that is at least ``threshold`` of the set."""
    level = sets.select("set", "size", F.col("set").alias("kept"), F.lit(0).alias("at"))
    levels, left_out = [level], 1
    while (LONG_NAME - left_out) / LONG_NAME >= threshold:
        # Words go in order, so that no choice comes up twice.
        places = level.where((F.col("size") - left_out) / F.col("size") >= threshold).where(F.col("at") < F.size("kept"))
        places = places.select("set", "size", "kept", F.explode(F.sequence("at", F.size("kept") - 1)).alias("at"))
        kept = F.concat(F.slice("kept", F.lit(1), F.col("at")), F.slice("kept", F.col("at") + 2, F.size("kept")))
        level = places.select("set", "size", kept.alias("kept"), "at")
        levels.append(level)
        left_out += 1
    return reduce(DataFrame.union, levels).select("set", "size", "kept")


def _similar_short_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """(a, b) with a < b: similar word sets of up to ``LONG_NAME`` words.

    What two similar sets share is left of both without a few words. How many
    words one set lacks limits how many the other may lack, so only sets that
    are similar meet, however common their words are."""
    kept = _kept_words(sets.where(F.col("size") <= LONG_NAME), threshold).withColumn("lacks", F.col("size") - F.size("kept"))
    allowed = F.filter(F.sequence(F.lit(0), F.lit(LONG_NAME)), lambda n: F.size("kept") / (F.col("size") + n) >= threshold)
    a = kept.select(F.col("set").alias("a"), "kept", F.explode(allowed).alias("lacks"))
    return a.join(kept.select(F.col("set").alias("b"), "kept", "lacks"), ["kept", "lacks"]).where("a < b").select("a", "b").distinct()


def _similar_long_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """(a, b) with a < b: candidates of which one has more than ``LONG_NAME`` words.

    With words ordered rarest first, similar sets share one of the first
    ``size - ceil(threshold * size) + 1`` words of each."""
    words = sets.where(F.col("size") > threshold * LONG_NAME).select("set", "size", F.explode("set").alias("word"))
    freq = words.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    ordered = words.join(freq, "word").groupBy("set", "size").agg(F.array_sort(F.collect_list(F.struct("df", "word"))).alias("ordered"))
    prefix = F.slice("ordered", 1, (F.col("size") - F.ceil(F.lit(threshold) * F.col("size")) + 1).cast("int"))
    first = ordered.select("set", "size", F.explode(prefix["word"]).alias("word"))
    other = first.select(F.col("set").alias("b"), F.col("size").alias("_size"), "word")
    pairs = first.withColumnRenamed("set", "a").join(other, "word").where("a < b").where(F.greatest("size", "_size") > LONG_NAME)
    return pairs.where(F.least("size", "_size") >= threshold * F.greatest("size", "_size")).select("a", "b").distinct()


def near_duplicate_names(entries: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct normalized names with word-set Jaccard similarity
    at least ``threshold``, all of them. Different word sets are compared once,
    however many names have them."""
    names = materialize(normalized_names(entries), "normalized-names")
    sets = names.select("set", F.size("set").alias("size")).distinct()
    pairs = _similar_short_sets(sets, threshold).union(_similar_long_sets(sets, threshold))
    jaccard = F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b"))
    pairs = pairs.select("a", "b", jaccard.alias("jaccard")).where(F.col("jaccard") >= threshold)
    left, right = names.select(F.col("set").alias("a"), F.col("name").alias("_a")), names.select(F.col("set").alias("b"), F.col("name").alias("_b"))
    apart = pairs.join(left, "a").join(right, "b").select("_a", "_b", "jaccard")
    same = left.join(right, F.col("a") == F.col("b")).where("_a < _b").select("_a", "_b", F.lit(1.0).alias("jaccard"))
    return apart.union(same).select(F.least("_a", "_b").alias("name_a"), F.greatest("_a", "_b").alias("name_b"), "jaccard")
