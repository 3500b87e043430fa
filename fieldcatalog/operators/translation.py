"""Translation of short names, word by word, learned from bilingual rows.

Every English word of a name is taken to stand for one of the Spanish words in
the same name. Which one is unknown, so it is estimated by expectation
maximisation: each round shares every English word among the Spanish words of
its names by the current belief, and the shares make the next belief. Words like
'de' stand beside everything, soon explain nothing and so translate to nothing;
several words that stand for one together each keep a part of it.

Names repeat a lot, so the rounds run over the distinct pairs of names with
their counts. Beliefs are a table of word pairs, never held on the driver: they
grow with the vocabulary, so joins with them are merged and not broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcatalog.functions.text import text_terms
from fieldcatalog.operators.dictionary import present
from fieldcatalog.session import materialize

SPANISH, ENGLISH = "logical_name_of_the_field_spa", "logical_name_of_the_field_eng"
ROUNDS = 8
#: A word is part of the translation if it is expected there more often than not.
LIKELY = 0.5


def bilingual_names(entries: DataFrame) -> DataFrame:
    """(spanish, english, n): the words of rows with both names, with row counts."""
    both = entries.where(present(SPANISH) & present(ENGLISH)).groupBy(SPANISH, ENGLISH).agg(F.count(F.lit(1)).alias("n"))
    return both.select(text_terms(SPANISH).alias("spanish"), text_terms(ENGLISH).alias("english"), "n")


def learn_translations(entries: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(source, target, expected, ends): how often a name with the word
    ``source`` is expected to have ``target`` for it, and the share of names
    with ``target`` that end with it."""
    names = materialize(bilingual_names(entries).withColumn("name", F.monotonically_increasing_id()), "bilingual-names")
    words = names.select("name", "n", F.explode(F.array_distinct("spanish")).alias("source"), "english")
    pairs = materialize(words.select("name", "n", "source", F.explode(F.array_distinct("english")).alias("target")), "word-pairs")
    seen = words.groupBy("source").agg(F.sum("n").alias("seen"))
    belief = pairs.groupBy("source", "target").agg(F.sum("n").cast("double").alias("shared"))
    for _ in range(rounds):
        total = F.sum("shared").over(Window.partitionBy("source"))
        chance = belief.select("source", "target", (F.col("shared") / total).alias("chance"))
        rivals = Window.partitionBy("name", "target")
        share = F.col("n") * F.col("chance") / F.sum("chance").over(rivals)
        shares = pairs.join(chance.hint("merge"), ["source", "target"]).select("source", "target", share.alias("share"))
        belief = materialize(shares.groupBy("source", "target").agg(F.sum("share").alias("shared")), "word-beliefs")
    last = F.element_at("english", -1) == F.col("target")
    ends = (
        names.select("n", "english", F.explode(F.array_distinct("english")).alias("target"))
        .groupBy("target")
        .agg((F.sum(F.when(last, F.col("n")).otherwise(0)) / F.sum("n")).alias("ends"))
    )
    return belief.join(seen.hint("merge"), "source").join(ends.hint("merge"), "target").select("source", "target", (F.col("shared") / F.col("seen")).alias("expected"), "ends")


def translate(model: DataFrame, names: DataFrame) -> DataFrame:
    """(name, words): the English words for each different Spanish name in the
    column ``name``, in the order of the Spanish words they stand for; words
    that mostly end names come last. Names without a known word are left out."""
    words = names.select("name").distinct().select("name", F.posexplode(text_terms("name")).alias("place", "source"))
    words = words.groupBy("name", "source").agg(F.min("place").alias("place"))
    likely = (
        words.join(model.hint("merge"), "source")
        .groupBy("name", "target")
        .agg(F.sum("expected").alias("expected"), F.max_by("place", "expected").alias("place"), F.max("ends").alias("ends"))
        .where(F.col("expected") >= LIKELY)
    )
    order = F.struct((F.col("ends") > 0.5).alias("last"), "place", "target")
    return likely.groupBy("name").agg(F.sort_array(F.collect_list(order))["target"].alias("words"))


def suggest_names(model: DataFrame, entries: DataFrame) -> DataFrame:
    """A suggested English name for every row that has only a Spanish one;
    empty if none of its words is known."""
    lacking = entries.where(present(SPANISH) & ~present(ENGLISH)).select("field_code_id", SPANISH)
    found = translate(model, lacking.select(F.col(SPANISH).alias("name")))
    suggested = F.coalesce(F.initcap(F.array_join("words", " ")), F.lit("")).alias("suggested_name")
    return lacking.join(found.hint("merge"), lacking[SPANISH] == found["name"], "left").select("field_code_id", SPANISH, suggested)


def translation_accuracy(model: DataFrame, train: DataFrame, held: DataFrame, least: int = 10) -> DataFrame:
    """(n_names, accuracy): the share of held-out rows whose suggestion has
    exactly the words of their English name. Rows with a Spanish word that fewer
    than ``least`` training rows have don't count."""
    learned = bilingual_names(train).select("n", F.explode(F.array_distinct("spanish")).alias("source"))
    learned = learned.groupBy("source").agg(F.sum("n").alias("seen")).where(F.col("seen") >= least)
    tests = held.where(present(SPANISH) & present(ENGLISH)).select(F.col(SPANISH).alias("name"), F.col(ENGLISH).alias("wanted"))
    words = tests.select("name").distinct().select("name", F.explode(text_terms("name")).alias("source"))
    rare = words.join(learned.hint("merge"), "source", "left_anti").select("name").distinct()
    got = F.coalesce(F.sort_array("words"), F.array().cast("array<string>"))
    right = got == F.sort_array(F.array_distinct(text_terms("wanted")))
    judged = tests.join(rare.hint("merge"), "name", "left_anti").join(translate(model, tests).hint("merge"), "name", "left")
    return judged.select(right.alias("right")).agg(F.count("right").alias("n_names"), F.avg(F.col("right").cast("double")).alias("accuracy"))
