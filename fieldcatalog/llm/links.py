"""Finding the classes that close pairs connect, among rows that share keys.

Groups of rows with one key can be large, and most pairs in them alike, so
pairs are not listed in full. In a small group every pair is compared. In a
large one every row is compared with the group's center, the row with the most
company over all its groups. A row that isn't close to the center may still be
close to another row, but then both differ from the center in nearly the same
way. The comparison therefore gives the rows new keys that describe how they
differ from this center, and the search goes on among them. Keys that only rows of one class
have can't connect anything more, so the search ends once no others are left.

Where no such keys are sure to be shared, the large groups that still have rows of
several classes are cut into blocks, in which all rows of different classes meet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcatalog.operators.components import component_labels
from fieldcatalog.session import materialize

SMALL = 32


def shared_keys(members: DataFrame) -> DataFrame:
    """(key, id, label, size): the members (key, id, label) whose key rows of at
    least two classes have. Without a ``label``, every id is a class."""
    if "label" not in members.columns:
        members = members.withColumn("label", F.col("id"))
    sizes = members.groupBy("key").agg(F.count("id").alias("size"), F.min("label").alias("_low"), F.max("label").alias("_high"))
    return members.join(sizes.where("_low < _high").select("key", "size"), "key")


def candidate_pairs(shared: DataFrame, most: int = SMALL) -> DataFrame:
    """(a, b, centered): the pairs to compare; b is a center if ``centered``.
    Groups of up to ``most`` rows are compared in full."""
    small = shared.where(F.col("size") <= most).select("key", "id", "label")
    others = small.select("key", F.col("id").alias("b"), F.col("label").alias("_other"))
    pairs = small.join(others, "key").where("id < b and label != _other").select(F.col("id").alias("a"), "b", F.lit(False).alias("centered"))
    large = shared.where(F.col("size") > most)
    company = large.groupBy("id").agg(F.sum("size").alias("company"))
    centers = large.join(company, "id").groupBy("key").agg(F.min(F.struct(-F.col("company"), "id"))["id"].alias("b"))
    centered = large.join(centers, "key").where("id != b").select(F.col("id").alias("a"), "b", F.lit(True).alias("centered"))
    return pairs.union(centered).groupBy("a", "b").agg(F.max("centered").alias("centered"))


def close_classes(shared: DataFrame, compare: Callable[[DataFrame], DataFrame], later: int = SMALL) -> DataFrame:
    """(id, label): the classes that chains of close pairs connect, without
    rows that no pair has.

    ``shared`` comes from :func:`shared_keys`. ``compare`` takes (a, b,
    centered) and returns (a, b, close, keys), where ``keys`` tell how a
    differs from its center. After the first round, which connects most rows,
    groups of up to ``later`` rows are compared in full: where comparing is cheap,
    that saves many rounds among the few rows left.
    """
    most = SMALL
    labels = shared.select("id", "label").limit(0)
    while not shared.isEmpty():
        compared = materialize(compare(candidate_pairs(shared, most)), "compared")
        known = labels.select(F.col("id").alias("a"), F.col("label").alias("b"))
        labels = component_labels(known.union(compared.where("close").select("a", "b")))
        again = _apart(compared.where("size(keys) > 0"), labels).select(F.explode("keys").alias("key"), F.col("a").alias("id"), "label").distinct()
        shared, most = materialize(shared_keys(again), "shared"), later
    return labels


def _apart(compared: DataFrame, labels: DataFrame) -> DataFrame:
    """(a, label, keys) of the rows compared with centers that aren't in one
    class with all their rows; around the others, nothing is left to connect."""
    known = lambda side: labels.select(F.col("id").alias(side), F.col("label").alias(f"_{side}"))
    sides = compared.join(known("a"), "a", "left").join(known("b"), "b", "left")
    sides = sides.select("a", "b", "keys", F.coalesce("_a", "a").alias("label"), F.coalesce("_b", "b").alias("_center"))
    open_centers = sides.where("label != _center").select("b").distinct()
    return sides.join(open_centers, "b", "left_semi").select("a", "label", "keys")


def divided_groups(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """(key, id, label, outside): the rows of large groups that ``labels``
    (id, label) leave in several classes. ``outside`` are those that aren't in the
    group's largest class; any two rows of different classes have one of them."""
    known = labels.select("id", F.col("label").alias("_label"))
    rows = shared.where(F.col("size") > SMALL).select("key", "id").join(known, "id", "left").select("key", "id", F.coalesce("_label", "id").alias("label"))
    classes = rows.groupBy("key", "label").agg(F.count("id").alias("n"))
    largest = classes.groupBy("key").agg(F.max(F.struct("n", "label"))["label"].alias("_largest"), F.count("n").alias("_classes"))
    return rows.join(largest.where("_classes > 1"), "key").select("key", "id", "label", (F.col("label") != F.col("_largest")).alias("outside"))


def in_blocks(groups: DataFrame, most: int) -> DataFrame:
    """(key, row, column, id, label, outside): blocks in which every row that is
    ``outside`` meets all rows of its group.

    ``groups`` are those of :func:`divided_groups` with a ``load`` for each row. A
    group is cut so that either side of a block has a load of about ``most``. The
    rows outside are in their block twice: once as such, and once among all.
    """
    parts = lambda load: F.greatest(F.ceil(F.sum(load) / most), F.lit(1)).cast("int")
    sizes = groups.groupBy("key").agg(parts(F.col("load")).alias("_rows"), parts(F.when(F.col("outside"), F.col("load"))).alias("_columns"))
    cut = groups.join(sizes, "key")
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    everyone = cut.select("key", place("_rows").alias("row"), every("_columns").alias("column"), "id", "label", F.lit(False).alias("outside"))
    outside = cut.where("outside").select("key", every("_rows").alias("row"), place("_columns").alias("column"), "id", "label", "outside")
    return everyone.union(outside)
