"""The related-field link graph between physical field names.

Each dictionary row links its (trimmed) physical name to the names listed in
``related_fields``. Iterative algorithms run as DataFrame joins and
aggregations with a convergence check per round. Every round's working table
is written as Parquet under the shared checkpoint folder and read back:
that cuts the lineage (a lost executor only recomputes the current round)
and keeps each round's plan as small as the first one's.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcatalog.operators.components import component_labels
from fieldcatalog.operators.dictionary import strip_space
from fieldcatalog.session import work_path


class RoundStore:
    """Numbered Parquet tables of one iterative run."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = work_path(spark, purpose)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def edges(entries: DataFrame) -> DataFrame:
    """(source, target, n_rows): one row per distinct link, counting the
    dictionary rows (repeats included) that state it."""
    source = strip_space("global_naming_field")
    targets = F.array_distinct(
        F.filter(
            F.transform(F.split("related_fields", ","), lambda t: strip_space(t)),
            lambda t: t != "",
        )
    )
    return (
        entries.select(source.alias("source"), targets.alias("targets"))
        .where(F.col("source").isNotNull() & (F.col("source") != ""))
        .select("source", F.explode("targets").alias("target"))
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def defined_names(entries: DataFrame) -> DataFrame:
    name = strip_space("global_naming_field")
    return (
        entries.select(name.alias("name"))
        .where(F.col("name").isNotNull() & (F.col("name") != ""))
        .distinct()
    )


def resolved_edges(entries: DataFrame) -> DataFrame:
    """Links with ``resolved``: whether the target is a defined name."""
    defined = defined_names(entries).select(F.col("name").alias("target"), F.lit(True).alias("_def"))
    return (
        edges(entries)
        .join(defined, "target", "left")
        .select(
            "source", "target", F.coalesce("_def", F.lit(False)).alias("resolved"),
            F.col("n_rows").cast("long"),
        )
    )


def dangling_targets(entries: DataFrame) -> DataFrame:
    """Targets no dictionary row defines, with their number of sources."""
    return (
        edges(entries)
        .join(defined_names(entries).withColumnRenamed("name", "target"), "target", "left_anti")
        .groupBy("target")
        .agg(F.count(F.lit(1)).alias("n_sources"))
    )


def vertices(entries: DataFrame, links: DataFrame) -> DataFrame:
    return (
        defined_names(entries)
        .unionByName(links.select(F.col("target").alias("name")))
        .distinct()
    )


def connected_components(entries: DataFrame) -> DataFrame:
    """(name, component, component_size): component is the smallest name
    (by code point) connected to ``name`` through links in any direction."""
    links = edges(entries).select("source", "target")
    found = component_labels(links.select(F.col("source").alias("a"), F.col("target").alias("b")))
    labels = vertices(entries, links).join(found.withColumnRenamed("id", "name"), "name", "left").select(
        "name", F.coalesce("label", "name").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("name", "component", "component_size")


EXTRAPOLATE_EVERY = 10
EXTRAPOLATE_SPAN = 2


def pagerank(
    entries: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    extrapolate_every: int = EXTRAPOLATE_EVERY,
) -> DataFrame:
    """(name, rank): PageRank over the distinct directed links with uniform
    teleport over all vertices; a vertex without out-links spreads its rank
    evenly over all vertices. Ranks sum to 1.

    Power iteration until the largest relative change of any rank is below
    ``tolerance``. The error shrinks by about ``damping`` per round, so the
    remaining error is about ``tolerance * damping / (1 - damping)``
    (6e-6 relative by default). The per-round dangling mass and the change
    come from one scalar aggregate; everything else stays distributed.

    Closed cycles of links give error modes that shrink only by ``damping``
    per round and alternate in sign. Every ``extrapolate_every`` rounds the
    power extrapolation of Haveliwala et al. (2003) removes them:
    ``x = (x_k - c**2 x_(k-2)) / (1 - c**2)``, renormalised to sum 1; the
    stopping test is only taken on plain power steps, so the result is
    still checked against the fixed point. This cuts the rounds about
    threefold on the dictionary's link graph.
    """
    spark = entries.sparkSession
    store = RoundStore(spark, "pagerank")
    links = edges(entries).select("source", "target")
    nodes = store.save(vertices(entries, links), "vertices")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "name string, rank double")
    out_deg = links.groupBy("source").agg(F.count(F.lit(1)).alias("deg"))
    weighted = store.save(
        links.join(out_deg, "source").select("source", "target", (F.lit(1.0) / F.col("deg")).alias("w")),
        "weighted-links",
    )
    has_out = out_deg.select(F.col("source").alias("name"), F.lit(True).alias("_out"))
    ranks = store.save(
        nodes.select("name", F.lit(1.0 / n).alias("rank")).join(has_out, "name", "left"), "ranks-0"
    )
    dangling = ranks.where(F.col("_out").isNull()).agg(F.sum("rank")).first()[0] or 0.0
    history = [ranks.select("name", "rank")]
    for round_no in count():
        base = (1.0 - damping) / n + damping * dangling / n
        incoming = (
            weighted.join(ranks.select(F.col("name").alias("source"), "rank"), "source")
            .groupBy("target")
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        new = (
            ranks.select("name", "_out", F.col("rank").alias("_old"))
            .join(incoming.withColumnRenamed("target", "name"), "name", "left")
            .select(
                "name", "_out", "_old",
                (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            )
        )
        step = round_no + 1
        extrapolated = bool(extrapolate_every) and step % extrapolate_every == 0 and len(history) >= EXTRAPOLATE_SPAN
        if extrapolated:
            factor = damping**EXTRAPOLATE_SPAN
            older = history[-EXTRAPOLATE_SPAN].select("name", F.col("rank").alias("_older"))
            new = new.join(older, "name").select(
                "name", "_out", "_old",
                ((F.col("rank") - F.lit(factor) * F.col("_older")) / F.lit(1.0 - factor)).alias("rank"),
            )
            total = new.agg(F.sum("rank")).first()[0]
            new = new.withColumn("rank", F.col("rank") / F.lit(total))
        new = store.save(new, f"ranks-{step}")
        history = (history + [new.select("name", "rank")])[-EXTRAPOLATE_SPAN:]
        delta, dangling = new.agg(
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")),
            F.coalesce(F.sum(F.when(F.col("_out").isNull(), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = new.drop("_old")
        if not extrapolated and delta is not None and delta < tolerance:
            break
    return ranks.select("name", "rank")
