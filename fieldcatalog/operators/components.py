"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcatalog.session import materialize


def component_labels(links: DataFrame) -> DataFrame:
    """(id, label) of every vertex of ``links`` (a, b): ``label`` is the
    smallest vertex that links in any direction lead to.

    Each round a vertex takes the smallest label among itself and its
    neighbours, and then the label of that label. Labels only fall and stay
    inside the component, so the rounds end, and they do when nothing
    changes. Jumping to labels of labels shortens long chains quickly. Every
    round is written to the shared folder, which cuts the lineage.
    """
    both = links.select(F.col("a").alias("id"), F.col("b").alias("next")).union(links.select("b", "a"))
    both = materialize(both.where("id != next").distinct(), "links")
    ends = links.select(F.col("a").alias("id")).union(links.select("b")).where("id is not null")
    labels = materialize(ends.distinct().select("id", F.col("id").alias("label"), F.lit(True).alias("changed")), "labels")
    while not labels.where("changed").isEmpty():
        old = labels.select("id", "label")
        heard = both.join(old.select(F.col("id").alias("next"), "label"), "next").select("id", "label", F.lit(None).cast(old.schema["label"].dataType).alias("old"))
        least = old.select("id", "label", F.col("label").alias("old")).union(heard).groupBy("id").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        jump = old.select(F.col("id").alias("label"), F.col("label").alias("further"))
        label = F.least("label", F.coalesce("further", "label"))
        labels = materialize(least.join(jump, "label", "left").select("id", label.alias("label"), (label != F.col("old")).alias("changed")), "labels")
    return labels.select("id", "label")
