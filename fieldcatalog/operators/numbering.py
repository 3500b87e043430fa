"""Dense, ordered row numbers without funnelling rows into one task.

A window ``row_number() OVER (ORDER BY ...)`` without a partition moves every
row into a single task. Here the rows are range-partitioned by the sort (the
normal distributed sort) and stored with their partition and their index in
it, which ``monotonically_increasing_id`` encodes in its low 33 bits. The
stored partitions are counted, and the counts (one row per partition) become
offsets that are broadcast back. Rows and counts must come from one stored
copy: a second sort may draw the borders of its partitions elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcatalog.session import materialize


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Return ``df`` sorted by ``order`` with a 1-based ``name`` column
    numbering the rows in that order."""
    tagged = materialize(
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "numbered",
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + local_index + 1)
        .drop("_pid", "_mid", "_offset")
    )
