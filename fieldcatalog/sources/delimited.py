"""Verbatim delimited text output with a header line in every part file.

Spark's CSV writer quotes values that hold the delimiter or a line break and
drops rows that are a single empty value, so it cannot write text verbatim.
Here every row is pre-joined into one line and written with the text writer.
The header goes in front of the first line of each partition, which becomes
one file, so no row is moved for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def join_fields(columns: list[str | Column], sep: str = "~") -> Column:
    """The fields joined with ``sep``, nulls written as empty fields (plain
    ``concat_ws`` would skip them and shift every later field)."""
    return F.concat_ws(
        sep,
        *[F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in columns],
    )


def write_lines_with_header(lines: DataFrame, header: str, path: str) -> None:
    """Write the single string column of ``lines`` to a new folder of UTF-8
    text files at ``path``; each file begins with ``header``. One more file
    holds only the header, so that an empty table has one too. An existing
    ``path`` is an error, never overwritten."""
    spark = lines.sparkSession
    # The lower 33 bits of the id count the rows of a partition from zero.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    value = F.coalesce(F.col(lines.columns[0]), F.lit(""))
    body = lines.select(F.when(first, F.concat_ws("\n", F.lit(header), value)).otherwise(value).alias("value"))
    alone = spark.range(1, numPartitions=1).select(F.lit(header).alias("value"))
    # One file for each partition, whatever limit the session sets.
    body.union(alone).write.mode("errorifexists").option("maxRecordsPerFile", 0).text(path)


def read_lines_without_header(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Lines written by ``write_lines_with_header``, header lines left out."""
    return spark.read.text(path).where(F.col("value") != F.lit(header)).select("value")
