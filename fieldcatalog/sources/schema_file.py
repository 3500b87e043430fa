"""Schemas stored as JSON files in the format of ``StructType.json()``."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def load_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema in a JSON file at ``path``, in any storage that Spark reads."""
    text = spark.read.text(path, wholetext=True).first()
    if text is None:
        raise ValueError(f"no schema in {path}")
    return T.StructType.fromJson(json.loads(text.value))


def write_schemas(columns: DataFrame, owners: list[str], path: str) -> None:
    """Write one JSON schema for each of ``owners`` to a new folder at ``path``.

    ``columns`` has (owner, column_name, data_type). The file in the subfolder
    ``owner=<name>`` lists that owner's columns by name, all nullable, one on
    each line, and :func:`load_schema` reads it. Lines are sorted and streamed
    into the file, so no task holds a whole schema.
    """
    spark = columns.sparkSession
    first = columns.groupBy("owner").agg(F.min("column_name").alias("first"))
    described = F.to_json(F.struct(
        F.col("column_name").alias("name"), F.col("data_type").alias("type"), F.lit(True).alias("nullable"),
        F.create_map().cast("map<string,string>").alias("metadata"),
    ))
    comma = F.when(F.col("column_name") == F.col("first"), "").otherwise(",")
    # One row for each owner.
    body = columns.join(F.broadcast(first), "owner").select("owner", F.lit(1).alias("part"), "column_name", F.concat(comma, described).alias("value"))
    frame = [(o, part, "", text) for o in owners for part, text in ((0, '{"type":"struct","fields":['), (2, "]}"))]
    (
        body.union(spark.createDataFrame(frame, "owner string, part int, column_name string, value string"))
        .repartition("owner")
        .sortWithinPartitions("owner", "part", "column_name")
        .select("owner", "value")
        .write.partitionBy("owner")
        .text(path)
    )
