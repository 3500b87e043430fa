"""Stored catalog: Parquet partitioned by the Mexico mark of use.

A store at ``path`` has one subfolder per mark value and is readable as plain
Parquet. Replacing it deletes nothing: the new rows are first written whole to a
hidden folder beside the old ones; then the old subfolders move to another
hidden one, ``_replaced/<time>``, and the new ones take their place. Spark skips
hidden folders, so readers see only the last write. Whoever owns the storage can
restore what was replaced, or expire it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fieldcatalog.operators.catalog import CATALOG_COLUMNS, MARK

CATALOG_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CATALOG_COLUMNS])
REPLACED = "_replaced"


def write_partitioned(df: DataFrame, path: str, partition_by: str | list[str] = MARK) -> None:
    """Store ``df`` at ``path`` in place of the dataset there, one folder per
    value of the partition column(s).

    A path that holds anything but such a dataset is an error. Only renames
    happen once the new rows are written. A reader that comes between them sees
    part of the rows; a crash there leaves all rows in the hidden folders, and
    writing again completes the store. One writer at a time is assumed.

    The ``rebalance`` hint lets adaptive execution split a hot mark value
    over several writer tasks and merge tiny ones, instead of one file per
    task per value.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    spark = df.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def entries(folder) -> list:
        return [s.getPath() for s in files.listStatus(folder)] if files.exists(folder) else []

    strange = [p.getName() for p in entries(root) if not p.getName().startswith((f"{cols[0]}=", "_", "."))]
    if strange:
        raise ValueError(f"{path} holds {strange[0]}, which is no part of a dataset partitioned by {cols[0]}")
    now = time.time_ns() // 1000
    incoming = hadoop.Path(root, f"_incoming-{now}")
    df.hint("rebalance", *cols).write.partitionBy(*cols).parquet(incoming.toString())

    def move(sources: list, folder) -> None:
        for source in sources:
            if not files.rename(source, hadoop.Path(folder, source.getName())):
                raise OSError(f"can't move {source.toString()} to {folder.toString()}")

    old = [p for p in entries(root) if p.getName().startswith(f"{cols[0]}=")]
    if old:
        replaced = hadoop.Path(root, f"{REPLACED}/{now}")
        files.mkdirs(replaced)
        move(old, replaced)
    move([p for p in entries(incoming) if p.getName().startswith(f"{cols[0]}=")], root)


def scan_catalog(spark: SparkSession, path: str, schema: T.StructType = CATALOG_SCHEMA) -> DataFrame:
    """Read a stored catalog with an explicit schema, in catalog column order.

    The explicit schema keeps partition values as text ('01' stays '01'), and
    an empty store reads as zero rows instead of failing inference. A path
    that does not exist is an error. Spark stores an empty partition value as
    its default partition, so an empty mark comes back null.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
