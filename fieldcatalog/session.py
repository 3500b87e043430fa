"""Spark session defaults and the shared working folder.

Jobs that must persist intermediate results (stored catalogs, checkpoints of
iterative algorithms, streaming checkpoints) write under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a private folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Iterative jobs run many small queries; keep the listener's memory of
    # finished ones bounded.
    "spark.sql.ui.retainedExecutions": "50",
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, driver_memory: str = "8g", **conf
) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, no web UI).

    ``driver_memory`` only takes effect when this call starts the JVM; in
    local mode the driver JVM also runs every task.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("fieldcatalog")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext). A local session without one gets a fresh private folder,
    which is then also registered as the context's checkpoint directory. A
    cluster session without one is a configuration error: a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    root = tempfile.mkdtemp(prefix="fieldcatalog-")
    sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under a new working folder and read it back.

    Used where a result is read several times: it is computed once, and the
    lineage is cut so a lost executor does not recompute what came before.
    """
    spark = df.sparkSession
    path = work_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
