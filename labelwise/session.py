"""Where jobs keep what they write.

Jobs that write tables, cut lineage or keep streaming progress use the shared
folder the cluster names in ``spark.checkpoint.dir``.  A session without one
uses a folder inside its warehouse directory, the shared storage Spark keeps
managed tables in.  Each run takes a fresh sub-folder, so concurrent runs
never touch each other's output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = f"{warehouse.rstrip('/')}/_labelwise_checkpoints"
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/labelwise/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() write to the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to reliable storage and cut its lineage.

    Survives the loss of the executors that computed it, unlike a cache.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Like ``materialise``, but Spark knows the size of the files, so it broadcasts
    a small table in joins and shuffles a large one without being told.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def default_parallelism(spark: SparkSession) -> int:
    """Number of task slots of the cluster, as Spark reports it."""
    try:
        return max(1, spark.sparkContext.defaultParallelism)
    except Exception:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
