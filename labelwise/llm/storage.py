"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from labelwise.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: cuts lineage like a checkpoint, but compressed and by column.

    The files stay in the checkpoint folder until the cluster clears it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps now.

    It deletes them once the plans that wrote them are collected as garbage, which
    a driver with free memory may put off for half an hour.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that starts with ``stem`` and that ``df`` does not have; letter case is no difference."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem
