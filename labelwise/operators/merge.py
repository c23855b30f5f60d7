"""Idempotent batch merge into a keyed table of parquet files.

The curated table is partitioned by a column derived from each row (for
readings, the day of measurement) such that copies of a key always fall in
the same partition.  Merging a batch rewrites only the partition it covers:
the partition's current rows, minus the keys the batch brings, plus the
batch's rows with one row per key.  Re-merging a batch therefore leaves the
table unchanged.

Each partition is written as its own output folder with its own commit, so
merges of different partitions never share temporary files and can run at
the same time.  A folder only shows data files once its job has committed,
so the partitions present are exactly the batches that finished.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from labelwise.session import materialise


def partition_path(path: str, partition_col: str, value) -> str:
    """The folder of one partition value, named the way Spark discovers partitions."""
    return f"{path}/{partition_col}={value}"


def _existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # any other error must not pass for an empty table
            raise
        return None


def merge_batch(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: str,
    partition_col: str,
    part=None,
    overlaps: bool = True,
) -> None:
    """Upsert one batch, all of whose rows share ``partition_col`` = ``part``, into the table at ``path``.

    Incoming rows replace stored rows with the same key.  ``overlaps=False``
    states that the partition is not in the table yet, which saves reading it.
    """
    incoming = batch.dropDuplicates([key])
    if part is None:
        values = [r[0] for r in incoming.select(partition_col).distinct().collect()]
        if not values:
            return
        if len(values) > 1:
            raise ValueError("a batch must cover exactly one partition")
        part = values[0]
    target = partition_path(path, partition_col, part)
    current = _existing(spark, target, incoming.drop(partition_col).schema) if overlaps else None
    rows = incoming.drop(partition_col)
    if current is not None:
        kept = current.join(rows.select(key), key, "left_anti")
        rows = materialise(kept.unionByName(rows))
    rows.write.mode("overwrite").parquet(target)


def finished_partitions(spark: SparkSession, path: str, partition_col: str, schema) -> set:
    """Partition values already present in the table."""
    current = _existing(spark, path, schema)
    if current is None:
        return set()
    return {r[0] for r in current.select(partition_col).distinct().collect()}
