"""Shared plumbing of the streaming jobs: file-stream sources, idempotent sinks, run-to-end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelwise.sources.tables import read_table, table_path


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    deliveries: str | None = None,
) -> DataFrame:
    """A table, one file or a folder of files, as a file stream with the schema stored in its files.

    With ``deliveries``, the stream reads every parquet file that lands in
    that folder instead, ``files_per_batch`` files per micro-batch.
    """
    table = read_table(spark, data_dir, name)
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if deliveries:
        return reader.parquet(deliveries)
    path = table_path(data_dir, name)
    if any(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        # A stream takes a single file only by a pattern, which the brackets make of its name.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def upsert_sink(out: str):
    """A foreachBatch writer that puts each micro-batch's changed groups in ``<out>/batch_id=<n>``.

    A replayed micro-batch overwrites its own folder, so the sink is idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def latest_versions(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The newest row per key of an upsert-sink folder."""
    versions = spark.read.parquet(out)
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return versions.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r", "batch_id")
