"""Jobs that write room readings out: CSV exports and the curated readings table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.operators.merge import finished_partitions, merge_batch
from labelwise.session import default_parallelism, run_folder
from labelwise.sources.csv import read_csv, write_csv
from labelwise.sources.tables import read_table


def export_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every room reading as CSV files with headers; return the folder read back with the table's schema."""
    df = read_table(spark, data_dir, "room_readings")
    path = out_dir or run_folder(spark, "readings-csv")
    write_csv(df, path)
    return read_csv(spark, path, schema=df.schema, line_breaks=True)


def strip_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, drop=("id", "date")
) -> DataFrame:
    """Drop the reading id and measurement time, write the rest as CSV with headers, return it read back.

    Naming a column that does not exist is not an error.
    """
    df = read_table(spark, data_dir, "room_readings").drop(*drop)
    path = out_dir or run_folder(spark, "readings-stripped")
    write_csv(df, path)
    return read_csv(spark, path, schema=df.schema, line_breaks=True)


def incremental_merge(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    reload_days=(),
    concurrent_batches: int | None = None,
) -> DataFrame:
    """Load room readings day by day into a curated table keyed by reading id.

    Each batch is the readings of one calendar day, read with a date-range
    filter that Parquet statistics can prune, and merged with its own
    commit.  A day already in the curated table is skipped, so a stopped
    load resumes at the first unfinished day; days in ``reload_days`` are
    merged again, which leaves the table unchanged.  Pending days are
    submitted in day order to a pool of ``concurrent_batches`` (default:
    the cluster's parallelism, at most 8): batches touch disjoint
    partitions, so their order does not change the result, and small daily
    jobs overlap instead of waiting on each other.
    """
    source = read_table(spark, data_dir, "room_readings")
    path = table_dir or run_folder(spark, "curated-readings")
    with_day = source.withColumn("day", F.to_date("date"))
    days = sorted(r[0] for r in with_day.select("day").distinct().collect())
    done = finished_partitions(spark, path, "day", with_day.schema)
    reload = set(reload_days)
    pending = [day for day in days if day not in done or day in reload]

    def load(day) -> None:
        start = F.lit(day).cast("timestamp_ntz")
        batch = with_day.where((F.col("date") >= start) & (F.col("date") < start + F.expr("INTERVAL 1 DAY")))
        merge_batch(spark, path, batch, "id", "day", day, day in done)

    workers = concurrent_batches or min(8, default_parallelism(spark))
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        for finished in [pool.submit(load, day) for day in pending]:
            finished.result()
    table = spark.read.schema(with_day.schema).parquet(path)
    return table.select(*source.columns)


# ------------------------------------------------- DuckDB statements of the results
EXPORT_READINGS_SQL = "SELECT * FROM room_readings"
STRIP_METADATA_SQL = (
    "SELECT room, temperature, humidity, light, co2, humidity_ratio, occupancy FROM room_readings"
)
INCREMENTAL_MERGE_SQL = "SELECT DISTINCT * FROM room_readings"
