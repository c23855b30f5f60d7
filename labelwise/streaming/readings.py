"""Structured Streaming jobs over room readings.

Each job reads its table as a file stream, keeps its progress and operator
state in a checkpoint folder, and writes to an output folder, so a stopped
job restarts where it left off without losing or repeating a row:

* row outputs use the file sink, whose commit log makes every micro-batch
  land exactly once;
* aggregates use update mode and write each micro-batch's changed groups to
  ``<out>/batch_id=<n>`` with overwrite, so a replayed batch rewrites the same
  folder; the current value of a group is its row from the latest batch.

Repeated deliveries are dropped with streaming deduplication keyed by id.
Its state grows with the number of distinct ids; on large streams use the
RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps that state on
executor disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.functions.times import as_utc_instant, from_utc_instant, hour_start
from labelwise.operators.gaussian import fit_gaussian, save_gaussian, saved_gaussian
from labelwise.plans import duckdb_sql as S
from labelwise.plans.occupancy import MODEL_CUTOFF
from labelwise.session import run_folder
from labelwise.sources.tables import OCCUPANCY_FEATURES, read_table
from labelwise.streaming.common import latest_versions, read_stream, run_to_end, upsert_sink

FEATURES = list(OCCUPANCY_FEATURES)


def _eligible(df: DataFrame) -> DataFrame:
    cond = F.col("occupancy").isNotNull()
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


# ------------------------------------------------------------------- jobs
def dedup_to_table(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    deliveries: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each reading id exactly once to an output table; return the table.

    ``deliveries`` streams a folder of delivered parquet files instead of the table.
    """
    work = work or run_folder(spark, "stream-dedup")
    stream = read_stream(spark, data_dir, "room_readings", files_per_batch, deliveries).dropDuplicates(["id"])
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/checkpoint")
        .option("path", f"{work}/table")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.parquet(f"{work}/table")


def hourly_occupancy(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    deliveries: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per room and hour: distinct readings, occupied readings and mean CO2, updated as late readings arrive.

    ``deliveries`` streams a folder of delivered parquet files instead of the table.
    """
    work = work or run_folder(spark, "stream-hourly")
    stream = read_stream(spark, data_dir, "room_readings", files_per_batch, deliveries).dropDuplicates(["id"])
    hourly = stream.groupBy("room", hour_start("date").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("occupancy") == 1).alias("occupied"),
        F.avg("co2").alias("mean_co2"),
    )
    query = (
        hourly.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(upsert_sink(f"{work}/table"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return latest_versions(spark, f"{work}/table", ["room", "hour"]).select(
        "room", "hour", "readings", "occupied", "mean_co2"
    )


def hourly_occupancy_watermarked(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per room and hour counts, each hour closed two hours (event time) after it ends.

    Readings arriving after their hour closed are dropped, and so is state:
    both the deduplication and the hourly groups live only as long as the
    two-hour allowance, so state stays bounded on an endless stream.
    """
    work = work or run_folder(spark, "stream-hourly-wm")
    stream = (
        read_stream(spark, data_dir, "room_readings")
        .withColumn("event_time", as_utc_instant("date"))
        .withWatermark("event_time", "2 hours")
        .dropDuplicatesWithinWatermark(["id"])
    )
    hourly = stream.groupBy("room", F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("occupancy") == 1).alias("occupied"),
    )
    out = hourly.select("room", from_utc_instant(F.col("w.start")).alias("hour"), "readings", "occupied")
    query = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{work}/checkpoint")
        .option("path", f"{work}/table")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.parquet(f"{work}/table")


def gaussian_fit_stream(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    deliveries: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the Gaussian occupancy model current over distinct readings; return its latest state."""
    work = work or run_folder(spark, "stream-gnb")
    stream = _eligible(read_stream(spark, data_dir, "room_readings", files_per_batch, deliveries)).dropDuplicates(
        ["id"]
    )
    aggs = [F.count(F.lit(1)).alias("n")]
    for j, f in enumerate(FEATURES):
        aggs += [F.avg(f).alias(f"m{j}"), F.stddev_samp(f).alias(f"s{j}")]
    per_class = stream.groupBy(F.col("occupancy").alias("label")).agg(*aggs)
    query = (
        per_class.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(upsert_sink(f"{work}/table"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    latest = latest_versions(spark, f"{work}/table", ["label"])
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("feature"),
                    F.col(f"m{j}").alias("mean"),
                    F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col(f"s{j}")).alias("stddev"),
                )
                for j, f in enumerate(FEATURES)
            ]
        )
    )
    return latest.select("label", "n", stacked.alias("s")).select(
        "label", "s.feature", "n", "s.mean", "s.stddev"
    )


def _scored_stream(
    spark: SparkSession, data_dir: str, work: str, deliveries: str | None, files_per_batch: int | None
) -> DataFrame:
    """The stream of distinct complete readings measured from the cut-off on, with predictions.

    The model is fitted on the batch table's earlier readings when the job first
    starts and saved beside its checkpoint, so every restart scores alike.
    """
    cutoff = F.lit(MODEL_CUTOFF).cast("timestamp_ntz")
    model = saved_gaussian(spark, f"{work}/model")
    if model is None:
        history = _eligible(read_table(spark, data_dir, "room_readings")).where(F.col("date") < cutoff)
        model = fit_gaussian(history.dropDuplicates(["id"]), FEATURES, "occupancy")
        save_gaussian(spark, model, f"{work}/model")
    measured = F.lit(True)
    for f in FEATURES:
        measured = measured & F.col(f).isNotNull()
    stream = read_stream(spark, data_dir, "room_readings", files_per_batch, deliveries)
    scored = model.predict(stream.where((F.col("date") >= cutoff) & measured).dropDuplicates(["id"]))
    return scored.select("id", "room", "date", "occupancy", "prediction")


def occupancy_scoring(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    deliveries: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score streamed readings measured from May 2026 with a model fitted once on earlier readings."""
    work = work or run_folder(spark, "stream-scoring")
    query = (
        _scored_stream(spark, data_dir, work, deliveries, files_per_batch)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/checkpoint")
        .option("path", f"{work}/table")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.parquet(f"{work}/table")


def occupancy_daily_accuracy(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    deliveries: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per measurement day, how many streamed predictions agree with the reading's label.

    A late reading revises the day it was measured on; readings without a label are not counted.
    """
    work = work or run_folder(spark, "stream-accuracy")
    labelled = _scored_stream(spark, data_dir, work, deliveries, files_per_batch).where("occupancy is not null")
    daily = labelled.groupBy(F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("prediction") == F.col("occupancy")).alias("correct")
    )
    query = (
        daily.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(upsert_sink(f"{work}/table"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    latest = latest_versions(spark, f"{work}/table", ["day"])
    return latest.select("day", "readings", "correct", (F.col("correct") / F.col("readings")).alias("accuracy"))


# ------------------------------------------------- DuckDB statements of the results
_MEASURED = S.not_null(FEATURES)
_X = ", ".join(FEATURES)

DEDUP_SQL = "SELECT DISTINCT * FROM room_readings"

HOURLY_OCCUPANCY_SQL = """
WITH r AS (SELECT DISTINCT * FROM room_readings)
SELECT room, date_trunc('hour', date) AS hour, count(*) AS readings,
       count(*) FILTER (WHERE occupancy = 1) AS occupied, avg(co2) AS mean_co2
FROM r GROUP BY room, date_trunc('hour', date)"""

GAUSSIAN_FIT_SQL = " UNION ALL ".join(
    f"""
SELECT occupancy AS label, '{f}' AS feature, count(*) AS n, avg({f}) AS mean, coalesce(stddev_samp({f}), 0) AS stddev
FROM (SELECT DISTINCT * FROM room_readings WHERE occupancy IS NOT NULL AND {_MEASURED}) GROUP BY occupancy"""
    for f in FEATURES
)

OCCUPANCY_SCORING_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM room_readings),
train AS (SELECT 0 AS mkey, occupancy AS label, {_X} FROM d
          WHERE occupancy IS NOT NULL AND {_MEASURED} AND date < TIMESTAMP '2026-05-01 00:00:00'),
test AS (SELECT 0 AS mkey, id AS rid, occupancy AS label, {_X} FROM d
         WHERE {_MEASURED} AND date >= TIMESTAMP '2026-05-01 00:00:00'),
{S.gaussian_ctes(FEATURES)}
SELECT d.id, d.room, d.date, d.occupancy, p.prediction FROM pred p JOIN d ON d.id = p.rid"""

DAILY_ACCURACY_SQL = f"""
SELECT CAST(date AS DATE) AS day, count(*) AS readings, count(*) FILTER (WHERE prediction = occupancy) AS correct,
       (count(*) FILTER (WHERE prediction = occupancy)) / count(*) AS accuracy
FROM ({OCCUPANCY_SCORING_SQL}) WHERE occupancy IS NOT NULL GROUP BY CAST(date AS DATE)"""
