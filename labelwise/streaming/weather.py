"""Structured Streaming job over weather observations: categorical naive Bayes counts.

The stream keeps one count per (label, attribute, value) in update mode and
writes the changed counts of each micro-batch idempotently; class sizes are
derived from the latest counts when the job is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.operators.categorical import category_counts
from labelwise.session import run_folder
from labelwise.sources.tables import WEATHER_ATTRIBUTES
from labelwise.streaming.common import latest_versions, read_stream, run_to_end, upsert_sink


def categorical_counts_stream(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    deliveries: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Categorical naive Bayes counts over streamed weather days; return the latest counts."""
    work = work or run_folder(spark, "stream-cnb")
    features = list(WEATHER_ATTRIBUTES)
    stream = read_stream(spark, data_dir, "weather_days", files_per_batch, deliveries).where(F.col("play").isNotNull())
    counts = category_counts(stream, features, "play")
    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(upsert_sink(f"{work}/table"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    latest = latest_versions(spark, f"{work}/table", ["label", "feature", "value"])
    # Each day carries one value per attribute, so a class's size is the
    # sum of its counts over any one attribute.
    sizes = latest.where(F.col("feature") == features[0]).groupBy("label").agg(F.sum("n").alias("class_n"))
    return latest.join(sizes, "label").select("label", "feature", "value", "n", "class_n")


# ------------------------------------------------- DuckDB statements of the results
_WEATHER_LONG = " UNION ALL ".join(
    f"SELECT play AS label, '{f}' AS feature, {f} AS value FROM w" for f in WEATHER_ATTRIBUTES
)
CATEGORICAL_COUNTS_SQL = f"""
WITH w AS (SELECT * FROM weather_days WHERE play IS NOT NULL),
cls AS (SELECT play AS label, count(*) AS class_n FROM w GROUP BY play),
cnt AS (SELECT label, feature, value, count(*) AS n FROM ({_WEATHER_LONG}) GROUP BY label, feature, value)
SELECT cnt.label, feature, value, n, class_n FROM cnt JOIN cls USING (label)"""
