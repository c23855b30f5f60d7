"""Hold-out scoring: confusion counts and accuracy.

Both are single aggregations with partial (map-side) aggregation, so a class
or a fold that holds most rows is pre-aggregated on every partition before
anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """One row per (actual, predicted) pair that occurs: label, prediction, correct, n."""
    counted = df.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counted.select(
        *by, "label", "prediction", (F.col("label") == F.col("prediction")).alias("correct"), "n"
    )


def accuracy_summary(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """test_rows, correct and accuracy = correct / test_rows (NULL when there are no rows)."""
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
    )
    return agg.select(
        *by,
        "test_rows",
        "correct",
        F.try_divide(F.col("correct").cast("double"), F.col("test_rows").cast("double")).alias("accuracy"),
    )


def accuracy_for_each(summary: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Accuracy rows for every key in ``keys``; a key without rows gets 0 rows and NULL accuracy."""
    joined = keys.join(summary, key, "left")
    return joined.select(
        key,
        F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
        F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
        F.col("accuracy"),
    )
