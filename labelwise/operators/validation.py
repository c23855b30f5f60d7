"""Input checks that name the rows a classifier cannot use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.functions.vectors import all_finite


def usable_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows whose features are all non-null and finite."""
    return df.where(all_finite(features))


def problem_rows(df: DataFrame, id_col: str, features: Sequence[str], label: str, source: str) -> DataFrame:
    """(source, id, reason) for every id that cannot be used, first reason that applies.

    Reasons in order: 'repeated_id' (the id occurs more than once),
    'null_feature', 'non_finite' (NaN or infinite), 'null_label'.  Repeated
    ids are found with a partially aggregated count, so a hot id is
    pre-counted on every partition before the shuffle.
    """
    any_null = F.lit(False)
    any_bad = F.lit(False)
    for c in features:
        x = F.col(c).cast("double")
        any_null = any_null | x.isNull()
        any_bad = any_bad | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    reason = (
        F.when(any_null, F.lit("null_feature"))
        .when(any_bad, F.lit("non_finite"))
        .when(F.col(label).isNull(), F.lit("null_label"))
    )
    per_row = df.select(F.col(id_col).alias("id"), reason.alias("reason"))
    per_id = per_row.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.when(F.col("reason") == "null_feature", 0).when(F.col("reason") == "non_finite", 1).when(
            F.col("reason") == "null_label", 2
        )).alias("first"),
    )
    named = (
        F.when(F.col("copies") > 1, F.lit("repeated_id"))
        .when(F.col("first") == 0, F.lit("null_feature"))
        .when(F.col("first") == 1, F.lit("non_finite"))
        .when(F.col("first") == 2, F.lit("null_label"))
    )
    return per_id.select(F.lit(source).alias("source"), "id", named.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def assert_unique(df: DataFrame, id_col: str, what: str) -> None:
    """Raise ValueError when an id occurs more than once in ``df``."""
    repeated = df.groupBy(id_col).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"{what}: id {repeated[0][id_col]} occurs more than once")
