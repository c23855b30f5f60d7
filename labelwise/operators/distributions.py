"""Comparisons of value distributions from merged value counts.

Rows are first counted per distinct value, and running sums over those counts
give exact ranks.  So no pair of rows is formed and no task sorts a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.operators.running import running


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """(keep..., measure, value) for every column and row, without null and non-finite values."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in columns]))
    long = df.select(*keep, pairs.alias("_p")).select(*keep, "_p.measure", "_p.value")
    return long.where(F.abs("value") < float("inf"))  # NaN is above infinity here


def separation(values: DataFrame, label: str) -> DataFrame:
    """Per ``measure``, the share of (1, 0) label pairs in which the row with label 1 has the higher value.

    Pairs with equal values count one half; a measure without pairs has a null
    ``auc``.  ``values`` has ``measure``, ``value`` and ``label``.
    """
    counts = values.groupBy("measure", "value").agg(
        F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros")
    )
    ranked = running(counts, ["measure"], ["value"], {"upto": ("sum", "zeros")})
    exact = lambda c: F.col(c).cast("decimal(19, 0)")
    halves = exact("ones") * (2 * F.col("upto") - F.col("zeros")).cast("decimal(19, 0)")
    sums = ranked.groupBy("measure").agg(F.sum(halves).alias("won"), F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
    pairs = 2.0 * F.col("ones") * F.col("zeros")
    return sums.select("measure", F.when(pairs > 0, F.col("won").cast("double") / pairs).alias("auc"))


def drift(values: DataFrame, period: str) -> DataFrame:
    """Per ``measure`` and later period, how far its distribution is from the baseline's.

    Rows with a null ``period`` are the baseline.  ``drift`` is the greatest
    difference between the two shares of values up to any number, null without a
    baseline; ``n`` counts the period's values.
    """
    counts = values.groupBy("measure", period, "value").agg(F.count("*").alias("n"))
    everywhere = counts.groupBy("measure", "value").agg(F.sum(F.when(F.col(period).isNull(), F.col("n")).otherwise(0)).alias("base"))
    baseline = running(everywhere, ["measure"], ["value"], {"base_upto": ("sum", "base")})
    own = running(counts.where(F.col(period).isNotNull()), ["measure", period], ["value"], {"upto": ("sum", "n")})
    totals = everywhere.groupBy("measure").agg(F.sum("base").alias("base_n"))
    sizes = counts.where(F.col(period).isNotNull()).groupBy("measure", period).agg(F.sum("n").alias("size"))
    met = own.join(baseline, ["measure", "value"]).join(sizes, ["measure", period]).join(totals, "measure")
    # Both shares only change at values; between two of the period's values the baseline's is greatest just before the next.
    at = F.abs(F.col("base_upto") / F.col("base_n") - F.col("upto") / F.col("size"))
    below = F.abs((F.col("base_upto") - F.col("base")) / F.col("base_n") - (F.col("upto") - F.col("n")) / F.col("size"))
    gap = F.when(F.col("base_n") > 0, F.greatest(at, below))
    return met.groupBy(period, "measure").agg(F.sum("n").alias("n"), F.max(gap).alias("drift"))
