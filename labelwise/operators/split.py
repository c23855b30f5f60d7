"""Hold-out splits, folds, samples and size caps.

Every split is a function of the record key and a seed (see
``labelwise.functions.hashing``), so it is the same for any partitioning, row
order or run, and copies of a record always share a side.  Nothing here
shuffles except the two size caps, which keep a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelwise.functions.hashing import hash_unit, split_side

ACCURACY = 1000  # of the quantiles that narrow a search for the first rows; bounds what a partition reports
HALVINGS = 8  # of the rows in one narrowing pass


def add_split(
    df: DataFrame, key: str, seed=42, train_fraction: float = 0.7, out: str = "split"
) -> DataFrame:
    """All input columns plus ``out`` = 'train' or 'test'."""
    return df.withColumn(out, split_side(key, seed, train_fraction))


def split_sizes(df: DataFrame, split_col: str = "split") -> DataFrame:
    """Rows per side as (split, n); both sides are always present."""
    counts = df.agg(
        F.count_if(F.col(split_col) == "train").alias("train"),
        F.count_if(F.col(split_col) == "test").alias("test"),
    )
    sides = F.array(
        F.struct(F.lit("train").alias("split"), F.col("train").alias("n")),
        F.struct(F.lit("test").alias("split"), F.col("test").alias("n")),
    )
    return counts.select(F.explode(sides).alias("s")).select("s.split", F.col("s.n").cast("bigint").alias("n"))


def hash_sample(df: DataFrame, key: str, fraction: float, seed) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of its key."""
    return df.where(hash_unit(key, seed) < F.lit(fraction))


def first_rows(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col``, a number or time (all rows if fewer).

    Quantiles of the column give a value that at least n rows do not exceed, and
    only rows up to it are sorted: about 2n.  One pass leaves at least one row in
    2**HALVINGS, so a much larger table is narrowed in several passes.  Every
    partition reports a few kilobytes per pass, not n rows.
    """
    column, shares = F.col(order_col), [2.0**-step for step in range(1, HALVINGS + 1)]
    near, bound = df, None
    while True:
        rows, values = near.agg(F.count(column), F.percentile_approx(column, shares, ACCURACY)).first()
        enough = [value for share, value in zip(shares, values or []) if (share - 2 / ACCURACY) * rows >= n]
        if not enough or enough[-1] == bound:
            break
        bound = enough[-1]
        near = df.where(column.isNull() | (column <= F.lit(bound)))
        if len(enough) < len(shares):  # the next smaller share has too few rows
            break
    return near.orderBy(column.asc()).limit(n)


def sequential_holdout(df: DataFrame, order_col: str, cap: int = 30000, train_share: float = 0.8) -> DataFrame:
    """First n rows by ``order_col`` train, the next floor(n / 4) test.

    n = min(cap, floor(train_share * N)).  Only the n + n/4 kept rows are
    ordered in one task, a bound set by ``cap``.
    """
    total = df.count()
    n = min(cap, int(train_share * total))
    kept = first_rows(df, order_col, n + n // 4)
    position = F.row_number().over(Window.orderBy(F.col(order_col).asc()))
    return kept.withColumn(
        "split", F.when(position <= F.lit(n), F.lit("train")).otherwise(F.lit("test"))
    )
