"""Gapless numbers within groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelwise.session import materialise

#: Rows numbered by one window group.
BLOCK_ROWS = 1 << 16


def number_within(df: DataFrame, group: str, name: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... over the rows of each ``group`` value.

    The rows are written once, so that their positions hold if a task runs
    again.  Runs of neighbouring rows form blocks; a block numbers its own rows
    and starts where the group's earlier blocks end.  A group of any size,
    identical rows included, therefore spreads over many tasks.
    """
    placed = materialise(df).withColumn("_at", F.monotonically_increasing_id())
    placed = placed.withColumn("_block", F.expr(f"_at div {block_rows}"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(group, "_block")
        .count()
        .select(
            F.col(group).alias("_group"),
            F.col("_block").alias("_start_block"),
            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"),
        )
    )
    own = F.row_number().over(Window.partitionBy(group, "_block").orderBy("_at")) - 1
    numbered = placed.withColumn("_own", own)
    same = (F.col(group).eqNullSafe(F.col("_group"))) & (F.col("_block") == F.col("_start_block"))
    return numbered.join(starts, same).select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_start") + F.col("_own")).cast("long").alias(name)
    )
