"""Running aggregates within groups of any size.

A plain window gathers a group in one task, which fails when one group holds a
third of all rows.  Here the rows are range-partitioned by group and order into
blocks of about equal size, so a large group spans many blocks.  Each block
aggregates its own rows, the few block results of a group are accumulated, and a
row combines what earlier blocks contribute with the running aggregate of its own
block.  No assumption is made about how values are spread.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelwise.session import materialise


def _last(column: str, order: Sequence[str]) -> Column:
    """The last non-null value of an unordered group."""
    return F.max(F.when(F.col(column).isNotNull(), F.struct(*order, F.col(column).alias("_value"))))["_value"]


def running(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, tuple[str, str]],
    *,
    with_row: bool = True,
    blocks: int | None = None,
) -> DataFrame:
    """``rows`` with one more column per entry of ``aggregates``, its name mapped to a kind and a column.

    Kinds are ``sum``, ``max`` and ``last`` (the latest value that is not null).
    They run over the rows of the same ``group`` up to each row in ascending
    ``order``, the row itself included unless ``with_row`` is false, and are null
    where no row has a value.  ``order`` must not tie within a group.  There are
    as many ``blocks`` as shuffle partitions unless given.
    """
    blocks = blocks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once: a block's rows stay the same if a task runs again.
    placed = materialise(rows.repartitionByRange(blocks, *group, *order).withColumn("_block", F.spark_partition_id()))
    keys = [*group, "_block"]
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if with_row else -1)
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)

    own, totals, earlier, combined = [], [], [], []
    for name, (kind, column) in aggregates.items():
        over = {"sum": F.sum, "max": F.max, "last": lambda c: F.last(c, ignorenulls=True)}[kind]
        here, there = F.col(f"_own_{name}"), F.col(f"_before_{name}")
        own.append(over(column).over(inside).alias(f"_own_{name}"))
        totals.append((_last(column, order) if kind == "last" else over(column)).alias(f"_total_{name}"))
        earlier.append(over(f"_total_{name}").over(before).alias(f"_before_{name}"))
        combined.append({
            "sum": F.coalesce(here + there, here, there),
            "max": F.greatest(here, there),
            "last": F.coalesce(here, there),
        }[kind].alias(name))

    prefix = placed.groupBy(*keys).agg(*totals).select(*[F.col(k).alias(f"_{k}_of") for k in keys], *earlier)
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}_of"))
    return placed.select("*", *own).join(prefix, same, "left").select(*rows.columns, *combined)

