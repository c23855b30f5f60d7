"""Delivered sensor readings: repeated deliveries, late arrivals, gaps, spells and simultaneous use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.functions.times import exact_seconds_between, seconds_between
from labelwise.operators.running import running


def drop_repeated(df: DataFrame, key: str) -> DataFrame:
    """One row per key.  Rows sharing a key are copies, so any one may stay.

    Planned as a partial aggregation: copies are dropped on every partition
    before the shuffle.
    """
    return df.dropDuplicates([key])


def late_readings(
    df: DataFrame, id_col: str = "id", group_col: str = "room", time_col: str = "date", allowance_seconds: int = 900
) -> DataFrame:
    """Readings measured more than ``allowance_seconds`` before an earlier-arrived reading of the same group.

    Returns (id, group, time, lag_seconds) for the late readings only; see
    ``arrival_lags`` for every reading.
    """
    flagged = arrival_lags(df, id_col, group_col, time_col, allowance_seconds)
    return flagged.where("late").select(id_col, group_col, time_col, "lag_seconds")


def arrival_lags(
    df: DataFrame, id_col: str = "id", group_col: str = "room", time_col: str = "date", allowance_seconds: int = 900
) -> DataFrame:
    """Every distinct reading with ``lag_seconds`` (NULL when nothing earlier arrived) and ``late``.

    Arrival order is ascending id; copies of an id count once.  A reading is
    late when the greatest time among readings of its group with a smaller id
    exceeds its own time by more than the allowance.
    """
    rows = drop_repeated(df.select(id_col, group_col, time_col), id_col)
    latest = running(rows, [group_col], [id_col], {"_latest": ("max", time_col)}, with_row=False)
    allowance = F.expr(f"INTERVAL {int(allowance_seconds)} SECONDS")
    return latest.select(
        id_col,
        group_col,
        time_col,
        seconds_between(time_col, "_latest").alias("lag_seconds"),
        F.coalesce(F.col("_latest") > F.col(time_col) + allowance, F.lit(False)).alias("late"),
    )


def fill_gaps(df: DataFrame, columns: Sequence[str], id_col: str = "id", group_col: str = "room", time_col: str = "date") -> DataFrame:
    """One row per id; a null in ``columns`` takes the column's latest earlier value of the same group.

    Earlier means a smaller time, or an equal time and a smaller id.  Each column
    is filled by itself; a null with no earlier value stays.
    """
    rows = drop_repeated(df, id_col)
    known = running(rows, [group_col], [time_col, id_col], {f"_known_{c}": ("last", c) for c in columns})
    return known.select(*[F.col(f"_known_{c}").alias(c) if c in columns else F.col(c) for c in df.columns])


def spells(df: DataFrame, state_col: str, id_col: str = "id", group_col: str = "room", time_col: str = "date") -> DataFrame:
    """Unbroken runs of readings with ``state_col`` = 1 per group: first id, start, end and number of readings.

    Readings are taken by time, then id, each id once; those without a state are
    left out.  Every reading of a spell has seen equally many readings in another
    state, so a spell is a group of that number, however many blocks it spans.
    """
    known = drop_repeated(df.where(F.col(state_col).isNotNull()).select(id_col, group_col, time_col, state_col), id_col)
    broken = known.withColumn("_other", (F.col(state_col) != 1).cast("long"))
    counted = running(broken, [group_col], [time_col, id_col], {"_breaks": ("sum", "_other")})
    place = F.struct(time_col, id_col)
    found = counted.where(F.col(state_col) == 1).groupBy(group_col, "_breaks").agg(
        F.min(place).alias("first"), F.max(time_col).alias("ended"), F.count("*").alias("readings")
    )
    return found.select(
        group_col, F.col(f"first.{id_col}").alias("first_id"), F.col(f"first.{time_col}").alias("started"), "ended", "readings"
    )


def periods_in_use(
    df: DataFrame, state_col: str, longest: str = "1 HOUR", id_col: str = "id", group_col: str = "room", time_col: str = "date"
) -> DataFrame:
    """Per reading with ``state_col`` = 1, its group and the period that it speaks for: ``started`` and ``ended``.

    A period ends at the group's next reading with a known state, by time, then id,
    but lasts no more than ``longest``, so that a dead logger does not count as
    use.  Periods of one group never overlap; empty ones are left out.
    """
    known = drop_repeated(df.where(F.col(state_col).isNotNull()).select(id_col, group_col, time_col, state_col), id_col)
    seen = known.withColumn("_reading", F.struct(F.col(time_col).alias("at"), F.col(state_col).alias("state")))
    followed = running(seen, [group_col], [time_col, id_col], {"_before": ("last", "_reading")}, with_row=False)
    latest = followed.groupBy(group_col).agg(F.max(F.struct(time_col, id_col, "_reading"))["_reading"].alias("_before"))
    both = followed.select(group_col, "_before", F.col(time_col).alias("_next")).unionByName(
        latest.select(group_col, "_before", F.lit(None).cast("timestamp_ntz").alias("_next"))
    )
    started = F.col("_before.at")
    ended = F.least(F.col("_next"), started + F.expr(f"INTERVAL {longest}"))  # ignores a null
    return both.where("_before.state = 1").select(group_col, started.alias("started"), ended.alias("ended")).where("started < ended")


def most_at_once_by_day(periods: DataFrame) -> DataFrame:
    """Per calendar day that a period touches: ``day``, ``peak``, ``peak_at`` and ``seconds``.

    ``peak`` is the greatest number of periods at one instant, ``peak_at`` the
    first such instant (midnight if carried over) and ``seconds`` the periods'
    time on that day.  A period includes its start, not its end.
    """
    last_day = F.to_date(F.col("ended") - F.expr("INTERVAL 1 MICROSECOND"))
    days = periods.withColumn("day", F.explode(F.sequence(F.to_date("started"), last_day)))
    midnight = F.col("day").cast("timestamp_ntz")
    parts = days.select(
        "day", F.greatest("started", midnight).alias("a"), F.least("ended", midnight + F.expr("INTERVAL 1 DAY")).alias("b")
    )
    edge = lambda at, change, seconds: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"), seconds.alias("seconds"))
    edges = F.explode(F.array(
        edge("a", 1, exact_seconds_between("a", "b").cast("decimal(18, 6)")), edge("b", -1, F.lit(0).cast("decimal(18, 6)"))
    ))
    changes = parts.select("day", edges.alias("_e")).groupBy("day", "_e.at").agg(
        F.sum("_e.change").alias("change"), F.sum("_e.seconds").alias("seconds")
    )
    levels = running(changes, ["day"], ["at"], {"level": ("sum", "change")})
    peak = F.min(F.struct((-F.col("level")).alias("below"), "at"))
    return levels.groupBy("day").agg(peak.alias("_peak"), F.sum("seconds").cast("double").alias("seconds")).select(
        "day", (-F.col("_peak.below")).alias("peak"), F.col("_peak.at").alias("peak_at"), "seconds"
    )
