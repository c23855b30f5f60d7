"""Time arithmetic on timestamps without a time zone.

Spark converts a TIMESTAMP_NTZ to the session time zone in some functions
(``date_trunc``, ``timestamp_diff``), which shifts wall-clock times that fall
into a daylight-saving gap.  These helpers stay on the wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` with their fraction, as a decimal number."""
    gap = _col(end) - _col(start)
    return (
        F.extract(F.lit("DAY"), gap) * F.lit(86400)
        + F.extract(F.lit("HOUR"), gap) * F.lit(3600)
        + F.extract(F.lit("MINUTE"), gap) * F.lit(60)
        + F.extract(F.lit("SECOND"), gap)
    )


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down, as BIGINT."""
    return F.floor(exact_seconds_between(start, end)).cast("bigint")


def hour_start(ts) -> Column:
    """The timestamp truncated to its hour, on the wall clock."""
    return F.window(_col(ts), "1 hour")["start"]


_EPOCH = "1970-01-01 00:00:00"


def as_utc_instant(ts) -> Column:
    """The wall-clock time read as UTC, as a TIMESTAMP (whole seconds); for event-time watermarks."""
    return F.timestamp_seconds(seconds_between(F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts)))


def from_utc_instant(ts) -> Column:
    """Inverse of ``as_utc_instant``: the UTC wall-clock time of an instant, without a time zone."""
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(_col(ts)).cast("decimal(18,6)")
    )
