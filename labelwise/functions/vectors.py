"""Feature-vector expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_array(columns: Sequence[str]) -> Column:
    """The columns, in order, as one ARRAY<DOUBLE>; a null value stays a null element."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def all_finite(columns: Sequence[str]) -> Column:
    """True when every column is non-null and neither NaN nor infinite."""
    cond = F.lit(True)
    for c in columns:
        x = F.col(c).cast("double")
        cond = cond & x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return cond
