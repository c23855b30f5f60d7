"""Deterministic per-key random numbers.

A hold-out split must not depend on partitioning, row order or the run, and
copies of one record must land on the same side.  Hashing the record key with
a seed gives every key a fixed number in [0, 1) that any engine can reproduce:
the first 8 hex digits of md5('<seed>:<key>'), read as an unsigned 32-bit
integer and divided by 2^32.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _as_col(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def hash_unit(key, seed=42) -> Column:
    """Uniform number in [0, 1) for ``key`` under ``seed`` (a value or a column)."""
    seed_text = F.lit(f"{seed}:") if isinstance(seed, int) else F.concat(_as_col(seed).cast("string"), F.lit(":"))
    text = F.concat(seed_text, _as_col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def split_side(key, seed=42, train_fraction: float = 0.7) -> Column:
    """'train' when the key's hash unit is below ``train_fraction``, else 'test'."""
    return F.when(hash_unit(key, seed) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def hash_fold(key, folds: int = 5, seed=42) -> Column:
    """Fold number floor(folds * u) in 0 .. folds-1."""
    return F.floor(hash_unit(key, seed) * F.lit(folds)).cast("int")
