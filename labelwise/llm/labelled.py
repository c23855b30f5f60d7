"""Labelled documents for fitting: one label per document, folds by key, bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_fold(key: str, folds: int) -> Column:
    """Fold of a record: CRC-32 of its key written as text, modulo ``folds``; a null key counts as empty text."""
    return (F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds).cast("int")


def one_label_each(labels: DataFrame, key: str, label: str) -> DataFrame:
    """``key`` and ``label``, once per key; rows without either are left out, and 0 wins when labels disagree."""
    return labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.min(label).alias(label))


def bounded_sample(labels: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` keys of each label, chosen by a hash of the key; all keys when there are fewer.

    Its size is bounded, so joins may broadcast it.
    """
    counts = {row[label]: row["count"] for row in labels.groupBy(label).count().collect()}
    position = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) / 1_000_000
    keep = F.lit(False)
    for value, count in counts.items():
        keep = keep | ((F.col(label) == value) & (position < most / count))
    return F.broadcast(labels.where(keep))
