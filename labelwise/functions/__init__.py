"""Column expressions shared by the operators."""

from labelwise.functions.hashing import hash_fold, hash_unit, split_side
from labelwise.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    TIMESTAMP_PATTERN,
    split_csv_fields,
    split_keep_empty,
    strip_cr,
    unquote,
)
from labelwise.functions.times import hour_start, seconds_between
from labelwise.functions.vectors import all_finite, feature_array

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "TIMESTAMP_PATTERN",
    "all_finite",
    "feature_array",
    "hash_fold",
    "hash_unit",
    "hour_start",
    "seconds_between",
    "split_csv_fields",
    "split_keep_empty",
    "split_side",
    "strip_cr",
    "unquote",
]
