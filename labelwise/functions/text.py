"""Column expressions for raw delimited text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A whole number with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A timestamp written as yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A whole field in double quotes, doubled quotes inside.  Nothing is tried twice,
# so a field of any length needs no stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# One comma-led field: quoted, or a run of non-commas.  Matched against ',' + line,
# it reads the fields left to right in one linear pass.
_CSV_FIELD = rf',({_QUOTED}(?=,|\z)|[^,]*+)'


# Full-width forms U+FF01..U+FF5E and the ASCII characters U+0021..U+007E they stand for.
FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
HALF_WIDTH = "".join(chr(c) for c in range(0x21, 0x7F))
# Spaces, tabs and no-break spaces at either end of a value.
EDGE_SPACE = "^[ \t\u00a0]+|[ \t\u00a0]+$"


def fold_category(value) -> Column:
    """A category spelled the canonical way: full-width letters made ASCII, edge spaces removed, lower case.

    Null stays null.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.lower(F.regexp_replace(F.translate(value, FULL_WIDTH, HALF_WIDTH), EDGE_SPACE, ""))


def strip_cr(line) -> Column:
    """The line without one trailing carriage return."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(line, r"\r\z", "")


def split_keep_empty(line, sep: str) -> Column:
    """Split at every ``sep``, keeping empty fields (trailing ones too)."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, _regex_escape(sep), -1)


def split_csv_fields(line) -> Column:
    """Split a comma-separated line at commas outside double quotes and unquote each field.

    An empty line is one empty field.
    """
    line = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(F.when(line == "", F.array(F.lit(""))).otherwise(raw), unquote)


def unquote(field: Column) -> Column:
    """Remove one pair of enclosing double quotes; a doubled quote inside becomes one."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.rlike(rf"^{_QUOTED}\z"), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _regex_escape(sep: str) -> str:
    special = set(".^$|?*+()[]{}\\")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
