"""Raw delimited text delivered as a table of lines.

A lines table has one row per text line: ``line_id`` (unique), ``file``,
``line_no`` (1-based within the file) and ``line``.  This is the shape a
distributed read of many small export files takes, and it keeps every line's
file and position, which a quarantine report must name.

Two formats are handled:

* lab result files: ``;``-separated, no quoting, every field numeric and the
  label last; the header is line 1 of the alphabetically first file;
* logger exports: comma-separated with double-quoted fields; each file
  starts with its own header, and concatenated exports repeat it mid-file.

Everything is a column expression or a join: no line is parsed in Python and
no file is read through one task, however large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    TIMESTAMP_PATTERN,
    split_csv_fields,
    split_keep_empty,
    strip_cr,
)
from labelwise.session import written

LOGGER_COLUMNS = ("id", "date", "Temperature", "Humidity", "Light", "CO2", "HumidityRatio", "Occupancy")


def with_column_once(df: DataFrame, name: str, expr) -> DataFrame:
    """Add ``expr`` as ``name``, evaluated once per row.

    Filters on columns derived from ``name`` would otherwise be pushed below
    the projection with ``expr`` copied into every use; a one-element
    generator keeps the optimizer from inlining it.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def clean_lines(lines: DataFrame) -> DataFrame:
    """The lines table with one trailing carriage return removed from each line."""
    return lines.withColumn("line", strip_cr("line"))


# ------------------------------------------------------------------- lab files
def delimited_fields(lines: DataFrame, sep: str = ";") -> DataFrame:
    """(file, line_no, fields): every line split at every ``sep``, empty fields kept."""
    cleaned = clean_lines(lines)
    return cleaned.select("file", "line_no", split_keep_empty("line", sep).alias("fields"))


def first_file_header(lines: DataFrame) -> str | None:
    """Line 1 of the alphabetically first file, without its carriage return.

    A per-partition top-1 followed by a merge; only one line reaches the driver.
    """
    row = clean_lines(lines).where(F.col("line_no") == 1).orderBy("file").select("line").first()
    return None if row is None else row["line"]


def strip_header_rows(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Every line whose field list differs from the header's, header copies removed anywhere."""
    header = first_file_header(lines)
    fields = delimited_fields(lines, sep)
    if header is None:
        return fields
    header_fields = F.split(F.lit(header), _escape(sep), -1)
    return fields.where(~F.col("fields").eqNullSafe(header_fields))


def classify_lab_lines(lines: DataFrame, sep: str = ";", header: str | None = None) -> DataFrame:
    """Every line with its status against the lab-file header.

    Adds ``fields`` and ``status``: 'header' for a copy of the header,
    'field_count' when the number of fields differs from the header's,
    'not_numeric' when a field, trimmed of spaces, is not a decimal number,
    'valid' otherwise.  ``header`` is found with ``first_file_header`` when not given.
    """
    header = header if header is not None else first_file_header(lines)
    cleaned = with_column_once(clean_lines(lines), "fields", split_keep_empty("line", sep))
    if header is None:
        return cleaned.withColumn("status", F.lit("field_count"))
    width = len(header.split(sep))
    numeric = F.forall("fields", lambda f: F.coalesce(F.trim(f).rlike(DECIMAL_PATTERN), F.lit(False)))
    status = (
        F.when(F.col("line") == F.lit(header), F.lit("header"))
        .when(F.size("fields") != F.lit(width), F.lit("field_count"))
        .when(~numeric, F.lit("not_numeric"))
        .otherwise(F.lit("valid"))
    )
    return cleaned.withColumn("status", status)


def lab_quarantine(lines: DataFrame, sep: str = ";", header: str | None = None) -> DataFrame:
    """(line_id, file, line_no, reason) for every line that cannot become an example."""
    classified = classify_lab_lines(lines, sep, header)
    return classified.where(F.col("status").isin("field_count", "not_numeric")).select(
        "line_id", "file", "line_no", F.col("status").alias("reason")
    )


def lab_examples(lines: DataFrame, sep: str = ";", header: str | None = None) -> DataFrame:
    """(line_id, features ARRAY<DOUBLE>, label DOUBLE) for every valid line; the last field is the label."""
    classified = classify_lab_lines(lines, sep, header).where(F.col("status") == "valid")
    values = F.transform("fields", lambda f: F.trim(f).try_cast("double"))
    return classified.select(
        "line_id",
        F.slice(values, 1, F.size(values) - 1).alias("features"),
        F.element_at(values, -1).alias("label"),
    )


def lab_file_summary(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Per file: all lines, header copies, valid lines and rejected lines."""
    classified = classify_lab_lines(lines, sep)
    return classified.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "header").alias("header_lines"),
        F.count_if(F.col("status") == "valid").alias("valid_lines"),
        F.count_if(F.col("status").isin("field_count", "not_numeric")).alias("rejected_lines"),
    )


# -------------------------------------------------------------- logger exports
def _with_file_header(lines: DataFrame) -> DataFrame:
    """Cleaned lines with their own file's first line as ``header``.

    The per-file header table has one row per file.  Spark broadcasts it when its
    files are small; otherwise adaptive execution splits a file that holds most
    lines.
    """
    cleaned = clean_lines(lines)
    headers = written(cleaned.where(F.col("line_no") == 1).select("file", F.col("line").alias("header")), "line-headers")
    return cleaned.join(headers, "file", "left")


def csv_rows_as_text(lines: DataFrame, columns=LOGGER_COLUMNS, keep_header_copies: bool = True) -> DataFrame:
    """Logger exports read as CSV with a header, every column as text.

    Line 1 of each file names the columns; every later non-blank line is a
    row, header copies included unless ``keep_header_copies`` is off.
    Quoted fields lose their quotes, missing fields are null, fields beyond
    the header's are dropped and an empty field is null.
    """
    if keep_header_copies:
        cleaned = clean_lines(lines)
    else:
        cleaned = _with_file_header(lines).where(F.col("header").isNull() | (F.col("line") != F.col("header")))
    cleaned = cleaned.where((F.col("line_no") > 1) & (F.col("line") != ""))
    cleaned = with_column_once(cleaned, "_fields", split_csv_fields("line"))
    fields = F.col("_fields")
    values = [
        F.when(F.size(fields) > F.lit(i), F.nullif(F.get(fields, i), F.lit(""))).alias(name)
        for i, name in enumerate(columns)
    ]
    return cleaned.select("file", "line_no", *values)


def _logger_values(fields):
    """Parsed logger values, their validity and the null markers."""

    def text(i):
        return F.get(fields, i)

    def missing(i):
        return text(i).isNull() | (text(i) == "") | (text(i) == "NA")

    def as_double(i):
        ok = missing(i) | text(i).rlike(DECIMAL_PATTERN)
        value = F.when(missing(i), F.lit(None).cast("double")).otherwise(text(i).try_cast("double"))
        return value, ok

    def as_integer(i, kind):
        value = F.when(missing(i), F.lit(None).cast(kind)).otherwise(text(i).try_cast(kind))
        ok = missing(i) | (text(i).rlike(INTEGER_PATTERN) & value.isNotNull())
        return value, ok

    def as_time(i):
        # The pattern fixes the layout; the cast rejects impossible dates and
        # reads the wall-clock time without any time zone.
        parsed = F.when(text(i).rlike(TIMESTAMP_PATTERN), text(i).try_cast("timestamp_ntz"))
        value = F.when(missing(i), F.lit(None).cast("timestamp_ntz")).otherwise(parsed)
        ok = missing(i) | (text(i).rlike(TIMESTAMP_PATTERN) & parsed.isNotNull())
        return value, ok

    parsed = [
        ("id",) + as_integer(0, "bigint"),
        ("date",) + as_time(1),
        ("temperature",) + as_double(2),
        ("humidity",) + as_double(3),
        ("light",) + as_double(4),
        ("co2",) + as_double(5),
        ("humidity_ratio",) + as_double(6),
        ("occupancy",) + as_integer(7, "int"),
    ]
    return parsed


def classify_logger_lines(lines: DataFrame) -> DataFrame:
    """Logger lines with ``status``: 'skipped' (header or blank), 'field_count', 'bad_value' or 'valid'.

    Also carries ``blank`` and the eight parsed values.
    """
    framed = with_column_once(_with_file_header(lines), "_fields", split_csv_fields("line"))
    fields = F.col("_fields")
    parsed = _logger_values(fields)
    all_ok = F.lit(True)
    for _, _, ok in parsed:
        all_ok = all_ok & F.coalesce(ok, F.lit(False))
    status = (
        F.when((F.col("line_no") == 1) | (F.col("line") == F.col("header")) | (F.col("line") == ""), F.lit("skipped"))
        .when(F.size(fields) != F.lit(len(LOGGER_COLUMNS)), F.lit("field_count"))
        .when(~all_ok, F.lit("bad_value"))
        .otherwise(F.lit("valid"))
    )
    return framed.select(
        "line_id",
        "file",
        "line_no",
        status.alias("status"),
        (F.col("line") == "").alias("blank"),
        *[v.alias(name) for name, v, _ in parsed],
    )


def logger_file_summary(lines: DataFrame) -> DataFrame:
    """Per logger file: all lines, header lines (first and copies), blank lines, parsed and rejected lines."""
    classified = classify_logger_lines(lines)
    skipped = F.col("status") == "skipped"
    return classified.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(skipped & ~F.col("blank")).alias("header_lines"),
        F.count_if(skipped & F.col("blank")).alias("blank_lines"),
        F.count_if(F.col("status") == "valid").alias("parsed_lines"),
        F.count_if(F.col("status").isin("field_count", "bad_value")).alias("rejected_lines"),
    )


def parse_logger_lines(lines: DataFrame) -> DataFrame:
    """Typed readings from the well-formed data lines of logger exports."""
    return parse_logger_lines_from(classify_logger_lines(lines))


def parse_logger_lines_from(classified: DataFrame) -> DataFrame:
    """The valid rows of ``classify_logger_lines`` output as typed readings."""
    return classified.where(F.col("status") == "valid").select(
        "file", "line_no", "id", "date", "temperature", "humidity", "light", "co2", "humidity_ratio", "occupancy"
    )


def logger_quarantine(lines: DataFrame) -> DataFrame:
    """(line_id, file, line_no, reason) for logger lines that are neither skipped nor valid."""
    return logger_quarantine_from(classify_logger_lines(lines))


def logger_quarantine_from(classified: DataFrame) -> DataFrame:
    """The rejected rows of ``classify_logger_lines`` output with their reason."""
    return classified.where(F.col("status").isin("field_count", "bad_value")).select(
        "line_id", "file", "line_no", F.col("status").alias("reason")
    )


def infer_csv_types(rows: DataFrame, columns, null_values=("NA",)) -> DataFrame:
    """Cast text columns to the narrowest type every non-null value fits.

    Candidates in order: int, bigint, double, timestamp (yyyy-MM-dd HH:mm:ss),
    boolean, else string.  ``null_values`` count as null.  One aggregation
    pass decides the types, one projection applies them.
    """
    checks = {
        "int": lambda c: c.rlike(INTEGER_PATTERN) & c.try_cast("int").isNotNull(),
        "bigint": lambda c: c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull(),
        "double": lambda c: c.rlike(DECIMAL_PATTERN),
        "timestamp_ntz": lambda c: c.rlike(TIMESTAMP_PATTERN) & c.try_cast("timestamp_ntz").isNotNull(),
        "boolean": lambda c: F.lower(c).isin("true", "false"),
    }

    def present(name):
        c = F.col(name)
        return c.isNotNull() & ~c.isin(*null_values) if null_values else c.isNotNull()

    aggs = []
    for i, name in enumerate(columns):
        aggs.append(F.count_if(present(name)).alias(f"n{i}"))
        for kind, test in checks.items():
            aggs.append(F.count_if(present(name) & test(F.col(name))).alias(f"{kind}{i}"))
    stats = rows.agg(*aggs).first()
    out = []
    for i, name in enumerate(columns):
        n = stats[f"n{i}"]
        kind = next((k for k in checks if n > 0 and stats[f"{k}{i}"] == n), "string")
        c = F.when(present(name), F.col(name))
        if kind == "timestamp_ntz":
            value = c.try_cast("timestamp_ntz")
        elif kind == "string":
            value = c
        else:
            value = c.try_cast(kind)
        out.append(value.alias(name))
    keep = [c for c in rows.columns if c not in set(columns)]
    return rows.select(*keep, *out)


def _escape(sep: str) -> str:
    special = set(".^$|?*+()[]{}\\")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
