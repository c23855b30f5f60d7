"""Logger export files: CSV scans, parsing into typed readings, and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.operators.gaussian import load_gaussian, save_gaussian
from labelwise.operators.validation import usable_rows
from labelwise.plans import duckdb_sql as S
from labelwise.plans import occupancy
from labelwise.session import run_folder
from labelwise.sources import lines as L
from labelwise.sources.tables import table_path

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)


def logger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logger export lines, read with their declared schema."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, "reading_lines"))


def scan_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logger exports as CSV with a header, every column as text, header copies included."""
    return L.csv_rows_as_text(logger_lines(spark, data_dir))


def scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logger exports as CSV with a header, each column typed by inference over its values.

    Header copies and blank lines are not data; 'NA' and empty fields are
    null.  A column holding any value that fits no narrower type stays text.
    """
    rows = L.csv_rows_as_text(logger_lines(spark, data_dir), keep_header_copies=False)
    return L.infer_csv_types(rows, L.LOGGER_COLUMNS)


def ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[str, str]:
    """Parse the logger exports into a readings table and a quarantine table; return both paths."""
    base = out_dir or run_folder(spark, "logger-ingest")
    classified = L.classify_logger_lines(logger_lines(spark, data_dir))
    readings_path, quarantine_path = f"{base}/readings", f"{base}/quarantine"
    L.parse_logger_lines_from(classified).write.mode("overwrite").parquet(readings_path)
    L.logger_quarantine_from(classified).write.mode("overwrite").parquet(quarantine_path)
    return readings_path, quarantine_path


def parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from the well-formed logger lines, as written to the readings table."""
    readings_path, _ = ingest(spark, data_dir)
    return spark.read.parquet(readings_path)


def file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logger export file: lines, header lines, blank lines, parsed and rejected lines, to check each delivery."""
    return L.logger_file_summary(logger_lines(spark, data_dir))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logger lines that are neither headers, blank nor well-formed readings, with the reason."""
    return L.logger_quarantine(logger_lines(spark, data_dir))


def export_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted occupancy of every complete reading in the logger exports, by a saved model.

    ``model_path`` names a model saved earlier, which is used as it is.  Without
    it, the occupancy model is fitted on the room readings and saved first.
    """
    if model_path is None:
        model_path = run_folder(spark, "occupancy-model")
        save_gaussian(spark, occupancy.fitted_model(spark, data_dir), model_path)
    model = load_gaussian(spark, model_path)
    parsed = L.classify_logger_lines(logger_lines(spark, data_dir)).where(F.col("status") == "valid")
    complete = usable_rows(parsed.select("line_id", "file", "line_no", "occupancy", *model.features), list(model.features))
    return model.predict(complete).select("line_id", "file", "line_no", "occupancy", "prediction")


# ------------------------------------------------- DuckDB statements of the results
# These split at every comma, which equals the quote-aware split as long as
# no quoted field holds a comma, as in the logger exports.
_FIELDS = r"""
l AS (SELECT line_id, file, line_no, regexp_replace(line, '\r$', '') AS line FROM reading_lines),
f AS (SELECT *, list_transform(string_split(line, ','),
                 lambda x: CASE WHEN length(x) >= 2 AND regexp_full_match(x, '".*"') THEN replace(x[2:-2], '""', '"')
                           ELSE x END) AS fields FROM l)"""

SCAN_STRINGS_SQL = f"""WITH {_FIELDS}
SELECT file, line_no, {", ".join(f"nullif(fields[{i + 1}], '') AS {c}" for i, c in enumerate(L.LOGGER_COLUMNS))}
FROM f WHERE line_no > 1 AND line <> ''"""

_DEC = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"
_INT = r"'[+-]?[0-9]+'"
_TS = r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _missing(i: int) -> str:
    return f"(fields[{i}] IS NULL OR fields[{i}] IN ('', 'NA'))"


def _value(i: int, kind: str) -> str:
    if kind == "timestamp":
        parsed = f"try_strptime(fields[{i}], '%Y-%m-%d %H:%M:%S')"
    else:
        parsed = f"TRY_CAST(fields[{i}] AS {kind})"
    return f"CASE WHEN {_missing(i)} THEN NULL ELSE {parsed} END"


def _ok(i: int, kind: str) -> str:
    if kind == "DOUBLE":
        return f"({_missing(i)} OR regexp_full_match(fields[{i}], {_DEC}))"
    if kind == "timestamp":
        return f"({_missing(i)} OR (regexp_full_match(fields[{i}], {_TS}) AND {_value(i, kind)} IS NOT NULL))"
    return f"({_missing(i)} OR (regexp_full_match(fields[{i}], {_INT}) AND {_value(i, kind)} IS NOT NULL))"


_KINDS = [("id", "BIGINT"), ("date", "timestamp"), ("temperature", "DOUBLE"), ("humidity", "DOUBLE"),
          ("light", "DOUBLE"), ("co2", "DOUBLE"), ("humidity_ratio", "DOUBLE"), ("occupancy", "INTEGER")]
_CLASSIFIED = f"""{_FIELDS},
hd AS (SELECT file, line AS header FROM l WHERE line_no = 1),
s AS (SELECT f.*, CASE WHEN f.line_no = 1 OR f.line = hd.header OR f.line = '' THEN 'skipped'
                       WHEN len(f.fields) <> 8 THEN 'field_count'
                       WHEN NOT ({" AND ".join(_ok(i + 1, k) for i, (_, k) in enumerate(_KINDS))}) THEN 'bad_value'
                       ELSE 'valid' END AS status
      FROM f LEFT JOIN hd USING (file))"""

PARSE_SQL = f"""WITH {_CLASSIFIED}
SELECT file, line_no, {", ".join(f"{_value(i + 1, k)} AS {n}" for i, (n, k) in enumerate(_KINDS))}
FROM s WHERE status = 'valid'"""

QUARANTINE_SQL = f"""WITH {_CLASSIFIED}
SELECT line_id, file, line_no, status AS reason FROM s WHERE status IN ('field_count', 'bad_value')"""

FILE_SUMMARY_SQL = f"""WITH {_CLASSIFIED}
SELECT file, count(*) AS lines,
       count(*) FILTER (WHERE status = 'skipped' AND line <> '') AS header_lines,
       count(*) FILTER (WHERE status = 'skipped' AND line = '') AS blank_lines,
       count(*) FILTER (WHERE status = 'valid') AS parsed_lines,
       count(*) FILTER (WHERE status IN ('field_count', 'bad_value')) AS rejected_lines
FROM s GROUP BY file"""

_SCORED_LINES = ", ".join(
    f"{_value(i + 1, kind)} AS {name}" for i, (name, kind) in enumerate(_KINDS) if name in (*occupancy.FEATURES, "occupancy")
)
EXPORT_SCORING_SQL = f"""WITH {_CLASSIFIED},
parsed AS (SELECT line_id, file, line_no, {_SCORED_LINES} FROM s WHERE status = 'valid'),
train AS (SELECT 0 AS mkey, occupancy AS label, {", ".join(occupancy.FEATURES)} FROM room_readings
          WHERE occupancy IS NOT NULL AND {S.not_null(occupancy.FEATURES)} AND {S.hash_unit("id")} < 0.7),
test AS (SELECT 0 AS mkey, line_id AS rid, occupancy AS label, {", ".join(occupancy.FEATURES)} FROM parsed
         WHERE {S.finite(occupancy.FEATURES)}),
{S.gaussian_ctes(occupancy.FEATURES)}
SELECT line_id, file, line_no, occupancy, prediction FROM parsed JOIN pred ON rid = line_id"""
