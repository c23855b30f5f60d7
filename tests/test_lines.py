"""Raw text lines: lab files split at ';' and logger exports read as CSV."""

from __future__ import annotations

import datetime as dt

from labelwise.sources import lines as L

LINE_SCHEMA = "line_id long, file string, line_no int, line string"
HEADER = '"a";"b";"label"'

# Made-up lab files with odd lines: a header copy mid-file, an unquoted header,
# carriage returns, a missing label, NA, blanks around a value, a decimal comma,
# a blank line and a junk field.
LAB = [
    (1, "lab/b.csv", 1, HEADER + "\r"),
    (2, "lab/b.csv", 2, "1;2;3\r"),
    (3, "lab/a.csv", 1, HEADER),
    (4, "lab/a.csv", 2, "1.5;-2e3; 7 "),
    (5, "lab/a.csv", 3, HEADER),
    (6, "lab/a.csv", 4, "a;b;label"),
    (7, "lab/a.csv", 5, "1;2;"),
    (8, "lab/a.csv", 6, "1;NA;3"),
    (9, "lab/a.csv", 7, "1,5;2;3"),
    (10, "lab/a.csv", 8, ""),
    (11, "lab/a.csv", 9, "1;2;3;xxxxxxxx"),
    (12, "lab/a.csv", 10, "1;2"),
]


def test_fields_keep_empties_and_quotes(spark):
    lines = spark.createDataFrame(LAB, LINE_SCHEMA)
    fields = {(r.file, r.line_no): r.fields for r in L.delimited_fields(lines).collect()}
    assert fields[("lab/a.csv", 5)] == ["1", "2", ""]
    assert fields[("lab/a.csv", 8)] == [""]
    assert fields[("lab/b.csv", 1)] == ['"a"', '"b"', '"label"']


def test_header_copies_are_removed_anywhere(spark):
    lines = spark.createDataFrame(LAB, LINE_SCHEMA)
    kept = {(r.file, r.line_no) for r in L.strip_header_rows(lines).collect()}
    assert ("lab/a.csv", 1) not in kept and ("lab/a.csv", 3) not in kept and ("lab/b.csv", 1) not in kept
    assert ("lab/a.csv", 4) in kept


def test_quarantine_reasons_and_valid_examples(spark):
    lines = spark.createDataFrame(LAB, LINE_SCHEMA)
    reasons = {r.line_id: r.reason for r in L.lab_quarantine(lines).collect()}
    assert reasons == {
        6: "not_numeric",
        7: "not_numeric",
        8: "not_numeric",
        9: "not_numeric",
        10: "field_count",
        11: "field_count",
        12: "field_count",
    }
    examples = {r.line_id: (r.features, r.label) for r in L.lab_examples(lines).collect()}
    assert examples == {2: ([1.0, 2.0], 3.0), 4: ([1.5, -2000.0], 7.0)}
    summary = {r.file: (r.lines, r.header_lines, r.valid_lines, r.rejected_lines) for r in L.lab_file_summary(lines).collect()}
    assert summary == {"lab/a.csv": (10, 2, 1, 7), "lab/b.csv": (2, 1, 1, 0)}


LOG_HEADER = '"id","date","Temperature","Humidity","Light","CO2","HumidityRatio","Occupancy"'
# Made-up logger export lines: a good line, NA and empty values, a truncated
# line, a garbled number, a repeated header, a blank line, a junk line, a
# carriage-return file and an impossible date.
LOGS = [
    (1, "f1", 1, LOG_HEADER),
    (2, "f1", 2, '"1","2026-03-04 09:16:05",21.3,26.2,455.1,812.4,0.0041,1'),
    (3, "f1", 3, '"2","2026-03-04 09:17:05",NA,,455.1,812.4,0.0041,0'),
    (4, "f1", 4, '"3","2026-03-04 09:18:05",21.3,26.2'),
    (5, "f1", 5, '"4","2026-03-04 09:19:05",21.3,26.2,455.1,812.41000.9,0.0041,1'),
    (6, "f1", 6, LOG_HEADER),
    (7, "f1", 7, ""),
    (8, "f1", 8, "# logger dump ERR;ERR"),
    (9, "f2", 1, LOG_HEADER + "\r"),
    (10, "f2", 2, '"1","2026-03-05 00:00:00",1,2,3,4,5,0\r'),
    (11, "f2", 3, '"2","2026-02-30 00:00:00",1,2,3,4,5,0'),
]


def test_logger_parse_and_quarantine(spark):
    lines = spark.createDataFrame(LOGS, LINE_SCHEMA)
    parsed = {(r.file, r.line_no): r for r in L.parse_logger_lines(lines).collect()}
    assert set(parsed) == {("f1", 2), ("f1", 3), ("f2", 2)}
    good = parsed[("f1", 2)]
    assert (good.id, good.date, good.temperature, good.occupancy) == (1, dt.datetime(2026, 3, 4, 9, 16, 5), 21.3, 1)
    assert parsed[("f1", 3)].temperature is None and parsed[("f1", 3)].humidity is None
    reasons = {r.line_id: r.reason for r in L.logger_quarantine(lines).collect()}
    assert reasons == {4: "field_count", 5: "bad_value", 8: "field_count", 11: "bad_value"}


def test_csv_rows_as_text(spark):
    lines = spark.createDataFrame(LOGS, LINE_SCHEMA)
    rows = {(r.file, r.line_no): r for r in L.csv_rows_as_text(lines).collect()}
    assert ("f1", 1) not in rows and ("f1", 7) not in rows and ("f1", 6) in rows
    assert rows[("f1", 3)].Temperature == "NA" and rows[("f1", 3)].Humidity is None
    assert rows[("f1", 4)].Light is None
    assert rows[("f1", 6)].id == "id"


def test_quoted_commas_stay_in_one_field(spark):
    # A made-up line whose quoted field holds a comma and a doubled quote.
    lines = spark.createDataFrame([(1, "f", 1, LOG_HEADER), (2, "f", 2, '"1","a,b ""c""",3')], LINE_SCHEMA)
    row = L.csv_rows_as_text(lines).first()
    assert (row.id, row.date, row.Temperature) == ("1", 'a,b "c"', "3")


def test_type_inference(spark):
    lines = spark.createDataFrame(LOGS[:4] + LOGS[8:10], LINE_SCHEMA)
    rows = L.csv_rows_as_text(lines).where("line_no > 1 AND id != 'id'")
    typed = L.infer_csv_types(rows, L.LOGGER_COLUMNS)
    types = dict(typed.dtypes)
    assert types["id"] == "int" and types["date"] == "timestamp_ntz" and types["Temperature"] == "double"
    assert types["Occupancy"] == "int"


def test_text_files_round_trip_in_line_order(spark, medium_dir):
    import os
    import uuid

    from pyspark.sql import functions as F

    from labelwise.session import checkpoint_root
    from labelwise.sources.text_files import read_line_files, read_written_line_files, write_line_files

    lines = spark.read.parquet(os.path.join(medium_dir, "reading_lines.parquet"))
    expected = sorted((r.file, r.line_no, r.line) for r in L.clean_lines(lines).collect())
    folder = f"{checkpoint_root(spark)}/tests/lines-{uuid.uuid4().hex}"
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        write_line_files(lines, folder, partitions=7)
        back = sorted((r.file, r.line_no, r.line) for r in read_written_line_files(spark, folder).collect())
        plain = read_line_files(spark, folder).groupBy("file").agg(F.max("line_no").alias("n"), F.count("*").alias("c"))
        assert all(r.n == r.c for r in plain.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert back == expected


def test_inferred_scan_of_the_logger_exports(spark, medium_dir):
    from labelwise.plans import logger

    typed = logger.scan_inferred(spark, medium_dir)
    text = logger.scan_strings(spark, medium_dir)
    types = dict(typed.dtypes)
    assert types["date"] == "timestamp_ntz" and types["id"] in ("int", "bigint")
    assert types["Occupancy"] in ("int", "bigint", "string")
    header_copies = text.where("id = 'id'").count()
    assert typed.count() == text.count() - header_copies


def test_logger_file_summary(spark):
    lines = spark.createDataFrame(LOGS, LINE_SCHEMA)
    summary = {
        r.file: (r.lines, r.header_lines, r.blank_lines, r.parsed_lines, r.rejected_lines)
        for r in L.logger_file_summary(lines).collect()
    }
    assert summary == {"f1": (8, 2, 1, 2, 3), "f2": (3, 1, 0, 1, 1)}
