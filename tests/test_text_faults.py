"""Malformed and unusual text: made-up lines and values that once lost characters or stopped a job."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from labelwise.functions.text import DECIMAL_PATTERN, split_csv_fields, strip_cr
from labelwise.operators.merge import merge_batch
from labelwise.sources.csv import read_csv, write_csv


def test_csv_fields_keep_all_text(spark):
    long = "x" * 100_000
    cases = {
        '"17"x,2': ['"17"x', "2"],
        f'"{long}",1': [long, "1"],
        '"a ""b"", c",,': ['a "b", c', "", ""],
        '"open,1': ['"open', "1"],
        "": [""],
        '"",""""': ["", '"'],
    }
    rows = spark.createDataFrame([(line,) for line in cases], "line string")
    found = rows.select("line", split_csv_fields("line").alias("fields")).collect()
    assert {r["line"]: r["fields"] for r in found} == cases


def test_line_ends_inside_fields_count_as_text(spark):
    rows = spark.createDataFrame([("2\r\r",), ("2\u0085",), ("2 ",), ("2\r",), ("2",)], "t string")
    found = rows.select(F.col("t").rlike(DECIMAL_PATTERN).alias("number"), strip_cr("t").alias("cut")).collect()
    assert [r.number for r in found] == [False, False, False, False, True]
    assert [r.cut for r in found] == ["2\r", "2\u0085", "2 ", "2", "2"]


def test_csv_files_give_back_every_value(spark, tmp_path):
    values = [" a ", "", None, 'say "hi"', "back\\slash\\", 'mix \\" of', "a,b", "\ttab", "é"]
    rows = spark.createDataFrame(list(enumerate(values)), "id int, t string")
    write_csv(rows, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), schema=rows.schema).collect()
    assert {r.id: r.t for r in back} == dict(enumerate(values))


def test_unreadable_partition_is_not_overwritten(spark, tmp_path):
    folder = tmp_path / "table" / "day=1"
    folder.mkdir(parents=True)
    (folder / "part-0.parquet").write_text("not a Parquet file, made up for this test")
    batch = spark.createDataFrame([(1, 1)], "id int, day int")
    with pytest.raises(Py4JJavaError):
        merge_batch(spark, str(tmp_path / "table"), batch, "id", "day")
    assert (folder / "part-0.parquet").exists()
