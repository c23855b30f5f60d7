"""Raw text files to and from a lines table (file, line_no, line).

Reading keeps Spark's parallel split of large files: every split is read by
its own task, and line numbers are rebuilt from the splits' positions.  Each
line is numbered within its split by a window over that split only, the
lines of every split are counted, and a running sum over the few splits of
a file gives each split's offset.  No file, however large, is read or
numbered by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelwise.functions.text import strip_cr


def _number_lines(raw: DataFrame) -> DataFrame:
    """Line numbers for rows of (file, part, block, position, line), in (part, block, position) order per file."""
    in_block = raw.withColumn(
        "in_block", F.row_number().over(Window.partitionBy("part", "block").orderBy("position"))
    )
    sizes = raw.groupBy("file", "part", "block").agg(F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file").orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "file", "part", "block", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("offset")
    )
    numbered = in_block.join(offsets, ["file", "part", "block"])
    return numbered.select("file", (F.col("offset") + F.col("in_block")).cast("int").alias("line_no"), "line")


def _split_rows(reader_df: DataFrame, file_col) -> DataFrame:
    return reader_df.select(
        file_col.alias("file"),
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_no, line) for every line of the text files under ``path``; line_no starts at 1.

    Line ends (LF or CRLF) are not part of the line; empty lines are kept.
    """
    raw = spark.read.text(path)
    return _number_lines(_split_rows(raw, F.col("_metadata.file_path")))


def write_line_files(lines: DataFrame, path: str, partitions: int | None = None, one_file_each: bool = False) -> str:
    """Write a lines table as text, one folder per ``file`` value, lines in order; replaces ``path``.

    Rows are range-partitioned on (file, line_no), so a file's lines stay in
    order across the part files of its folder (part files sort in line
    order), and a file holding most lines is still written by several tasks.
    With ``one_file_each`` every folder holds exactly one file, written by one task.
    """
    laid = lines.select("file", "line_no", "line")
    if one_file_each:
        laid = laid.repartition("file")
    else:
        laid = laid.repartitionByRange(partitions or max(1, lines.sparkSession.sparkContext.defaultParallelism), "file", "line_no")
    writer = laid.sortWithinPartitions("file", "line_no").select("file", "line").write
    writer.mode("overwrite").option("lineSep", "\n").partitionBy("file").text(path)
    return path


def read_written_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder made by ``write_line_files`` as (file, line_no, line)."""
    raw = spark.read.schema("value string, file string").option("lineSep", "\n").text(path)
    return _number_lines(_split_rows(raw, F.col("file"))).withColumn("line", strip_cr("line"))
