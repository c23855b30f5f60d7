"""Comma-separated files: scans and sinks.

Sinks always replace the target folder's contents, never append, and write
a header line in every part file.  Doubles are written with Java's shortest
round-trip representation, so reading a file back with the same schema gives
the same doubles.  Nulls are written as empty fields and empty text as ``""``;
edge spaces, quotes, commas, backslashes and line breaks come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
#: What an empty unquoted field stands for while reading, so that quoted empty text is not taken for null.
NO_TEXT = "\x00"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as comma-separated files with a header into ``path``, replacing what was there.

    ``single_file`` writes exactly one part file; one task then writes every
    row, so keep it for outputs a person or a single-file consumer needs.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("sep", ",")
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .option("timestampFormat", TIMESTAMP_TEXT)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    infer: bool = False,
    sep: str = ",",
    line_breaks: bool = False,
) -> DataFrame:
    """Read comma-separated files with a header.

    ``line_breaks`` reads text that holds line breaks, one task per file; without
    it, large files are split over tasks and such text raises.

    With ``schema`` the columns get those types; with ``infer`` the types are
    inferred in an extra pass; otherwise every column is text.  A line with
    more fields than the header, or a value that does not fit its type,
    raises instead of being cut or nulled silently.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("nullValue", NO_TEXT)
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .option("timestampFormat", TIMESTAMP_TEXT)
    )
    if line_breaks:
        reader = reader.option("multiLine", True).option("lineSep", "\n")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
