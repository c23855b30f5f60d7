"""Command-line jobs over raw files: ``python -m labelwise <job> ...``.

* ``knn-holdout TRAIN TEST [--k 5] [--format csv|parquet]``: sizes and
  accuracy of k-NN on two id-first, label-last inputs;
* ``gnb-holdout LAB_FILES [--sep ';'] [--quarantine DIR]``: Gaussian naive
  Bayes hold-out accuracy on raw delimited lab files;
* ``tagged-merge RED WHITE OUT [--column color]``: tag two CSV inputs with
  1 and 0, concatenate them and write one CSV file;
* ``strip-metadata INPUT OUT [--drop id date]``: drop columns and rewrite
  the rest as CSV.

The session comes from ``SparkSession.builder.getOrCreate()``, so the
cluster settings of ``spark-submit`` apply.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.operators.metrics import accuracy_summary
from labelwise.plans.collision import knn_holdout_job
from labelwise.plans.wine import grade_predictions_from_lines
from labelwise.sources.csv import read_csv, write_csv
from labelwise.sources.text_files import read_line_files


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m labelwise", description="Classification jobs over raw files.")
    jobs = parser.add_subparsers(dest="job", required=True)
    knn = jobs.add_parser("knn-holdout", help="k-NN hold-out on two id-first, label-last inputs")
    knn.add_argument("train")
    knn.add_argument("test")
    knn.add_argument("--k", type=int, default=5)
    knn.add_argument("--format", choices=["csv", "parquet"], default="csv")
    gnb = jobs.add_parser("gnb-holdout", help="Gaussian naive Bayes hold-out on raw delimited lab files")
    gnb.add_argument("lab_files")
    gnb.add_argument("--sep", default=";")
    gnb.add_argument("--quarantine", default=None, help="folder for the rejected lines")
    merge = jobs.add_parser("tagged-merge", help="tag two CSV inputs, concatenate and write one CSV file")
    merge.add_argument("red")
    merge.add_argument("white")
    merge.add_argument("out")
    merge.add_argument("--column", default="color")
    strip = jobs.add_parser("strip-metadata", help="drop columns and rewrite the rest as CSV")
    strip.add_argument("input")
    strip.add_argument("out")
    strip.add_argument("--drop", nargs="*", default=["id", "date"])
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one parsed job and return its result rows."""
    if args.job == "knn-holdout":
        return knn_holdout_job(spark, args.train, args.test, args.k, args.format)
    if args.job == "gnb-holdout":
        lines = read_line_files(spark, args.lab_files).withColumn("line_id", F.xxhash64("file", "line_no"))
        return accuracy_summary(grade_predictions_from_lines(spark, lines, args.quarantine, args.sep))
    if args.job == "tagged-merge":
        red = read_csv(spark, args.red, infer=True).withColumn(args.column, F.lit(1))
        white = read_csv(spark, args.white, infer=True).withColumn(args.column, F.lit(0))
        merged = red.union(white)
        write_csv(merged, args.out, single_file=True)
        return spark.read.schema(merged.schema).option("header", True).csv(args.out).groupBy().count()
    if args.job == "strip-metadata":
        rest = read_csv(spark, args.input, infer=True).drop(*args.drop)
        write_csv(rest, args.out)
        return spark.read.schema(rest.schema).option("header", True).csv(args.out).groupBy().count()
    raise ValueError(f"unknown job {args.job}")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and print its result rows as tab-separated text."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"labelwise {args.job}").getOrCreate()
    result = run(spark, args)
    print("\t".join(result.columns))
    for row in result.collect():
        print("\t".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
