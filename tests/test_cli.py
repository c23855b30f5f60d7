"""The command-line jobs on small raw files written by the tests."""

from __future__ import annotations

import os
import uuid

import pytest

from labelwise import cli
from labelwise.session import checkpoint_root


def _folder(spark, name):
    path = f"{checkpoint_root(spark)}/tests/cli-{name}-{uuid.uuid4().hex}"
    os.makedirs(path)
    return path


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_knn_holdout_on_csv_files(spark, capsys):
    # Made-up keyed examples with a date column the job drops.
    train = _folder(spark, "train")
    test = _folder(spark, "test")
    _write(train, "part.csv", "id,date,a,b,label\n1,2026-01-01,0,0,0\n2,2026-01-01,1,0,0\n3,2026-01-01,5,5,1\n4,2026-01-01,6,5,1\n")
    _write(test, "part.csv", "id,date,a,b,label\n10,2026-01-02,0.5,0,0\n11,2026-01-02,5.5,5,1\n12,2026-01-02,5,6,0\n")
    assert cli.main(["knn-holdout", train, test, "--k", "1"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert out[0].split("\t") == ["train_rows", "test_rows", "correct", "accuracy"]
    assert out[1].split("\t")[:3] == ["4", "3", "2"]


def test_knn_holdout_needs_both_inputs():
    with pytest.raises(SystemExit):
        cli.main(["knn-holdout", "only-one"])


def test_gnb_holdout_on_raw_lab_files(spark, capsys):
    # Made-up lab files: a header, a repeated header, a bad line and enough rows for both sides.
    folder = _folder(spark, "lab")
    header = '"x";"y";"grade"'
    rows = [f"{i % 7}.5;{(i * 3) % 11};{5 + i % 2}" for i in range(60)]
    _write(folder, "a.csv", "\n".join([header, *rows[:30], header, "1;NA;5"]) + "\n")
    _write(folder, "b.csv", "\r\n".join([header, *rows[30:]]) + "\r\n")
    quarantine = os.path.join(folder + "-q")
    assert cli.main(["gnb-holdout", folder, "--quarantine", quarantine]) == 0
    out = capsys.readouterr().out.splitlines()
    test_rows, correct = (int(v) for v in out[1].split("\t")[:2])
    assert 0 < test_rows < 60 and 0 <= correct <= test_rows
    assert spark.read.parquet(quarantine).count() == 1


def test_tagged_merge_and_strip_metadata(spark, capsys):
    # Made-up measurement files.
    red = _folder(spark, "red")
    white = _folder(spark, "white")
    _write(red, "r.csv", "id,date,v\n1,2026-01-01,0.5\n2,2026-01-01,1.5\n")
    _write(white, "w.csv", "id,date,v\n3,2026-01-02,2.5\n")
    out_dir = f"{red}-merged"
    assert cli.main(["tagged-merge", red, white, out_dir]) == 0
    assert capsys.readouterr().out.splitlines()[1] == "3"
    parts = [f for f in os.listdir(out_dir) if f.startswith("part-")]
    assert len(parts) == 1
    stripped = f"{red}-stripped"
    assert cli.main(["strip-metadata", out_dir, stripped]) == 0
    assert spark.read.option("header", True).csv(stripped).columns == ["v", "color"]
