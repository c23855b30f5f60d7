"""The whole pipeline on clean and on odd tables."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_only_remove_documents(spark, data_root, tmp_path, folder):
    tables = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns and 0 < docs.count() <= rows
            rows = docs.count()
    assert docs.select("doc_id").distinct().count() > 0
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_clashing_columns_and_empty_documents_pass_all_stages(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(40).selectExpr(
        "*", "1 as lines_removed", "2 as _kept", "3 as _flags", "4 as _removed", "5 as _quality", "6 as _leaked", "7 as _body"
    )
    for name, some in (("clashing", docs), ("empty", docs.limit(0))):
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, some, small_dir).write.parquet(str(tmp_path / name / str(number)))
            some = spark.read.parquet(str(tmp_path / name / str(number)))
            if number < len(corpus_pipeline.STAGES) - 1:
                assert some.columns == docs.columns
        assert (some.count() == 0) == (name == "empty")
