"""Shards depend on the key alone and few records move."""

from __future__ import annotations

from zlib import crc32

import pytest
from pyspark.sql import functions as F

from labelwise.llm.numbering import number_within
from labelwise.llm.sharding import assign_shards, shard_manifest


def test_growth_moves_rows_into_the_new_shard_only(spark):
    texts = ["", None, "é", "long " * 50]
    rows = [(i if i % 50 else None, texts[i % 4]) for i in range(2000)] + [(7, "same")] * 5
    found = shard_manifest(spark.createDataFrame(rows, "id long, text string"), "id", "text", [1.0] * 8).collect()
    assert len(found) == len(rows)
    assert all(r.grown_shard in (r.shard, 8) for r in found)
    assert 0.05 < sum(r.grown_shard == 8 for r in found) / len(found) < 0.18
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in found if r.id == 7}) == 1
    by_size = {len((t or "").encode()) + 1: crc32((t or "").encode()) for t in [*texts, "same"]}
    assert all(by_size[r.size] == r.text_crc32 for r in found)


def test_shares_follow_weights(spark):
    found = assign_shards(spark.range(20_000), "id", [1.0, 3.0]).groupBy("shard").count().collect()
    assert {r["shard"]: r["count"] for r in found}[1] / 20_000 == pytest.approx(0.75, abs=0.02)
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), "id", [1.0, 0.0])


def test_numbers_have_no_gaps_in_a_group_of_many_blocks(spark):
    rows = spark.range(0, 5000, 1, 7).select(F.when(F.col("id") % 3 > 0, 1).alias("g"))
    found = number_within(rows, "g", "n", block_rows=100).collect()
    for group in (1, None):
        numbers = sorted(r.n for r in found if r.g == group)
        assert numbers == list(range(len(numbers))) and numbers
