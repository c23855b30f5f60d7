"""Hash splits, samples and size caps."""

from __future__ import annotations

import duckdb
import pytest

from labelwise.functions.hashing import hash_fold, hash_unit
from labelwise.operators.split import add_split, first_rows, hash_sample, sequential_holdout, split_sizes
from labelwise.plans import duckdb_sql


def test_hash_unit_matches_duckdb(spark):
    ids = [0, 1, 42, 123456789012345, -7]
    got = {r.id: r.u for r in spark.createDataFrame([(i,) for i in ids], "id long").select("id", hash_unit("id").alias("u")).collect()}
    con = duckdb.connect()
    for i in ids:
        ((expected,),) = con.sql(f"SELECT {duckdb_sql.hash_unit(str(i))}").fetchall()
        assert got[i] == pytest.approx(expected, abs=0)
        assert 0.0 <= got[i] < 1.0


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "key")
    one = {r.key: r.split for r in add_split(df.coalesce(1), "key").collect()}
    many = {r.key: r.split for r in add_split(df.repartition(13), "key").collect()}
    assert one == many
    share = sum(1 for v in one.values() if v == "train") / len(one)
    assert 0.65 < share < 0.75


def test_copies_share_a_side(spark):
    df = spark.createDataFrame([(7, "a"), (7, "a"), (8, "b")], "key long, v string")
    sides = add_split(df, "key").collect()
    assert sides[0].split == sides[1].split


def test_split_sizes_list_both_sides_even_when_empty(spark):
    df = spark.createDataFrame([("train",), ("train",)], "split string")
    assert {(r.split, r.n) for r in split_sizes(df).collect()} == {("train", 2), ("test", 0)}


def test_folds_cover_every_row_once(spark):
    df = spark.range(500).select(hash_fold("id", 5).alias("fold"))
    counts = {r.fold: r["count"] for r in df.groupBy("fold").count().collect()}
    assert set(counts) == {0, 1, 2, 3, 4} and sum(counts.values()) == 500


def test_hash_sample_is_a_subset_of_about_the_right_size(spark):
    df = spark.range(10_000)
    kept = hash_sample(df, "id", 0.3, 5)
    n = kept.count()
    assert abs(n - 3000) < 4 * (10_000 * 0.3 * 0.7) ** 0.5
    assert kept.distinct().count() == n


def test_first_rows_and_sequential_holdout(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(100, 0, -1)], "id long, label int").repartition(5)
    assert [r.id for r in first_rows(df, "id", 3).collect()] == [1, 2, 3]
    held = sequential_holdout(df, "id", cap=30)
    rows = sorted((r.id, r.split) for r in held.collect())
    assert [i for i, s in rows if s == "train"] == list(range(1, 31))
    assert [i for i, s in rows if s == "test"] == list(range(31, 38))


def test_first_rows_with_ties_nulls_and_many_partitions(spark):
    ids = [None] * 3 + [7] * 50 + list(range(100, 5000)) + [10**15]
    df = spark.createDataFrame([(i,) for i in reversed(ids)], "id long").repartition(40)
    for n in (0, 2, 20, 53, 60, 3000, len(ids), 10_000):
        assert [r.id for r in first_rows(df, "id", n).collect()] == ids[:n]
    assert first_rows(df.limit(0), "id", 5).count() == 0
