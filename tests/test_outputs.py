"""Jobs that write: CSV round trips, the curated merge, streaming restarts and late readings."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from labelwise.operators.gaussian import fit_gaussian
from labelwise.operators.merge import merge_batch
from labelwise.operators.readings import late_readings
from labelwise.operators.selection import select_features
from labelwise.plans import collision, exports, wine
from labelwise.session import checkpoint_root
from labelwise.sources.csv import read_csv, write_csv
from labelwise.streaming import readings as streams
from labelwise.streaming import weather as weather_streams


def _fresh(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def test_csv_round_trip_keeps_every_value(spark):
    rows = [
        (1, dt.datetime(2026, 3, 2, 0, 11, 3), "hq-1.01", 0.1 + 0.2, None, 1e-300, 0),
        (1, dt.datetime(2026, 3, 2, 0, 11, 3), "hq-1.01", 0.1 + 0.2, None, 1e-300, 0),
        (2, dt.datetime(2026, 6, 29, 23, 59, 59), None, -0.0041, 123456789.125, 5e300, None),
    ]
    df = spark.createDataFrame(rows, "id long, date timestamp_ntz, room string, a double, b double, c double, occ int")
    path = _fresh(spark, "csv")
    write_csv(df, path)
    back = read_csv(spark, path, schema=df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    write_csv(df.limit(1), path)
    assert read_csv(spark, path, schema=df.schema).count() == 1


def test_single_file_sink_writes_one_part(spark, small_dir):
    path = _fresh(spark, "merged")
    merged = wine.tagged_merge(spark, small_dir, path)
    assert len(glob.glob(os.path.join(path, "part-*.csv"))) == 1
    assert merged.count() == wine.tag_colour(spark, small_dir).count()


def test_strip_metadata_ignores_absent_columns(spark, small_dir):
    out = exports.strip_metadata(spark, small_dir, _fresh(spark, "strip"), drop=("id", "date", "no_such_column"))
    assert out.columns == ["room", "temperature", "humidity", "light", "co2", "humidity_ratio", "occupancy"]


def test_merge_is_idempotent_and_replaces_by_key(spark):
    schema = "id long, day date, v double"
    batch1 = spark.createDataFrame([(1, dt.date(2026, 1, 1), 1.0), (1, dt.date(2026, 1, 1), 1.0), (2, dt.date(2026, 1, 1), 2.0)], schema)
    batch2 = spark.createDataFrame([(3, dt.date(2026, 1, 2), 3.0)], schema)
    path = _fresh(spark, "merge")
    merge_batch(spark, path, batch1, "id", "day")
    merge_batch(spark, path, batch2, "id", "day")
    first = sorted(spark.read.parquet(path).select("id", "v").collect())
    assert first == [(1, 1.0), (2, 2.0), (3, 3.0)]
    merge_batch(spark, path, batch1, "id", "day")
    assert sorted(spark.read.parquet(path).select("id", "v").collect()) == first
    changed = spark.createDataFrame([(2, dt.date(2026, 1, 1), 20.0), (4, dt.date(2026, 1, 1), 4.0)], schema)
    merge_batch(spark, path, changed, "id", "day")
    assert sorted(spark.read.parquet(path).select("id", "v").collect()) == [(1, 1.0), (2, 20.0), (3, 3.0), (4, 4.0)]


def test_merge_rejects_a_batch_spanning_partitions(spark):
    schema = "id long, day date, v double"
    mixed = spark.createDataFrame([(1, dt.date(2026, 1, 1), 1.0), (2, dt.date(2026, 1, 2), 2.0)], schema)
    with pytest.raises(ValueError):
        merge_batch(spark, _fresh(spark, "merge"), mixed, "id", "day")


def test_incremental_merge_resumes_after_a_stop(spark, small_dir):
    path = _fresh(spark, "curated")
    full = sorted(exports.incremental_merge(spark, small_dir, _fresh(spark, "curated")).collect(), key=str)
    days = sorted({r.date.date() for r in full})
    # Made-up stop: only the first three days were loaded before it.
    source = spark.read.parquet(os.path.join(small_dir, "room_readings.parquet")).withColumn("day", F.to_date("date"))
    for day in days[:3]:
        merge_batch(spark, path, source.where(F.col("day") == F.lit(day)), "id", "day", day, False)
    resumed = exports.incremental_merge(spark, small_dir, path)
    assert sorted(resumed.collect(), key=str) == full


def test_incremental_merge_reload_leaves_table_unchanged(spark, small_dir):
    path = _fresh(spark, "curated")
    first = exports.incremental_merge(spark, small_dir, path)
    before = sorted(first.collect(), key=str)
    assert first.select("id").distinct().count() == len(before)
    day = first.select(F.to_date("date")).first()[0]
    again = exports.incremental_merge(spark, small_dir, path, reload_days=[day])
    assert sorted(again.collect(), key=str) == before


@pytest.mark.parametrize(
    "job,keys",
    [
        (streams.dedup_to_table, ["id"]),
        (streams.hourly_occupancy, ["room", "hour"]),
        (streams.gaussian_fit_stream, ["label", "feature"]),
        (streams.occupancy_daily_accuracy, ["day"]),
        (weather_streams.categorical_counts_stream, ["label", "feature", "value"]),
    ],
)
def test_streams_restart_without_repeating_rows(spark, small_dir, job, keys):
    work = _fresh(spark, "stream")
    first = sorted(job(spark, small_dir, work).collect(), key=str)
    second = job(spark, small_dir, work)
    assert sorted(second.collect(), key=str) == first
    assert second.select(*keys).distinct().count() == len(first)


def test_late_readings_do_not_depend_on_blocks(spark):
    # Made-up readings: one hot room with most rows, arrival order by id.
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(400):
        room = "hot" if i % 5 else f"r{i % 3}"
        minutes = i * 3 - (200 if i % 37 == 0 else 0)
        rows.append((i, base + dt.timedelta(minutes=minutes), room))
    rows.append((41, base + dt.timedelta(minutes=41 * 3), "hot" if 41 % 5 else "r2"))
    df = spark.createDataFrame(rows, "id long, date timestamp_ntz, room string")
    # One id far beyond all others must not push the rest into one block.
    df = df.union(spark.createDataFrame([(10**15, base, "far")], df.schema))
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    for blocks in ("1", "23"):
        spark.conf.set("spark.sql.shuffle.partitions", blocks)
        found.append(sorted(late_readings(df).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and len(found[0]) > 0


def test_watermarked_hours_equal_batch_counts_for_closed_hours(spark, small_dir):
    out = streams.hourly_occupancy_watermarked(spark, small_dir, _fresh(spark, "stream-wm")).collect()
    batch = {
        (r.room, r.hour): (r.readings, r.occupied)
        for r in streams.hourly_occupancy(spark, small_dir, _fresh(spark, "stream-h")).collect()
    }
    assert out
    for r in out:
        assert batch[(r.room, r.hour)] == (r.readings, r.occupied)


def test_reading_csv_rejects_lines_longer_than_the_header(spark):
    folder = _fresh(spark, "raw-csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write("a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception):
        read_csv(spark, folder).collect()


@pytest.mark.parametrize(
    "job,batch_sql",
    [
        (streams.dedup_to_table, streams.DEDUP_SQL),
        (streams.hourly_occupancy, streams.HOURLY_OCCUPANCY_SQL),
        (streams.gaussian_fit_stream, streams.GAUSSIAN_FIT_SQL),
        (streams.occupancy_scoring, streams.OCCUPANCY_SCORING_SQL),
        (streams.occupancy_daily_accuracy, streams.DAILY_ACCURACY_SQL),
        (weather_streams.categorical_counts_stream, weather_streams.CATEGORICAL_COUNTS_SQL),
    ],
)
def test_streams_over_several_deliveries_and_a_restart(spark, small_dir, job, batch_sql):
    from compare import check, duckdb_over

    table = "weather_days" if job is weather_streams.categorical_counts_stream else "room_readings"
    readings = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
    # Deliveries cut by row position, so copies of a reading can land in different files.
    slot = F.monotonically_increasing_id() % 3
    deliveries = _fresh(spark, "deliveries")
    work = _fresh(spark, "stream-work")
    readings.where(slot == 0).repartition(2).write.parquet(deliveries)
    job(spark, small_dir, work, deliveries=deliveries, files_per_batch=1).collect()
    readings.where(slot > 0).repartition(3).write.mode("append").parquet(deliveries)
    result = job(spark, small_dir, work, deliveries=deliveries, files_per_batch=1)
    check(result, duckdb_over(small_dir), batch_sql, job.__name__)
    commits = os.listdir(os.path.join(work, "checkpoint", "commits"))
    assert len([c for c in commits if c.isdigit()]) >= 3


def test_csv_keeps_line_breaks_in_text(spark):
    texts = ["two\nlines", "carriage\r\nreturn", "\n", 'quoted "word"\nand, comma', "plain", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(2)
    back = read_csv(spark, write_csv(df, _fresh(spark, "csv-lines")), schema=df.schema, line_breaks=True)
    assert dict(map(tuple, back.collect())) == dict(enumerate(texts))


def test_knn_predictions_are_kept_in_id_order(spark, small_dir):
    path = _fresh(spark, "predictions")
    train, test = (spark.read.parquet(f"{small_dir}/collision_{side}.parquet") for side in ("train", "test"))
    summary = collision.knn_holdout_tables(spark, train, test, predictions_path=path).first()
    files = sorted(glob.glob(os.path.join(path, "part-*.parquet")))
    ids = [i for file in files for i in pq.read_table(file)["id"].to_pylist()]
    assert ids == sorted(ids) and len(ids) == summary.test_rows > 0


def test_lab_holdout_writes_one_file_per_file_and_a_quarantine_table(spark, small_dir):
    work = _fresh(spark, "lab")
    wine.gnb_holdout(spark, small_dir, work)
    lines = spark.read.parquet(f"{small_dir}/wine_lines.parquet")
    folders = [f for f in os.listdir(f"{work}/files") if f.startswith("file=")]
    assert len(folders) == lines.select("file").distinct().count()
    assert all(len(glob.glob(os.path.join(glob.escape(f"{work}/files/{f}"), "part-*"))) == 1 for f in folders)
    rejected = spark.read.parquet(f"{work}/quarantine")
    assert sorted(rejected.collect()) == sorted(wine.quarantine(spark, small_dir).collect()) and rejected.count() > 0


def test_selection_equals_separate_fits(spark, small_dir):
    train = wine.tag_colour(spark, small_dir).dropna().select("alcohol", "ph", "density", "quality")
    found = select_features(train, train, ["ph", "density", "alcohol"], "quality").collect()
    chosen = []
    for row in found:
        right = {}
        for f in [f for f in ("ph", "density", "alcohol") if f not in chosen]:
            right[f] = fit_gaussian(train, [*chosen, f], "quality").predict(train).where("prediction = quality").count()
        best = max(right, key=right.get)
        assert (row.feature, row.correct) == (best, right[best])
        chosen.append(best)
    assert len(chosen) == 3


@pytest.mark.parametrize(
    "job",
    [
        weather_streams.categorical_counts_stream,
        streams.gaussian_fit_stream,
        streams.occupancy_daily_accuracy,
        streams.occupancy_scoring,
        streams.dedup_to_table,
        streams.hourly_occupancy,
        streams.hourly_occupancy_watermarked,
    ],
)
def test_streams_read_tables_stored_as_folders(spark, small_dir, job):
    folder = _fresh(spark, "tables")
    for table in ("room_readings", "weather_days"):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        rows.repartition(3).write.parquet(f"{folder}/{table}.parquet")
    found, expected = (job(spark, tables) for tables in (folder, small_dir))
    key = [c for c in expected.columns if dict(expected.dtypes)[c] != "double"]
    assert sorted(map(str, found.select(key).collect())) == sorted(map(str, expected.select(key).collect()))
    assert found.count() > 0
