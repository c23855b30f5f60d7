"""Wall-clock time handling does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from labelwise.functions.times import hour_start, seconds_between
from labelwise.operators.readings import late_readings
from labelwise.sources import lines as L


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_seconds_and_hours_across_a_daylight_saving_gap(new_york):
    df = new_york.createDataFrame(
        [(dt.datetime(2026, 3, 8, 1, 30), dt.datetime(2026, 3, 8, 3, 30, 0, 500000))], "a timestamp_ntz, b timestamp_ntz"
    )
    row = df.select(seconds_between("a", "b").alias("s"), hour_start("b").alias("h")).first()
    assert row.s == 7200
    assert row.h == dt.datetime(2026, 3, 8, 3, 0)


def test_late_readings_in_another_time_zone(new_york):
    rows = [(1, dt.datetime(2026, 3, 8, 3, 40), "r"), (2, dt.datetime(2026, 3, 8, 1, 50), "r")]
    df = new_york.createDataFrame(rows, "id long, date timestamp_ntz, room string")
    (late,) = late_readings(df).collect()
    assert (late.id, late.lag_seconds) == (2, 6600)


def test_parsed_times_keep_the_wall_clock(new_york):
    header = '"id","date","Temperature","Humidity","Light","CO2","HumidityRatio","Occupancy"'
    lines = new_york.createDataFrame(
        [(1, "f", 1, header), (2, "f", 2, '"1","2026-03-08 02:30:00",1,2,3,4,5,0')],
        "line_id long, file string, line_no int, line string",
    )
    (row,) = L.parse_logger_lines(lines).collect()
    assert row.date == dt.datetime(2026, 3, 8, 2, 30)


def test_utc_instants_round_trip_the_wall_clock(new_york):
    from labelwise.functions.times import as_utc_instant, from_utc_instant

    df = new_york.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30, 5),)], "d timestamp_ntz")
    row = df.select(from_utc_instant(as_utc_instant("d")).alias("back")).first()
    assert row.back == dt.datetime(2026, 3, 8, 2, 30, 5)
