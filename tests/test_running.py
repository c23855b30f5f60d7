"""Running aggregates, gaps, spells and distributions on small rows, with groups that span many blocks."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from labelwise.operators.distributions import drift, separation
from labelwise.operators.readings import fill_gaps, most_at_once_by_day, periods_in_use, spells
from labelwise.operators.running import running


@pytest.mark.parametrize("with_row", [True, False])
def test_a_large_group_spans_blocks_and_keeps_its_running_values(spark, with_row):
    draw = random.Random(3)
    rows = [("hot" if i % 3 else draw.choice(["a", "b", None]), i * i * 10**6, draw.choice([None, 1, 2, 5])) for i in range(300)]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, at long, v long")
    kinds = {"total": ("sum", "v"), "top": ("max", "v"), "latest": ("last", "v")}
    found = {r["at"]: (r.total, r.top, r.latest) for r in running(df, ["g"], ["at"], kinds, with_row=with_row, blocks=13).collect()}
    seen: dict = defaultdict(list)
    for g, at, v in sorted(rows, key=lambda r: r[1]):
        values = [x for x in seen[g] + [v] * with_row if x is not None]
        assert found[at] == ((sum(values), max(values), values[-1]) if values else (None,) * 3)
        seen[g].append(v)


def readings_frame(spark, rows):
    return spark.createDataFrame(rows, "id long, date timestamp_ntz, room string, x double, occupancy int")


def test_gaps_take_the_latest_earlier_value_whatever_the_arrival(spark):
    import datetime as dt

    at = lambda minute: dt.datetime(2026, 5, 1, 8, minute)
    rows = [(9, at(1), "r", 1.0, 1), (2, at(2), "r", None, 1), (5, at(2), "r", 3.0, None), (1, at(3), "r", None, 0), (7, at(0), "r", None, 1), (4, at(3), "s", None, 1)]
    df = readings_frame(spark, rows + rows[:2])
    filled = fill_gaps(df, ["x"])
    assert {r.id: r.x for r in filled.collect()} == {9: 1.0, 2: 1.0, 5: 3.0, 1: 3.0, 7: None, 4: None}
    assert sorted(fill_gaps(filled, ["x"]).collect(), key=str) == sorted(filled.collect(), key=str)


def test_a_spell_over_many_blocks_is_one_row(spark):
    df = spark.range(1000).selectExpr(
        "id", "timestamp_ntz'2026-05-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id) as date", "'hot' as room",
        "case when id in (3, 900) then 0 when id % 7 = 0 then null else 1 end as occupancy",
    )
    found = sorted((r.first_id, r.readings, r.ended.minute) for r in spells(df, "occupancy").collect())
    labelled = [i for i in range(1000) if i % 7 and i not in (3, 900)]
    assert found == [(1, 2, 0), (4, sum(3 < i < 900 for i in labelled), 14), (901, sum(i > 900 for i in labelled), 16)]


def test_separation_counts_every_pair_and_halves_ties(spark):
    draw = random.Random(5)
    rows = [("m", float(draw.randint(0, 9)), draw.randint(0, 1)) for _ in range(200)] + [("one label", 1.0, 1)]
    found = {r.measure: r.auc for r in separation(spark.createDataFrame(rows, "measure string, value double, label int"), "label").collect()}
    ones, zeros = ([v for m, v, y in rows if m == "m" and y == label] for label in (1, 0))
    won = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
    assert found == {"m": pytest.approx(won / len(ones) / len(zeros)), "one label": None}


def test_drift_is_the_greatest_gap_between_the_distributions(spark):
    draw = random.Random(6)
    sides = {None: [draw.gauss(0, 1) for _ in range(40)], 1: [round(draw.gauss(1, 1), 1) for _ in range(30)], 2: [99.0, 99.0]}
    sides[3] = list(sides[None])
    rows = [("m", v, p) for p, values in sides.items() for v in values] + [("no baseline", 1.0, 1)]
    found = {(r.measure, r.p): (r.n, r.drift) for r in drift(spark.createDataFrame(rows, "measure string, value double, p int"), "p").collect()}
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    for p in (1, 2, 3):
        points = sides[None] + sides[p]
        expected = max(abs(share(sides[None], x) - share(sides[p], x)) for x in points)
        assert found["m", p] == (len(sides[p]), pytest.approx(expected))
    assert found["m", 2][1] == 1 and found["m", 3][1] == 0 and found["no baseline", 1] == (1, None)


def test_rooms_in_use_at_once(spark):
    import datetime as dt

    at = lambda day, hour, minute=0: dt.datetime(2026, 5, day, hour, minute)
    rows = [  # room a from 8:00 to 9:30, b from 9:00 to 9:10, c over midnight for an hour at most
        (1, at(1, 8), "a", None, 1), (2, at(1, 8, 30), "a", None, 1), (3, at(1, 8, 30), "a", None, 1), (4, at(1, 9, 30), "a", None, 0),
        (9, at(1, 9), "b", None, 1), (5, at(1, 9, 5), "b", None, None), (6, at(1, 9, 10), "b", None, 0),
        (7, at(1, 23, 30), "c", None, 1), (8, at(3, 5), "c", None, 0), (10, at(4, 23), "a", None, 1),
    ]
    df = readings_frame(spark, rows[::-1] + rows[:3])
    found = [tuple(r) for r in most_at_once_by_day(periods_in_use(df, "occupancy")).orderBy("day").collect()]
    day = lambda d: dt.date(2026, 5, d)
    assert found == [(day(1), 2, at(1, 9), 7800.0), (day(2), 1, at(2, 0), 1800.0), (day(4), 1, at(4, 23), 3600.0)]
