import datetime as dt

from pyspark.sql import functions as F

from carpulse.functions import (
    color_indicator,
    event_id,
    expected_gear,
    parse_event_time,
    uniform_int,
    utc_date,
)
from tests.helpers import expected_gear as py_expected_gear
from tests.helpers import parse_time


def test_expected_gear_rounds_half_away_from_zero(spark):
    speeds = [None, -1, -15, 0, 14, 15, 44, 45, 120, 134, 135, 136, 165, 200, 255, 2147483647]
    df = spark.createDataFrame([(s,) for s in speeds], "speed int")
    got = [r[0] for r in df.select(expected_gear("speed")).collect()]
    assert got == [py_expected_gear(s) for s in speeds]
    assert got[speeds.index(135)] == 5
    assert got[speeds.index(14)] == 0
    assert got[speeds.index(255)] == 9


def test_parse_event_time_accepts_only_dates_and_date_times(spark):
    texts = [
        "2026-03-02 10:00:00", "2026-03-02T10:00:00", "2026-03-02 10:00:00.250", "  2026-03-02 10:00:00",
        "2026-03-02 10:00:00  ", "2026-03-02", "n/a", "", "31/02/2026 10:00", "2026-13-01 00:00:00",
        "2026-02-30 00:00:00", "2026", "2026-3-2 1:0:0", "2026-03-02 10:00", None, "2026-03-02 25:00:00",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [parse_time(t) for t in texts]
    assert got[0] == dt.datetime(2026, 3, 2, 10, 0, 0)
    assert got[5] == dt.datetime(2026, 3, 2)


def test_parse_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2026-03-02 23:30:00",)], "t string")
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = df.select(F.unix_seconds(parse_event_time("t")).alias("s"), utc_date(parse_event_time("t")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert r["s"] == int(dt.datetime(2026, 3, 2, 23, 30, tzinfo=dt.timezone.utc).timestamp())
    assert r["d"] == dt.date(2026, 3, 2)


def test_color_indicator_lowercases_without_trimming(spark):
    names = ["Black", "BLACK", "black ", "Pearl White", "white ", "White", None, "Weiß"]
    df = spark.createDataFrame([(n,) for n in names], "color_name string")
    got = [tuple(r) for r in df.select(color_indicator("black"), color_indicator("white")).collect()]
    assert got == [(1, 0), (1, 0), (0, 0), (0, 0), (0, 0), (0, 1), (0, 0), (0, 0)]


def test_uniform_int_is_in_range_and_reproducible(spark):
    df = spark.range(20000)
    a = df.select(uniform_int(0, 200, "id", seed=3, field="speed").alias("v"))
    vals = [r.v for r in a.collect()]
    assert min(vals) == 0 and max(vals) == 200
    b = df.repartition(7).select("id", uniform_int(0, 200, "id", seed=3, field="speed").alias("v"))
    assert sorted(vals) == sorted(r.v for r in b.collect())


def test_event_id_layout(spark):
    df = spark.range(1000).select(event_id("id").alias("e"))
    ids = [r.e for r in df.collect()]
    assert len(set(ids)) == 1000
    assert all(len(i) == 36 and [len(p) for p in i.split("-")] == [8, 4, 4, 4, 12] for i in ids)
    assert all(c in "0123456789abcdef-" for i in ids for c in i)
