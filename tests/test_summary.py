import datetime as dt
from collections import defaultdict

from carpulse.operators.dedupe import first_delivery
from carpulse.operators.summary import by_color, color_counts, summarize_alerts, summarize_days, summarize_windows, with_event_time
from carpulse.schemas import ENRICHED
from carpulse.sources.messages import decode_json
from tests.helpers import parse_time, summary


def alerts(spark, root):
    return decode_json(spark.read.parquet(f"{root}/alert_messages.parquet"), ENRICHED)


def windows_of(t, length, slide):
    epoch = dt.datetime(1970, 1, 1)
    s = int((t - epoch).total_seconds() * 1_000_000)
    length_us, slide_us = length * 60_000_000, slide * 60_000_000
    last = s - s % slide_us
    starts = range(last, s - length_us, -slide_us)
    return [epoch + dt.timedelta(microseconds=x) for x in starts]


def brute_windows(rows, length, slide):
    groups = defaultdict(list)
    for r in rows:
        t = parse_time(r["event_time"])
        if t is None:
            continue
        for start in windows_of(t, length, slide):
            groups[start].append(r)
    return {k: summary(v) for k, v in groups.items()}


def test_tumbling_and_sliding_windows(spark, small):
    a = alerts(spark, small)
    rows = [r.asDict() for r in a.collect()]
    timed = with_event_time(a, delay=None)
    for slide, expect in ((None, brute_windows(rows, 15, 15)), ("1 minute", brute_windows(rows, 15, 1))):
        got = summarize_windows(timed, "15 minutes", slide).collect()
        assert {r.window_start: tuple(r)[2:] for r in got} == expect
        assert all(r.window_end - r.window_start == dt.timedelta(minutes=15) for r in got)


def test_daily_summary(spark, small):
    a = alerts(spark, small)
    rows = [r.asDict() for r in a.collect()]
    expect = defaultdict(list)
    for r in rows:
        t = parse_time(r["event_time"])
        if t is not None:
            expect[t.date()].append(r)
    got = summarize_days(with_event_time(a, delay=None)).collect()
    assert {r.event_date: tuple(r)[1:] for r in got} == {k: summary(v) for k, v in expect.items()}


def test_global_summary_and_colors(spark, odd):
    a = alerts(spark, odd)
    rows = [r.asDict() for r in a.collect()]
    assert tuple(summarize_alerts(a).first()) == summary(rows)
    counts = {r.color: r.alerts for r in color_counts(a, ["black", "white", "silver", "pink"]).collect()}
    assert counts == {c: sum(1 for r in rows if (r["color_name"] or "").lower() == c and r["color_name"] is not None)
                      for c in ["black", "white", "silver", "pink"]}
    assert {r.color: r.alerts for r in color_counts(a.limit(0)).collect()} == {"black": None, "white": None, "silver": None}


def test_by_color_groups_null_and_untrimmed(spark, odd):
    a = alerts(spark, odd)
    rows = [r.asDict() for r in a.collect()]
    expect = defaultdict(int)
    for r in rows:
        expect[None if r["color_name"] is None else r["color_name"].lower()] += 1
    assert {r.color: r.alerts for r in by_color(a).collect()} == dict(expect)


def test_first_delivery_keeps_earliest(spark):
    ts = dt.datetime(2026, 3, 2, 10, 0)
    rows = [
        ("a", ts + dt.timedelta(seconds=5), 0, 7, "late copy"),
        ("a", ts, 1, 9, "first"),
        ("a", ts, 0, 12, "same time, lower partition"),
        ("b", ts, 3, 1, "only"),
        (None, ts, 0, 1, "no key 1"),
        (None, ts, 0, 2, "no key 2"),
    ]
    df = spark.createDataFrame(rows, "event_id string, timestamp timestamp, partition int, offset long, note string")
    got = {r.event_id: r.note for r in first_delivery(df).collect()}
    assert got == {"a": "same time, lower partition", "b": "only"}
    kept = first_delivery(df, keep_null_keys=True).collect()
    assert sorted(r.note for r in kept) == ["no key 1", "no key 2", "only", "same time, lower partition"]
    one_pass = first_delivery(df, keep_null_keys=True, record_id=("partition", "offset")).collect()
    assert sorted(r.note for r in one_pass) == ["no key 1", "no key 2", "only", "same time, lower partition"]
