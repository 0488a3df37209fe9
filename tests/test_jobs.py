"""Stages as jobs, and replays that lose nothing."""

import time
from collections import Counter, defaultdict

import pytest

from carpulse import jobs
from carpulse.operators.summary import with_event_time
from carpulse.plans import sensors
from carpulse.schemas import ALERT_TOPIC, ENRICHED, ENRICHED_OUT, ENRICHED_TOPIC, READING, SENSOR_TOPIC
from carpulse.session import scratch_dir
from carpulse.sources.messages import decode_json
from carpulse.sources.tables import table_path
from carpulse.sources.topics import FileTransport, capture, read_topic_batch
from carpulse.streaming.replay import replay_capture, summary_windows_late, time_slice
from tests.helpers import bag


def test_each_stage_as_a_job(spark, small):
    run = scratch_dir(spark, "jobs")
    topics = FileTransport(f"{run}/topics")
    replay_capture(spark, capture(spark, small, "sensor_messages"), topics, SENSOR_TOPIC)
    for stage in ("enrich", "detect", "summary"):
        jobs.run(spark, jobs.arguments([stage, "--tables", small, "--topics", topics.root, "--checkpoint", f"{run}/{stage}", "--drain"]))
    enriched = decode_json(read_topic_batch(spark, topics, ENRICHED_TOPIC), ENRICHED_OUT)
    assert bag(enriched.collect()) == bag(sensors.enrich_readings(spark, small).collect())
    found = decode_json(read_topic_batch(spark, topics, ALERT_TOPIC), ENRICHED)
    assert found.count() == sensors.alerts_all(spark, small).count()
    jobs.run(spark, jobs.arguments(["dimensions", "--tables", f"{run}/dims"]))
    assert spark.read.parquet(table_path(f"{run}/dims", "cars")).count() == 20
    with pytest.raises(SystemExit):
        jobs.arguments(["enrich", "--topics", "broker:9092"])


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_replay_is_whole_in_any_time_zone(spark, small, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        topics = FileTransport(scratch_dir(spark, "zones"))
        records = capture(spark, small, "alert_messages")
        replay_capture(spark, records, topics, ALERT_TOPIC, portions=4)
        assert read_topic_batch(spark, topics, ALERT_TOPIC).count() == records.count()
    finally:
        monkeypatch.undo()
        time.tzset()


def test_time_slices_reach_the_scan(spark, small):
    plan = capture(spark, small, "alert_messages").where(time_slice(0, 10**15))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp" in plan and "LessThan(timestamp" in plan


def expected_windows(spark, root, minutes):
    """Windows that close, with their rows, slice by slice in plain Python; and how many rows come too late."""
    decoded = with_event_time(decode_json(capture(spark, root, "alert_messages"), ENRICHED, keep=["timestamp"]), None)
    rows = decoded.selectExpr("unix_micros(timestamp) as at", "unix_micros(event_ts) as event").where("event is not null").collect()
    length, quarter = minutes * 60 * 10**6, 15 * 60 * 10**6
    slices = defaultdict(list)
    for r in rows:
        slices[r["at"] // length].append(r["event"])
    mark, late, counts = 0, 0, Counter()
    for _, own in sorted(slices.items()):
        for e in own:
            if e // quarter * quarter + quarter > mark:
                counts[e // quarter] += 1
            else:
                late += 1
        mark = max(mark, max(own) - quarter)
    return {w * quarter: n for w, n in counts.items() if (w + 1) * quarter <= mark}, late


def test_late_windows(spark, small, medium):
    many = scratch_dir(spark, "many_files")
    capture(spark, small, "alert_messages").repartition(4).write.parquet(table_path(many, "alert_messages"))
    for root, minutes, comes_late in ((medium, 240, True), (many, 600, False)):
        want, late = expected_windows(spark, root, minutes)
        assert late or not comes_late
        rows = summary_windows_late(spark, root, minutes).selectExpr("unix_micros(window_start) as w", "num_of_rows as n").collect()
        assert {r["w"]: r["n"] for r in rows} == want


def test_all_stages_one_by_one(spark, small):
    rows = {r["stage"]: (r["records_read"], r["records_written"]) for r in jobs.run_stages(spark, small).collect()}
    dims = sum(spark.read.parquet(table_path(small, t)).count() for t in ("cars", "car_models", "car_colors"))
    enriched, alerting = sensors.enrich_readings(spark, small).count(), sensors.alerts_all(spark, small).count()
    assert rows == {"dimensions": (dims, dims), "enrichment": (capture(spark, small, "sensor_messages").count(), enriched),
                    "detection": (enriched, alerting), "summary": (alerting, 1)}


def test_decoding_rejects_what_is_not_one_object(spark):
    # Payloads made up for the test.
    bad = ['{"event_id":"a","speed":1} trailing', '{"event_id":"a"}{"event_id":"b"}', '{"event_id":"a"},{"event_id":"b"}', '{"event_id":"a","speed":NaN}', '[{"event_id":"a"}]', "", "{",
           '{"event_id":"a"}]', '{"event_id":"a"}] {', '{"event_id":"a"}}', '{"event_id":"a"},{"<end>":1}]']
    rows = decode_json(spark.createDataFrame([(b,) for b in bad], "value string"), READING).collect()
    assert [tuple(r) for r in rows] == [(None,) * len(READING.names)] * len(bad)
    gears = spark.createDataFrame([('{"expected_gear":"NaN"}',), ('{"expected_gear":4.0}',)], "value string")
    assert [r["expected_gear"] for r in decode_json(gears, ENRICHED).collect()] == [None, 4.0]


def test_string_fields_take_strings_and_numbers_only(spark):
    # Payloads made up for the test: what the field holds, and what it decodes to.
    values = {"true": None, '"true"': "true", '{"a": 1}': None, "[1, 2]": None, '"[1, 2]"': "[1, 2]", "1.50": "1.50", '"1.5"': "1.5",
              "1e3": "1e3", "-0.0": "-0.0", "10000013": "10000013", "12345678901234567890": "12345678901234567890", "null": None, '" 7"': " 7"}
    texts = [f'{{"event_id": "e", "car_id": {v}, "speed": 3}}' for v in values]
    rows = decode_json(spark.createDataFrame([(t,) for t in texts], "value string"), READING).collect()
    assert [(r["event_id"], r["car_id"], r["speed"]) for r in rows] == [("e", want, 3) for want in values.values()]
