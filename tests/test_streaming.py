import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from carpulse.operators.alerts import detect_alerts
from carpulse.operators.summary import by_color, summarize_alerts
from carpulse.plans import alerts, sensors
from carpulse.schemas import ALERT_TOPIC, ENRICHED, ENRICHED_TOPIC
from carpulse.session import scratch_dir
from carpulse.sources.messages import decode_json
from carpulse.sources.topics import FileTransport, ensure_topic, publish, read_topic, read_topic_batch, write_topic
from carpulse.streaming import drills, replay
from carpulse.streaming.jobs import SnapshotSink, run_snapshots, summary_transform, window_transform
from tests.helpers import bag

DRAIN = {"availableNow": True}


def decoded(spark, root, table):
    return decode_json(spark.read.parquet(f"{root}/{table}.parquet"), ENRICHED)


def test_enrich_stream_equals_batch(spark, small):
    assert bag(replay.enrich_stream(spark, small).collect()) == bag(sensors.enrich_readings(spark, small).collect())


def test_enrich_restart_loses_and_repeats_nothing(spark, small):
    assert bag(drills.enrich_restart(spark, small).collect()) == bag(sensors.enrich_readings(spark, small).collect())


@pytest.mark.parametrize("match", ["all", "any"])
def test_detection_stream_equals_batch(spark, small, match):
    fn = replay.detect_alerts_stream if match == "all" else replay.detect_alerts_any_stream
    expect = detect_alerts(decoded(spark, small, "enriched_messages"), match=match)
    got = fn(spark, small)
    assert got.columns == ENRICHED.names
    assert bag(got.collect()) == bag(expect.collect())


def test_detect_restart(spark, small):
    expect = detect_alerts(decoded(spark, small, "enriched_messages"), match="all")
    assert bag(drills.detect_restart(spark, small, portions=5, stop_after=3).collect()) == bag(expect.collect())


def test_running_summaries_equal_batch(spark, odd):
    a = decoded(spark, odd, "alert_messages")
    expect = summarize_alerts(a).collect()
    assert bag(replay.alert_summary_stream(spark, odd, console=False).collect()) == bag(expect)
    assert bag(drills.alert_summary_restart(spark, odd).collect()) == bag(expect)
    assert bag(replay.alerts_by_color_stream(spark, odd).collect()) == bag(by_color(a).collect())


def test_chained_summary_equals_batch(spark, small):
    expect = sensors.alert_summary(spark, small).collect()
    assert bag(replay.chained_alert_summary(spark, small, console=False).collect()) == bag(expect)


def _late_topic(spark):
    """Four alerts arriving one per file, at event times 10:00, 11:00, 11:01, 10:01."""
    topics = FileTransport(scratch_dir(spark, "late") + "/topics")
    for t in ("10:00", "11:00", "11:01", "10:01"):
        msg = json.dumps({"event_id": t, "event_time": f"2024-01-01 {t}:00", "car_id": "1", "speed": 150,
                          "rpm": 7000, "gear": 1, "expected_gear": 5.0, "color_name": "Black"})
        publish(spark.createDataFrame([(msg,)], "value string"), topics, ALERT_TOPIC)
    return topics


def _run_append(spark, result, name):
    out = scratch_dir(spark, name)
    q = (result.writeStream.format("parquet").outputMode("append").option("path", out + "/out")
         .option("checkpointLocation", out + "/chk").trigger(**DRAIN).start())
    q.awaitTermination()
    return spark.read.schema(result.schema).parquet(out + "/out").collect()


def test_late_data_global_summary_counts_everything(spark):
    topics = _late_topic(spark)
    sink = SnapshotSink(scratch_dir(spark, "late_global"))
    records = read_topic(spark, topics, ALERT_TOPIC, max_per_trigger=1)
    run_snapshots(summary_transform(records), sink, sink.path + "_chk", DRAIN).awaitTermination()
    assert sink.latest(spark).first().num_of_rows == 4
    with pytest.raises(AnalysisException):
        (summary_transform(records).writeStream.format("parquet").outputMode("append")
         .option("path", sink.path + "_x").option("checkpointLocation", sink.path + "_y").start())


def test_late_data_windows_drop_rows_behind_watermark(spark):
    topics = _late_topic(spark)
    records = read_topic(spark, topics, ALERT_TOPIC, max_per_trigger=1)
    tumbling = _run_append(spark, window_transform(records), "late_tumbling")
    assert [(r.window_start, r.num_of_rows) for r in tumbling] == [(dt.datetime(2024, 1, 1, 10, 0), 1)]
    sliding = _run_append(spark, window_transform(records, slide="1 minute"), "late_sliding")
    starts = sorted(r.window_start for r in sliding)
    assert starts == [dt.datetime(2024, 1, 1, 9, 46) + dt.timedelta(minutes=i) for i in range(15)]
    assert all(r.num_of_rows == 1 for r in sliding)


def test_state_session_leaves_caller_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    session = replay.state_session(spark)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert int(session.conf.get("spark.sql.shuffle.partitions")) == min(int(before), spark.sparkContext.defaultParallelism)


def test_summary_of_an_empty_topic(spark):
    topics = FileTransport(scratch_dir(spark, "empty") + "/topics")
    publish(spark.createDataFrame([], "value string"), topics, ALERT_TOPIC)
    sink = SnapshotSink(scratch_dir(spark, "empty_sink"))
    run_snapshots(summary_transform(read_topic(spark, topics, ALERT_TOPIC)), sink, sink.path + "_chk", DRAIN).awaitTermination()
    assert tuple(replay.final_emission(spark, sink, summary_transform).first()) == (0, None, None, None, None, None, None)


def test_a_break_leaves_no_part_of_a_batch(spark):
    """A batch that breaks off while it is written is invisible, and appears once after the restart."""
    run = scratch_dir(spark, "break")
    source, topics = FileTransport(f"{run}/source"), FileTransport(f"{run}/topics")
    for i in range(3):
        publish(spark.createDataFrame([(f"{i}-{k}",) for k in range(50)], "value string").repartition(4), source, ENRICHED_TOPIC)
    ensure_topic(spark, topics, ALERT_TOPIC)

    def run_once(broken):
        records = read_topic(spark, source, ENRICHED_TOPIC)
        text = F.col("value").cast("string")
        value = F.when(text == "2-49", F.raise_error(F.lit("broken off"))).otherwise(text) if broken else text
        # Many small tasks: most have written their messages when the last one fails.
        messages = records.repartitionByRange(12, text).select(value.cast("string").alias("value"))
        write_topic(messages, topics, ALERT_TOPIC, f"{run}/checkpoint", DRAIN).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run_once(broken=True)
    assert read_topic_batch(spark, topics, ALERT_TOPIC).count() == 0
    run_once(broken=False)
    values = [bytes(r.value).decode() for r in read_topic_batch(spark, topics, ALERT_TOPIC).collect()]
    assert sorted(values) == sorted(f"{i}-{k}" for i in range(3) for k in range(50))
