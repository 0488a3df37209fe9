"""Physical-plan checks: skew splitting, broadcasts, scan pruning and pushdown,
and that no query evaluates Python row by row."""

import contextlib
import io

import pytest

from carpulse.operators.dimensions import Dimensions, car_colors, car_models, car_profile
from carpulse.operators.enrichment import enrich
from carpulse.plans import alerts, dimensions, enriched, sensors, topics
from carpulse.schemas import CARS, READING, SENSOR_TOPIC
from carpulse.session import scratch_dir
from carpulse.sources.topics import FileTransport, publish, read_topic
from carpulse.streaming import jobs


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@contextlib.contextmanager
def conf(spark, **settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Small thresholds, so that test data counts as skewed.
SPLIT_HOT_KEYS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_car_partition_is_split_at_run_time(spark):
    hot = [(f"h{i}", "t", "1000001", 150, 7000, 1) for i in range(30000)]
    cold = [(f"c{i}", "t", str(1000002 + i % 50), 150, 7000, 1) for i in range(600)]
    readings = spark.createDataFrame(hot + cold, READING)
    cars = spark.createDataFrame([(str(1000001 + i), "d", "1", "1") for i in range(60)], CARS)
    with conf(spark, **SPLIT_HOT_KEYS):
        out = enrich(readings, car_profile(cars, car_models(spark), car_colors(spark)))
        assert len(out.collect()) == 30600
        text = plan_text(out, "simple")
    assert "isFinalPlan=true" in text
    assert "SortMergeJoin(skew=true)" in text


def test_small_dimensions_are_broadcast(spark, small):
    text = plan_text(sensors.enrich_readings(spark, small))
    assert text.count("BroadcastHashJoin") >= 2


BATCH = [
    sensors.decode_sensor_messages, sensors.enrich_readings, sensors.alerts_all, sensors.alert_summary,
    sensors.alert_share, sensors.enrichment_drops, sensors.car_fanout, sensors.dedupe_readings,
    sensors.approx_speed_quantiles_by_model, alerts.summary_sliding, alerts.deduped_alert_summary,
    alerts.alerts_by_brand_model, alerts.top_alerting_cars, alerts.approx_alerting_cars,
    enriched.encode_enriched_messages, topics.decode_failures, topics.redelivered_messages,
    dimensions.car_key_audit,
]


@pytest.mark.parametrize("query", BATCH, ids=[q.__name__ for q in BATCH])
def test_no_python_evaluation(spark, small, query):
    text = plan_text(query(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_scans_read_only_needed_columns(spark, small):
    text = plan_text(sensors.decode_sensor_messages(spark, small))
    assert "ReadSchema: struct<value:binary>" in text
    text = plan_text(topics.topic_offsets(spark, small))
    assert "value" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_broker_time_filter_reaches_the_scan(spark, small):
    text = plan_text(sensors.records_from(spark, small, "2026-03-04 00:00:00"))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in text


def test_messages_are_parsed_once(spark, small):
    for query in (sensors.alerts_any, sensors.alerts_all, sensors.enrich_readings, alerts.summary_tumbling):
        assert query(spark, small)._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_stream_splits_a_hot_car(spark):
    run = scratch_dir(spark, "hot-car")
    topics = FileTransport(f"{run}/topics")
    hot = [(f'{{"event_id": "{i}", "car_id": "1000001", "speed": 150, "rpm": 7000, "gear": 1}}',) for i in range(30000)]
    cold = [(f'{{"event_id": "c{i}", "car_id": "{1000002 + i % 50}", "speed": 150, "rpm": 7000, "gear": 1}}',) for i in range(600)]
    publish(spark.createDataFrame(hot + cold, "value string"), topics, SENSOR_TOPIC)
    cars = spark.createDataFrame([(str(1000001 + i), "d", "1", "1") for i in range(60)], CARS)
    models, colors = car_models(spark), car_colors(spark)
    dims = Dimensions(cars, models, colors, car_profile(cars, models, colors).checkpoint())
    with conf(spark, **SPLIT_HOT_KEYS):
        query = jobs.run_enrichment(read_topic(spark, topics, SENSOR_TOPIC), dims, topics, f"{run}/c", trigger={"availableNow": True})
        query.awaitTermination()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        query.explain()
    assert "SortMergeJoin(skew=true)" in out.getvalue()
