"""Queries that SQL states exactly, compared with DuckDB running that SQL."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from carpulse.plans import alerts, dimensions, enriched, sensors, topics, upkeep
from carpulse.streaming import drills, fleet, replay

TABLES = ("car_models", "car_colors", "cars", "sensor_messages", "enriched_messages", "alert_messages",
          "car_models_rebuilt", "car_colors_rebuilt", "cars_rebuilt")
CASES = [
    (sensors.decode_sensor_messages, sensors.DECODE_SENSOR_MESSAGES_SQL),
    (sensors.expected_gear, sensors.EXPECTED_GEAR_SQL),
    (sensors.event_time_parse, sensors.EVENT_TIME_PARSE_SQL),
    (sensors.car_speed_profile, sensors.CAR_SPEED_PROFILE_SQL),
    (sensors.dedupe_readings, sensors.DEDUPE_READINGS_SQL),
    (sensors.enrich_readings, sensors.ENRICH_READINGS_SQL),
    (sensors.alerts_all, sensors.ALERTS_ALL_SQL),
    (sensors.alerts_any, sensors.ALERTS_ANY_SQL),
    (sensors.alert_summary, sensors.ALERT_SUMMARY_SQL),
    (sensors.alert_summary_any, sensors.ALERT_SUMMARY_ANY_SQL),
    (sensors.gear_mismatch_by_model, sensors.GEAR_MISMATCH_BY_MODEL_SQL),
    (sensors.join_cars, sensors.JOIN_CARS_SQL),
    (sensors.join_models, sensors.JOIN_MODELS_SQL),
    (sensors.join_colors, sensors.JOIN_COLORS_SQL),
    (sensors.enrich_from_time, sensors.ENRICH_FROM_TIME_SQL),
    (sensors.alert_share, sensors.ALERT_SHARE_SQL),
    (sensors.alert_rule_breakdown, sensors.ALERT_RULE_BREAKDOWN_SQL),
    (sensors.driver_alert_rate, sensors.DRIVER_ALERT_RATE_SQL),
    (sensors.enrichment_drops, sensors.ENRICHMENT_DROPS_SQL),
    (sensors.car_fanout, sensors.CAR_FANOUT_SQL),
    (topics.decode_failures, topics.DECODE_FAILURES_SQL),
    (topics.late_arrivals, topics.LATE_ARRIVALS_SQL),
    (alerts.decode_alert_messages, alerts.DECODE_ALERT_MESSAGES_SQL),
    (alerts.summary_tumbling, alerts.SUMMARY_TUMBLING_SQL),
    (alerts.summary_sliding, alerts.SUMMARY_SLIDING_SQL),
    (alerts.daily_alert_summary, alerts.DAILY_ALERT_SUMMARY_SQL),
    (alerts.hourly_alert_summary, alerts.HOURLY_ALERT_SUMMARY_SQL),
    (alerts.deduped_alert_summary, alerts.DEDUPED_ALERT_SUMMARY_SQL),
    (alerts.alerts_by_color, alerts.ALERTS_BY_COLOR_SQL),
    (alerts.alerts_by_brand_model, alerts.ALERTS_BY_BRAND_MODEL_SQL),
    (alerts.alerts_by_driver, alerts.ALERTS_BY_DRIVER_SQL),
    (alerts.alerts_by_car, alerts.ALERTS_BY_CAR_SQL),
    (alerts.top_alerting_cars, alerts.TOP_ALERTING_CARS_SQL),
    (alerts.alert_summary_colors, alerts.ALERT_SUMMARY_COLORS_SQL),
    (alerts.alert_rule_audit, alerts.ALERT_RULE_AUDIT_SQL),
    (enriched.decode_enriched_messages, enriched.DECODE_ENRICHED_MESSAGES_SQL),
    (enriched.conform_readings, enriched.CONFORM_READINGS_SQL),
    (topics.topic_offsets, topics.TOPIC_OFFSETS_SQL),
    (topics.redelivered_messages, topics.REDELIVERED_MESSAGES_SQL),
    (dimensions.car_key_audit, dimensions.CAR_KEY_AUDIT_SQL),
    (dimensions.dimension_key_audit, dimensions.DIMENSION_KEY_AUDIT_SQL),
    (alerts.alert_incidents, alerts.ALERT_INCIDENTS_SQL),
    (sensors.alert_threshold_grid, sensors.ALERT_THRESHOLD_GRID_SQL),
    (sensors.rpm_against_peers, sensors.RPM_AGAINST_PEERS_SQL),
    (upkeep.archive_readings, upkeep.ARCHIVE_READINGS_SQL),
    (upkeep.release_cars, upkeep.RELEASE_CARS_SQL),
    (upkeep.forget_departed_drivers, upkeep.FORGET_DEPARTED_DRIVERS_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    got = Counter(tuple(_norm(x) for x in r) for r in query(spark, root).collect())
    assert got == _duck(root, sql)


STREAM_CASES = [
    (replay.enrich_stream, replay.ENRICH_STREAM_SQL),
    (replay.detect_alerts_stream, replay.DETECT_ALERTS_STREAM_SQL),
    (replay.detect_alerts_any_stream, replay.DETECT_ALERTS_ANY_STREAM_SQL),
    (replay.alert_summary_stream, replay.ALERT_SUMMARY_STREAM_SQL),
    (replay.alerts_by_color_stream, replay.ALERTS_BY_COLOR_STREAM_SQL),
    (replay.chained_alert_summary, replay.CHAINED_ALERT_SUMMARY_SQL),
    (replay.recover_dropped_readings, replay.RECOVER_DROPPED_READINGS_SQL),
    (fleet.fleet_status, fleet.FLEET_STATUS_SQL),
    (drills.enrich_restart, drills.ENRICH_RESTART_SQL),
    (drills.detect_restart, drills.DETECT_RESTART_SQL),
    (drills.alert_summary_restart, drills.ALERT_SUMMARY_RESTART_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", STREAM_CASES, ids=[q.__name__ for q, _ in STREAM_CASES])
def test_stream_matches_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    got = Counter(tuple(_norm(x) for x in r) for r in query(spark, root).collect())
    assert got == _duck(root, sql)
