"""Batch queries over the raw sensor topic: decoding, enrichment backfills,
alerts and the alert summaries built on them.

Each query takes a session and a data root holding the topic captures and the
dimension tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carpulse.functions.columns import (
    SUMMARY_COLORS,
    gear_rule,
    parse_event_time,
    rpm_rule,
    rules_all,
    rules_any,
    speed_rule,
)
from carpulse.functions.columns import expected_gear as expected_gear_of
from carpulse.operators import audits
from carpulse.operators.dedupe import first_delivery
from carpulse.operators.enrichment import READING_COLUMNS, enriched_counts, summarize_enriched
from carpulse.operators.enrichment import join_cars as join_cars_op
from carpulse.operators.enrichment import join_colors as join_colors_op
from carpulse.operators.enrichment import join_models as join_models_op
from carpulse.operators.thresholds import threshold_grid
from carpulse.plans.inputs import (
    ENRICHED_READINGS_SQL,
    EVENT_TS_SQL,
    SENSOR_TABLE,
    SUMMARY_MEASURES_SQL,
    decoded_sql,
    dimensions,
    enriched_readings,
    sensor_readings,
)
from carpulse.schemas import ENRICHED_OUT, ENRICHED_TOPIC, READING
from carpulse.session import scratch_dir
from carpulse.sources.messages import decode_json, encode_json
from carpulse.sources.topics import FileTransport, Transport, capture, publish, read_topic_batch


def decode_sensor_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every raw sensor record as the six typed reading fields, none dropped."""
    return sensor_readings(spark, root)


def expected_gear(spark: SparkSession, root: str) -> DataFrame:
    """The gear each reading's speed implies, for every decoded reading."""
    r = sensor_readings(spark, root)
    return r.select("event_id", "speed", expected_gear_of("speed").alias("expected_gear"))


def event_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's event-time text and its parsed UTC timestamp (null if bad)."""
    r = sensor_readings(spark, root)
    return r.select("event_id", "event_time", parse_event_time("event_time").alias("event_ts"))


def car_speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per car id as sent: reading count, top speed, rpm and gear, mean speed."""
    r = sensor_readings(spark, root)
    return r.where(F.col("car_id").isNotNull()).groupBy("car_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("speed").alias("max_speed"),
        F.max("rpm").alias("max_rpm"),
        F.max("gear").alias("max_gear"),
        F.avg("speed").alias("avg_speed"),
    )


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id, from its first delivery (broker time, partition, offset)."""
    r = sensor_readings(spark, root, keep=["timestamp", "partition", "offset"])
    first = first_delivery(r, "event_id")
    return first.select(*READING_COLUMNS, "partition", "offset")


def join_cars(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded reading paired with every cars row of the same car id."""
    return join_cars_op(sensor_readings(spark, root), dimensions(spark, root).cars)


def join_models(spark: SparkSession, root: str) -> DataFrame:
    """Car-matched readings with brand and model names."""
    return join_models_op(join_cars(spark, root), dimensions(spark, root).models)


def join_colors(spark: SparkSession, root: str) -> DataFrame:
    """Car-matched readings with their color name."""
    return join_colors_op(join_cars(spark, root), dimensions(spark, root).colors)


def enrich_readings(spark: SparkSession, root: str) -> DataFrame:
    """Batch backfill: every decoded reading enriched with driver, brand, model,
    color and expected gear; redeliveries are enriched each time."""
    return enriched_readings(spark, root)


def records_from(spark: SparkSession, root: str, start: str | None) -> DataFrame:
    """Captured sensor records from a broker time on (all of them without one)."""
    records = capture(spark, root, SENSOR_TABLE)
    return records if start is None else records.where(F.col("timestamp") >= parse_event_time(F.lit(start)))


def enrich_from_time(
    spark: SparkSession, root: str, start: str | None = None, transport: Transport | None = None
) -> DataFrame:
    """Enrich the records whose broker time is at or after ``start`` (UTC,
    'yyyy-MM-dd HH:mm:ss'), as after losing a checkpoint, and publish them to the
    enriched topic; returns the published messages, decoded.

    The time filter is pushed into the Parquet scan. ``None`` replays from the
    earliest record. Without a ``transport`` the topic is a new file topic under
    the checkpoint folder.
    """
    transport = transport or FileTransport(scratch_dir(spark, "enrich_from_time"))
    readings = decode_json(records_from(spark, root, start), READING)
    publish(encode_json(enriched_readings(spark, root, readings)), transport, ENRICHED_TOPIC)
    return decode_json(read_topic_batch(spark, transport, ENRICHED_TOPIC), ENRICHED_OUT)


def alerts_all(spark: SparkSession, root: str) -> DataFrame:
    """Enriched readings that break all three alert rules.

    The rules only read reading columns, so they are applied before the join:
    the same rows as filtering the enriched readings, with far less shuffled.
    """
    return enriched_readings(spark, root, where=rules_all())


def alerts_any(spark: SparkSession, root: str) -> DataFrame:
    """Enriched readings that break at least one alert rule (filtered before the join)."""
    return enriched_readings(spark, root, where=rules_any())


def alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the all-rule alerts: count, black/white/silver counts,
    top speed, gear and rpm.

    Alert readings are reduced per car before they meet the car profile, so
    the join moves one row per alerting car rather than one per alert.
    """
    return summarize_enriched(sensor_readings(spark, root), dimensions(spark, root).profile, rules_all(), SUMMARY_COLORS)


def alert_summary_any(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the any-rule alerts, reduced per car before the join."""
    return summarize_enriched(sensor_readings(spark, root), dimensions(spark, root).profile, rules_any(), SUMMARY_COLORS)


def _counts(spark: SparkSession, root: str, **flags) -> DataFrame:
    return enriched_counts(sensor_readings(spark, root), dimensions(spark, root).profile, **flags)


def _total(c) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def alert_rule_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Enriched reading counts per combination of rule outcomes.

    Counted from per-car rule counts weighted by each car's profile rows,
    so readings are never joined one by one.
    """
    c = _counts(spark, root, speed_rule=speed_rule(), rpm_rule=rpm_rule(), gear_rule=gear_rule())
    return c.groupBy("speed_rule", "rpm_rule", "gear_rule").agg(_total(F.col("rows")).alias("rows"))


def alert_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of enriched readings flagged under the all-rules and any-rule definitions."""
    c = _counts(spark, root, _all=F.coalesce(rules_all(), F.lit(False)), _any=F.coalesce(rules_any(), F.lit(False)))
    counts = c.agg(
        _total(F.col("rows")).alias("enriched_rows"),
        _total(F.when(F.col("_all"), F.col("rows"))).alias("alerts_all"),
        _total(F.when(F.col("_any"), F.col("rows"))).alias("alerts_any"),
    )
    n = F.col("enriched_rows")
    return counts.select(
        "enriched_rows",
        "alerts_all",
        "alerts_any",
        F.when(n > 0, F.col("alerts_all") / n).alias("share_all"),
        F.when(n > 0, F.col("alerts_any") / n).alias("share_any"),
    )


def gear_mismatch_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Per brand and model: how often the gear differs from the expected gear."""
    compared = F.col("gear").isNotNull() & F.col("expected_gear").isNotNull()
    c = _counts(spark, root, _compared=compared, _mismatch=compared & (F.col("gear") != F.col("expected_gear")))
    agg = c.groupBy("brand_name", "model_name").agg(
        _total(F.col("rows")).alias("readings"),
        _total(F.when(F.col("_compared"), F.col("rows"))).alias("compared"),
        _total(F.when(F.col("_mismatch"), F.col("rows"))).alias("mismatches"),
    )
    return agg.withColumn(
        "mismatch_share", F.when(F.col("compared") > 0, F.col("mismatches") / F.col("compared"))
    )


def approx_speed_quantiles_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile speed per brand and model.

    Readings are counted per car and speed before they meet the car profile,
    then per model and speed; each quantile is the least speed that the wanted
    share of the readings does not exceed.
    """
    c = enriched_counts(sensor_readings(spark, root).where("speed is not null"), dimensions(spark, root).profile, _speed=F.col("speed"))
    per_speed = c.groupBy("brand_name", "model_name", "_speed").agg(F.sum("rows").alias("n"))
    model = Window.partitionBy("brand_name", "model_name")
    ranked = per_speed.withColumns({"upto": F.sum("n").over(model.orderBy("_speed")), "readings": F.sum("n").over(model)})
    quantiles = [
        F.min(F.when(F.col("upto") >= F.ceil(F.lit(p) * F.col("readings")), F.col("_speed"))).alias(f"speed_p{round(100 * p)}")
        for p in (0.5, 0.9, 0.99)
    ]
    return ranked.groupBy("brand_name", "model_name").agg(F.sum("n").alias("readings"), *quantiles)


def enrichment_drops(spark: SparkSession, root: str) -> DataFrame:
    """How many decoded sensor records enrichment keeps, and why it drops the others."""
    d = dimensions(spark, root)
    return audits.enrichment_drops(sensor_readings(spark, root), d.cars, d.models, d.colors)


def car_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Car ids stored on several cars rows and how many readings they multiply."""
    d = dimensions(spark, root)
    return audits.car_fanout(sensor_readings(spark, root), d.cars, d.models, d.colors)


def driver_alert_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per driver: enriched readings, all-rule and any-rule alerts, and the
    share of readings that alert, to rank drivers by risk rather than volume."""
    c = _counts(spark, root, _all=F.coalesce(rules_all(), F.lit(False)), _any=F.coalesce(rules_any(), F.lit(False)))
    agg = c.where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        _total(F.col("rows")).alias("readings"),
        _total(F.when(F.col("_all"), F.col("rows"))).alias("alerts_all"),
        _total(F.when(F.col("_any"), F.col("rows"))).alias("alerts_any"),
    )
    return agg.withColumn("alert_rate", F.col("alerts_all") / F.col("readings"))


def alert_threshold_grid(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that every pair of speed and rpm limits would raise."""
    return threshold_grid(sensor_readings(spark, root), dimensions(spark, root).profile)


def rpm_against_peers(spark: SparkSession, root: str) -> DataFrame:
    """Each car's mean rpm beside that of its model at like speed and gear.

    Readings are first added up per car, gear and expected gear. Only those sums
    meet the car profile and the peers.
    """
    readings = sensor_readings(spark, root).withColumn("expected", expected_gear_of("speed"))
    driven = readings.where("car_id is not null and speed is not null and rpm is not null and gear is not null")
    sums = driven.groupBy("car_id", "gear", "expected").agg(F.count(F.lit(1)).alias("n"), F.sum("rpm").alias("rpm"))
    named = sums.join(dimensions(spark, root).profile, "car_id")
    likes = ["brand_name", "model_name", "gear", "expected"]
    peers = named.groupBy(*likes).agg((F.sum("rpm") / F.sum("n")).alias("usual"))
    peers = peers.select("usual", *(F.col(c).alias(f"peer_{c}") for c in likes))
    alike = reduce(and_, (F.col(c).eqNullSafe(F.col(f"peer_{c}")) for c in likes))
    return named.join(peers, alike).groupBy("car_id").agg(
        F.sum("n").alias("readings"), (F.sum("rpm") / F.sum("n")).alias("mean_rpm"),
        (F.sum(F.col("n") * F.col("usual")) / F.sum("n")).alias("usual_rpm"))


# DuckDB statements of the queries above, over the captures and dimensions
# registered as views under their table names; the tests compare each query
# with its statement.
DECODE_SENSOR_MESSAGES_SQL = f"SELECT * FROM {decoded_sql(SENSOR_TABLE)} AS r"

EXPECTED_GEAR_SQL = f"""
SELECT event_id, speed, CAST(round(speed / 30) AS INTEGER) AS expected_gear
FROM {decoded_sql(SENSOR_TABLE)} AS r
"""

EVENT_TIME_PARSE_SQL = f"""
SELECT event_id, event_time, {EVENT_TS_SQL} AS event_ts
FROM {decoded_sql(SENSOR_TABLE)} AS r
"""

CAR_SPEED_PROFILE_SQL = f"""
SELECT car_id, CAST(count(*) AS BIGINT) AS readings, max(speed) AS max_speed, max(rpm) AS max_rpm,
       max(gear) AS max_gear, avg(speed) AS avg_speed
FROM {decoded_sql(SENSOR_TABLE)} AS r
WHERE car_id IS NOT NULL
GROUP BY car_id
"""

DEDUPE_READINGS_SQL = f"""
SELECT event_id, event_time, car_id, speed, rpm, gear, "partition", "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "timestamp", "partition", "offset") AS n
      FROM {decoded_sql(SENSOR_TABLE, keep=("timestamp", "partition", "offset"))} AS r
      WHERE event_id IS NOT NULL) AS ranked
WHERE n = 1
"""

ENRICH_READINGS_SQL = f"SELECT * FROM {ENRICHED_READINGS_SQL} AS e"

ALERTS_ALL_SQL = f"""
SELECT * FROM {ENRICHED_READINGS_SQL} AS e
WHERE speed > 120 AND rpm > 6000 AND gear <> expected_gear
"""

ALERTS_ANY_SQL = f"""
SELECT * FROM {ENRICHED_READINGS_SQL} AS e
WHERE speed > 120 OR rpm > 6000 OR gear <> expected_gear
"""

ALERT_SUMMARY_SQL = f"SELECT {SUMMARY_MEASURES_SQL} FROM ({ALERTS_ALL_SQL}) AS a"

ALERT_SUMMARY_ANY_SQL = f"SELECT {SUMMARY_MEASURES_SQL} FROM ({ALERTS_ANY_SQL}) AS a"

GEAR_MISMATCH_BY_MODEL_SQL = f"""
SELECT brand_name, model_name, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE gear IS NOT NULL AND expected_gear IS NOT NULL) AS BIGINT) AS compared,
       CAST(count(*) FILTER (WHERE gear <> expected_gear) AS BIGINT) AS mismatches,
       CAST(count(*) FILTER (WHERE gear <> expected_gear) AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE gear IS NOT NULL AND expected_gear IS NOT NULL), 0) AS mismatch_share
FROM {ENRICHED_READINGS_SQL} AS e
GROUP BY brand_name, model_name
"""

JOIN_CARS_SQL = f"""
SELECT r.*, c.driver_id, c.model_id, c.color_id
FROM {decoded_sql(SENSOR_TABLE)} AS r JOIN cars AS c ON r.car_id = c.car_id
"""

JOIN_MODELS_SQL = f"""
SELECT j.*, m.car_brand, m.car_model FROM ({JOIN_CARS_SQL}) AS j JOIN car_models AS m ON j.model_id = m.model_id
"""

JOIN_COLORS_SQL = f"""
SELECT j.*, k.color_name FROM ({JOIN_CARS_SQL}) AS j JOIN car_colors AS k ON j.color_id = k.color_id
"""

# With no start time the replay covers every record.
ENRICH_FROM_TIME_SQL = ENRICH_READINGS_SQL

ALERT_SHARE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS enriched_rows,
       CAST(count(*) FILTER (WHERE speed > 120 AND rpm > 6000 AND gear <> expected_gear) AS BIGINT) AS alerts_all,
       CAST(count(*) FILTER (WHERE speed > 120 OR rpm > 6000 OR gear <> expected_gear) AS BIGINT) AS alerts_any,
       count(*) FILTER (WHERE speed > 120 AND rpm > 6000 AND gear <> expected_gear) / NULLIF(count(*), 0) AS share_all,
       count(*) FILTER (WHERE speed > 120 OR rpm > 6000 OR gear <> expected_gear) / NULLIF(count(*), 0) AS share_any
FROM {ENRICHED_READINGS_SQL} AS e
"""

ALERT_RULE_BREAKDOWN_SQL = f"""
SELECT speed > 120 AS speed_rule, rpm > 6000 AS rpm_rule, gear <> expected_gear AS gear_rule,
       CAST(count(*) AS BIGINT) AS "rows"
FROM {ENRICHED_READINGS_SQL} AS e
GROUP BY 1, 2, 3
"""

DRIVER_ALERT_RATE_SQL = f"""
SELECT driver_id, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE speed > 120 AND rpm > 6000 AND gear <> expected_gear) AS BIGINT) AS alerts_all,
       CAST(count(*) FILTER (WHERE speed > 120 OR rpm > 6000 OR gear <> expected_gear) AS BIGINT) AS alerts_any,
       count(*) FILTER (WHERE speed > 120 AND rpm > 6000 AND gear <> expected_gear) / count(*) AS alert_rate
FROM {ENRICHED_READINGS_SQL} AS e
WHERE driver_id IS NOT NULL
GROUP BY driver_id
"""

_CAR_STATUS_SQL = """(
    SELECT c.car_id, count(*) AS car_rows,
           bool_or(mk.model_id IS NOT NULL) AS has_model,
           bool_or(mk.model_id IS NOT NULL AND ck.color_id IS NOT NULL) AS has_both
    FROM cars AS c
    LEFT JOIN (SELECT DISTINCT model_id FROM car_models WHERE model_id IS NOT NULL) AS mk ON c.model_id = mk.model_id
    LEFT JOIN (SELECT DISTINCT color_id FROM car_colors WHERE color_id IS NOT NULL) AS ck ON c.color_id = ck.color_id
    WHERE c.car_id IS NOT NULL
    GROUP BY c.car_id
)"""

ENRICHMENT_DROPS_SQL = f"""
WITH tagged AS (
    SELECT CASE WHEN r.car_id IS NULL THEN 'null_car_id'
                WHEN s.car_id IS NULL THEN 'unknown_car'
                WHEN NOT s.has_model THEN 'unknown_model'
                WHEN NOT s.has_both THEN 'unknown_color'
                ELSE 'enriched' END AS reason
    FROM {decoded_sql(SENSOR_TABLE)} AS r LEFT JOIN {_CAR_STATUS_SQL} AS s ON r.car_id = s.car_id
)
SELECT c.reason, CAST(count(t.reason) AS BIGINT) AS records
FROM (VALUES ('enriched'), ('null_car_id'), ('unknown_car'), ('unknown_model'), ('unknown_color')) AS c(reason)
LEFT JOIN tagged AS t ON t.reason = c.reason
GROUP BY c.reason
"""

CAR_FANOUT_SQL = f"""
SELECT s.car_id, CAST(s.car_rows AS BIGINT) AS car_rows, CAST(coalesce(r.n, 0) AS BIGINT) AS readings,
       CAST(coalesce(e.n, 0) AS BIGINT) AS enriched_rows
FROM {_CAR_STATUS_SQL} AS s
LEFT JOIN (SELECT car_id, count(*) AS n FROM {decoded_sql(SENSOR_TABLE)} AS d GROUP BY car_id) AS r ON s.car_id = r.car_id
LEFT JOIN (SELECT car_id, count(*) AS n FROM {ENRICHED_READINGS_SQL} AS x GROUP BY car_id) AS e ON s.car_id = e.car_id
WHERE s.car_rows >= 2
"""

ALERT_THRESHOLD_GRID_SQL = f"""
SELECT CAST(s.l AS INTEGER) AS speed_limit, CAST(r.l AS INTEGER) AS rpm_limit,
       CAST(coalesce(sum(CASE WHEN speed > s.l AND rpm > r.l AND gear <> expected_gear THEN 1 ELSE 0 END), 0) AS BIGINT) AS alerts_all,
       CAST(coalesce(sum(CASE WHEN speed > s.l OR rpm > r.l OR gear <> expected_gear THEN 1 ELSE 0 END), 0) AS BIGINT) AS alerts_any
FROM range(0, 201, 10) AS s(l), range(0, 8001, 500) AS r(l) LEFT JOIN {ENRICHED_READINGS_SQL} AS e ON true
GROUP BY s.l, r.l
"""

RPM_AGAINST_PEERS_SQL = f"""
SELECT car_id, CAST(count(*) AS BIGINT) AS readings, avg(rpm) AS mean_rpm, avg(usual) AS usual_rpm
FROM (SELECT *, avg(rpm) OVER (PARTITION BY brand_name, model_name, gear, expected_gear) AS usual
      FROM {ENRICHED_READINGS_SQL} AS e WHERE speed IS NOT NULL AND rpm IS NOT NULL AND gear IS NOT NULL) AS p
GROUP BY car_id
"""
