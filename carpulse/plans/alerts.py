"""Batch queries over the alert topic: summaries by time, color, model, driver
and car, deduplication, rule audits and approximate distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carpulse.functions.columns import SUMMARY_COLORS, parse_event_time, utc_date
from carpulse.operators.alerts import audit_categories
from carpulse.operators.dedupe import first_delivery
from carpulse.operators.incidents import alert_incidents as incidents_of
from carpulse.operators.summary import by_color, color_counts, summarize_alerts, summarize_days, summarize_sliding, summarize_windows
from carpulse.plans.inputs import ALERT_TABLE, EVENT_TS_SQL, SUMMARY_MEASURES_SQL, alert_records, decoded_sql
from carpulse.schemas import ENRICHED

# Precision of the distinct-car sketch: 2^14 buckets, about 0.8% error, and
# exact for small counts.
HLL_LG_K = 14


def _timed_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alert_records(spark, root).withColumn("event_ts", parse_event_time("event_time"))


def decode_alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every alert record decoded with the enriched schema, none dropped."""
    return alert_records(spark, root)


def summary_tumbling(spark: SparkSession, root: str) -> DataFrame:
    """Alert summary per 15-minute event-time window, late rows included."""
    return summarize_windows(_timed_alerts(spark, root), "15 minutes")


def summary_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Alert summary per 15-minute event-time window starting every minute."""
    return summarize_sliding(_timed_alerts(spark, root), 15, 1)


def daily_alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Alert summary per UTC calendar day of event time."""
    return summarize_days(_timed_alerts(spark, root))


def deduped_alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row alert summary counting each redelivered alert once.

    Alerts with equal event ids count once, as their first delivery; alerts
    without an event id (including undecodable ones) each count.  Broker
    records are unique by topic, partition and offset, which lets both kinds
    go through one aggregation over a single read.
    """
    a = alert_records(spark, root, keep=["topic", "timestamp", "partition", "offset"])
    a = a.select("topic", "timestamp", "partition", "offset", "event_id", "color_name", "speed", "gear", "rpm")
    first = first_delivery(a, "event_id", keep_null_keys=True, record_id=("topic", "partition", "offset"))
    return summarize_alerts(first)


def alerts_by_color(spark: SparkSession, root: str) -> DataFrame:
    """Alert count and maxima per lower-cased color name."""
    return by_color(alert_records(spark, root))


def alerts_by_brand_model(spark: SparkSession, root: str) -> DataFrame:
    """Alert count, distinct cars and top speed per brand and model."""
    return alert_records(spark, root).groupBy("brand_name", "model_name").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("car_id").alias("cars"),
        F.max("speed").alias("maximum_speed"),
    )


def alerts_by_driver(spark: SparkSession, root: str) -> DataFrame:
    """Alert count, distinct alerting cars and top speed and rpm per driver."""
    a = alert_records(spark, root)
    return a.where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("car_id").alias("cars"),
        F.max("speed").alias("maximum_speed"),
        F.max("rpm").alias("maximum_rpm"),
    )


def alerts_by_car(spark: SparkSession, root: str) -> DataFrame:
    """Alert count, first and last alert time and top speed and rpm per car."""
    a = _timed_alerts(spark, root)
    return a.where(F.col("car_id").isNotNull()).groupBy("car_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("event_ts").alias("first_alert"),
        F.max("event_ts").alias("last_alert"),
        F.max("speed").alias("maximum_speed"),
        F.max("rpm").alias("maximum_rpm"),
    )


def top_alerting_cars(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` cars with the most alerts, ties broken by car id.

    ``orderBy().limit(k)`` keeps only k rows per task before merging, so the
    ranking window below runs over at most k rows.
    """
    a = alert_records(spark, root)
    counts = a.where(F.col("car_id").isNotNull()).groupBy("car_id").agg(F.count(F.lit(1)).alias("alerts"))
    top = counts.orderBy(F.col("alerts").desc(), F.col("car_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("alerts").desc(), F.col("car_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "car_id", "alerts")


def alert_summary_colors(spark: SparkSession, root: str, colors: Sequence[str] = SUMMARY_COLORS) -> DataFrame:
    """Alert counts for a list of lower-case color names, ignoring case."""
    return color_counts(alert_records(spark, root), colors)


def alert_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many records on the alert topic actually break all three rules."""
    return audit_categories(alert_records(spark, root), ENRICHED.names)


def approx_alerting_cars(spark: SparkSession, root: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate number of distinct alerting cars per UTC day.

    A mergeable HyperLogLog sketch per day: partial sketches are built in each
    task and merged, so memory per group is fixed whatever the data size.
    """
    a = _timed_alerts(spark, root).where(F.col("car_id").isNotNull() & F.col("event_ts").isNotNull())
    return a.groupBy(utc_date("event_ts").alias("event_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("car_id", lg_k)).alias("alerting_cars")
    )


def hourly_alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Alert summary per UTC hour of event time, for dashboards finer than a day."""
    return summarize_windows(_timed_alerts(spark, root), "1 hour")


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of one car that follow one another within 15 minutes, joined into incidents."""
    return incidents_of(_timed_alerts(spark, root))


# DuckDB statements of the queries above, over the captures registered as
# views under their table names; the tests compare each query with them.
_ALERTS = decoded_sql(ALERT_TABLE)
_TIMED_ALERTS = f"(SELECT *, {EVENT_TS_SQL} AS event_ts FROM {_ALERTS} AS a)"

DECODE_ALERT_MESSAGES_SQL = f"SELECT * FROM {_ALERTS} AS a"

SUMMARY_TUMBLING_SQL = f"""
SELECT time_bucket(INTERVAL '15 minutes', event_ts) AS window_start,
       time_bucket(INTERVAL '15 minutes', event_ts) + INTERVAL '15 minutes' AS window_end,
       {SUMMARY_MEASURES_SQL}
FROM {_TIMED_ALERTS} AS t
WHERE event_ts IS NOT NULL
GROUP BY 1, 2
"""

SUMMARY_SLIDING_SQL = f"""
SELECT window_start, window_start + INTERVAL '15 minutes' AS window_end, {SUMMARY_MEASURES_SQL}
FROM (SELECT *, time_bucket(INTERVAL '1 minute', event_ts) - to_minutes(CAST(step AS BIGINT)) AS window_start
      FROM {_TIMED_ALERTS} AS t, range(15) AS steps(step)
      WHERE event_ts IS NOT NULL) AS w
GROUP BY 1, 2
"""

DAILY_ALERT_SUMMARY_SQL = f"""
SELECT CAST(event_ts AS DATE) AS event_date, {SUMMARY_MEASURES_SQL}
FROM {_TIMED_ALERTS} AS t
WHERE event_ts IS NOT NULL
GROUP BY 1
"""

HOURLY_ALERT_SUMMARY_SQL = f"""
SELECT date_trunc('hour', event_ts) AS window_start, date_trunc('hour', event_ts) + INTERVAL '1 hour' AS window_end,
       {SUMMARY_MEASURES_SQL}
FROM {_TIMED_ALERTS} AS t
WHERE event_ts IS NOT NULL
GROUP BY 1, 2
"""

DEDUPED_ALERT_SUMMARY_SQL = f"""
SELECT {SUMMARY_MEASURES_SQL}
FROM (SELECT *, CASE WHEN event_id IS NULL THEN 1
                     ELSE row_number() OVER (PARTITION BY event_id ORDER BY "timestamp", "partition", "offset") END AS n
      FROM {decoded_sql(ALERT_TABLE, keep=("timestamp", "partition", "offset"))} AS a) AS ranked
WHERE n = 1
"""

ALERTS_BY_COLOR_SQL = f"""
SELECT lower(color_name) AS color, CAST(count(*) AS BIGINT) AS alerts,
       max(speed) AS maximum_speed, max(gear) AS maximum_gear, max(rpm) AS maximum_rpm
FROM {_ALERTS} AS a
GROUP BY 1
"""

ALERTS_BY_BRAND_MODEL_SQL = f"""
SELECT brand_name, model_name, CAST(count(*) AS BIGINT) AS alerts, CAST(count(DISTINCT car_id) AS BIGINT) AS cars,
       max(speed) AS maximum_speed
FROM {_ALERTS} AS a
GROUP BY brand_name, model_name
"""

ALERTS_BY_DRIVER_SQL = f"""
SELECT driver_id, CAST(count(*) AS BIGINT) AS alerts, CAST(count(DISTINCT car_id) AS BIGINT) AS cars,
       max(speed) AS maximum_speed, max(rpm) AS maximum_rpm
FROM {_ALERTS} AS a
WHERE driver_id IS NOT NULL
GROUP BY driver_id
"""

ALERTS_BY_CAR_SQL = f"""
SELECT car_id, CAST(count(*) AS BIGINT) AS alerts, min(event_ts) AS first_alert, max(event_ts) AS last_alert,
       max(speed) AS maximum_speed, max(rpm) AS maximum_rpm
FROM {_TIMED_ALERTS} AS t
WHERE car_id IS NOT NULL
GROUP BY car_id
"""

TOP_ALERTING_CARS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, car_id) AS INTEGER) AS rank, car_id, alerts
FROM (SELECT car_id, CAST(count(*) AS BIGINT) AS alerts FROM {_ALERTS} AS a
      WHERE car_id IS NOT NULL GROUP BY car_id) AS c
ORDER BY alerts DESC, car_id
LIMIT 10
"""

ALERT_SUMMARY_COLORS_SQL = f"""
SELECT color, CAST((SELECT sum(CASE WHEN lower(color_name) = color THEN 1 ELSE 0 END) FROM {_ALERTS} AS a) AS BIGINT)
       AS alerts
FROM (VALUES ('black'), ('white'), ('silver')) AS listed(color)
"""

ALERT_RULE_AUDIT_SQL = f"""
WITH rules AS (
    SELECT *, speed > 120 AS s, rpm > 6000 AS r, gear <> expected_gear AS g FROM {_ALERTS} AS a
), tagged AS (
    SELECT CASE
        WHEN event_id IS NULL AND event_time IS NULL AND car_id IS NULL AND speed IS NULL AND rpm IS NULL
             AND gear IS NULL AND expected_gear IS NULL AND driver_id IS NULL AND brand_name IS NULL
             AND model_name IS NULL AND color_name IS NULL THEN 'undecodable'
        WHEN s AND r AND g THEN 'all_rules'
        WHEN coalesce(s, false) OR coalesce(r, false) OR coalesce(g, false) THEN 'some_rules'
        WHEN s IS NOT NULL AND r IS NOT NULL AND g IS NOT NULL THEN 'no_rule'
        ELSE 'undetermined' END AS category
    FROM rules
)
SELECT c.category, CAST(count(t.category) AS BIGINT) AS records
FROM (VALUES ('undecodable'), ('all_rules'), ('some_rules'), ('no_rule'), ('undetermined')) AS c(category)
LEFT JOIN tagged AS t ON t.category = c.category
GROUP BY c.category
"""

ALERT_INCIDENTS_SQL = f"""
SELECT car_id, min(event_ts) AS incident_start, max(event_ts) AS incident_end, CAST(count(DISTINCT event_id) AS BIGINT) AS alerts,
       max(speed) AS maximum_speed, max(rpm) AS maximum_rpm
FROM (SELECT *, sum(opens) OVER (PARTITION BY car_id ORDER BY event_ts) AS incident
      FROM (SELECT *, CASE WHEN event_ts - lag(event_ts) OVER (PARTITION BY car_id ORDER BY event_ts) <= INTERVAL '15 minutes'
                           THEN 0 ELSE 1 END AS opens
            FROM {_TIMED_ALERTS} AS t WHERE car_id IS NOT NULL AND event_ts IS NOT NULL) AS marked) AS numbered
GROUP BY car_id, incident
"""
