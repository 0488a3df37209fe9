"""Batch queries over all three topic captures: decode failures, redeliveries,
lateness and offset ranges, for monitoring and for planning replays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carpulse.functions.columns import lag_micros, parse_event_time
from carpulse.operators import audits
from carpulse.plans.inputs import EVENT_TS_SQL, SENSOR_TABLE, TOPIC_TABLES, decoded_sql, decoded_topic
from carpulse.schemas import ENRICHED, READING
from carpulse.sources.topics import capture


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _records(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return _union([capture(spark, root, t).select(*cols) for t in TOPIC_TABLES])


def decode_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: records with a missing, undecodable or unusable payload."""
    frames = []
    for table in TOPIC_TABLES:
        fields = READING.names if table == SENSOR_TABLE else ENRICHED.names
        d = decoded_topic(spark, root, table, keep=["topic", "value"])
        frames.append(audits.decode_failures(d, fields))
    return _union(frames)


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Payloads a topic delivered more than once, with first and last broker time."""
    return audits.redeliveries(_records(spark, root, "topic", "value", "timestamp"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: records that reached the broker after the 15-minute watermark delay."""
    frames = [
        decoded_topic(spark, root, t, keep=["topic", "timestamp"]).select("topic", "timestamp", "event_time")
        for t in TOPIC_TABLES
    ]
    return audits.late_arrivals(_union(frames))


def topic_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Offset and broker-time range per topic partition."""
    return audits.offsets_by_partition(_records(spark, root, "topic", "partition", "offset", "timestamp"))


# DuckDB statements of the topic queries above, over the captures registered
# as views under their table names; the tests compare each query with them.
_ALL_RECORDS = """(
    SELECT topic, "partition", "offset", "timestamp", value FROM sensor_messages
    UNION ALL SELECT topic, "partition", "offset", "timestamp", value FROM enriched_messages
    UNION ALL SELECT topic, "partition", "offset", "timestamp", value FROM alert_messages
) AS r"""

TOPIC_OFFSETS_SQL = f"""
SELECT topic, "partition", CAST(count(*) AS BIGINT) AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM {_ALL_RECORDS}
GROUP BY topic, "partition"
"""

REDELIVERED_MESSAGES_SQL = f"""
SELECT topic, decode(value) AS value, CAST(count(*) AS BIGINT) AS deliveries,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM {_ALL_RECORDS}
WHERE value IS NOT NULL
GROUP BY topic, value
HAVING count(*) >= 2
"""


def broker_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per topic: approximate median, 90th and 99th percentile of the time from
    a record's event time to its broker time, in seconds, over records whose
    event time parses.  Tracks how far behind real time each stage runs."""
    frames = [
        decoded_topic(spark, root, t, keep=["topic", "timestamp"]).select("topic", "timestamp", "event_time")
        for t in TOPIC_TABLES
    ]
    lag = (lag_micros("timestamp", parse_event_time("event_time")) / F.lit(1_000_000)).alias("lag_seconds")
    lags = _union(frames).select("topic", lag).where(F.col("lag_seconds").isNotNull())
    q = F.percentile_approx("lag_seconds", [0.5, 0.9, 0.99], accuracy)
    agg = lags.groupBy("topic").agg(F.count(F.lit(1)).alias("timed"), q.alias("_q"))
    return agg.select(
        "topic", "timed",
        F.col("_q")[0].alias("lag_p50"), F.col("_q")[1].alias("lag_p90"), F.col("_q")[2].alias("lag_p99"),
    )


def _topic_checks_sql(table: str) -> str:
    fields = READING.names if table == SENSOR_TABLE else ENRICHED.names
    all_null = " AND ".join(f"{f} IS NULL" for f in fields)
    decodable = f"value IS NOT NULL AND NOT ({all_null})"
    return f"""
SELECT topic, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_value,
       CAST(count(*) FILTER (WHERE value IS NOT NULL AND {all_null}) AS BIGINT) AS undecodable,
       CAST(count(*) FILTER (WHERE {decodable} AND car_id IS NULL) AS BIGINT) AS no_car_id,
       CAST(count(*) FILTER (WHERE {decodable} AND speed IS NULL) AS BIGINT) AS no_speed,
       CAST(count(*) FILTER (WHERE {decodable} AND ({EVENT_TS_SQL}) IS NULL) AS BIGINT) AS bad_event_time
FROM {decoded_sql(table, keep=("topic", "value"))} AS d
GROUP BY topic"""


def _lateness_sql(table: str) -> str:
    return f"""
SELECT topic, CAST(count(lag) AS BIGINT) AS timed, CAST(count(*) FILTER (WHERE lag > 900000000) AS BIGINT) AS late,
       CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds
FROM (SELECT topic, epoch_us("timestamp") - epoch_us({EVENT_TS_SQL}) AS lag
      FROM {decoded_sql(table, keep=("topic", "timestamp"))} AS d) AS l
GROUP BY topic"""


DECODE_FAILURES_SQL = " UNION ALL ".join(_topic_checks_sql(t) for t in TOPIC_TABLES)

LATE_ARRIVALS_SQL = " UNION ALL ".join(_lateness_sql(t) for t in TOPIC_TABLES)
