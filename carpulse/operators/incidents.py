"""Incidents: alerts of one car that follow one another closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def alert_incidents(alerts: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """One row per incident: a car's alerts with no more than ``gap_minutes`` between one and the next.

    ``alerts`` has the decoded fields and ``event_ts``. Rows without a car or an
    event time are left out. Repeated event ids count once.

    A car's time line is cut into spans as long as the gap. All alerts of a span
    belong together, so each task first reduces them to one row, and incidents are
    put together from spans. A car that sends a third of all alerts thus has no
    more rows to sort than there are spans in the time covered.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("event_ts")
    timed = alerts.where("car_id is not null and event_ts is not null").select(
        "car_id", "event_ts", "event_id", "speed", "rpm", (at - F.pmod(at, F.lit(gap))).alias("span"))
    spans = timed.groupBy("car_id", "span").agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.max("speed").alias("speed"), F.max("rpm").alias("rpm"))
    in_order = Window.partitionBy("car_id").orderBy("span")
    before = F.unix_micros(F.lag("last").over(in_order))
    opening = F.when(before.isNull() | (F.unix_micros("first") - before > gap), F.col("first"))
    placed = spans.withColumn("opening", opening).withColumn("incident_start", F.last("opening", ignorenulls=True).over(in_order))
    ids = timed.where("event_id is not null").select("car_id", "span", "event_id").distinct()
    return placed.join(ids, ["car_id", "span"], "left").groupBy("car_id", "incident_start").agg(
        F.max("last").alias("incident_end"), F.count_distinct("event_id").alias("alerts"),
        F.max("speed").alias("maximum_speed"), F.max("rpm").alias("maximum_rpm"))
