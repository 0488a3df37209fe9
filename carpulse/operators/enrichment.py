"""Enrichment: join readings to cars, models and colors.

Readings are the large side and their ``car_id`` is skewed: one car may send
a large share of all messages.  A shuffle join would send all of that car's
rows to one task; adaptive execution's skew join splits such a partition at run
time, in batch and in each micro-batch of the streaming job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carpulse.functions.columns import SUMMARY_COLORS, expected_gear

READING_COLUMNS = ["event_id", "event_time", "car_id", "speed", "rpm", "gear"]
ENRICHED_COLUMNS = READING_COLUMNS + ["driver_id", "brand_name", "model_name", "color_name", "expected_gear"]

def lookup(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join of a large left side with a lookup table on one key.

    A small lookup table is broadcast by the planner from its size estimate;
    a large one is shuffled.
    """
    return left.join(right, key)


def join_cars(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Attach each reading to every cars row with the same ``car_id``."""
    r = readings.select(*READING_COLUMNS)
    c = cars.select("car_id", "driver_id", "model_id", "color_id")
    return r.join(c, "car_id").select(*READING_COLUMNS, "driver_id", "model_id", "color_id")


def join_models(car_matched: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``car_brand`` and ``car_model`` through ``model_id``."""
    out = lookup(car_matched, models.select("model_id", "car_brand", "car_model"), "model_id")
    return out.select(*car_matched.columns, "car_brand", "car_model")


def join_colors(car_matched: DataFrame, colors: DataFrame) -> DataFrame:
    """Add ``color_name`` through ``color_id``."""
    out = lookup(car_matched, colors.select("color_id", "color_name"), "color_id")
    return out.select(*car_matched.columns, "color_name")


def project_enriched(joined: DataFrame, speed: str | Column = "speed") -> DataFrame:
    """The enriched columns in their written order, with ``expected_gear`` last."""
    return joined.select(
        *READING_COLUMNS, "driver_id", "brand_name", "model_name", "color_name",
        expected_gear(speed).alias("expected_gear"),
    )


def enrich(readings: DataFrame, profile: DataFrame) -> DataFrame:
    """Enrich readings with driver, brand, model, color and expected gear.

    ``profile`` is the car profile (cars joined to models and colors).  One
    output row per matching combination; null or unknown keys drop the reading.
    """
    r = readings.select(*READING_COLUMNS)
    return project_enriched(r.join(profile, "car_id"))


def enriched_counts(readings: DataFrame, profile: DataFrame, **flags: Column) -> DataFrame:
    """Enriched-row counts per profile row and per combination of ``flags``.

    The flags may use the reading columns and ``expected_gear``.  Readings are
    first reduced to one row per car and flag combination (a partially
    aggregated count, so a car that sends a third of all messages becomes a
    handful of rows), and only those counts meet the car profile.  Each
    output row carries the profile columns, the flags and ``rows``: how many
    enriched readings with those flags the car profile row yields.  Summing
    ``rows`` over any grouping gives exactly what counting the enriched
    readings would.
    """
    r = readings.select(*READING_COLUMNS).withColumn("expected_gear", expected_gear("speed"))
    counts = (
        r.where(F.col("car_id").isNotNull())
        .groupBy("car_id", *[c.alias(n) for n, c in flags.items()])
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.join(profile, "car_id")


def summarize_enriched(
    readings: DataFrame, profile: DataFrame, where: Column | None = None, colors: Sequence[str] = SUMMARY_COLORS
) -> DataFrame:
    """The one-row alert summary of the enriched readings that pass ``where``,
    computed without joining readings one by one.

    Each car's passing readings are reduced to a count and the maxima of
    speed, gear and rpm; the car profile then weights each count by its rows
    and names its color.  Maxima do not change when rows repeat, so the result
    equals summarizing the enriched rows themselves, including nulls on empty
    input.
    """
    r = readings.select(*READING_COLUMNS).withColumn("expected_gear", expected_gear("speed"))
    if where is not None:
        r = r.where(where)
    per_car = r.where(F.col("car_id").isNotNull()).groupBy("car_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("speed").alias("_speed"),
        F.max("gear").alias("_gear"),
        F.max("rpm").alias("_rpm"),
    )
    joined = per_car.join(profile.select("car_id", "color_name"), "car_id")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("num_of_rows"),
        *[F.sum(F.when(F.lower("color_name") == F.lit(c), F.col("_n")).otherwise(0)).cast("bigint").alias(f"num_of_{c}")
          for c in colors],
        F.max("_speed").alias("maximum_speed"),
        F.max("_gear").alias("maximum_gear"),
        F.max("_rpm").alias("maximum_rpm"),
    )
