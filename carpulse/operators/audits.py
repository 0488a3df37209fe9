"""Data-quality audits of the dimensions, the topics and enrichment.

Where an audit only needs counts, readings are first reduced to one row per
``car_id`` (a partially aggregated count) and only then joined to per-car
facts from the dimensions.  Both sides of that join have one row per key, so
a car that sends a third of all messages costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carpulse.functions.columns import all_null, lag_micros, parse_event_time

DROP_REASONS = ("enriched", "null_car_id", "unknown_car", "unknown_model", "unknown_color")
# Lateness beyond which a record misses a 15-minute watermark, in microseconds.
LATE_MICROS = 15 * 60 * 1_000_000


def _unpivot_one_row(one: DataFrame, names: Sequence[str], label: str, value: str) -> DataFrame:
    return one.unpivot([], list(names), label, value)


def _key_set(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))


def car_match_status(cars: DataFrame, models: DataFrame, colors: DataFrame) -> DataFrame:
    """Per non-null ``car_id``: how its cars rows match the dimensions.

    ``has_model``: some row's model_id is a car_models key; ``has_both``: some
    row matches both a model and a color; ``combos``: the number of enriched
    rows one reading of this car yields (matching model rows times matching
    color rows, summed over the car's rows).
    """
    model_n = models.where(F.col("model_id").isNotNull()).groupBy("model_id").agg(F.count(F.lit(1)).alias("_mn"))
    color_n = colors.where(F.col("color_id").isNotNull()).groupBy("color_id").agg(F.count(F.lit(1)).alias("_cn"))
    rows = (
        cars.where(F.col("car_id").isNotNull())
        .select("car_id", "model_id", "color_id")
        .join(model_n, "model_id", "left")
        .join(color_n, "color_id", "left")
    )
    return rows.groupBy("car_id").agg(
        F.bool_or(F.col("_mn").isNotNull()).alias("has_model"),
        F.bool_or(F.col("_mn").isNotNull() & F.col("_cn").isNotNull()).alias("has_both"),
        F.sum(F.coalesce(F.col("_mn") * F.col("_cn"), F.lit(0))).cast("bigint").alias("combos"),
        F.count(F.lit(1)).alias("car_rows"),
    )


def readings_per_car(readings: DataFrame) -> DataFrame:
    """Reading count per ``car_id`` (null included as its own group)."""
    return readings.groupBy("car_id").agg(F.count(F.lit(1)).alias("readings"))


def enrichment_drops(readings: DataFrame, cars: DataFrame, models: DataFrame, colors: DataFrame) -> DataFrame:
    """Why enrichment keeps or drops each reading: record counts per reason.

    'enriched' when enrichment yields at least one row; else the first of
    'null_car_id', 'unknown_car', 'unknown_model', 'unknown_color' that applies.
    """
    status = car_match_status(cars, models, colors)
    per_car = readings_per_car(readings).join(status, "car_id", "left")
    reason = (
        F.when(F.col("car_id").isNull(), "null_car_id")
        .when(F.col("has_model").isNull(), "unknown_car")
        .when(~F.col("has_model"), "unknown_model")
        .when(~F.col("has_both"), "unknown_color")
        .otherwise("enriched")
    )
    tagged = per_car.select(reason.alias("reason"), "readings")
    one = tagged.agg(*[
        F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("readings"))), F.lit(0)).cast("bigint").alias(r)
        for r in DROP_REASONS
    ])
    return _unpivot_one_row(one, DROP_REASONS, "reason", "records")


def car_fanout(readings: DataFrame, cars: DataFrame, models: DataFrame, colors: DataFrame) -> DataFrame:
    """Car ids on two or more cars rows, with the readings they multiply.

    ``enriched_rows`` is readings times the enriched rows each reading yields,
    which is exactly the row count enrichment produces for that car.
    """
    status = car_match_status(cars, models, colors).where(F.col("car_rows") >= 2)
    counts = readings_per_car(readings.where(F.col("car_id").isNotNull()))
    joined = status.join(counts, "car_id", "left")
    n = F.coalesce(F.col("readings"), F.lit(0)).cast("bigint")
    return joined.select(
        "car_id",
        F.col("car_rows").cast("bigint").alias("car_rows"),
        n.alias("readings"),
        (n * F.col("combos")).cast("bigint").alias("enriched_rows"),
    )


def car_key_audit(cars: DataFrame, models: DataFrame, colors: DataFrame) -> DataFrame:
    """Counts for the eight key checks of the cars table, all present.

    One read of the table: rows are grouped by ``car_id`` (null ids form one
    group), each group carries its row-level check counts and its number of
    distinct (driver, model, color) variants, and one final row sums them.
    """
    flagged = (
        cars.join(_key_set(models, "model_id", "_known_model"), "model_id", "left")
        .join(_key_set(colors, "color_id", "_known_color"), "color_id", "left")
    )
    per_key = flagged.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("driver_id").isNull()).alias("_null_driver"),
        F.count_if(F.col("model_id").isNull()).alias("_null_model"),
        F.count_if(F.col("color_id").isNull()).alias("_null_color"),
        F.count_if(F.col("model_id").isNotNull() & F.col("_known_model").isNull()).alias("_unknown_model"),
        F.count_if(F.col("color_id").isNotNull() & F.col("_known_color").isNull()).alias("_unknown_color"),
        F.count_distinct(F.struct("driver_id", "model_id", "color_id")).alias("_variants"),
    )
    keyed = F.col("car_id").isNotNull()

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    one = per_key.agg(
        total(F.when(~keyed, F.col("_n"))).alias("null_car_id"),
        total(F.col("_null_driver")).alias("null_driver_id"),
        total(F.col("_null_model")).alias("null_model_id"),
        total(F.col("_null_color")).alias("null_color_id"),
        total(F.when(keyed & (F.col("_n") > 1), F.col("_n"))).alias("repeated_car_id"),
        F.count_if(keyed & (F.col("_variants") > 1)).alias("conflicting_car_id"),
        total(F.col("_unknown_model")).alias("unknown_model_id"),
        total(F.col("_unknown_color")).alias("unknown_color_id"),
    )
    return _unpivot_one_row(one, one.columns, "check", "count")


def dimension_key_audit(models: DataFrame, colors: DataFrame) -> DataFrame:
    """Null or repeated keys in the model and color dimensions."""
    keys = models.select(F.lit("car_models").alias("table_name"), F.col("model_id").alias("key_value")).unionByName(
        colors.select(F.lit("car_colors").alias("table_name"), F.col("color_id").alias("key_value"))
    )
    counted = keys.groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col("key_value").isNull() | (F.col("rows") >= 2))


def decode_failures(decoded: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per topic: records, null values, undecodable payloads and unusable fields.

    ``decoded`` holds the broker columns ``topic`` and ``value`` next to the
    decoded ``fields``.
    """
    decodable = F.col("value").isNotNull() & ~all_null(*fields)
    return decoded.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_value"),
        F.count_if(F.col("value").isNotNull() & all_null(*fields)).alias("undecodable"),
        F.count_if(decodable & F.col("car_id").isNull()).alias("no_car_id"),
        F.count_if(decodable & F.col("speed").isNull()).alias("no_speed"),
        F.count_if(decodable & parse_event_time("event_time").isNull()).alias("bad_event_time"),
    )


def redeliveries(records: DataFrame) -> DataFrame:
    """Payloads delivered two or more times per topic, with first and last broker time."""
    grouped = (
        records.where(F.col("value").isNotNull())
        .groupBy("topic", "value")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    return grouped.where(F.col("deliveries") >= 2).select(
        "topic", F.col("value").cast("string").alias("value"), "deliveries", "first_seen", "last_seen"
    )


def offsets_by_partition(records: DataFrame) -> DataFrame:
    """Record count, offset range and broker-time range per topic partition."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def late_arrivals(decoded: DataFrame, late_micros: int = LATE_MICROS) -> DataFrame:
    """Per topic: records with a usable event time, how many reached the broker
    more than the watermark delay after it, and the largest lag in whole seconds."""
    lag = lag_micros("timestamp", parse_event_time("event_time"))
    timed = decoded.select("topic", lag.alias("_lag"))
    return timed.groupBy("topic").agg(
        F.count("_lag").alias("timed"),
        F.count_if(F.col("_lag") > F.lit(late_micros)).alias("late"),
        F.floor(F.max("_lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )
