"""Comparing a rebuilt cars table with the one in use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carpulse.schemas import CARS


def check_release(in_use: DataFrame, cars: DataFrame, models: DataFrame, colors: DataFrame) -> DataFrame:
    """The distinct rows of ``cars``, with the ``reason`` to set a row aside (null for good ones) and its ``change``.

    The first reason that applies counts: ``null_car_id``, ``conflicting`` (the car
    has several different rows), ``unknown_model``, ``unknown_color``. A change is
    ``same``, ``new`` or ``changed`` against ``in_use``. Texts are compared exactly.
    """
    rows = cars.select(*CARS.names).distinct()
    repeated = rows.where("car_id is not null").groupBy("car_id").count().where("count > 1").select("car_id", F.lit(True).alias("conflict"))
    known = {key: table.select(key).distinct().withColumn(f"has_{key}", F.lit(True)) for key, table in (("model_id", models), ("color_id", colors))}
    before = in_use.select(*CARS.names).distinct()
    equal = before.select(*(F.col(c).alias(f"old_{c}") for c in CARS.names)).withColumn("same", F.lit(True))
    listed = before.select("car_id").where("car_id is not null").distinct().withColumn("listed", F.lit(True))
    alike = (F.col("car_id") == F.col("old_car_id")) & F.col("driver_id").eqNullSafe(F.col("old_driver_id"))
    alike &= F.col("model_id").eqNullSafe(F.col("old_model_id")) & F.col("color_id").eqNullSafe(F.col("old_color_id"))
    found = rows.join(repeated, "car_id", "left").join(known["model_id"], "model_id", "left").join(known["color_id"], "color_id", "left")
    found = found.join(listed, "car_id", "left").join(equal, alike, "left")
    reason = (
        F.when(F.col("car_id").isNull(), "null_car_id").when(F.col("conflict"), "conflicting")
        .when(F.col("has_model_id").isNull(), "unknown_model").when(F.col("has_color_id").isNull(), "unknown_color")
    )
    change = F.when(F.col("same"), "same").when(F.col("listed"), "changed").otherwise("new")
    return found.select(*CARS.names, change.alias("change"), reason.alias("reason"))


def missing_cars(in_use: DataFrame, released: DataFrame) -> DataFrame:
    """The ``car_id`` of every car in use that a release no longer has."""
    return in_use.select("car_id").where("car_id is not null").distinct().join(released, "car_id", "left_anti")


def departed_drivers(before: DataFrame, after: DataFrame) -> DataFrame:
    """The drivers (``driver_id``) of one cars table that a later one does not have."""
    return before.select("driver_id").where("driver_id is not null").distinct().join(after.select("driver_id"), "driver_id", "left_anti")
