"""Jobs that look after stored data: the archive of readings, releases of the
cars table, and the removal of drivers who left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carpulse.operators.archive import load_archive, read_archive
from carpulse.operators.releases import check_release, departed_drivers, missing_cars
from carpulse.plans.inputs import ALERT_TABLE, ENRICHED_TABLE, EVENT_TS_SQL, SENSOR_TABLE, decoded_sql
from carpulse.schemas import CARS, ENRICHED, TOPIC_RECORD
from carpulse.session import scratch_dir
from carpulse.sources.messages import decode_json
from carpulse.sources.tables import load, table_path, write_table
from carpulse.sources.topics import capture


def archive_readings(spark: SparkSession, root: str) -> DataFrame:
    """The captured sensor messages loaded into a new archive: one row per event, by day."""
    path = scratch_dir(spark, "archive")
    load_archive(capture(spark, root, SENSOR_TABLE), path)
    return read_archive(spark, path)


def release_cars(spark: SparkSession, root: str) -> DataFrame:
    """A rebuilt cars table checked against the rebuilt models and colors before enrichment uses it.

    Stores the released table in the form of ``cars``, the rows set aside with
    their reasons, and the cars that the release no longer has. Returns the
    released rows and what each changes.
    """
    path = scratch_dir(spark, "release")
    rebuilt = [load(spark, root, f"{name}_rebuilt") for name in ("cars", "car_models", "car_colors")]
    in_use = load(spark, root, "cars")
    check_release(in_use, *rebuilt).write.parquet(f"{path}/checked")
    checked = spark.read.parquet(f"{path}/checked")
    released = checked.where("reason is null").drop("reason")
    write_table(released.select(*CARS.names), table_path(path, "cars"))
    write_table(checked.where("reason is not null").drop("change"), table_path(path, "cars_set_aside"))
    write_table(missing_cars(in_use, released), table_path(path, "cars_missing"))
    return released


def forget_departed_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The stored enriched and alert messages without the ids of drivers who left the fleet.

    Each topic is stored anew in its own form. Payloads that cannot be decoded are
    not carried over, since they may hold an id. Returns the new messages, decoded.
    """
    path, keep = scratch_dir(spark, "forget"), ["topic", "partition", "offset", "timestamp"]
    departed = departed_drivers(load(spark, root, "cars"), load(spark, root, "cars_rebuilt")).withColumnRenamed("driver_id", "departed")
    out = []
    for table in (ENRICHED_TABLE, ALERT_TABLE):
        decoded = decode_json(capture(spark, root, table), ENRICHED, keep=["key", *keep, "timestampType"])
        known = decoded.join(departed, F.col("driver_id") == F.col("departed"), "left")
        cleaned = known.withColumn("driver_id", F.when(F.col("departed").isNull(), F.col("driver_id")))
        message = F.to_json(F.struct(*ENRICHED.names)).cast("binary").alias("value")
        write_table(cleaned.withColumn("value", message).select(*TOPIC_RECORD.names), table_path(path, table))
        out.append(decode_json(capture(spark, path, table), ENRICHED, keep=keep))
    return out[0].unionByName(out[1])


# DuckDB statements of the queries above, over the tables registered as views under their names.
ARCHIVE_READINGS_SQL = f"""
SELECT CAST(event_ts AS DATE) AS event_date, event_id, event_ts, car_id, speed, rpm, gear, "partition", "offset"
FROM (SELECT *, {EVENT_TS_SQL} AS event_ts FROM {decoded_sql(SENSOR_TABLE, keep=("timestamp", "partition", "offset"))} AS r) AS t
WHERE event_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY "timestamp", "partition", "offset") = 1
"""

RELEASE_CARS_SQL = """
WITH candidate AS (SELECT DISTINCT car_id, driver_id, model_id, color_id FROM cars_rebuilt)
SELECT c.*, CASE
    WHEN EXISTS (SELECT 1 FROM cars AS o WHERE o.car_id = c.car_id AND o.driver_id IS NOT DISTINCT FROM c.driver_id
                 AND o.model_id IS NOT DISTINCT FROM c.model_id AND o.color_id IS NOT DISTINCT FROM c.color_id) THEN 'same'
    WHEN c.car_id IN (SELECT car_id FROM cars WHERE car_id IS NOT NULL) THEN 'changed' ELSE 'new' END AS change
FROM candidate AS c
WHERE car_id IN (SELECT car_id FROM candidate WHERE car_id IS NOT NULL GROUP BY car_id HAVING count(*) = 1)
  AND model_id IN (SELECT model_id FROM car_models_rebuilt WHERE model_id IS NOT NULL)
  AND color_id IN (SELECT color_id FROM car_colors_rebuilt WHERE color_id IS NOT NULL)
"""

FORGET_DEPARTED_DRIVERS_SQL = " UNION ALL ".join(f"""
SELECT topic, "partition", "offset", "timestamp", event_id, event_time, car_id, speed, rpm, gear, expected_gear,
       CASE WHEN driver_id NOT IN (SELECT driver_id FROM cars WHERE driver_id IS NOT NULL
                                   EXCEPT SELECT driver_id FROM cars_rebuilt) THEN driver_id END AS driver_id,
       brand_name, model_name, color_name
FROM {decoded_sql(table, keep=("topic", "partition", "offset", "timestamp"))} AS m
""" for table in (ENRICHED_TABLE, ALERT_TABLE))
