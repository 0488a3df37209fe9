"""The last known reading of every car, kept up to date by a stream.

The stream's state is the table: one row per car, replaced when a reading with
a later event time arrives. Spark keeps it in the checkpoint, from where it can be
read at any time, also while the stream runs. Nothing is written a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carpulse.functions.columns import parse_event_time
from carpulse.plans.inputs import EVENT_TS_SQL, SENSOR_TABLE, decoded_sql
from carpulse.schemas import READING
from carpulse.session import scratch_dir
from carpulse.sources.messages import decode_json
from carpulse.sources.tables import load
from carpulse.sources.topics import capture_stream
from carpulse.streaming.replay import DRAIN, FILES_PER_BATCH, state_session

DELIVERY = ["timestamp", "partition", "offset"]


def last_readings(records: DataFrame) -> DataFrame:
    """Each car's reading with the latest event time, whatever the order of arrival.

    Ties go to the latest broker time, partition and offset. Tasks reduce their
    readings to one per car before the shuffle. Readings without a usable event
    time are left out.
    """
    timed = decode_json(records, READING, keep=DELIVERY).withColumn("event_ts", parse_event_time("event_time"))
    latest = F.max(F.struct("event_ts", *DELIVERY, "speed", "rpm", "gear"))
    return timed.where("event_ts is not null").groupBy("car_id").agg(latest.alias("latest"))


def run_fleet_status(records: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the last readings; ``read_fleet_status`` reads them from the checkpoint."""
    writer = last_readings(records).writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
    return writer.queryName("fleet_status").trigger(**(trigger or {"processingTime": "0 seconds"})).start()


def read_fleet_status(spark: SparkSession, checkpoint: str, cars: DataFrame) -> DataFrame:
    """The last reading of every car in ``cars``, and how long the car has been silent.

    Silence is counted in whole seconds up to the latest event time of all
    readings, those of unknown cars included. Cars without readings have nulls.
    """
    state = spark.read.format("statestore").load(checkpoint)
    buffer = state.schema["value"].dataType.names[0]
    latest = state.select("key.car_id", f"value.{buffer}.*")
    newest = latest.agg(F.unix_micros(F.max("event_ts"))).first()[0]
    silent = F.floor((F.lit(newest).cast("long") - F.unix_micros("event_ts")) / 1_000_000)
    fleet = cars.select("car_id").where("car_id is not null").distinct()
    return fleet.join(latest, "car_id", "left").select(
        "car_id", F.col("event_ts").alias("last_seen"), "speed", "rpm", "gear", silent.alias("silent_seconds"))


def fleet_status(spark: SparkSession, root: str) -> DataFrame:
    """The status of the fleet after the whole sensor capture has streamed through."""
    session = state_session(spark)
    checkpoint = f"{scratch_dir(session, 'fleet_status')}/checkpoint"
    run_fleet_status(capture_stream(session, root, SENSOR_TABLE, FILES_PER_BATCH), checkpoint, DRAIN).awaitTermination()
    return read_fleet_status(session, checkpoint, load(session, root, "cars"))


# The same result stated in DuckDB's SQL, over the tables registered as views; the tests compare both.
FLEET_STATUS_SQL = f"""
WITH timed AS (SELECT *, {EVENT_TS_SQL} AS event_ts FROM {decoded_sql(SENSOR_TABLE, keep=DELIVERY)} AS r),
latest AS (SELECT * FROM timed WHERE event_ts IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY event_ts DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) = 1)
SELECT c.car_id, l.event_ts AS last_seen, l.speed, l.rpm, l.gear,
       CAST(floor((epoch_us((SELECT max(event_ts) FROM timed)) - epoch_us(l.event_ts)) / 1000000) AS BIGINT) AS silent_seconds
FROM (SELECT DISTINCT car_id FROM cars WHERE car_id IS NOT NULL) AS c LEFT JOIN latest AS l ON l.car_id = c.car_id
"""
