"""A lasting archive of readings by day, loaded in steps, with each event once.

An archive is a folder with two tables. ``readings`` is divided by event date.
``set_aside`` keeps the records that cannot be archived, with their payloads.

Every load adds only what is missing from both, which makes it safe to repeat: a
load that broke off is run again and completes what it left.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carpulse.functions.columns import all_null, parse_event_time, utc_date
from carpulse.operators.dedupe import first_delivery
from carpulse.schemas import READING
from carpulse.sources.messages import decode_json

ARCHIVED = "event_id string, event_ts timestamp, car_id string, speed int, rpm int, gear int, partition int, offset long, event_date date"
SET_ASIDE = "topic string, partition int, offset long, value binary, reason string"
RECORD = ["topic", "partition", "offset"]


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the archive; empty before the first load."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived readings, one per event id."""
    found = _stored(spark, f"{path}/readings", ARCHIVED)
    return found.select("event_date", *[c for c in found.columns if c != "event_date"])


def read_set_aside(spark: SparkSession, path: str) -> DataFrame:
    """The records that were set aside, each with its payload and the reason."""
    return _stored(spark, f"{path}/set_aside", SET_ASIDE)


def load_archive(records: DataFrame, path: str) -> None:
    """Add raw sensor records to the archive under ``path``.

    Of the records with one event id, the first by broker time, partition and
    offset is archived. An event that is in the archive stays as it is, so captures
    have to be loaded oldest first. Records without an event id or a usable
    event time are set aside.

    Only the event ids of the archive are read. Those that the load repeats are
    looked up first: a load of ordinary size is sent to the archive's tasks, and
    the archive is not shuffled.
    """
    spark = records.sparkSession
    decoded = decode_json(records, READING, keep=[*RECORD, "timestamp", "value"]).withColumn("event_ts", parse_event_time("event_time"))
    usable = F.col("event_id").isNotNull() & F.col("event_ts").isNotNull()

    first = first_delivery(decoded.where(usable).drop("value", "topic", "event_time"))
    archived = read_archive(spark, path).select("event_id")
    known = archived.join(first.select("event_id"), "event_id", "left_semi")
    added = first.join(known, "event_id", "left_anti").withColumn("event_date", utc_date("event_ts")).drop("timestamp")
    # Files follow the days; adaptive execution splits a long day over tasks and joins short ones.
    added.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(f"{path}/readings")

    reason = F.when(all_null(*READING.names), "undecodable").when(F.col("event_id").isNull(), "no event id").otherwise("no event time")
    unusable = decoded.where(~usable).select(*RECORD, "value", reason.alias("reason")).dropDuplicates(RECORD)
    unusable.join(read_set_aside(spark, path).select(*RECORD), RECORD, "left_anti").write.mode("append").parquet(f"{path}/set_aside")
