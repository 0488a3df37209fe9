"""Batch queries over the enriched topic: decoding, re-encoding and projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carpulse.plans.inputs import ENRICHED_TABLE, decoded_sql, enriched_records
from carpulse.schemas import READING
from carpulse.sources.messages import conform, encode_json


def decode_enriched_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched record decoded, expected_gear as a double, none dropped."""
    return enriched_records(spark, root)


def encode_enriched_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded enriched rows encoded back into one JSON message each."""
    return encode_json(enriched_records(spark, root))


def conform_readings(spark: SparkSession, root: str) -> DataFrame:
    """Decoded enriched rows reduced to the reading schema's columns, uncast."""
    return conform(enriched_records(spark, root), READING)


# DuckDB statements of the queries above, over the enriched capture registered
# as a view under its table name; the tests compare each query with them.
DECODE_ENRICHED_MESSAGES_SQL = f"SELECT * FROM {decoded_sql(ENRICHED_TABLE)} AS e"

CONFORM_READINGS_SQL = f"SELECT event_id, event_time, car_id, speed, rpm, gear FROM {decoded_sql(ENRICHED_TABLE)} AS e"
