"""Synthetic readings for the fleet in a cars table, and publishing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carpulse.operators.synthetic import generate_readings as generate
from carpulse.schemas import SENSOR_TOPIC
from carpulse.session import scratch_dir
from carpulse.sources.messages import encode_json
from carpulse.sources.tables import load
from carpulse.sources.topics import FileTransport, Transport, publish, read_topic_batch

START = "2026-03-02 00:00:00"
TICKS = 10


def generate_readings(spark: SparkSession, root: str, start: str = START, ticks: int = TICKS, seed: int = 0) -> DataFrame:
    """One synthetic reading per cars row per one-second tick."""
    return generate(load(spark, root, "cars"), start, ticks, seed)


def publish_readings(
    spark: SparkSession,
    root: str,
    start: str = START,
    ticks: int = TICKS,
    seed: int = 0,
    transport: Transport | None = None,
    topic: str = SENSOR_TOPIC,
) -> DataFrame:
    """Publish the generated readings to the raw sensor topic, one JSON message
    each, written by the executors; returns the published values as text.

    Without a transport the topic is a folder under the checkpoint root.
    """
    t = transport or FileTransport(scratch_dir(spark, "topics"))
    publish(encode_json(generate_readings(spark, root, start, ticks, seed)), t, topic)
    return read_topic_batch(spark, t, topic).select(F.col("value").cast("string").alias("value"))
