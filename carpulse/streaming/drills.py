"""Restart drills: stop a stage mid-stream and resume it from its checkpoint.

A capture is delivered to a file topic in broker-time portions.  The stage
runs over the first portions, stops, and is started again with the same
checkpoint after the rest arrive.  With the file sink each micro-batch is
committed atomically, so the output equals an uninterrupted run: nothing lost,
nothing repeated.  (With a broker sink delivery is at least once.)
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carpulse.operators.dimensions import Dimensions, load_dimensions
from carpulse.plans.inputs import ALERT_TABLE, ENRICHED_TABLE, SENSOR_TABLE
from carpulse.schemas import ALERT_TOPIC, ENRICHED, ENRICHED_OUT, ENRICHED_TOPIC, SENSOR_TOPIC
from carpulse.session import scratch_dir
from carpulse.sources.messages import decode_json
from carpulse.sources.tables import table_path, write_table
from carpulse.sources.topics import FileTransport, capture, read_topic, read_topic_batch
from carpulse.streaming.jobs import SnapshotSink, run_detection, run_enrichment, run_snapshots, summary_transform
from carpulse.streaming.replay import (
    ALERT_SUMMARY_STREAM_SQL,
    DETECT_ALERTS_STREAM_SQL,
    DRAIN,
    ENRICH_STREAM_SQL,
    final_emission,
    replay_capture,
)

PORTIONS = 4
STOP_AFTER = 2


def _deliver(spark, root, table, topics, topic, first, count, portions):
    replay_capture(spark, capture(spark, root, table), topics, topic, portions, first, count)


def enrich_restart(spark: SparkSession, root: str, portions: int = PORTIONS, stop_after: int = STOP_AFTER) -> DataFrame:
    """Enrichment stopped after ``stop_after`` portions and resumed from its
    checkpoint for the rest; the enriched messages, decoded."""
    run = scratch_dir(spark, "enrich_restart")
    topics = FileTransport(f"{run}/topics")
    checkpoint = f"{run}/checkpoints/enrichment"
    _deliver(spark, root, SENSOR_TABLE, topics, SENSOR_TOPIC, 0, stop_after, portions)
    for phase in range(2):
        dims = load_dimensions(spark, root, cache=True)
        q = run_enrichment(read_topic(spark, topics, SENSOR_TOPIC, fail_on_data_loss=False), dims, topics, checkpoint, trigger=DRAIN)
        q.awaitTermination()
        dims.unpersist()
        if phase == 0:
            _deliver(spark, root, SENSOR_TABLE, topics, SENSOR_TOPIC, stop_after, None, portions)
    return decode_json(read_topic_batch(spark, topics, ENRICHED_TOPIC), ENRICHED_OUT)


def detect_restart(spark: SparkSession, root: str, portions: int = PORTIONS, stop_after: int = STOP_AFTER) -> DataFrame:
    """All-rule detection stopped mid-stream and resumed; the alerts, decoded."""
    run = scratch_dir(spark, "detect_restart")
    topics = FileTransport(f"{run}/topics")
    checkpoint = f"{run}/checkpoints/detection"
    _deliver(spark, root, ENRICHED_TABLE, topics, ENRICHED_TOPIC, 0, stop_after, portions)
    for phase in range(2):
        run_detection(read_topic(spark, topics, ENRICHED_TOPIC), topics, checkpoint, trigger=DRAIN).awaitTermination()
        if phase == 0:
            _deliver(spark, root, ENRICHED_TABLE, topics, ENRICHED_TOPIC, stop_after, None, portions)
    return decode_json(read_topic_batch(spark, topics, ALERT_TOPIC), ENRICHED)


def alert_summary_restart(spark: SparkSession, root: str, portions: int = PORTIONS, stop_after: int = STOP_AFTER) -> DataFrame:
    """The running summary stopped mid-stream and resumed from its checkpoint,
    so totals continue rather than recount; its final emission."""
    run = scratch_dir(spark, "summary_restart")
    topics = FileTransport(f"{run}/topics")
    sink = SnapshotSink(f"{run}/snapshots", console=True)
    checkpoint = f"{run}/checkpoints/summary"
    _deliver(spark, root, ALERT_TABLE, topics, ALERT_TOPIC, 0, stop_after, portions)
    for phase in range(2):
        q = run_snapshots(summary_transform(read_topic(spark, topics, ALERT_TOPIC)), sink, checkpoint, DRAIN, "summary")
        q.awaitTermination()
        if phase == 0:
            _deliver(spark, root, ALERT_TABLE, topics, ALERT_TOPIC, stop_after, None, portions)
    return final_emission(spark, sink, summary_transform)


def _snapshot_dimensions(dims: Dimensions | dict[str, DataFrame], folder: str) -> None:
    tables = dims if isinstance(dims, dict) else {"cars": dims.cars, "car_models": dims.models, "car_colors": dims.colors}
    for name, df in tables.items():
        write_table(df, table_path(folder, name))


def dimension_refresh_drill(
    spark: SparkSession,
    root: str,
    rebuild: Callable[[Dimensions], dict[str, DataFrame]],
    portions: int = PORTIONS,
    stop_after: int = STOP_AFTER,
) -> DataFrame:
    """Enrichment over the first portions with the dimensions under ``root``;
    then it is stopped, the dimensions are rebuilt by ``rebuild`` into a new
    snapshot folder, and enrichment restarts from its checkpoint with them for
    the remaining portions.

    The rebuilt tables go to a fresh folder rather than over the old one,
    because a Parquet overwrite is not atomic.  Returns the enriched messages
    of both runs, decoded, with ``dimension_version`` 1 or 2 telling which
    dimensions enriched each row (from the time the message was written).
    """
    run = scratch_dir(spark, "dimension_refresh")
    topics = FileTransport(f"{run}/topics")
    checkpoint = f"{run}/checkpoints/enrichment"
    first, second = f"{run}/dims-1", f"{run}/dims-2"
    _snapshot_dimensions(load_dimensions(spark, root), first)
    _deliver(spark, root, SENSOR_TABLE, topics, SENSOR_TOPIC, 0, stop_after, portions)
    restart_at = None
    for folder in (first, second):
        if folder == second:
            _snapshot_dimensions(rebuild(load_dimensions(spark, first)), second)
            _deliver(spark, root, SENSOR_TABLE, topics, SENSOR_TOPIC, stop_after, None, portions)
            restart_at = datetime.now(timezone.utc)
        dims = load_dimensions(spark, folder, cache=True)
        q = run_enrichment(read_topic(spark, topics, SENSOR_TOPIC, fail_on_data_loss=False), dims, topics, checkpoint,
                           trigger=DRAIN)
        q.awaitTermination()
        dims.unpersist()
    records = read_topic_batch(spark, topics, ENRICHED_TOPIC)
    version = F.when(F.col("timestamp") >= F.lit(restart_at), 2).otherwise(1)
    return decode_json(records.withColumn("dimension_version", version), ENRICHED_OUT, keep=["dimension_version"]).select(
        *ENRICHED_OUT.names, "dimension_version"
    )


# DuckDB statements of the drills' final results: a restarted stage ends with
# what an uninterrupted one gives.  The tests compare each drill with them.
ENRICH_RESTART_SQL = ENRICH_STREAM_SQL

DETECT_RESTART_SQL = DETECT_ALERTS_STREAM_SQL

ALERT_SUMMARY_RESTART_SQL = ALERT_SUMMARY_STREAM_SQL
