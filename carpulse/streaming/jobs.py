"""The three long-running stages and the chain that connects them.

    raw sensor topic -> enrichment -> enriched topic -> detection -> alert topic -> summary -> console

Each stage is a pure transform of broker records (``*_transform``) plus a
``run_*`` function that starts it as a Structured Streaming query.  The same
transforms run in batch over captured topics, which is how the batch queries
and the streaming jobs are kept equal.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carpulse.functions.columns import MAX_RPM, MAX_SPEED, SUMMARY_COLORS
from carpulse.operators.alerts import detect_alerts
from carpulse.operators.dimensions import Dimensions
from carpulse.operators.enrichment import enrich
from carpulse.operators.summary import WATERMARK_DELAY, by_color, summarize_alerts, summarize_windows, with_event_time
from carpulse.schemas import ALERT_TOPIC, ENRICHED, ENRICHED_TOPIC, READING, SENSOR_TOPIC
from carpulse.sources.messages import decode_json, encode_json
from carpulse.sources.topics import Transport, ensure_topic, read_topic, write_topic

# The summary re-emits its totals on this cadence.
SUMMARY_TRIGGER = {"processingTime": "1 minute"}


def enrichment_transform(records: DataFrame, dims: Dimensions) -> DataFrame:
    """Raw sensor records to enriched JSON messages (``value``)."""
    return encode_json(enrich(decode_json(records, READING), dims.profile))


def detection_transform(records: DataFrame, match: str = "all", max_speed: int = MAX_SPEED, max_rpm: int = MAX_RPM) -> DataFrame:
    """Enriched records to alert JSON messages: rows that break the rules, unchanged."""
    return encode_json(detect_alerts(decode_json(records, ENRICHED), max_speed, max_rpm, match))


def summary_transform(records: DataFrame, colors: Sequence[str] = SUMMARY_COLORS, delay: str | None = WATERMARK_DELAY) -> DataFrame:
    """Alert records to the running one-row summary.

    The watermark is declared, but the aggregate has no time key, so late rows
    and rows with an unparseable event time are counted: the summary covers all time.
    """
    return summarize_alerts(with_event_time(decode_json(records, ENRICHED), delay), colors)


def color_transform(records: DataFrame) -> DataFrame:
    """Alert records to running per-color counts and maxima."""
    return by_color(decode_json(records, ENRICHED))


def window_transform(
    records: DataFrame, duration: str = "15 minutes", slide: str | None = None, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Alert records to a summary per event-time window with a watermark.

    In append mode a window is emitted once the watermark passes its end, and
    rows arriving after that are dropped.
    """
    return summarize_windows(with_event_time(decode_json(records, ENRICHED), delay), duration, slide)


def run_enrichment(
    records: DataFrame,
    dims: Dimensions,
    sink: Transport,
    checkpoint: str,
    topic: str = ENRICHED_TOPIC,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start enrichment: append enriched messages to ``topic`` as data arrives.

    Each micro-batch is planned adaptively, so the shuffle partition of a car that
    sends a large share of the messages is split at run time. A micro-batch that
    is repeated after a failure reaches a file topic once, and a broker topic at
    least once.
    """
    return write_topic(enrichment_transform(records, dims), sink, topic, checkpoint, trigger, "append", "enrichment")


def run_detection(
    records: DataFrame,
    sink: Transport,
    checkpoint: str,
    match: str = "all",
    topic: str = ALERT_TOPIC,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start detection: append the alerting rows to ``topic``."""
    return write_topic(detection_transform(records, match), sink, topic, checkpoint, trigger, "append", "detection")


def write_console(
    df: DataFrame,
    output_mode: str = "complete",
    trigger: dict | None = None,
    checkpoint: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a stream that prints each micro-batch's result to the console.

    Without ``checkpoint`` Spark keeps the state in a temporary folder, so a
    restart starts over.
    """
    w = df.writeStream.format("console").outputMode(output_mode).option("truncate", "false")
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def run_summary(
    records: DataFrame,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    colors: Sequence[str] = SUMMARY_COLORS,
) -> StreamingQuery:
    """Start the running summary, printing the whole summary to the console
    every minute (``complete`` mode).  With ``checkpoint`` the totals survive
    a restart instead of being recounted."""
    return write_console(summary_transform(records, colors), "complete", trigger or SUMMARY_TRIGGER, checkpoint, "summary")


class SnapshotSink:
    """A ``foreachBatch`` sink for ``complete``-mode results.

    Each emission is written to ``<path>/batch=<id>``, replacing only that
    batch's folder, so a retried micro-batch rewrites its own output and
    nothing else.  With ``console`` the emission is also printed.
    """

    def __init__(self, path: str, console: bool = False):
        self.path = path.rstrip("/")
        self.console = console

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
            if self.console:
                batch.show(truncate=False)
        finally:
            batch.unpersist()

    def latest(self, spark: SparkSession) -> DataFrame:
        """The most recent emission."""
        snaps = spark.read.parquet(self.path)
        last = snaps.agg(F.max("batch").alias("batch"))
        return snaps.join(F.broadcast(last), "batch").drop("batch")


def run_snapshots(
    result: DataFrame, sink: SnapshotSink, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Start a ``complete``-mode aggregate whose emissions go to a snapshot sink."""
    w = result.writeStream.outputMode("complete").foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or SUMMARY_TRIGGER)).start()


@dataclass(frozen=True)
class ChainPaths:
    """Checkpoint folders of the three stages of a chain."""

    enrichment: str
    detection: str
    summary: str


def start_chain(
    spark: SparkSession,
    transport: Transport,
    dims: Dimensions,
    checkpoints: ChainPaths,
    summary_sink: SnapshotSink | None = None,
    raw_records: DataFrame | None = None,
    trigger: dict | None = None,
    summary_trigger: dict | None = None,
    max_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start enrichment, detection and the summary together, linked by topics.

    The three run concurrently until stopped (``spark.streams.awaitAnyTermination``).
    ``raw_records`` replaces the raw sensor topic, e.g. with a capture.
    ``trigger`` drives enrichment and detection; the summary has ``summary_trigger``, every minute by default.
    ``max_per_trigger`` bounds a micro-batch (broker records, or files of a file
    topic), so that a chain started on a full topic catches up in steps.
    """
    for topic in (ENRICHED_TOPIC, ALERT_TOPIC):
        ensure_topic(spark, transport, topic)
    raw = raw_records if raw_records is not None else read_topic(
        spark, transport, SENSOR_TOPIC, fail_on_data_loss=False, max_per_trigger=max_per_trigger)
    q1 = run_enrichment(raw, dims, transport, checkpoints.enrichment, trigger=trigger)
    q2 = run_detection(read_topic(spark, transport, ENRICHED_TOPIC, max_per_trigger=max_per_trigger), transport, checkpoints.detection, trigger=trigger)
    alerts = read_topic(spark, transport, ALERT_TOPIC, max_per_trigger=max_per_trigger)
    if summary_sink is None:
        q3 = run_summary(alerts, checkpoints.summary, summary_trigger)
    else:
        q3 = run_snapshots(summary_transform(alerts), summary_sink, checkpoints.summary, summary_trigger, "summary")
    return [q1, q2, q3]
