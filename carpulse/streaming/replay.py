"""Replaying captured topics through the streaming jobs.

A capture is a Parquet table of broker records.  ``replay_capture`` copies it
into a file topic in broker-time order, one portion after another, so a
stream reading that topic sees records arrive in the order the broker did.
The ``*_stream`` functions run a job over a capture until it has drained
(``availableNow``) and return what the job published, decoded, as a batch
DataFrame.  They are how a job's final output is checked against its batch
counterpart.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carpulse.operators.dimensions import load_dimensions
from carpulse.plans.alerts import ALERTS_BY_COLOR_SQL
from carpulse.plans.inputs import (
    ALERT_TABLE,
    ENRICHED_READINGS_SQL,
    ENRICHED_TABLE,
    SENSOR_TABLE,
    SUMMARY_MEASURES_SQL,
    decoded_sql,
)
from carpulse.plans.sensors import ALERT_SUMMARY_SQL
from carpulse.schemas import ALERT_TOPIC, ENRICHED, ENRICHED_OUT, ENRICHED_TOPIC, TOPIC_RECORD
from carpulse.session import scratch_dir
from carpulse.sources.messages import decode_json
from carpulse.sources.topics import FileTransport, capture, capture_stream, ensure_topic, read_topic, read_topic_batch
from carpulse.streaming.jobs import (
    ChainPaths,
    SnapshotSink,
    color_transform,
    run_detection,
    run_enrichment,
    run_snapshots,
    start_chain,
    summary_transform,
    window_transform,
)

DRAIN = {"availableNow": True}
# Capture files per micro-batch in a replay: progress is committed batch by
# batch, so a failure repeats one batch rather than the whole capture.
FILES_PER_BATCH = 1000


def replay_capture(
    spark: SparkSession,
    records: DataFrame,
    transport: FileTransport,
    topic: str,
    portions: int = 1,
    first: int = 0,
    count: int | None = None,
) -> None:
    """Append a capture to a file topic as ``portions`` slices of broker time.

    Slices ``first`` .. ``first + count - 1`` are written, each as its own
    append, so their files reach the topic in broker-time order.  Only the
    time range (one row) comes back to the driver, as microseconds since the
    epoch, so its time zone does not matter; rows go from executors to storage,
    and each slice's time filter is pushed into the Parquet scan.
    """
    span = records.agg(F.unix_micros(F.min("timestamp")).alias("lo"), F.unix_micros(F.max("timestamp")).alias("hi")).first()
    if span is None or span["lo"] is None:
        ensure_topic(spark, transport, topic)
        return
    lo_us, hi_us = span["lo"], span["hi"] + 1
    step = max(1, -(-(hi_us - lo_us) // portions))
    last = portions if count is None else min(portions, first + count)
    for i in range(first, last):
        part = records.where(time_slice(lo_us + i * step, lo_us + (i + 1) * step))
        part.select(*TOPIC_RECORD.names).write.mode("append").parquet(transport.path(topic))


def time_slice(start_us: int, end_us: int) -> Column:
    """Broker times from ``start_us`` up to ``end_us``, compared on the column itself so that scans can skip data."""
    ts = F.col("timestamp")
    return (ts >= F.timestamp_micros(F.lit(start_us))) & (ts < F.timestamp_micros(F.lit(end_us)))


def state_session(spark: SparkSession) -> SparkSession:
    """A session on the same cluster for a stateful replay.

    A stateful query keeps the shuffle partition count it starts with as its
    number of state-store partitions for its whole life, and every
    micro-batch runs one task per state partition.  The replay session uses
    no more partitions than the cluster has cores, nor more than ``spark``
    asks for; the caller's own settings are left untouched.
    """
    session = spark.newSession()
    asked = int(spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.shuffle.partitions", str(max(1, min(asked, spark.sparkContext.defaultParallelism))))
    return session


def empty_summary(spark: SparkSession, transform) -> DataFrame:
    """What a summary transform gives on no records at all."""
    return transform(spark.createDataFrame([], TOPIC_RECORD))


def enrich_stream(spark: SparkSession, root: str) -> DataFrame:
    """Enrichment run as a stream over the raw sensor capture; its published
    messages decoded back.  Dimensions are read once, when the job starts."""
    run = scratch_dir(spark, "enrich_stream")
    topics = FileTransport(f"{run}/topics")
    dims = load_dimensions(spark, root, cache=True)
    q = run_enrichment(capture_stream(spark, root, SENSOR_TABLE, FILES_PER_BATCH), dims, topics, f"{run}/checkpoints/enrichment",
                       trigger=DRAIN)
    q.awaitTermination()
    dims.unpersist()
    return decode_json(read_topic_batch(spark, topics, ENRICHED_TOPIC), ENRICHED_OUT)


def _detect(spark: SparkSession, root: str, match: str) -> DataFrame:
    run = scratch_dir(spark, f"detect_{match}")
    topics = FileTransport(f"{run}/topics")
    q = run_detection(capture_stream(spark, root, ENRICHED_TABLE, FILES_PER_BATCH), topics, f"{run}/checkpoints/detection",
                      match=match, trigger=DRAIN)
    q.awaitTermination()
    return decode_json(read_topic_batch(spark, topics, ALERT_TOPIC), ENRICHED)


def detect_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """All-rule detection run as a stream over the enriched capture; its alerts decoded."""
    return _detect(spark, root, "all")


def detect_alerts_any_stream(spark: SparkSession, root: str) -> DataFrame:
    """Any-rule detection run as a stream over the enriched capture; its alerts decoded."""
    return _detect(spark, root, "any")


def final_emission(spark: SparkSession, sink: SnapshotSink, transform) -> DataFrame:
    """The last emission in ``sink``, or what ``transform`` gives on no
    records when the query never emitted (its snapshot folder is absent)."""
    try:
        return sink.latest(spark)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_summary(spark, transform)


def _snapshot_run(spark: SparkSession, name: str, records: DataFrame, transform, console: bool) -> DataFrame:
    run = scratch_dir(spark, name)
    sink = SnapshotSink(f"{run}/snapshots", console=console)
    q = run_snapshots(transform(records), sink, f"{run}/checkpoints/{name}", DRAIN, name)
    q.awaitTermination()
    return final_emission(spark, sink, transform)


def alert_summary_stream(spark: SparkSession, root: str, console: bool = True) -> DataFrame:
    """The running alert summary over the alert capture: its final emission."""
    return _snapshot_run(spark, "alert_summary", capture_stream(spark, root, ALERT_TABLE, FILES_PER_BATCH), summary_transform, console)


def alerts_by_color_stream(spark: SparkSession, root: str, console: bool = False) -> DataFrame:
    """Running per-color alert counts over the alert capture: the final emission."""
    session = state_session(spark)
    return _snapshot_run(session, "alerts_by_color", capture_stream(session, root, ALERT_TABLE, FILES_PER_BATCH), color_transform, console)


def chained_alert_summary(spark: SparkSession, root: str, console: bool = True) -> DataFrame:
    """Enrichment, all-rule detection and the summary running together as one
    chain linked by file topics, fed the raw sensor capture; the final summary.

    All three stages run concurrently.  Each is waited on in turn until it has
    processed everything its upstream delivered (``processAllAvailable``),
    then all three are stopped.
    """
    run = scratch_dir(spark, "chain")
    topics = FileTransport(f"{run}/topics")
    dims = load_dimensions(spark, root, cache=True)
    sink = SnapshotSink(f"{run}/snapshots", console=console)
    paths = ChainPaths(f"{run}/checkpoints/enrichment", f"{run}/checkpoints/detection", f"{run}/checkpoints/summary")
    queries = start_chain(spark, topics, dims, paths, sink,
                          raw_records=capture_stream(spark, root, SENSOR_TABLE, FILES_PER_BATCH),
                          trigger={"processingTime": "1 second"}, summary_trigger={"processingTime": "1 second"})
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
        dims.unpersist()
    return final_emission(spark, sink, summary_transform)


def summary_windows_late(spark: SparkSession, root: str, slice_minutes: int = 60) -> DataFrame:
    """Windowed alert summary as a stream in ``append`` mode, over the alert
    capture replayed in broker-time order.

    One query runs throughout. It is handed the capture in slices of broker time,
    each a micro-batch, so the watermark trails the newest alert of the slices
    before. A window is emitted once the 15-minute watermark passes its end; alerts
    that arrive after that are dropped, and windows still open when the replay ends
    are not emitted.
    """
    session = spark.newSession()
    # Tasks add their alerts up by window, and only a few windows are open at a time: one state partition does.
    session.conf.set("spark.sql.shuffle.partitions", "1")
    # Each slice drops late alerts and closes windows by the watermark that the slices before have left. No batch
    # without data is needed between them.
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    session.conf.set("spark.sql.streaming.statefulOperator.allowMultiple", "false")
    run = scratch_dir(session, "windows_late")
    topics, staged = FileTransport(f"{run}/topics"), f"{run}/slices"
    number = F.floor(F.unix_seconds("timestamp") / (60 * slice_minutes)).alias("slice")
    records = capture(session, root, ALERT_TABLE).select(*TOPIC_RECORD.names, number)
    records.hint("rebalance", "slice").write.partitionBy("slice").parquet(staged)
    slices = sorted(r["slice"] for r in session.read.schema("slice long").parquet(staged).distinct().collect())
    # An empty slice at the end closes what the last one has left ripe.
    end = max(slices, default=0) + 1
    records.drop("slice").limit(0).write.parquet(f"{staged}/slice={end}")

    ensure_topic(session, topics, ALERT_TOPIC)
    result, hadoop = window_transform(read_topic(session, topics, ALERT_TOPIC)), session.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(run).getFileSystem(session.sparkContext._jsc.hadoopConfiguration())
    query = (
        result.writeStream.format("parquet").outputMode("append").option("path", f"{run}/windows")
        .option("checkpointLocation", f"{run}/checkpoints/windows").start()
    )
    try:
        for at in [*slices, end]:
            if not files.rename(hadoop.Path(f"{staged}/slice={at}"), hadoop.Path(f"{topics.path(ALERT_TOPIC)}/{at}")):
                raise OSError(f"could not deliver slice {at}")
            query.processAllAvailable()
    finally:
        query.stop()
    return session.read.schema(result.schema).parquet(f"{run}/windows")


def recover_dropped_readings(spark: SparkSession, root: str) -> DataFrame:
    """After a rebuild of the dimensions, publish the readings that only the rebuilt ones can enrich.

    Whether a reading is dropped depends on its car alone. So the cars that
    enrichment knows now and did not know before are found first, and the readings
    are joined with those only. The enrichment job itself publishes them, and a
    break leaves no part of a batch behind. Returns the published messages, decoded.
    """
    run = scratch_dir(spark, "recover_dropped")
    topics = FileTransport(f"{run}/topics")
    before, after = load_dimensions(spark, root), load_dimensions(spark, root, suffix="_rebuilt")
    newly_known = after.profile.join(before.profile.select("car_id").distinct(), "car_id", "left_anti")
    recovered = replace(after, profile=newly_known.checkpoint())
    ensure_topic(spark, topics, ENRICHED_TOPIC)
    run_enrichment(capture_stream(spark, root, SENSOR_TABLE, FILES_PER_BATCH), recovered, topics, f"{run}/checkpoints/enrichment",
                   trigger=DRAIN).awaitTermination()
    return decode_json(read_topic_batch(spark, topics, ENRICHED_TOPIC), ENRICHED_OUT)


# DuckDB statements of the replays' final results, over the captures and
# dimensions registered as views under their table names: a drained stream
# gives what the batch statement gives.  The tests compare each replay with them.
ENRICH_STREAM_SQL = f"SELECT * FROM {ENRICHED_READINGS_SQL} AS e"

DETECT_ALERTS_STREAM_SQL = f"""
SELECT * FROM {decoded_sql(ENRICHED_TABLE)} AS e
WHERE speed > 120 AND rpm > 6000 AND gear <> expected_gear
"""

DETECT_ALERTS_ANY_STREAM_SQL = f"""
SELECT * FROM {decoded_sql(ENRICHED_TABLE)} AS e
WHERE speed > 120 OR rpm > 6000 OR gear <> expected_gear
"""

ALERT_SUMMARY_STREAM_SQL = f"SELECT {SUMMARY_MEASURES_SQL} FROM {decoded_sql(ALERT_TABLE)} AS a"

ALERTS_BY_COLOR_STREAM_SQL = ALERTS_BY_COLOR_SQL

CHAINED_ALERT_SUMMARY_SQL = ALERT_SUMMARY_SQL

RECOVER_DROPPED_READINGS_SQL = f"""
SELECT r.event_id, r.event_time, r.car_id, r.speed, r.rpm, r.gear, c.driver_id,
       m.car_brand AS brand_name, m.car_model AS model_name, k.color_name,
       CAST(round(r.speed / 30) AS INTEGER) AS expected_gear
FROM {decoded_sql(SENSOR_TABLE)} AS r
JOIN cars_rebuilt AS c ON r.car_id = c.car_id
JOIN car_models_rebuilt AS m ON c.model_id = m.model_id
JOIN car_colors_rebuilt AS k ON c.color_id = k.color_id
WHERE NOT EXISTS (SELECT 1 FROM cars AS o JOIN car_models AS om ON o.model_id = om.model_id
                  JOIN car_colors AS ok ON o.color_id = ok.color_id WHERE o.car_id = r.car_id)
"""
