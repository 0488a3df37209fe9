"""The stages as jobs for ``spark-submit``.

    spark-submit --py-files carpulse.zip carpulse/jobs.py dimensions --tables s3a://bucket/dims
    spark-submit ... carpulse/jobs.py enrich --tables s3a://bucket/dims --topics broker:9092 --checkpoint s3a://bucket/chk/enrich
    spark-submit ... carpulse/jobs.py detect --topics broker:9092 --checkpoint s3a://bucket/chk/detect
    spark-submit ... carpulse/jobs.py summary --topics broker:9092 --checkpoint s3a://bucket/chk/summary

``--topics`` is a broker address, or a folder when it holds a slash. Streaming
stages run until stopped, or with ``--drain`` until they have caught up. Each
stage prints how many records it read and wrote.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carpulse.operators.dimensions import build_dimensions, load_dimensions
from carpulse.plans.inputs import SENSOR_TABLE
from carpulse.schemas import ALERT_TOPIC, ENRICHED_TOPIC, SENSOR_TOPIC, TOPIC_RECORD
from carpulse.session import build_session, scratch_dir
from carpulse.sources.tables import load, table_path, write_table
from carpulse.sources.topics import FileTransport, KafkaTransport, capture_stream, ensure_topic, read_topic
from carpulse.streaming.jobs import detection_transform, enrichment_transform, summary_transform, write_console, write_topic
from carpulse.streaming.replay import FILES_PER_BATCH

DIMENSIONS = ("cars", "car_models", "car_colors")
# Micro-batches whose counts a query keeps until it ends.
BATCHES_COUNTED = 100_000


def arguments(args: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("stage", choices=["dimensions", "enrich", "detect", "summary"])
    parser.add_argument("--tables", help="folder of the dimension tables")
    parser.add_argument("--source", help="folder to take the input from: tables for dimensions, a captured sensor topic for enrich")
    parser.add_argument("--topics", help="broker address, or a folder of file topics")
    parser.add_argument("--checkpoint", help="folder that keeps the stage's progress")
    parser.add_argument("--max-per-trigger", type=int, help="most records (files of a file topic) in a micro-batch")
    parser.add_argument("--drain", action="store_true", help="stop once everything delivered so far is done")
    found = parser.parse_args(args)
    needed = {"dimensions": ["tables"], "enrich": ["tables", "topics", "checkpoint"]}.get(found.stage, ["topics", "checkpoint"])
    if missing := [f"--{n}" for n in needed if not getattr(found, n)]:
        parser.error(f"{found.stage} needs {', '.join(missing)}")
    return found


def counted(df: DataFrame, name: str) -> DataFrame:
    """``df`` as it is; a query over it reports its rows under ``name`` with each micro-batch."""
    return df.observe(name, F.count(F.lit(1)).alias("rows"))


def total(query: StreamingQuery, name: str) -> int:
    """The rows a finished query has counted under ``name``."""
    seen = [p["observedMetrics"].get(name) for p in query.recentProgress]
    return sum(row["rows"] for row in seen if row is not None)


def store_dimensions(spark: SparkSession, tables: str, source: str | None) -> tuple[int, int]:
    """Store the dimension tables, copied from ``source`` or made up for a small fleet; rows read and written."""
    if source is None:
        build_dimensions(spark, tables)
    else:
        for name in DIMENSIONS:
            write_table(load(spark, source, name), table_path(tables, name))
    read, written = (sum(load(spark, root, name).count() for name in DIMENSIONS) for root in (source or tables, tables))
    return read, written


def run(spark: SparkSession, args: argparse.Namespace) -> tuple[int, int]:
    """Run one stage in a session. Returns how many records it read and wrote since it was started."""
    if args.stage == "dimensions":
        return store_dimensions(spark, args.tables, args.source)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", BATCHES_COUNTED)
    topics = FileTransport(args.topics) if "/" in args.topics else KafkaTransport(args.topics)
    trigger = {"availableNow": True} if args.drain else None
    source = {"enrich": SENSOR_TOPIC, "detect": ENRICHED_TOPIC, "summary": ALERT_TOPIC}[args.stage]
    if args.stage == "enrich" and args.source:
        records = capture_stream(spark, args.source, SENSOR_TABLE, args.max_per_trigger or FILES_PER_BATCH)
    else:
        ensure_topic(spark, topics, source)
        records = read_topic(spark, topics, source, fail_on_data_loss=args.stage != "enrich", max_per_trigger=args.max_per_trigger)
    records = counted(records, "read")
    if args.stage == "summary":
        query = write_console(summary_transform(records), "complete", trigger or {"processingTime": "1 minute"}, args.checkpoint, "summary")
        query.awaitTermination()
        if not query.recentProgress:  # nothing has ever arrived
            summary_transform(spark.createDataFrame([], TOPIC_RECORD)).show(truncate=False)
        return total(query, "read"), 1
    if args.stage == "enrich":
        messages, topic = enrichment_transform(records, load_dimensions(spark, args.tables, cache=True)), ENRICHED_TOPIC
    else:
        messages, topic = detection_transform(records), ALERT_TOPIC
    query = write_topic(counted(messages, "written"), topics, topic, args.checkpoint, trigger, "append", args.stage)
    query.awaitTermination()
    return total(query, "read"), total(query, "written")


def run_stages(spark: SparkSession, root: str) -> DataFrame:
    """All four stages, one after another and each started on its own, over the captured sensor topic.

    They share nothing but stored tables and topics. One row per stage says how
    many records it read and wrote; a stage reads what the one before it wrote.
    """
    folder = scratch_dir(spark, "stages")
    stages = {"dimensions": "dimensions", "enrichment": "enrich", "detection": "detect", "summary": "summary"}
    found = []
    for stage, command in stages.items():
        session = spark.newSession()
        places = ["--tables", f"{folder}/tables", "--topics", f"{folder}/topics", "--checkpoint", f"{folder}/checkpoints/{command}"]
        own = ["--source", root] if command in ("dimensions", "enrich") else []
        found.append((stage, *run(session, arguments([command, *places, *own, "--drain"]))))
    return spark.createDataFrame(found, "stage string, records_read long, records_written long")


if __name__ == "__main__":
    given = arguments()
    counts = run(build_session(f"carpulse-{given.stage}", kafka=bool(given.topics) and "/" not in given.topics), given)
    print(f"{given.stage}: {counts[0]} records read, {counts[1]} written")
