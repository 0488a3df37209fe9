"""Message topics: a broker topic, a folder of files, or a captured topic table.

Every reader yields the columns a broker stream source yields (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``), so the transforms downstream do not know which transport
carried the messages.

* ``KafkaTransport``: a live broker.  Needs the broker connector package.
* ``FileTransport``: one folder per topic under a root.  Streams write to it
  through Spark's file sink, which lists the files of each finished micro-batch
  in a commit log; readers follow that log. A micro-batch appears whole or not at
  all, on object stores too, so a chain of file-backed stages restarts from its
  checkpoints without loss or repeats. Such a topic belongs to one checkpoint.
* Captures: a Parquet table holding broker records, read whole or as a stream.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carpulse.schemas import TOPIC_RECORD
from carpulse.sources.tables import table_path


@dataclass(frozen=True)
class KafkaTransport:
    """A broker reached at ``servers``; ``extra`` adds client options (security etc.)."""

    servers: str
    extra: dict[str, str] = field(default_factory=dict)

    def read_options(
        self,
        topic: str,
        starting_offsets: str = "earliest",
        fail_on_data_loss: bool = True,
        starting_timestamp_ms: int | None = None,
        max_offsets_per_trigger: int | None = None,
    ) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic,
            "failOnDataLoss": str(fail_on_data_loss).lower(),
        }
        if starting_timestamp_ms is not None:
            # Each partition starts at its first offset with broker time >= T.
            opts["startingTimestamp"] = str(starting_timestamp_ms)
            opts["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            opts["startingOffsets"] = starting_offsets
        if max_offsets_per_trigger is not None:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        opts.update({f"kafka.{k}" if not k.startswith("kafka.") else k: v for k, v in self.extra.items()})
        return opts

    def write_options(self, topic: str) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.servers, "topic": topic}
        opts.update({f"kafka.{k}" if not k.startswith("kafka.") else k: v for k, v in self.extra.items()})
        return opts


@dataclass(frozen=True)
class FileTransport:
    """Topics as folders of Parquet record files under ``root``."""

    root: str

    def path(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/{topic}"


Transport = KafkaTransport | FileTransport


def _as_records(df: DataFrame, topic: str) -> DataFrame:
    """Shape outgoing messages as broker records for the file transport."""
    key = F.col("key").cast("binary") if "key" in df.columns else F.lit(None).cast("binary")
    return df.select(
        key.alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def ensure_topic(spark: SparkSession, transport: Transport, topic: str) -> None:
    """Make sure a file topic's folder exists so a stream can subscribe to it.

    The folder stays empty: a reader that finds files without a commit log would
    never look for one again.
    """
    if isinstance(transport, FileTransport):
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(transport.path(topic))
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def read_topic(
    spark: SparkSession,
    transport: Transport,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = True,
    max_per_trigger: int | None = None,
    starting_timestamp_ms: int | None = None,
) -> DataFrame:
    """Subscribe to a topic as a stream of broker records.

    With ``starting_timestamp_ms`` each partition starts at its first record
    whose broker time is at or after it (epoch milliseconds), as when
    replaying after a lost checkpoint.
    """
    if isinstance(transport, KafkaTransport):
        opts = transport.read_options(topic, starting_offsets, fail_on_data_loss,
                                      starting_timestamp_ms=starting_timestamp_ms,
                                      max_offsets_per_trigger=max_per_trigger)
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true")
    if max_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    records = reader.parquet(transport.path(topic))
    if starting_timestamp_ms is not None:
        records = records.where(F.col("timestamp") >= F.timestamp_millis(F.lit(starting_timestamp_ms)))
    return records


def read_topic_batch(spark: SparkSession, transport: Transport, topic: str) -> DataFrame:
    """Read everything a topic holds now, as a batch of broker records."""
    if isinstance(transport, KafkaTransport):
        opts = transport.read_options(topic)
        opts.pop("failOnDataLoss", None)
        return spark.read.format("kafka").options(**opts).option("endingOffsets", "latest").load()
    return spark.read.schema(TOPIC_RECORD).option("recursiveFileLookup", "true").parquet(transport.path(topic))


def write_topic(
    df: DataFrame,
    transport: Transport,
    topic: str,
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends ``df``'s ``value`` (and ``key``) to a topic.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; ``None`` processes
    data as soon as it arrives.  Offsets are recorded under ``checkpoint``.
    The broker sink delivers at least once; the file sink exactly once.
    """
    if isinstance(transport, KafkaTransport):
        cols = [c for c in ("key", "value") if c in df.columns]
        writer = df.select(*cols).writeStream.format("kafka").options(**transport.write_options(topic))
    else:
        writer = _as_records(df, topic).writeStream.format("parquet").option("path", transport.path(topic))
    writer = writer.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def publish(df: DataFrame, transport: Transport, topic: str) -> None:
    """Send every row's ``value`` as one message, written from the executors.

    As with a broker, readers may see some messages before others. Use
    ``write_topic`` where a batch has to appear whole.
    """
    if isinstance(transport, KafkaTransport):
        cols = [c for c in ("key", "value") if c in df.columns]
        df.select(*cols).write.format("kafka").options(**transport.write_options(topic)).save()
    else:
        _as_records(df, topic).write.mode("append").parquet(transport.path(topic))


def capture(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A captured topic table (broker records in Parquet), read as a batch."""
    return spark.read.parquet(table_path(root, table))


def capture_stream(spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A captured topic table read as a stream, e.g. to replay it through a job.

    The path is a glob, though it matches this table only, so that both a single
    Parquet file and a folder of files are accepted by the file stream source.
    """
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, table)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
