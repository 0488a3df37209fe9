"""Sources and sinks: Parquet tables, topic transports and JSON message coding."""

from carpulse.sources.messages import conform, decode_json, encode_json
from carpulse.sources.tables import load, preview, read_table, table_path, write_table
from carpulse.sources.topics import (
    FileTransport,
    KafkaTransport,
    capture,
    capture_stream,
    ensure_topic,
    publish,
    read_topic,
    read_topic_batch,
    write_topic,
)

__all__ = [
    "FileTransport",
    "KafkaTransport",
    "capture",
    "capture_stream",
    "conform",
    "decode_json",
    "encode_json",
    "ensure_topic",
    "load",
    "preview",
    "publish",
    "read_table",
    "read_topic",
    "read_topic_batch",
    "table_path",
    "write_table",
    "write_topic",
]
