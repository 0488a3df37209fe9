"""Structured Streaming jobs, replays of captured topics through them, and
restart drills."""

from carpulse.streaming.jobs import (
    ChainPaths,
    SnapshotSink,
    color_transform,
    detection_transform,
    enrichment_transform,
    run_detection,
    run_enrichment,
    run_snapshots,
    run_summary,
    start_chain,
    summary_transform,
    window_transform,
    write_console,
)

__all__ = [
    "ChainPaths",
    "SnapshotSink",
    "color_transform",
    "detection_transform",
    "enrichment_transform",
    "run_detection",
    "run_enrichment",
    "run_snapshots",
    "run_summary",
    "start_chain",
    "summary_transform",
    "window_transform",
    "write_console",
]
