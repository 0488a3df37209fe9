"""Alert summaries: the one-row running summary, its event-time windowed and
daily forms, and per-color counts.

The summary measures are ``num_of_rows`` (every row, all-null rows included),
one ``num_of_<color>`` per listed color (rows whose lower-cased
``color_name`` equals it exactly, no trimming) and the maxima of speed, gear
and rpm over non-null values.  On empty input the count is 0 and the rest are
null.  All measures go into one ``agg`` so Spark computes them in a single
partial-then-final aggregation: each task reduces its rows to one row per
group before anything is shuffled, so a hot group costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carpulse.functions.columns import SUMMARY_COLORS, color_indicator, parse_event_time, utc_date

WATERMARK_DELAY = "15 minutes"
WINDOW = "15 minutes"


def summary_measures(colors: Sequence[str] = SUMMARY_COLORS) -> list[Column]:
    """The summary's aggregate expressions, in output order."""
    return [
        F.count(F.lit(1)).alias("num_of_rows"),
        *[F.sum(color_indicator(c)).cast("bigint").alias(f"num_of_{c}") for c in colors],
        F.max("speed").alias("maximum_speed"),
        F.max("gear").alias("maximum_gear"),
        F.max("rpm").alias("maximum_rpm"),
    ]


def summarize_alerts(df: DataFrame, colors: Sequence[str] = SUMMARY_COLORS) -> DataFrame:
    """One row summarizing every row of ``df``."""
    return df.agg(*summary_measures(colors))


def with_event_time(df: DataFrame, delay: str | None = WATERMARK_DELAY, column: str = "event_ts") -> DataFrame:
    """Parse ``event_time`` into ``column`` and, with ``delay``, declare a watermark on it.

    The watermark only matters to time-keyed aggregates; the global running
    summary has no time key and counts late rows too.
    """
    out = df.withColumn(column, parse_event_time("event_time"))
    return out.withWatermark(column, delay) if delay else out


def summarize_windows(
    df: DataFrame,
    duration: str = WINDOW,
    slide: str | None = None,
    time_column: str = "event_ts",
    colors: Sequence[str] = SUMMARY_COLORS,
) -> DataFrame:
    """Summary per event-time window: tumbling, or sliding by ``slide``.

    Windows align to the epoch in UTC, start inclusive, end exclusive; rows
    with a null time belong to no window.
    """
    w = F.window(time_column, duration, slide) if slide else F.window(time_column, duration)
    out = df.where(F.col(time_column).isNotNull()).groupBy(w.alias("window")).agg(*summary_measures(colors))
    return out.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[c for c in out.columns if c != "window"],
    )


def summarize_sliding(
    df: DataFrame, duration: int, slide: int, time_column: str = "event_ts", colors: Sequence[str] = SUMMARY_COLORS
) -> DataFrame:
    """Summary per window of ``duration`` minutes starting every ``slide`` minutes.

    Rows are first summarized per ``slide`` minutes. Only those few rows are
    copied into the windows, which works when windows consist of whole slides.
    """
    if duration % slide:
        raise ValueError("duration must be a multiple of slide")
    parts = summarize_windows(df, f"{slide} minutes", None, time_column, colors)
    counts = ["num_of_rows", *(f"num_of_{c}" for c in colors)]
    maxima = ["maximum_speed", "maximum_gear", "maximum_rpm"]
    out = parts.groupBy(F.window("window_start", f"{duration} minutes", f"{slide} minutes").alias("window")).agg(
        *[F.sum(c).alias(c) for c in counts], *[F.max(c).alias(c) for c in maxima])
    return out.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *counts, *maxima)


def summarize_days(df: DataFrame, time_column: str = "event_ts", colors: Sequence[str] = SUMMARY_COLORS) -> DataFrame:
    """Summary per UTC calendar day; rows with a null time are left out."""
    return (
        df.where(F.col(time_column).isNotNull())
        .groupBy(utc_date(time_column).alias("event_date"))
        .agg(*summary_measures(colors))
    )


def color_counts(df: DataFrame, colors: Sequence[str] = SUMMARY_COLORS) -> DataFrame:
    """One row per listed color with its alert count, ignoring case.

    Counts are 0 for colors that never occur and null when ``df`` is empty.
    One aggregated row is unpivoted, so every listed color gets its row.
    """
    names = [f"c{i}" for i in range(len(colors))]
    one = df.agg(*[F.sum(color_indicator(c)).cast("bigint").alias(n) for c, n in zip(colors, names)])
    long = one.unpivot([], names, "slot", "alerts")
    labels = F.create_map(*[x for n, c in zip(names, colors) for x in (F.lit(n), F.lit(c))])
    return long.select(labels[F.col("slot")].alias("color"), "alerts")


def by_color(df: DataFrame) -> DataFrame:
    """Alert count and maxima per lower-cased color name (null is its own group)."""
    return df.groupBy(F.lower("color_name").alias("color")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.max("speed").alias("maximum_speed"),
        F.max("gear").alias("maximum_gear"),
        F.max("rpm").alias("maximum_rpm"),
    )
