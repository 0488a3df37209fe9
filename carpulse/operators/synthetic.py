"""Synthetic readings: one per cars row per one-second tick.

Values are hashes of (seed, field, car row, copy number, tick), not ``rand()``,
so the same inputs give the same rows whatever the partitioning and a retried
task reproduces exactly what it wrote.  Identical cars rows are told apart by
a copy number: rows are counted per distinct content, and each count is
expanded back.  A group of copies can be huge, so it is first cut into chunks
that are spread over tasks, and only then expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carpulse.functions.columns import event_id, uniform_int

CAR_COLUMNS = ["car_id", "driver_id", "model_id", "color_id"]
# Copies of one cars row expanded by one task.
COPIES_PER_CHUNK = 100_000
# Value ranges of a reading, both ends inclusive.
SPEED_RANGE = (0, 200)
RPM_RANGE = (0, 8000)
GEAR_RANGE = (1, 7)


def generate_readings(
    cars: DataFrame,
    start: str = "2026-03-02 00:00:00",
    ticks: int = 60,
    seed: int = 0,
    copies_per_chunk: int = COPIES_PER_CHUNK,
    first_tick: int = 0,
) -> DataFrame:
    """Readings for every cars row at ticks ``first_tick`` .. ``first_tick + ticks - 1``,
    tick ``t`` being ``start`` (UTC) plus ``t`` seconds.

    Speed, rpm and gear are independent uniform draws; ``event_id`` is a
    reproducible identifier distinct across rows and ticks, so consecutive
    calls with advancing ``first_tick`` continue one another.  Rows: cars rows
    x ticks.
    """
    groups = cars.select(*CAR_COLUMNS).groupBy(*CAR_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    n_chunks = F.ceil(F.col("_n") / F.lit(copies_per_chunk)).cast("int")
    chunks = groups.select(*CAR_COLUMNS, "_n", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("_chunk"))
    spread = chunks.repartition(*[F.col(c) for c in CAR_COLUMNS], F.col("_chunk"))
    first = F.col("_chunk") * F.lit(copies_per_chunk)
    last = F.least(F.col("_n"), first + F.lit(copies_per_chunk)) - 1
    copies = spread.select(*CAR_COLUMNS, F.explode(F.sequence(first, last)).alias("_copy"))
    tick_range = F.sequence(F.lit(first_tick), F.lit(first_tick + ticks - 1))
    rows = copies.select(*CAR_COLUMNS, "_copy", F.explode(tick_range).alias("_tick"))
    keys = [*CAR_COLUMNS, "_copy", "_tick"]
    tick_time = F.timestamp_add("SECOND", F.col("_tick"), F.lit(start).cast("timestamp_ntz"))
    return rows.select(
        event_id(*keys, seed=seed).alias("event_id"),
        F.date_format(tick_time, "yyyy-MM-dd HH:mm:ss").alias("event_time"),
        F.col("car_id"),
        uniform_int(*SPEED_RANGE, *keys, seed=seed, field="speed").alias("speed"),
        uniform_int(*RPM_RANGE, *keys, seed=seed, field="rpm").alias("rpm"),
        uniform_int(*GEAR_RANGE, *keys, seed=seed, field="gear").alias("gear"),
    )
