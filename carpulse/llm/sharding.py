"""Reproducible shuffle of documents into shards of equal row counts.

Rows are numbered in the order of id, checksum and size, so the numbers do not
depend on how the input files are split. A keyed Feistel network permutes the
numbers; values outside the table are fed back until they fall inside (cycle
walking). Shard and slot follow from a row's number alone, and back.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bits of Spark's monotonically increasing ids; the partition stands above them.
ROW_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of the numbers 0 to ``size`` - 1."""

    size: int
    key: int = 0
    rounds: int = 6

    @property
    def half(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    def _mix(self, x: np.ndarray, step: int) -> np.ndarray:
        # Multipliers of a 64-bit finalizer with good avalanche.
        x = x + np.uint64((self.key * 0x9E3779B97F4A7C15 + step * 0xD1B54A32D192ED03) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return (x ^ (x >> np.uint64(31))) & np.uint64(2**self.half - 1)

    def _pass(self, x: np.ndarray, steps: range) -> np.ndarray:
        low, h = np.uint64(2**self.half - 1), np.uint64(self.half)
        left, right = x >> h, x & low
        if steps.step > 0:
            for s in steps:
                left, right = right, left ^ self._mix(right, s)
        else:
            for s in steps:
                left, right = right ^ self._mix(left, s), left
        return (left << h) | right

    def _walk(self, numbers: np.ndarray, steps: range) -> np.ndarray:
        x = self._pass(np.asarray(numbers).astype(np.uint64), steps)
        while (out := x >= self.size).any():
            x[out] = self._pass(x[out], steps)
        return x.astype(np.int64)

    def forward(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, range(self.rounds))

    def backward(self, places: np.ndarray) -> np.ndarray:
        return self._walk(places, range(self.rounds - 1, -1, -1))


def row_at(shard: int, slot: int, rows: int, shards: int, key: int = 0) -> int:
    """The number of the row that a shard holds in a slot."""
    return int(FeistelPermutation(rows, key).backward(np.array([slot * shards + shard]))[0])


def shuffle_into_shards(docs: DataFrame, shards: int = 24, key: int = 0) -> DataFrame:
    """Give every document a shard and a slot; shard sizes differ by one row at most.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8), ``text_crc32``,
    ``law``, ``shard``, ``slot``, ``grown_shard`` (null: all rows move when the
    number of shards changes) and ``row_number``. A null text counts as empty;
    null and repeated ids are ordinary rows; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    light = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    # Sorted once and written down: counts and numbers below must see the same partitions.
    ordered = (
        light.orderBy("doc_id", "text_crc32", "size")
        .withColumn("place", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = ordered.groupBy(F.shiftright("place", ROW_BITS).alias("part")).count().collect()  # a row for each partition
    starts = np.zeros(max((r["part"] for r in counts), default=0) + 2, np.int64)
    for r in counts:
        starts[r["part"] + 1] = r["count"]
    starts = starts.cumsum()
    permutation = FeistelPermutation(max(1, int(starts[-1])), key)

    @F.pandas_udf("long")
    def number(place: pd.Series) -> pd.Series:
        at = place.to_numpy()
        return pd.Series(starts[at >> ROW_BITS] + (at & (2**ROW_BITS - 1)))

    @F.pandas_udf("long")
    def permuted(numbers: pd.Series) -> pd.Series:
        return pd.Series(permutation.forward(numbers.to_numpy()))

    numbered = ordered.withColumn("row_number", number("place")).withColumn("at", permuted("row_number"))
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        (F.col("at") % shards).cast("int").alias("shard"),
        F.expr(f"at div {int(shards)}").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "row_number",
    )
