"""Redelivery handling: keep the first delivery of each message.

A broker redelivers a message at a later offset.  The first delivery of each
key is the one with the smallest (broker time, partition, offset).  It is
found with ``min`` over a struct led by those fields, an aggregate: each task
keeps one row per key before the shuffle, so a key delivered millions of
times never gathers in one task, unlike a ``row_number`` window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIVERY_ORDER = ("timestamp", "partition", "offset")


def first_delivery(
    df: DataFrame,
    key: str = "event_id",
    order: Sequence[str] = DELIVERY_ORDER,
    keep_null_keys: bool = False,
    record_id: Sequence[str] | None = None,
) -> DataFrame:
    """One row per non-null ``key``: the row that is first by ``order``.

    Rows with a null key are dropped, or kept each as they are with
    ``keep_null_keys``.  When ``record_id`` names columns that identify a
    record (for broker records: topic, partition and offset), rows with a null
    key are kept by grouping each on its own identity in the same aggregation,
    so the input is read once; otherwise they are read again and appended.
    Output columns are those of ``df``, in its order.
    """
    payload = [c for c in df.columns if c != key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_first")
    if keep_null_keys and record_id:
        own = F.when(F.col(key).isNull(), F.struct(*[F.col(c) for c in record_id])).alias("_record")
        return df.groupBy(F.col(key), own).agg(first).select(key, "_first.*").select(*df.columns)
    deduped = df.where(F.col(key).isNotNull()).groupBy(key).agg(first).select(key, "_first.*").select(*df.columns)
    if keep_null_keys:
        return deduped.unionByName(df.where(F.col(key).isNull()))
    return deduped
