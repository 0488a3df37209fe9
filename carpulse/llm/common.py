"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

# Rows handed to a batch function at once; bounds a task's memory.
ROWS_PER_STEP = 512
# Bits of a filter over digests. Its size does not depend on the data.
FILTER_BITS = 1 << 22


def map_rows(
    df: DataFrame,
    schema: str,
    process: Callable[..., Sequence],
    rows_per_step: int = ROWS_PER_STEP,
) -> DataFrame:
    """Run ``process`` over slices of ``df`` inside the tasks.

    ``process`` gets one Python list per input column and returns one sequence
    per column of ``schema``. The number of rows may change. Nothing is shuffled.
    """
    fields = StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_step):
                part = batch.slice(start, rows_per_step)
                made = process(*(c.to_pylist() for c in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(made, arrow, strict=True)], schema=arrow
                )

    return df.mapInArrow(run, fields)


def fold(column: str, folds: int) -> Column:
    """The fold (0 to ``folds`` - 1) of an id: CRC-32 of its decimal text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, in hash order of their ids.

    The labels are cut to the bound before they meet the texts, so the join
    broadcasts at most ``rows`` small rows. Null ids, labels and repeated ids
    are left out.
    """
    chosen = (
        labels.select("doc_id", F.col(label).alias("label"))
        .where("doc_id is not null and label is not null")
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def term_bytes(digits: bool) -> bytes:
    """A table for ``terms``: A to Z become a to z; all other ASCII but letters, and ``digits`` if wanted, separates."""
    kept = {c: ord(chr(c).lower()) for c in range(128) if chr(c).isalpha() or digits and chr(c).isdigit()}
    return bytes(c if c > 127 else kept.get(c, 32) for c in range(256))


def terms(text: str | None, table: bytes) -> list[bytes]:
    """The terms of a whole text in UTF-8, repeats included; a null text has none."""
    return (text or "").encode().translate(table).split()


def digests(words: Sequence[bytes]) -> np.ndarray:
    """64-bit digests of terms, the same in every process."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def digest_filter(found: DataFrame) -> np.ndarray:
    """Bits that are set for every ``digest`` in ``found``, and by chance for some others.

    It is as large for a thousand digests as for a billion, so it can go to every
    task; an exact join must follow. ``passes`` reads it.
    """
    words = found.groupBy(F.expr(f"pmod(digest, {FILTER_BITS}) div 64").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(digest, {FILTER_BITS}) % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool)


def passes(bits: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which digests may be in the filter; none that is in it is missed."""
    return bits[found.view(np.int64) % FILTER_BITS]
