"""Removal of passages that already occurred earlier in the corpus.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts earlier:
in a document with a smaller id, or further ahead in the same one.

Every window is looked up by its anchor, the part of ``GRAM`` bytes with the
least hash inside it. Equal windows have equal anchors, and neighbouring windows
share one, so a document needs few lookups. Stretches around an anchor that are
equal as a whole are settled by their order. Where stretches with one anchor
differ, a suffix array over them finds the windows they have in common.

Rows that repeat both id and text count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carpulse.llm.common import map_rows
from carpulse.llm.near_duplicates import mix64
from carpulse.llm.suffixes import suffix_array
from carpulse.session import scratch_dir

WINDOW, GRAM = 100, 32
POSITION_BITS = 28
# Groups of more different stretches are settled window by window, without a suffix array.
LARGE_GROUP = 2_000
# Bytes that one suffix array is built over.
CHUNK = 100_000
PLACE = "doc_id long, text_crc32 long, start long"
STRETCH = f"gram long, context long, {PLACE}, windows long"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from every position."""
    h = mix64(data.astype(np.uint64) + np.uint64(0x632BE59BD9B4E019))
    width, factor = 1, np.array([0x9E3779B97F4A7C15], np.uint64)
    while width < GRAM:
        h = h[:-width] * factor + h[width:]
        factor = factor * factor + np.uint64(2)
        width *= 2
    return mix64(h)


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The windows of all texts, joined where they follow each other and share an anchor.

    Returns text number, start, number of windows, and the hashes of the anchor
    and of all bytes.
    """
    whole = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    if len(whole) < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    h = gram_hashes(whole)
    at = np.uint64((1 << POSITION_BITS) - 1)
    least = (h & ~at) | np.arange(len(h), dtype=np.uint64)
    span, width = WINDOW - GRAM + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - span + width], least[span - width:])
    anchor = (least & at).astype(np.int64)
    inside = np.zeros(len(whole) + 1, np.int64)
    long = sizes >= WINDOW
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, (starts + sizes)[long] - WINDOW + 1, -1)
    place = np.flatnonzero(inside.cumsum()[:len(anchor)])
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(anchor[place]) != 0) | (np.diff(place) != 1)])[:len(place)])
    low, windows = place[begins], np.diff(np.append(begins, len(place)))
    size, context = windows + WINDOW - 1, np.zeros(len(low), np.uint64)
    for k in range(0, 2 * WINDOW - GRAM, GRAM):  # as many grams as cover the longest stretch
        context = mix64(context + h[low + np.minimum(k, size - GRAM)])
    context = mix64(context + (windows * 1024 + anchor[low] - low).astype(np.uint64))
    text = np.searchsorted(starts, low, side="right") - 1
    # Empty texts start where the next one does; take the one that holds the bytes.
    return text, low - starts[text], windows, h[anchor[low]].view(np.int64), context.view(np.int64)


def settle(rows: DataFrame) -> DataFrame:
    """Compare stretches with one anchor, in the order of their places.

    Returns the repeats as ``PLACE`` and ``windows`` with a null ``gram``, and
    the first stretch of each kind where one anchor has several kinds, with
    ``nth`` counting them. Rows are read in sorted order; no group is held in memory.
    """
    keys = ["gram", "context", "doc_id", "text_crc32", "start"]
    schema = pa.schema([(c, pa.int64()) for c in ("gram", "doc_id", "text_crc32", "start", "windows", "nth")])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = None  # the first stretch of the latest kind
        nth = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.stack([batch.column(c).to_numpy() for c in (*keys, "windows")])
            if head is not None:
                x = np.concatenate([head[:, None], x], axis=1)
            new_gram = np.concatenate([[True], x[0, 1:] != x[0, :-1]])
            new_kind = new_gram | np.concatenate([[True], x[1, 1:] != x[1, :-1]])
            kinds = np.flatnonzero(new_kind)
            first = kinds[new_kind.cumsum() - 1]
            repeat = (x[2:5] != x[2:5, first]).any(axis=0)
            k = x[:, kinds]
            opens = np.flatnonzero(new_gram[kinds])
            count = np.arange(len(kinds)) - np.repeat(opens, np.diff(np.append(opens, len(kinds)))) + 1
            carried = head is not None
            if carried:  # the first row was counted before
                count[:opens[1] if len(opens) > 1 else None] += nth - 1
            followed = np.append(count[1:] > 1, False)
            several = (count > 1) | followed
            if carried and nth > 1:
                several[0] = False
            made = [np.concatenate([a, b]) for a, b in zip(k[[0, 2, 3, 4, 5]][:, several], x[[0, 2, 3, 4, 5]][:, repeat], strict=True)]
            alone = np.arange(len(made[0])) >= several.sum()
            yield pa.RecordBatch.from_arrays(
                [pa.array(made[0], mask=alone), *(pa.array(c) for c in made[1:]), pa.array(np.concatenate([count[several], np.zeros(repeat.sum(), np.int64)]))],
                schema=schema,
            )
            head, nth = k[:, -1], int(count[-1])

    sorted_rows = rows.repartition("gram").sortWithinPartitions(*keys)
    return sorted_rows.mapInArrow(walk, f"gram long, {PLACE}, windows long, nth long")


def common_windows(rows: list[tuple]) -> list[tuple]:
    """Repeated windows among stretches: (anchor, id, checksum, start, bytes) in any order.

    Returns id, checksum, start and number of windows of each run of repeats.
    """
    rows = sorted(rows, key=lambda r: r[1:4])
    joined = b"".join(r[4] for r in rows)
    begins = np.cumsum([0, *(len(r[4]) for r in rows)])
    owner = np.repeat(np.arange(len(rows)), np.diff(begins))
    usable = (begins[1:][owner] - np.arange(len(joined)) >= WINDOW).tolist()
    repeated, same, before = np.zeros(len(joined) + 1, bool), [], None

    def close() -> None:
        """Of equal windows all but the first go; one place may come twice."""
        if len(same) > 1:
            places = {i: (*rows[owner[i]][1:3], rows[owner[i]][3] + i - int(begins[owner[i]])) for i in same}
            least = min(places.values())
            repeated[[i for i in same if places[i] != least]] = True

    for i in suffix_array(joined):
        if i < len(joined) and usable[i]:
            now = joined[i:i + WINDOW]
            if now != before:
                close()
                same, before = [], now
            same.append(i)
    close()
    out = []
    cuts = np.flatnonzero(np.diff(np.concatenate([[False], repeated])))
    for a, b in zip(cuts[::2].tolist(), cuts[1::2].tolist(), strict=True):
        while a < b:  # a run may pass from one stretch to the next
            r = owner[a]
            end = min(b, int(begins[r + 1]))
            out.append((*rows[r][1:3], rows[r][3] + a - int(begins[r]), end - a))
            a = end
    return out


def shared_start(a: bytes, b: bytes) -> int:
    """The number of bytes that two strings have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def reach(parts: list[bytes]) -> list[int]:
    """For each string the longest start that it shares with another: with a neighbour in sorted order."""
    order = sorted(range(len(parts)), key=parts.__getitem__)
    out = [0] * len(parts)
    for i, j in zip(order, order[1:], strict=False):
        n = shared_start(parts[i], parts[j])
        out[i], out[j] = max(out[i], n), n
    return out


def related(group: list[tuple]) -> list[tuple]:
    """The stretches of one group, cut to what can be shared with another on either side of the anchor.

    Those with less than a window left share none.
    """
    right = reach([r[4][r[5]:] for r in group])
    left = reach([r[4][:r[5]][::-1] for r in group])
    return [
        (*r[:3], r[3] + r[5] - a, r[4][r[5] - a:r[5] + b])
        for r, a, b in zip(group, left, right, strict=True) if a + b >= WINDOW
    ]


def doc_places(docs: DataFrame) -> DataFrame:
    """``doc_id`` (the least number for null), ``text_crc32`` and ``text`` as bytes."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), F.crc32(text).alias("text_crc32"), text.alias("text"))


def cut_stretches(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted stretches, and where their anchors stand in them."""
    lists = wanted.groupBy("doc_id", "text_crc32").agg(F.collect_list(F.struct("gram", "start", "windows", "large")).alias("wanted"))

    def cut(ids: list, sums: list, texts: list, wanted_lists: list) -> list:
        rows = []
        for i, s, t, w in zip(ids, sums, texts, wanted_lists, strict=True):
            h = gram_hashes(np.frombuffer(t, np.uint8)).view(np.int64)
            for r in w:
                begin, end = r["start"], r["start"] + r["windows"] + WINDOW - 1
                anchor = int((h[begin:end - GRAM + 1] == r["gram"]).argmax())
                rows.append((r["gram"], i, s, begin, t[begin:end], anchor, r["large"]))
        return list(zip(*rows, strict=True)) if rows else [[]] * 7

    return map_rows(doc_places(docs).join(lists, ["doc_id", "text_crc32"]), f"gram long, {PLACE}, part binary, anchor long, large boolean", cut, 64)


def shared_in_groups(cut: DataFrame) -> DataFrame:
    """Repeats among the different stretches around each anchor."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "text_crc32", "start", "windows")])
        chunk: list[tuple] = []
        group: list[tuple] = []
        size = 0

        def found() -> pa.RecordBatch:
            rows = common_windows(chunk) if chunk else []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 4)], schema=schema)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group and group[-1][0] != row[0]:
                    kept = related(group)
                    chunk += kept
                    size += sum(len(r[4]) for r in kept)
                    group = []
                    if size > CHUNK:
                        yield found()
                        chunk, size = [], 0
                group.append(row)
        chunk += related(group)
        yield found()

    ordered = cut.where("not large").drop("large").repartition("gram").sortWithinPartitions("gram")
    return ordered.mapInArrow(search, f"{PLACE}, windows long")


def single_windows(cut: DataFrame) -> DataFrame:
    """Each window of the stretches in large groups as a stretch of its own."""
    def split(ids: list, sums: list, begins: list, parts: list) -> list:
        rows = []
        for i, s, b, p in zip(ids, sums, begins, parts, strict=True):
            h = gram_hashes(np.frombuffer(p, np.uint8))
            n = len(p) - WINDOW + 1
            x = y = np.zeros(n, np.uint64)
            for k in (0, GRAM, 2 * GRAM, WINDOW - GRAM):
                x = mix64(x + h[k:k + n])
                y = mix64((y ^ h[k:k + n]) * np.uint64(0x9E3779B97F4A7C15))
            rows += zip(x.view(np.int64).tolist(), y.view(np.int64).tolist(), [i] * n, [s] * n, range(b, b + n), [1] * n, strict=True)
        return list(zip(*rows, strict=True)) if rows else [[]] * 6

    return map_rows(cut.where("large").select("doc_id", "text_crc32", "start", "part"), STRETCH, split)


def find_repeats(docs: DataFrame, path: str) -> DataFrame:
    """``PLACE`` and number of ``windows`` of all runs of windows that occurred earlier."""
    spark = docs.sparkSession

    def list_stretches(ids: list, sums: list, texts: list) -> list:
        text, start, windows, gram, context = stretches(texts)
        return [gram, context, np.array(ids, np.int64)[text], np.array(sums, np.int64)[text], start, windows]

    settle(map_rows(doc_places(docs), STRETCH, list_stretches)).write.parquet(f"{path}/stretches")
    settled = spark.read.parquet(f"{path}/stretches")
    kinds = settled.where("gram is not null")
    large = kinds.where(F.col("nth") == LARGE_GROUP).select("gram", F.lit(True).alias("large"))
    wanted = kinds.join(large, "gram", "left").withColumn("large", F.coalesce("large", F.lit(False)))
    cut_stretches(docs, wanted).write.parquet(f"{path}/parts")
    cut = spark.read.parquet(f"{path}/parts")
    columns = ["doc_id", "text_crc32", "start", "windows"]
    return (
        settled.where("gram is null").select(*columns)
        .unionAll(shared_in_groups(cut))
        .unionAll(settle(single_windows(cut)).where("gram is null").select(*columns))
    )


def remove_repeats(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Remove from every text the bytes covered by a window that starts earlier.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes), ``kept_sha256`` of the bytes that are left and, unless ``keep_text``
    is false, these bytes as ``kept``. Null and empty texts have no bytes. Rows
    without an id come before all others.
    """
    runs = find_repeats(docs, scratch_dir(docs.sparkSession, "repeats"))
    lists = runs.groupBy("doc_id", "text_crc32").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))

    def remove(ids: list, sums: list, texts: list, run_lists: list) -> list:
        out = []
        for i, t, own in zip(ids, texts, run_lists, strict=True):
            edges = np.zeros(len(t) + 1, np.int64)
            for r in own or ():
                edges[r["start"]] += 1
                edges[r["start"] + r["windows"] + WINDOW - 1] -= 1
            gone = edges.cumsum()[:len(t)] > 0
            left = np.frombuffer(t, np.uint8)[~gone].tobytes()
            spans = int((np.diff(np.concatenate([[False], gone]).astype(np.int8)) == 1).sum())
            out.append((None if i == -(2**63) else i, len(t), int(gone.sum()), spans, sha256(left).hexdigest(), left if keep_text else None))
        return list(zip(*out, strict=True)) if out else [[]] * 6

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    made = map_rows(doc_places(docs).join(lists, ["doc_id", "text_crc32"], "left"), schema, remove)
    return made if keep_text else made.drop("kept")
