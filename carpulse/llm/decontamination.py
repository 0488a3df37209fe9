"""Benchmark decontamination by q-gram filtering and banded alignment.

A text that holds a benchmark item with few edits shares many of the item's
q-grams, all near one diagonal (position in the text minus position in the
item). Shared q-grams are counted in overlapping bands of diagonals. Bands with
enough of them for the edit budget are aligned with the item inside the band.

Case and the kind of white space do not count. Characters are compared as
UTF-8 bytes, so an edited accented letter may count twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carpulse.llm.common import map_rows

Q = 12
PLAIN = bytes(32 if b in b"\t\n\r\x0b\x0c" else b + 32 if 65 <= b <= 90 else b for b in range(256))
TABLE_BITS = 22
COST = 1 << 32  # alignment values hold the edits above these bits and the start below
# Shared q-grams that are looked at together; bounds memory.
PAIRS_AT_ONCE = 2_000_000


def grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` bytes from every position."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    two = data[:-1].astype(np.uint16) | data[1:].astype(np.uint16) << np.uint16(8)
    four = two[:-2].astype(np.uint32) | two[2:].astype(np.uint32) << np.uint32(16)
    h = four[:-8] * np.uint64(0x9E3779B97F4A7C15)
    h ^= four[4:-4] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(7)
    h += four[8:]
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h


def align(item: np.ndarray, text: np.ndarray, low: int, width: int) -> tuple[int, int, int]:
    """The fewest edits that turn ``item`` into a part of ``text`` within a band of diagonals.

    Returns the edits, and where the part begins and ends.
    """
    k = np.arange(width)
    padded = np.full(len(item) + width, -1, np.int16)  # the text under the band; -1 outside of it
    a, b = max(0, low), min(len(text), low + len(padded))
    padded[a - low:max(a, b) - low] = text[a:max(a, b)]
    value = k.astype(np.int64)  # no edits yet, begun on diagonal k
    for i, c in enumerate(item):
        skip = np.append(value[1:], 1 << 60) + COST
        value = np.minimum(value + COST * (padded[i:i + width] != c), skip)
        value = np.minimum.accumulate(value - COST * k) + COST * k
    end = int(value.argmin())
    return int(value[end] // COST), low + int(value[end] % COST), low + end + len(item)


@dataclass
class BenchmarkIndex:
    """Items, their edit budgets and their q-grams."""

    ids: list[int | None]
    items: list[np.ndarray]
    budget: np.ndarray
    gram: np.ndarray  # sorted
    item: np.ndarray
    at: np.ndarray
    present: np.ndarray

    @classmethod
    def build(cls, ids: list, texts: list[str], edit_rate: float) -> BenchmarkIndex:
        items = [np.frombuffer(t.encode().translate(PLAIN).strip(), np.uint8) for t in texts]
        known = [grams(x) for x in items]
        gram = np.concatenate([np.zeros(0, np.uint64), *known])
        order = np.argsort(gram, kind="stable")
        sizes = [len(g) for g in known]
        at = np.concatenate([np.zeros(0, np.int64), *(np.arange(n) for n in sizes)])[order]
        present = np.zeros(2**TABLE_BITS, bool)
        present[gram >> np.uint64(64 - TABLE_BITS)] = True
        # Within this budget at least one q-gram of the item is left whole.
        budget = np.array([max(0, min(int(edit_rate * len(x)), (len(x) - Q) // Q)) for x in items], np.int64)
        return cls(ids, items, budget, gram[order], np.repeat(np.arange(len(items)), sizes)[order], at, present)

    def bands(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, item and lowest diagonal of the bands with enough shared q-grams."""
        h = grams(data)
        place = np.flatnonzero(self.present[h >> np.uint64(64 - TABLE_BITS)])
        first, last = (np.searchsorted(self.gram, h[place], side=s) for s in ("left", "right"))
        place, first, n = place[last > first], first[last > first], (last - first)[last > first]
        # Repetitive texts share very many q-grams, so these are counted in slices.
        slices = np.searchsorted(np.cumsum(n), np.arange(0, n.sum() + PAIRS_AT_ONCE, PAIRS_AT_ONCE))
        found = shared = np.zeros(0, np.int64)
        for own in np.split(np.arange(len(n)), np.unique(slices)):
            entry = np.repeat(first[own] - np.cumsum(n[own]) + n[own], n[own]) + np.arange(n[own].sum())
            at, item = np.repeat(place[own], n[own]), self.item[entry]
            text = np.searchsorted(starts, at, side="right") - 1
            band = (at - starts[text] - self.at[entry]) // (self.budget[item] + 1)
            key = ((text * len(self.items) + item) << 32) + band + 2**31
            new, counts = np.unique(np.concatenate([key, key - 1]), return_counts=True)
            found, back = np.unique(np.concatenate([found, new]), return_inverse=True)
            shared = np.bincount(back, np.concatenate([shared, counts]), len(found)).astype(np.int64)
        pair, band = found >> 32, (found & (2**32 - 1)) - 2**31
        item = pair % max(1, len(self.items))
        lengths = np.array([len(x) for x in self.items])
        needed = lengths[item] + 1 - Q * (self.budget[item] + 1)
        for i in np.flatnonzero(shared >= needed):
            yield int(pair[i]) // len(self.items), int(item[i]), int(band[i] * (self.budget[item[i]] + 1))

    def scan(self, texts: list[str | None]) -> list[list[tuple[int | None, int, int, int]]]:
        """For each text the items it holds: id, first and last character's bounds, edits."""
        out: list[list] = [[] for _ in texts]
        if not self.items:
            return out
        data = [(t or "").encode() for t in texts]
        starts = np.cumsum([0, *(len(d) + Q for d in data)])[:-1]
        whole = np.frombuffer(bytes(Q).join(d.translate(PLAIN) for d in data) + bytes(Q), np.uint8)
        best: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for t, i, low in self.bands(whole, starts):
            text = whole[starts[t]:starts[t] + len(data[t])]
            edits, start, end = align(self.items[i], text, low, 2 * int(self.budget[i]) + 2)
            if edits <= self.budget[i]:
                best.setdefault((t, i), []).append((edits, max(0, start), min(end, len(text))))
        for (t, i), places in best.items():
            taken: list[tuple[int, int]] = []
            for edits, start, end in sorted(places):  # overlapping bands find the same place
                if all(end <= a or start >= b for a, b in taken):
                    taken.append((start, end))
                    a, b = (len(data[t][:x].decode(errors="ignore")) for x in (start, end))
                    out[t].append((self.ids[i], a, b, edits))
        return out


def benchmark_blocks(benchmark: DataFrame, edit_rate: float = 0.06, block_chars: int = 8_000_000) -> Iterator[BenchmarkIndex]:
    """Index the benchmark in blocks of bounded size; each block goes to all tasks.

    Items of fewer than 12 bytes are too short to prove a leak and are left out,
    as are null texts. Repeated items are reported once each.
    """
    ids: list = []
    texts: list[str] = []
    size = 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        if row["text"] and len(row["text"].strip().encode()) >= Q:
            ids.append(row["item_id"])
            texts.append(row["text"])
            size += len(row["text"])
        if size >= block_chars:
            yield BenchmarkIndex.build(ids, texts, edit_rate)
            ids, texts, size = [], [], 0
    if texts:
        yield BenchmarkIndex.build(ids, texts, edit_rate)


LEAKS = "doc_id long, item_id long, start long, end long, edits long"


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.06) -> DataFrame:
    """Every place where a document holds a benchmark item, with few edits.

    Returns ``doc_id``, ``item_id``, the place in the text (``start``, ``end``)
    and the ``edits``. At most ``edit_rate`` of an item's bytes may differ. Clean,
    null and empty documents give no row; null and repeated ids are reported as
    they are.
    """
    found = docs.sparkSession.createDataFrame([], LEAKS)
    for index in benchmark_blocks(benchmark, edit_rate):
        def run(ids: list, texts: list, index: BenchmarkIndex = index) -> list:
            rows = [(d, *hit) for d, hits in zip(ids, index.scan(texts), strict=True) for hit in hits]
            return list(zip(*rows, strict=True)) if rows else [[]] * 5

        found = found.unionAll(map_rows(docs.select("doc_id", "text"), LEAKS, run))
    return found


def holds_item(index: BenchmarkIndex, text: Column | str = "text") -> Column:
    """Whether a text holds an item of one block."""
    @F.pandas_udf("boolean")
    def leaked(texts: pd.Series) -> pd.Series:
        values = texts.tolist()
        return pd.Series([bool(hits) for i in range(0, len(values), 512) for hits in index.scan(values[i:i + 512])], dtype=bool)

    return leaked(F.col(text) if isinstance(text, str) else text)


def drop_leaked(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.06) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for index in benchmark_blocks(benchmark, edit_rate):
        docs = docs.where(~holds_item(index, F.coalesce(F.col("text"), F.lit(""))))
    return docs
