"""Near-duplicate documents by circulant MinHash.

Two permutations make the whole signature. The first spreads a document's
shingles over the numbers below 2^32; the second, shifted by one more place for
each coordinate, ranks them, and the least rank is kept. Coordinates are joined
into bands; documents that share a band are candidates. Links are confirmed on
the full shingle sets, and linked documents form components. In a large band
only neighbours are compared at first. Where that leaves a band in several
components, its members are searched exactly, by their rarest shingles.

Documents with equal sets are one class from the start, so a text copied a
million times costs as much as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carpulse.llm.common import map_rows
from carpulse.llm.components import connected_components
from carpulse.session import scratch_dir

SHINGLE_WORDS = 5
# At a similarity of 0.85 a pair shares no band once in 100,000 times.
BANDS, BAND_ROWS = 20, 5
# Counters for how common shingles are. Shingles that share one only slow the exact search down.
COUNTERS = 1 << 22
# Ids that every task may be sent: 8 MB.
IDS_SENT = 1_000_000


def mix64(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's five-word shingles.

    Words are split at ASCII white space, and A to Z count as a to z. A shorter
    text is one shingle; without words the set is empty.
    """
    words = [(t or "").encode().lower().split() for t in texts]
    flat = np.empty(sum(map(len, words)), object)
    flat[:] = [w for own in words for w in own]
    h = hash_array(flat, categorize=False) if len(flat) else np.zeros(0, np.uint64)
    weights = [np.uint64(2 * k + 1) * np.uint64(0x9E3779B97F4A7C15 >> 3) | np.uint64(1) for k in range(SHINGLE_WORDS)]
    out, at = [], 0
    windows = np.zeros(0, np.uint64)
    if len(h) >= SHINGLE_WORDS:
        n = len(h) - SHINGLE_WORDS + 1
        windows = h[:n] * weights[0]
        for k in range(1, SHINGLE_WORDS):
            windows = mix64(windows) + h[k:n + k] * weights[k]
        windows = mix64(windows)
    for own in words:
        if len(own) >= SHINGLE_WORDS:
            out.append(np.unique(windows[at:at + len(own) - SHINGLE_WORDS + 1]))
        elif own:
            one = np.full(1, len(own), np.uint64)
            for x in h[at:at + len(own)]:
                one = mix64(one + x)
            out.append(one)
        else:
            out.append(np.zeros(0, np.uint64))
        at += len(own)
    return out


def set_ids(sets: list[np.ndarray]) -> list[bytes | None]:
    """128 bits that name a set; null for the empty one."""
    return [np.array([len(s) + s.sum(), mix64(s + np.uint64(1)).sum()], np.uint64).tobytes() if len(s) else None for s in sets]


def band_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """The bands of non-empty sets, one row each."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    spread = (mix64(np.concatenate(sets) ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)
    bands = np.zeros((len(sets), BANDS), np.uint64)
    x, y = np.empty_like(spread), np.empty_like(spread)
    for k in range(BANDS * BAND_ROWS):
        # The second permutation of 32-bit numbers, shifted by k places.
        np.add(spread, np.uint32(k), out=x)
        for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
            np.right_shift(x, np.uint32(shift), out=y)
            np.bitwise_xor(x, y, out=x)
            np.multiply(x, np.uint32(factor), out=x)
        np.right_shift(x, np.uint32(16), out=y)
        np.bitwise_xor(x, y, out=x)
        b = k // BAND_ROWS
        bands[:, b] = mix64(bands[:, b] + np.minimum.reduceat(x, starts) + np.uint64(b + 1))
    return bands.view(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """Name, size and bands of every document's shingle set."""
    def run(ids: list, texts: list, hashes: list) -> list:
        sets = shingle_sets(texts)
        full = [i for i, s in enumerate(sets) if len(s)]
        bands: list = [None] * len(sets)
        if full:
            for i, row in zip(full, band_hashes([sets[i] for i in full]), strict=True):
                bands[i] = row
        return [ids, hashes, [len(s) for s in sets], set_ids(sets), bands]

    return map_rows(
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")),
        "doc_id long, text_hash long, n_shingles long, set_id binary, bands array<long>", run,
    )


def candidate_pairs(classes: DataFrame, percent: int) -> DataFrame:
    """``band``, ``a`` and ``b``: neighbours in a band that are close enough in size.

    The members of all bands are sorted together by band and size, so one
    frequent band is spread over many tasks. Each member is paired with the one
    before it and the first of its band in the task; the ends of each task's
    stretch are paired in a second, small step. So all members of a band that are
    close enough in size are connected, directly or not, without forming all pairs.
    """
    members = classes.select(F.explode("bands").alias("band"), "n_shingles", "set_id")
    ordered = members.repartitionByRange("band", "n_shingles", "set_id").sortWithinPartitions("band", "n_shingles", "set_id")
    schema = pa.schema([("band", pa.int64()), ("a", pa.binary()), ("b", pa.binary()), ("size_a", pa.int64()), ("size_b", pa.int64())])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = before = None

        def end_of(row: tuple) -> tuple:
            return row[0], row[2], None, row[1], None

        for batch in batches:
            bands = batch.column("band").to_numpy()
            same = np.concatenate([[before is not None and before[0] == bands[0]], bands[1:] == bands[:-1]]) if len(bands) else np.zeros(0, bool)
            # Bands with one member are passed over without looking at their sets.
            wanted = np.flatnonzero(same | np.append(same[1:], True))
            rows = [end_of((bands[0], batch.column("n_shingles")[0].as_py(), batch.column("set_id")[0].as_py()))] if before is None and len(bands) else []
            part = batch.take(pa.array(wanted))
            for at, row in zip(wanted, zip(*(part.column(c).to_pylist() for c in ("band", "n_shingles", "set_id")), strict=True), strict=True):
                if same[at]:
                    for other in {first, before}:
                        if 100 * other[1] >= percent * row[1]:
                            rows.append((row[0], min(other[2], row[2]), max(other[2], row[2]), other[1], row[1]))
                else:
                    first = row
                before = row
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
        if before is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c], type=f.type) for c, f in zip(end_of(before), schema, strict=True)], schema=schema)

    found = ordered.mapInArrow(pair, "band long, a binary, b binary, size_a long, size_b long").select("band", "a", "b").checkpoint()
    ends = found.where("b is null")
    firsts = ends.groupBy("band").agg(F.min("a").alias("first"))
    across = ends.join(firsts, "band").where("a <> first").select("band", F.col("first").alias("a"), F.col("a").alias("b"))
    return found.where("b is not null").unionAll(across)


def texts_of(docs: DataFrame, classes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of the documents that stand for the sets in ``wanted``."""
    holders = classes.join(wanted.select("set_id"), "set_id").select("doc_id").checkpoint()
    # Few ids go to the texts; otherwise both are shuffled.
    if holders.count() <= IDS_SENT:
        holders = F.broadcast(holders)
    return docs.select("doc_id", "text").join(holders, "doc_id", "left_semi").select("text")


def confirmed_links(docs: DataFrame, classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have a Jaccard similarity of ``percent`` in a hundred or more."""
    def shingles(texts: list) -> list:
        sets = shingle_sets(texts)
        return [set_ids(sets), [s.view(np.int64) for s in sets]]

    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = map_rows(texts_of(docs, classes, needed), "set_id binary, shingles array<long>", shingles)
    sets = sets.where("set_id is not null").dropDuplicates(["set_id"])
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(left, "a").join(right, "b")
        .where(100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b")
    )


def unsettled_sets(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """``set_id`` and ``root`` of the members of bands that hold uncompared pairs of different components.

    ``pairs`` connects all members of a band that can be alike, so a band whose
    pairs each lie in one component has nothing left to find.
    """
    a, b = (roots.select(F.col("vertex").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
    rooted = pairs.join(a, "a", "left").join(b, "b", "left").select(
        "band", "a", "b", F.coalesce("root_a", "a").alias("root_a"), F.coalesce("root_b", "b").alias("root_b")).checkpoint()
    # A band with a single pair has been compared as a whole.
    left = rooted.groupBy("band").agg(
        F.max(F.col("root_a") != F.col("root_b")).alias("apart"), F.min(F.struct("a", "b")).alias("least"), F.max(F.struct("a", "b")).alias("most"),
    ).where("apart and least <> most").select("band")
    members = F.explode(F.array(*(F.struct(F.col(c).alias("set_id"), F.col(f"root_{c}").alias("root")) for c in "ab")))
    return rooted.join(left, "band", "left_semi").select(members.alias("one")).select("one.*").distinct()


def pairs_by_rare_shingles(docs: DataFrame, classes: DataFrame, wanted: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets in ``wanted`` that can be alike and have different roots.

    Shingles are put in one order, rare ones first. Two sets that are alike
    share one of their first shingles: the larger set's first fifth or so, and
    half as many of the smaller one's. What a template gives to all its
    documents comes last, so it brings no pairs about. Nor does a shingle that
    only one component holds, and within the component that holds most of a
    shingle's sets none are paired. ``marks`` tell for 256
    parts of each set whether they are odd; where two sets differ in marks, they
    differ in at least one shingle, which rules out most other pairs.
    """
    texts = texts_of(docs, classes, wanted)

    def tally(texts: list) -> list:
        sets = shingle_sets(texts)
        return [*np.unique((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), return_counts=True)]

    counted = map_rows(texts, "counter long, n long", tally).groupBy("counter").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    # Powers of two are exact enough for an order.
    common = np.zeros(COUNTERS, np.uint8)
    common[counted["counter"].to_numpy()] = np.log2(counted["n"].to_numpy()).astype(np.uint8)

    def first_shingles(texts: list) -> list:
        sets = [s for s in shingle_sets(texts) if len(s)]
        firsts = [s[np.lexsort((s, common[s % np.uint64(COUNTERS)]))][:len(s) + 1 - -(-percent * len(s) // 100)] for s in sets]
        lengths = [len(f) for f in firsts]
        odd = [np.packbits((np.bincount((s >> np.uint64(56)).astype(int), minlength=256) & 1).astype(bool)).view(np.int64) for s in sets]
        marks = np.repeat(np.array(odd, np.int64).reshape(-1, 4), lengths, axis=0)
        return [
            np.concatenate([*firsts, np.zeros(0, np.uint64)]).view(np.int64),
            [name for name, n in zip(set_ids(sets), lengths, strict=True) for _ in range(n)],
            np.repeat([len(s) for s in sets], lengths), np.concatenate([*map(np.arange, lengths), np.zeros(0, int)]), *marks.T,
        ]

    marks = [f"marks_{i}" for i in range(4)]
    firsts = map_rows(texts, f"shingle long, set_id binary, size long, at long, {', '.join(f'{m} long' for m in marks)}", first_shingles).join(wanted, "set_id")
    path = scratch_dir(docs.sparkSession, "rare-shingles")
    firsts.write.parquet(path)
    firsts = docs.sparkSession.read.parquet(path)
    held = firsts.groupBy("shingle", "root").count().groupBy("shingle").agg(F.max_by("root", "count").alias("main"), F.count(F.lit(1)).alias("roots"))
    firsts = firsts.join(held.where("roots > 1").select("shingle", "main"), "shingle").withColumn("aside", F.col("root") != F.col("main"))
    small, large = (firsts.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("set_id", "root", "size", "at", "aside", *marks))) for side in "ab")
    small = small.where(f"(size_a - at_a) * {100 + percent} >= {2 * percent} * size_a")
    differ = " + ".join(f"bit_count({m}_a ^ {m}_b)" for m in marks)
    both = small.where("aside_a").join(large, "shingle").unionAll(small.where("not aside_a").join(large.where("aside_b"), "shingle"))
    return (
        both.where("root_a <> root_b and (size_a < size_b or size_a = size_b and set_id_a < set_id_b)")
        # What the two can still share from here on.
        .where(f"least(size_a - at_a, size_b - at_b) * {100 + percent} >= {percent} * (size_a + size_b)")
        .where(f"(size_a + size_b - ({differ})) * {100 + percent} >= {2 * percent} * (size_a + size_b)")
        .select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"), "root_a", "root_b").distinct()
    )


def linked_sets(docs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``vertex`` and ``root`` of all sets that are linked to others."""
    pairs = candidate_pairs(classes, percent).checkpoint()
    links = confirmed_links(docs, classes, pairs.select("a", "b").distinct(), percent).checkpoint()
    roots = connected_components(links)
    wanted = unsettled_sets(pairs, roots).checkpoint()
    if not wanted.take(1):
        return roots
    near = pairs_by_rare_shingles(docs, classes, wanted, percent).checkpoint()
    more = confirmed_links(docs, classes, near.select("a", "b"), percent).join(near, ["a", "b"]).select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    # Only the roots that the new links join are put together.
    merged = connected_components(more).select(F.col("vertex").alias("old"), F.col("root").alias("new"))
    known = roots.unionAll(merged.select(F.col("old").alias("vertex"), F.col("old").alias("root"))).distinct()
    return known.join(merged, F.col("root") == F.col("old"), "left").select("vertex", F.coalesce("new", "root").alias("root"))


def find_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose five-word shingle sets are similar.

    Documents are linked from a Jaccard similarity of ``percent`` in a hundred.
    Returns for each document ``doc_id``, ``n_shingles``, ``component_id`` (the
    least id it is linked to, directly or not), ``kept`` (it has that id),
    ``text_hash`` and ``component`` (the group's name; null without words).

    Null, empty and blank texts are linked with nothing. Documents without an
    id join groups of equal sets only. Repeated ids are told apart by their texts.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "near-duplicates")
    sketch(docs).write.parquet(f"{path}/sketches")
    sketches = spark.read.parquet(f"{path}/sketches")
    (
        sketches.where("set_id is not null").groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
        .write.parquet(f"{path}/classes")
    )
    classes = spark.read.parquet(f"{path}/classes")
    roots = linked_sets(docs, classes, percent)
    named = classes.select("set_id", "doc_id").join(roots.withColumnRenamed("vertex", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("root", "set_id"))
    least = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    groups = named.join(least, "root", "left").select("set_id", "component", F.coalesce("least", "doc_id").alias("least"))
    component_id = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return (
        sketches.drop("bands").join(groups, "set_id", "left").withColumn("component_id", component_id)
        .select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"), "text_hash", "component")
    )


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    Documents without words all stay, but for exact repeats of id and text.
    """
    found = find_near_duplicates(docs, percent)
    choice = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    grouped = found.where("component is not null").groupBy("component").agg(F.min(choice).alias("one")).select("one.doc_id", "one.text_hash")
    chosen = grouped.unionAll(found.where("component is null").select("doc_id", "text_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(chosen["doc_id"]) & (F.xxhash64(docs["text"]) == chosen["text_hash"])
    return docs.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text"])
