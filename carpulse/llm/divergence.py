"""How the vocabularies of a language's sources differ, with strings joined only to what is reported.

Terms are counted under 64-bit digests, so shuffles move numbers of fixed width
instead of strings. The least and the greatest string of each digest that
matters show whether two terms share it; such digests are split and counted by
their strings. Texts of terms come back at the end, for the rows that are kept.

Shares are exact: they are counted in billionths, with integers and decimals.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carpulse.llm.common import digest_filter, digests, map_rows, passes, term_bytes, terms
from carpulse.session import scratch_dir

TERMS = term_bytes(digits=False)
# Terms of single documents that a task holds before it sums them up; bounds its memory.
HELD_AT_ONCE = 1_000_000
# Documents for each part that the digests are dealt to; bounds the size of a part.
DOCS_PER_PART = 2048
COUNTS = "lang string, source string, part int, digests array<long>, n array<long>, docs array<long>, words array<binary>"


def count_terms(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Occurrences (``n``) and documents (``docs``) of each term by language and source, summed up within a task.

    A row lists the digests of one range (``part``) in ascending order. Rows
    without a part spell the task's digests out in ``words``.
    """
    parts, schema = np.uint64(1 + docs.count() // DOCS_PER_PART), to_arrow_schema(StructType.fromDDL(COUNTS))
    bits = np.uint64(2**digest_bits - 1)

    def lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))

    def summed(groups: list, held: list, words: set) -> Iterator[pa.RecordBatch]:
        group, digest, n = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.lexsort((digest, group))
        group, digest = group[order], digest[order]
        new = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (digest[1:] != digest[:-1])))
        n, holders = np.add.reduceat(n[order], new), np.diff(np.append(new, len(order)))
        group, digest = group[new], digest[new]
        part = ((digest >> np.uint64(32)) * parts >> np.uint64(32)).astype(np.int32)
        rows = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (part[1:] != part[:-1])))
        names = [[groups[g][i] for g in group[rows]] for i in range(2)]
        columns = [*map(pa.array, names), pa.array(part[rows]), *(lists(x, rows) for x in (digest.view(np.int64), n, holders))]
        yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(rows), schema[6].type)], schema=schema)
        words = list(words)
        for at in range(0, len(words), HELD_AT_ONCE // 100):
            own = words[at:at + HELD_AT_ONCE // 100]
            row = dict.fromkeys(schema.names) | {"digests": (digests(own) & bits).view(np.int64), "words": own}
            yield pa.RecordBatch.from_pylist([row], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, int] = {}
        held, words, size = [], set(), 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                own = Counter(terms(text.as_py(), TERMS))
                group = groups.setdefault((lang.as_py(), source.as_py()), len(groups))
                if own:
                    held.append((np.full(len(own), group), digests(own) & bits, np.fromiter(own.values(), np.int64, len(own))))
                    words.update(own)
                    size += len(own)
                if size > HELD_AT_ONCE:
                    yield from summed([*groups], held, words)
                    held, words, size = [], set(), 0
        if held:
            yield from summed([*groups], held, words)

    return docs.select("lang", "source", "text").mapInArrow(run, COUNTS)


def frequent_terms(counted: DataFrame, least_docs: int) -> DataFrame:
    """For each language and digest in at least ``least_docs`` documents, its occurrences by source."""
    def merge(rows: pa.Table) -> pa.Table:
        names = rows["source"].combine_chunks().dictionary_encode()
        flat = {c: pa.concat_arrays(rows[c].chunks) for c in ("digests", "n", "docs")}
        source = np.repeat(names.indices.to_numpy(), np.diff(flat["n"].offsets.to_numpy()))
        digest, n, docs = (x.flatten().to_numpy() for x in flat.values())
        order = np.lexsort((source, digest))
        source, digest, n, docs = source[order], digest[order], n[order], docs[order]
        new = np.append(True, digest[1:] != digest[:-1])
        often = np.add.reduceat(docs, np.flatnonzero(new)) >= least_docs
        kept = often[np.cumsum(new) - 1]
        source, digest, n = source[kept], digest[kept], n[kept]
        if not len(digest):
            return schema.empty_table()
        each = np.flatnonzero(np.append(True, (digest[1:] != digest[:-1]) | (source[1:] != source[:-1])))
        source, digest, n = source[each], digest[each], np.add.reduceat(n, each)
        starts = np.flatnonzero(np.append(True, digest[1:] != digest[:-1]))
        offsets = pa.array(np.append(starts, len(digest)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, x) for x in (names.dictionary.take(pa.array(source)), pa.array(n))]
        return pa.table([pa.array([rows["lang"][0].as_py()] * len(starts)), pa.array(digest[starts]), *lists], schema=schema)

    found = "lang string, digest long, sources array<string>, n array<long>"
    schema = to_arrow_schema(StructType.fromDDL(found))
    merged = counted.where("part is not null").drop("words").groupBy("lang", "part").applyInArrow(merge, found)
    return merged.select("lang", "digest", F.map_from_arrays("sources", "n").alias("n"))


def spelled(counted: DataFrame, wanted: DataFrame) -> DataFrame:
    """``digest`` with the ``least`` and the ``greatest`` term behind it, for the digests in ``wanted``."""
    bits = digest_filter(wanted)

    def choose(found: list, words: list) -> list:
        pairs = [(np.array(d, np.int64), w) for d, w in zip(found, words, strict=True)]
        hits = [np.flatnonzero(passes(bits, d)) for d, _ in pairs]
        return [[x for (d, _), h in zip(pairs, hits, strict=True) for x in d[h]], [w[i] for (_, w), h in zip(pairs, hits, strict=True) for i in h]]

    near = map_rows(counted.where("part is null").select("digests", "words"), "digest long, term binary", choose, 8)
    found = near.groupBy("digest").agg(F.min("term").alias("least"), F.max("term").alias("greatest"))
    # An inner join stays above the aggregation, a semi-join would be pushed below it and see each task's terms.
    return found.join(wanted.select("digest").distinct(), "digest")


def count_by_string(docs: DataFrame, shared: DataFrame, least_docs: int, digest_bits: int) -> DataFrame:
    """Like ``frequent_terms``, but with the terms themselves, for digests that several terms share."""
    bits, near = np.uint64(2**digest_bits - 1), digest_filter(shared)

    def choose(langs: list, sources: list, texts: list) -> list:
        out: list[list] = [[], [], [], [], []]
        for lang, source, text in zip(langs, sources, texts, strict=True):
            own = Counter(terms(text, TERMS))
            found = digests(own) & bits
            words = [*own]
            for i in np.flatnonzero(passes(near, found)):
                for column, value in zip(out, (lang, source, found.view(np.int64)[i], words[i], own[words[i]]), strict=True):
                    column.append(value)
        return out

    each = map_rows(docs.select("lang", "source", "text"), "lang string, source string, digest long, term binary, n long", choose)
    by_source = each.join(shared, "digest", "left_semi").groupBy("lang", "source", "digest", "term").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("docs"))
    found = by_source.groupBy("lang", "digest", "term").agg(
        F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("n"), F.sum("docs").alias("docs"))
    return found.where(F.col("docs") >= least_docs).drop("docs")


def share(n: Column, total: Column, vocabulary: Column, smoothing: int = 5) -> Column:
    """A smoothed share in billionths, rounded down, and one. Decimals hold products beyond 64 bits."""
    wide = [x.cast("decimal(19,0)") for x in (n + smoothing, total + smoothing * vocabulary)]
    return 1 + F.call_function("div", F.lit(1_000_000_000).cast("decimal(10,0)") * wide[0], wide[1])


def summed_distances(shares: DataFrame) -> DataFrame:
    """``value`` for each pair of sources ``a`` < ``b`` (positions) of a language: their shares' differences, summed."""
    schema = pa.schema([("lang", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("value", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch.column("shares").filter(pa.compute.equal(langs.indices, code))
                p = own.flatten().to_numpy().reshape(len(own), -1)
                sums.setdefault(lang, np.zeros((p.shape[1],) * 2, np.int64))
                for a in range(p.shape[1]):
                    sums[lang][a] += np.abs(p - p[:, a:a + 1]).sum(axis=0)
        for lang, total in sums.items():
            a, b = np.triu_indices(len(total), 1)
            columns = [pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(total[a, b])]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    parts = shares.select("lang", "shares").mapInArrow(run, "lang string, a int, b int, value long")
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, digest_bits: int = 64) -> DataFrame:
    """Compare the sources of each language by the shares of its frequent terms.

    A language keeps the terms that at least ``least_docs`` of its documents
    hold. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    in part ``pair`` the distance to every other source of the language, in part
    ``term`` the ``top_terms`` terms that a source has more often than its
    language as a whole.

    Null texts, languages and sources count as empty ones. Repeated rows count
    each. A source without frequent terms still has its distances; an empty table
    gives no rows. Other columns are not read.
    """
    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    count_terms(docs, digest_bits).write.parquet(f"{path}/counted")
    counted = spark.read.parquet(f"{path}/counted")
    frequent_terms(counted, least_docs).write.parquet(f"{path}/by-digest")
    by_digest = spark.read.parquet(f"{path}/by-digest")
    spelled(counted, by_digest).write.parquet(f"{path}/spelled")
    spelling = spark.read.parquet(f"{path}/spelled")
    shared = spelling.where("least <> greatest").select("digest")
    found = by_digest.withColumn("term", F.lit(None).cast("binary"))
    if shared.take(1):  # hardly ever with 64 bits
        apart = count_by_string(docs, shared, least_docs, digest_bits)
        found = found.join(shared, "digest", "left_anti").unionByName(apart)
        found.write.parquet(f"{path}/found")
        found = spark.read.parquet(f"{path}/found")

    # One row for each language: its sources in order, with the occurrences of frequent terms in each.
    groups = docs.select("lang", "source").distinct()
    totals = found.select("lang", F.explode("n").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = groups.join(totals, ["lang", "source"], "left").select("lang", F.struct("source", F.coalesce("total", F.lit(0)).alias("total")).alias("one"))
    sizes = found.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"))
    langs = groups.groupBy("lang").agg(F.array_sort(F.collect_list("one")).alias("sources")).join(sizes, "lang", "left")
    langs = langs.withColumn("total", F.aggregate("sources", F.lit(0).cast("long"), lambda a, s: a + s["total"]))
    langs.write.parquet(f"{path}/langs")
    langs = spark.read.parquet(f"{path}/langs")

    shares = found.join(langs, "lang").select(
        "lang", "digest", "term", "n", "sources",
        F.transform("sources", lambda s: share(F.coalesce(F.col("n")[s["source"]], F.lit(0)), s["total"], F.col("vocabulary"))).alias("shares"),
        share(F.aggregate(F.map_values("n"), F.lit(0).cast("long"), lambda a, n: a + n), F.col("total"), F.col("vocabulary")).alias("in_lang"),
    )
    distances = summed_distances(shares)
    both = distances.unionAll(distances.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    pairs = langs.select("lang", "sources", F.posexplode("sources.source").alias("a", "source")).select(
        "lang", "a", "source", F.posexplode("sources.source").alias("b", "item")).where("a <> b")
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.join(both, ["lang", "a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    above = shares.select("lang", "digest", "term", "in_lang", F.explode(F.arrays_zip("sources", "shares")).alias("one"), "n").select(
        "lang", F.col("one.sources.source").alias("source"), "digest", "term", (F.col("one.shares") - F.col("in_lang")).alias("value"), "n")
    above = above.where((F.col("value") > 0) & (F.col("n")[F.col("source")] > 0)).drop("n")
    # Ties at the last rank stay until their strings decide.
    close = above.withColumn("place", F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))).where(F.col("place") <= top_terms)
    named = close.join(spelling, "digest").select(
        "lang", "source", F.lit("term").alias("part"), F.coalesce("term", "least").cast("string").alias("item"), "value")
    named = named.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(ranks)).unionByName(named)
