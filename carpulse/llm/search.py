"""Ranked search of all documents for many queries at once, by pipelined term partitioning.

Terms are dealt to a few owners. Documents are read once, in blocks, and the
postings of the queries' terms are stored by owner. A bundle of queries then
visits one owner after another for every block of documents. It carries its
documents' scores so far, and each owner adds what its terms contribute. After
the last owner the best documents of each block compete for the final ranks.

All scores are integers, so neither the order of the owners nor the way the
documents are split can change a result. A term that every document holds is
spread over the blocks like the documents are.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carpulse.llm.common import ROWS_PER_STEP, digest_filter, digests, map_rows, passes, term_bytes, terms
from carpulse.session import scratch_dir

TERMS = term_bytes(digits=True)
OWNERS = 3
# Queries in a bundle, about. With the documents in a block this bounds a bundle's size.
QUERIES_PER_BUNDLE = 256

POSTINGS = "block long, term binary, at array<int>, tf array<long>, ids array<long>, lengths array<long>"
BUNDLE = "bundle int, block long, ids array<long>, lengths array<long>, places array<int>, scores array<long>"
RANKED = "bundle int, query int, doc_id long, score long"


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id``, ``term`` and its ``digest``, once for each term of an item."""
    def split(ids: list, texts: list) -> list:
        found = [(i, t) for i, text in zip(ids, texts, strict=True) for t in set(terms(text, TERMS))]
        return [[i for i, _ in found], [t for _, t in found], digests([t for _, t in found]).view(np.int64)]

    return map_rows(queries.select("item_id", "text"), "item_id long, term binary, digest long", split).distinct()


def term_postings(docs: DataFrame, wanted: np.ndarray, owners: int) -> DataFrame:
    """The postings of all terms that pass the filter ``wanted``, in blocks of documents.

    A row with a term lists the documents of one block that hold it: their places
    in the block (``at``) and how often (``tf``). For each block there is one row
    without a term and with ``owner`` -1, which has the ids and lengths of its
    documents, ids in ascending order.
    """
    def index(ids: list, texts: list, rows: list) -> list:
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0))
        counts = [Counter(terms(texts[i], TERMS)) for i in order]
        flat = [t for c in counts for t in c]
        at = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
        found = digests(flat)
        hits = np.flatnonzero(passes(wanted, found))
        places, often, owner = defaultdict(list), defaultdict(list), {}
        for k, place, own in zip(hits.tolist(), at[hits].tolist(), (found[hits] % np.uint64(owners)).tolist(), strict=True):
            term = flat[k]
            places[term].append(place)
            often[term].append(counts[place][term])
            owner[term] = own
        n = len(places)
        return [
            [-1, *owner.values()], [min(rows)] * (n + 1), [None, *places], [None, *places.values()], [None, *often.values()],
            [[ids[i] for i in order], *[None] * n], [[c.total() for c in counts], *[None] * n],
        ]

    return map_rows(docs.select("doc_id", "text", F.monotonically_increasing_id()), f"owner int, {POSTINGS}", index)


def lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The rows of a column of lists as arrays that share its memory."""
    return [x for c in column.chunks for x in np.split(c.flatten().to_numpy(), c.offsets.to_numpy()[1:-1] - c.offsets[0].as_py())]


def visit(bundles: pa.Table, postings: pa.Table, n_docs: int, n_terms: int, best: int | None) -> pa.Table:
    """Add the contributions of one owner to a bundle; with ``best``, return each query's best documents of the block."""
    lengths, places, scores = (lists(bundles[c])[0] for c in ("lengths", "places", "scores"))
    queries = lists(postings["queries"]) if postings.num_rows else []
    width = 1 + max([-1, *places[-1:] // ROWS_PER_STEP, *(q.max() for q in queries)])
    total = np.zeros((width, ROWS_PER_STEP), np.int64)
    total.ravel()[places] = scores
    damping = 50 + 50 * lengths * n_docs // max(1, n_terms)
    for weight, q, at, tf in zip(postings["weight"].to_numpy(), queries, *(lists(postings[c]) if queries else [] for c in ("at", "tf")), strict=True):
        total[np.ix_(q, at)] += weight * (1_000_000_000 * tf // (1000 * tf + 20 * damping[at]))
    places = np.flatnonzero(total)
    scores = total.ravel()[places]
    if best is None:
        sparse = [pa.array([x], type=t) for x, t in ((places, pa.list_(pa.int32())), (scores, pa.list_(pa.int64())))]
        return pa.table([*(bundles[c] for c in ("bundle", "block", "ids", "lengths")), *sparse], names=bundles.column_names)
    query, at = np.divmod(places, ROWS_PER_STEP)
    order = np.lexsort((at, -scores, query))
    first = np.searchsorted(query, query[order])
    order = order[np.arange(len(order)) - first < best]
    ids = pa.concat_arrays(bundles["ids"].chunks).flatten().take(pa.array(at[order]))
    bundle = np.full(len(order), bundles["bundle"][0].as_py(), np.int32)
    return pa.table([pa.array(bundle), pa.array(query[order].astype(np.int32)), ids, pa.array(scores[order])], names=["bundle", "query", "doc_id", "score"])


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = 50, owners: int = OWNERS) -> DataFrame:
    """The ``best`` documents for every query, by a damped term frequency weighted with the terms' rarity.

    ``queries`` has ``item_id`` and ``text``. Returns ``item_id``, ``rank`` (from
    1), ``doc_id`` and ``score``, only for scores above 0. Equal scores rank by
    ascending id, null last.

    Null and empty texts hold no terms: such documents are never found, such
    queries find nothing. Rows that repeat an item's id are one query with the
    terms of all of them. Documents that repeat an id are ranked each. Without
    documents or queries there are no rows. Other columns are not read.
    """
    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "search")
    query_terms(queries).write.parquet(f"{path}/queries")
    asked = spark.read.parquet(f"{path}/queries")
    term_postings(docs, digest_filter(asked), owners).write.partitionBy("owner").parquet(f"{path}/postings")

    def stored(which: str) -> DataFrame:
        return spark.read.schema(f"{POSTINGS}, owner int").parquet(f"{path}/postings").where(which)

    blocks = stored("owner = -1")
    size = blocks.select(
        F.sum(F.size(F.filter("lengths", lambda n: n > 0))).alias("docs"),
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("terms"),
    ).first()
    n_docs, n_terms = size["docs"] or 0, size["terms"] or 0

    items = asked.select("item_id").distinct()
    bundles = -(-items.count() // QUERIES_PER_BUNDLE)
    dealt = Window.partitionBy("bundle").orderBy("item_id")
    items = items.withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(max(1, bundles))).cast("int")).withColumn("query", F.row_number().over(dealt) - 1)
    items.write.parquet(f"{path}/items")
    items = spark.read.parquet(f"{path}/items")
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    weights = stored("owner >= 0").groupBy("term").agg(F.sum(F.size("at")).alias("df")).select("term", weight.alias("weight"))
    numbered = asked.join(items, asked["item_id"].eqNullSafe(items["item_id"])).select("term", "bundle", "query")
    # Written, so that the planner knows its size when it is joined with the postings.
    numbered.groupBy("term", "bundle").agg(F.collect_list("query").alias("queries")).join(weights, "term").write.parquet(f"{path}/weights")
    weights = spark.read.parquet(f"{path}/weights")

    nothing = [F.array().cast(t).alias(c) for c, t in (("places", "array<int>"), ("scores", "array<long>"))]
    carried = blocks.select(F.explode(F.sequence(F.lit(0), F.lit(max(1, bundles) - 1))).alias("bundle"), "block", "ids", "lengths", *nothing)
    for owner in range(owners):
        owned = stored(f"owner = {owner}").select("block", "term", "at", "tf").join(weights, "term")
        owned = owned.select("bundle", "block", "weight", "queries", "at", "tf")
        last = owner == owners - 1
        carried = carried.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block")).applyInArrow(
            partial(visit, n_docs=n_docs, n_terms=n_terms, best=best if last else None), RANKED if last else BUNDLE)
    order = Window.partitionBy("bundle", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = carried.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(items, ["bundle", "query"]).select("item_id", "rank", "doc_id", "score")
