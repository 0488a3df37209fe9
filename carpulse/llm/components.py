"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Links that one task takes at once. A larger graph is contracted until it has no more.
LINKS_PER_TASK = 1_000_000


def _order(vertex: str, step: int) -> Column:
    """A random order of the vertices, new in each step: it keeps long chains from shrinking slowly."""
    return F.struct(F.xxhash64(vertex, F.lit(step)).alias("rank"), F.col(vertex).alias("vertex"))


def _roots_of_few(links: DataFrame) -> DataFrame:
    """``vertex`` and ``root`` for at most ``LINKS_PER_TASK`` links, found by one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        coded = pa.concat_arrays([b.column(i) for i in range(2) for b in batches]).dictionary_encode()
        a, b = np.split(coded.indices.to_numpy(), 2)
        root = np.arange(len(coded.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root[root] != root).any():
                root = root[root]
        yield pa.RecordBatch.from_arrays([coded.dictionary, coded.dictionary.take(pa.array(root))], names=["vertex", "root"])

    kind = links.schema["a"].dataType
    return links.coalesce(1).mapInArrow(run, StructType([StructField("vertex", kind), StructField("root", kind)]))


def connected_components(links: DataFrame) -> DataFrame:
    """Give all vertices that are linked, directly or not, one ``root``.

    ``links`` has columns ``a`` and ``b`` of one type. While there are more links
    than a task takes, every step moves each vertex to its least neighbour and
    contracts the graph, which shrinks it by a constant factor; hot vertices are
    reduced before they are shuffled. Each step is checkpointed. Returns ``vertex``
    and ``root``, one row for each linked vertex; links of a vertex to itself are
    ignored.
    """
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    roots, step = None, 0
    while links.count() > LINKS_PER_TASK:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(_order("b", step)).alias("least"))
        moves = least.select(
            F.col("a").alias("old"),
            F.when(F.col("least") < _order("a", step), F.col("least")["vertex"]).otherwise(F.col("a")).alias("new"),
        ).checkpoint()
        if roots is None:
            roots = moves.select(F.col("old").alias("vertex"), F.col("new").alias("root"))
        else:
            roots = roots.join(moves, F.col("root") == F.col("old"), "left").select("vertex", F.coalesce("new", "root").alias("root")).checkpoint()
        to = moves.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        links = (
            links.join(moves, F.col("a") == F.col("old")).select(F.col("new").alias("new_a"), "b")
            .join(to, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
            .where("a <> b").distinct().checkpoint()
        )
        step += 1
    last = _roots_of_few(links).checkpoint()
    if roots is None:
        return last
    last = last.select(F.col("vertex").alias("old"), F.col("root").alias("new"))
    return roots.join(last, F.col("root") == F.col("old"), "left").select("vertex", F.coalesce("new", "root").alias("root")).checkpoint()
