"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of all words by its weight, but no more than a few
times what it holds; the excess goes to the others. Within a source longer
documents are somewhat likelier, so that long contexts are not lost. A document
first gets its certain whole copies. For the rest, documents are ranked by
random odds divided by the odds of their inclusion, and taken in that order
until the source's words are used up. That gives samples of fixed size with
unequal probabilities.

The random numbers are hashes, so a rerun takes the same documents. Sources are
never gathered: the rank at which one ends is found by counting words in bins of
the ranks, first coarse ones, then fine ones within the last.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carpulse.llm.common import map_rows
from carpulse.session import scratch_dir

# Ranks are numbers of 32 bits, counted by their upper half and then by their lower half.
BIN_BITS = 16


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words at ASCII white space), ``length_class`` (bits of the size) and ``draw``.

    ``draw`` lies between 0 and 1 and follows from id and text.
    """
    def run(ids: list, sources: list, texts: list, draws: list) -> list:
        sizes = [len((t or "").encode().split()) for t in texts]
        return [ids, sources, sizes, [n.bit_length() for n in sizes], draws]

    # 52 bits and a half fit a double exactly.
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit("mix")), 12) + 0.5) / F.lit(2.0**52)
    return map_rows(docs.select("doc_id", "source", "text", draw.alias("draw")), "doc_id long, source string, size long, length_class int, draw double", run)


def source_targets(sizes: DataFrame, weights: Sequence[int], most_copies: int) -> DataFrame:
    """Add ``target`` to ``source`` and ``source_size``, one row for each source.

    Weights repeat along the sources in the order of their names, null last. A
    target stops at ``most_copies`` times the source's size, and what is left
    over is shared anew, until no target is above. Only sums reach the driver.
    """
    path = scratch_dir(sizes.sparkSession, "mix-sources")
    # Sources are numbered by sorting them and adding up the rows of the parts before, so no task holds them all.
    sizes.orderBy(F.asc_nulls_last("source")).withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    placed = sizes.sparkSession.read.parquet(path).withColumn("part", F.shiftright("place", 33))
    before = placed.groupBy("part").count().withColumn("before", F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    number = F.col("before") + F.col("place").bitwiseAND(2**33 - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    found = placed.join(before, "part").select("source", "source_size", weight.alias("weight"))
    most = most_copies * F.col("source_size")
    total = found.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, F.lit(False)
    while True:
        # ``level`` is what one unit of weight gets. It only rises, and with it the sources that are full.
        left = found.agg(F.sum(F.when(full, most).otherwise(0)).alias("full"), F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("weight")).first()
        raised = (total - left["full"]) / left["weight"] if left["weight"] else level
        if raised <= level:
            return found.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(level)))
        level = raised
        full = F.col("weight") * F.lit(level) >= most


def copies_by_length(classes: DataFrame, length_power: float, most_copies: int) -> DataFrame:
    """The expected ``copies`` of a document, for each source and length class.

    They grow with the length to the power ``length_power`` and stop at
    ``most_copies``; together they make up the source's target.
    """
    own = classes.groupBy("source", "target").agg(F.collect_list(F.struct("length_class", "words")).alias("classes"))

    def solve(sources: list, targets: list, held: list) -> list:
        out: list[list] = [[], [], []]
        for source, target, rows in zip(sources, targets, held, strict=True):
            rows = sorted((r["length_class"], r["words"]) for r in rows)  # 64 at most
            words, pull = np.array([w for _, w in rows], float), 2.0 ** (length_power * np.array([c for c, _ in rows]))
            copies = np.zeros(len(rows))
            for _ in rows:
                full = copies >= most_copies
                free = (words * pull)[~full].sum()
                if not free:
                    break
                copies = np.where(full, most_copies, pull * max(0.0, target - most_copies * words[full].sum()) / free)
            out[0] += [source] * len(rows)
            out[1] += [c for c, _ in rows]
            out[2] += np.minimum(copies, most_copies).tolist()
        return out

    return map_rows(own.select("source", "target", "classes"), "source string, length_class int, copies double", solve)


def last_bin(ranked: DataFrame, bin_of: Column, left: Column) -> DataFrame:
    """For each source, the bin of ranks in which its words run out: ``last``, and the words ``before`` it.

    A source has at most 65,536 bins, whatever its size.
    """
    bins = ranked.groupBy("source", bin_of.alias("bin")).agg(F.sum("size").alias("words"), F.first(left).alias("left"))
    up_to = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = bins.withColumn("sum", F.sum("words").over(up_to))
    return summed.where("sum >= left").groupBy("source").agg(F.min(F.struct("bin", "sum", "words")).alias("b")).select(
        "source", F.col("b.bin").alias("last"), (F.col("b.sum") - F.col("b.words")).alias("before"), F.col("b.words").alias("words"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most_copies: int = 3, length_power: float = 0.1) -> DataFrame:
    """How often each document is taken so that the sources' words meet their target weights.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (the source's words in the mix), ``copies`` and ``taken`` (the document's
    words in the mix, repeats counted). A document is taken ``most_copies`` times
    at most. A source misses its target by about half a document.

    Null, empty and blank texts have no words and are never taken. A null source
    is a source of its own. Rows that repeat id and text share one draw: all of
    them are taken equally often. An empty table gives no rows. Other columns
    are not read.
    """
    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "mix")
    measure(docs).write.parquet(f"{path}/measured")
    measured = spark.read.parquet(f"{path}/measured")
    classes = measured.groupBy("source", "length_class").agg(F.sum("size").alias("words"))
    sizes = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    source_targets(sizes, weights, most_copies).write.parquet(f"{path}/targets")
    targets = spark.read.parquet(f"{path}/targets")
    same = F.col("source").eqNullSafe(F.col("of"))
    named = targets.withColumnRenamed("source", "of")
    copies_by_length(classes.join(named, same).drop("of"), length_power, most_copies).write.parquet(f"{path}/copies")
    copies = spark.read.parquet(f"{path}/copies").withColumnRenamed("source", "of").withColumnRenamed("length_class", "class")

    chance = F.col("copies") - F.floor("copies")
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - chance) / chance
    rank = F.floor(odds / (1 + odds) * 2.0**32).cast("long")  # in the order of the odds
    drawn = measured.join(copies, same & (F.col("length_class") == F.col("class"))).select(
        "doc_id", "source", "size", F.floor("copies").alias("whole"), F.when((chance > 0) & (F.col("size") > 0), rank).alias("rank"))
    drawn.write.parquet(f"{path}/drawn")
    drawn = spark.read.parquet(f"{path}/drawn")
    certain = drawn.groupBy("source").agg(F.sum(F.col("whole") * F.col("size")).alias("certain"))
    ends = certain.withColumnRenamed("source", "of").join(targets, same).select("of", "source_size", "target", (F.col("target") - F.col("certain")).alias("left"))
    ends.write.parquet(f"{path}/ends")
    ends = spark.read.parquet(f"{path}/ends")

    ranked = drawn.where("rank is not null")
    coarse = last_bin(ranked.join(ends, same), F.shiftright("rank", BIN_BITS), F.col("left")).withColumnRenamed("source", "of")
    coarse.write.parquet(f"{path}/coarse")
    coarse = spark.read.parquet(f"{path}/coarse").join(ends.select(F.col("of").alias("its"), "left"), F.col("of").eqNullSafe(F.col("its"))).drop("its", "words")
    within = ranked.join(coarse, same & (F.shiftright("rank", BIN_BITS) == F.col("last")))
    fine = last_bin(within, F.col("rank"), F.col("left") - F.col("before"))
    # The document that crosses the target is taken if that comes nearer to it.
    ahead = within.groupBy("source").agg(F.first(F.col("left") - F.col("before")).alias("left")).withColumnRenamed("source", "of")
    cuts = fine.join(ahead, same).select("of", F.when(2 * (F.col("left") - F.col("before")) >= F.col("words"), F.col("last")).otherwise(F.col("last") - 1).alias("cut"))
    cuts.write.parquet(f"{path}/cuts")
    cuts = spark.read.parquet(f"{path}/cuts")
    ends = ends.join(cuts.withColumnRenamed("of", "its"), F.col("of").eqNullSafe(F.col("its")), "left").drop("its")
    # Without a cut all the ranked documents together do not exceed what is left.
    more = F.when(F.col("rank") <= F.coalesce("cut", F.when(F.col("left") > 0, F.lit(2**33)).otherwise(-1)), 1).otherwise(0)
    return drawn.join(ends, same).select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + more).alias("copies")).withColumn(
        "taken", F.col("copies") * F.col("size"))
