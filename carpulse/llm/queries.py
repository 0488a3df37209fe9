"""The text operators applied to whole tables under one data root.

Every function takes a session and the folder holding ``documents``, ``pages``,
``labels`` and ``benchmark`` as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carpulse.llm import (
    decontamination, divergence, extraction, language, mixing, near_duplicates, packing, quality, repeats, rules, search, sharding,
    surrogates,
)
from carpulse.llm.common import fold

# Documents that score less are rejected.
GOOD_SCORE = 0.3


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of every document, and whether it is kept."""
    docs = table(spark, root, "documents")
    return rules.apply_rules(docs, rules.fit_rules(docs, table(spark, root, "labels")))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents cut into power-of-two sequences of at most 1024 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), with_ids=False)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.FactorisationMachine:
    """A quality classifier that has not seen a fifth of the ids."""
    seen = fold("doc_id", 5) != 0
    return quality.fit_quality(docs.where(seen), labels.where(seen))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document; a fifth of the ids is never learned from."""
    docs, held_out = table(spark, root, "documents"), fold("doc_id", 5) == 0
    model = quality_model(docs, table(spark, root, "labels"))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language and the language spans of every document; a quarter of the ids is never learned from."""
    docs, held_out = table(spark, root, "documents"), fold("doc_id", 4) == 2
    found = language.identify_languages(docs, language.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "spans")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents shuffled into 24 shards with row counts at most one apart."""
    return sharding.shuffle_into_shards(table(spark, root, "documents"), shards=24)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_pages(table(spark, root, "pages"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every place where a document holds a benchmark item."""
    return decontamination.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def private_documents(spark: SparkSession, root: str, key: bytes = b"carpulse") -> DataFrame:
    """All documents with surrogates for personal data. Pass a secret ``key`` of your own to publish them."""
    return surrogates.replace_personal_data(table(spark, root, "documents"), key)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates (similarity 0.85 or more) that each document belongs to."""
    found = near_duplicates.find_near_duplicates(table(spark, root, "documents"), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document already occurred earlier, and a digest of the rest."""
    return repeats.remove_repeats(table(spark, root, "documents"), keep_text=False)


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return search.rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each source."""
    return divergence.audit_sources(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is taken when sources weigh 1, 2, 3, 1, ... and none is repeated more than three times."""
    return mixing.mix_sources(table(spark, root, "documents"))
