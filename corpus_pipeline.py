"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``documents``. ``root`` holds the tables ``labels`` and
``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carpulse.llm import decontamination, near_duplicates, packing, quality, surrogates
from carpulse.llm.queries import GOOD_SCORE, quality_model, table
from carpulse.session import scratch_dir

# Surrogates follow from this key; replace it by a secret one before publishing a corpus.
SURROGATE_KEY = b"carpulse"


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return docs.where(quality.quality_score(quality_model(docs, table(spark, root, "labels"))) >= GOOD_SCORE)


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.drop_leaked(docs, table(spark, root, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by surrogates; lengths follow the new texts."""
    return docs.withColumn("text", surrogates.private_text(SURROGATE_KEY)).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents into training sequences of power-of-two lengths."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_distinct),
    ("decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``; their results stay in the checkpoint folder."""
    docs, path = table(spark, root, "documents"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
