"""Parquet tables: read, replace and preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under a data root (a file or a folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a Parquet table; its schema comes from the file footers."""
    return spark.read.parquet(path)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load table ``name`` from a data root."""
    return read_table(spark, table_path(root, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Parquet table, replacing it by default.

    An overwrite is not atomic: readers must not run against the path while it
    is replaced.  Streaming jobs that join against a table are stopped first.
    """
    df.write.mode(mode).parquet(path)


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the schema and the first ``n`` rows."""
    df.printSchema()
    df.show(n, truncate=False)
