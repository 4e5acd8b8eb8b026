"""Publishing consolidated documents: JSON Lines, Parquet and a small sample.

Every writer replaces the folder's earlier content (overwrite, never append), so
a rerun after a failure leaves the same files as one clean run. ``publish``
writes Parquet first and derives both text outputs from the written Parquet, so
all three outputs hold the same documents even if the inputs or the clock change
between writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JSONL_DIR = "patient_jsonl"
PARQUET_DIR = "patient_parquet"
SAMPLE_DIR = "sample"


def write_jsonl(docs: DataFrame, path: str, json_col: str = "patient_json") -> None:
    """One JSON document per line, UTF-8, replacing the folder."""
    docs.select(F.col(json_col).alias("value")).write.mode("overwrite").text(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Unpartitioned Parquet with nested types kept, replacing the folder."""
    df.write.mode("overwrite").parquet(path)


def first_rows(docs: DataFrame, n: int, key: str = "canonical_ipp") -> DataFrame:
    """The ``n`` rows with the smallest key, binary order, null first (a top-k, not a sort)."""
    return docs.orderBy(F.col(key).asc_nulls_first()).limit(n)


def write_sample(docs: DataFrame, path: str, n: int = 5, json_col: str = "patient_json") -> None:
    """The first ``n`` documents by key as exactly one JSON Lines file, replacing the folder."""
    sample = first_rows(docs, n).select(F.col(json_col).alias("value"))
    sample.coalesce(1).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text folder read back, one row per line: ``value``."""
    return spark.read.text(path)


def publish(nested_docs: DataFrame, root: str, sample_size: int = 5) -> None:
    """Write ``patient_parquet/``, then ``patient_jsonl/`` and ``sample/`` from it.

    ``nested_docs``: ``canonical_ipp, patient, patient_json``.
    """
    spark = nested_docs.sparkSession
    parquet_path = f"{root}/{PARQUET_DIR}"
    write_parquet(nested_docs, parquet_path)
    written = spark.read.parquet(parquet_path)
    write_jsonl(written, f"{root}/{JSONL_DIR}")
    write_sample(written, f"{root}/{SAMPLE_DIR}", sample_size)
