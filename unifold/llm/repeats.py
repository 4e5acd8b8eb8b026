"""Telling texts apart that share a document id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifold.session import scratch_path

FURTHER = 1 << 62


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder; Spark knows its size when it plans joins."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, id, text, doc): every row as a struct, and a number that no two texts share.

    The number is the document's id. Where an id comes with several texts, the one with the
    lowest hash keeps it, and each other one gets a hash from ``FURTHER`` on, so it comes last
    in order. Rows that repeat both id and text share a number. That of a null id is null.
    """
    columns = F.struct(*(docs[name] for name in docs.columns)).alias("row")
    rows = docs.select(columns, docs[key].cast("long").alias("id"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("mark"))
    marks = rows.where("id is not null").groupBy("id").agg(F.min("mark").alias("lowest"), F.max("mark").alias("highest"))
    several = stored(marks.where("lowest <> highest").drop("highest"), "ids-with-several-texts")
    own = F.shiftrightunsigned(F.xxhash64("id", "text"), 2) + F.lit(FURTHER)
    number = F.when(F.col("lowest") != F.col("mark"), own).otherwise(F.col("id"))
    return rows.join(several, "id", "left").select("row", "id", "text", number.alias("doc"))
