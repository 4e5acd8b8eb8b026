"""Streaming reads of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Every micro-batch has a fixed cost, so a backlog of many small files is taken in large batches.
BATCH_BYTES = 4 << 30


def table_stream(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in folder ``root``.

    ``<name>.parquet`` may be one file or a folder of part files, and there may be
    several whose names start with ``<name>``. New files are picked up as they arrive,
    oldest first; ``max_files`` or ``max_bytes`` (not both) bounds a micro-batch.
    """
    if schema is None:
        schema = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


def run_to_completion(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (a restartable batch of micro-batches)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
