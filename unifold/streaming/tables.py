"""Keyed tables maintained by micro-batches, one immutable version per batch.

Each micro-batch writes version ``batch_id`` computed from version
``batch_id - 1``. A replayed batch rewrites its own version from the same
inputs, so the table is exactly-once even though ``foreachBatch`` is
at-least-once. Old versions stay until removed by the table's owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unifold.plans.incremental import latest_version, read_version, write_version


def previous_version(spark: SparkSession, root: str, batch_id: int, schema: StructType) -> DataFrame:
    if batch_id > 0:
        return read_version(spark, root, batch_id - 1)
    return spark.createDataFrame([], schema)


def upsert_by_key(previous: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``changes`` replace rows of ``previous`` with the same keys (null keys match null)."""
    cond = None
    renamed = changes.select(*[F.col(k).alias(f"__{k}") for k in keys])
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__{k}"))
        cond = c if cond is None else cond & c
    kept = previous.join(renamed, cond, "left_anti")
    return kept.unionByName(changes.select(*previous.columns))


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of a table maintained by micro-batches."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no version written under {root}")
    return read_version(spark, root, version)


def upsert_batch(batch: DataFrame, batch_id: int, root: str, keys: list[str]) -> None:
    """Write version ``batch_id`` of the table: the previous version with ``batch`` upserted."""
    spark = batch.sparkSession
    prev = previous_version(spark, root, batch_id, batch.schema)
    write_version(upsert_by_key(prev, batch, keys), root, batch_id)
