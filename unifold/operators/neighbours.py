"""Neighbours in a global order, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unifold.session import scratch_path


def ranked(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """(key, rank): the place of each row, from 0 on, in ascending order with nulls first.

    Rows are dealt to tasks by range and sorted there; the sizes of earlier ranges are then
    added. The numbered rows are stored, so that a lost executor cannot renumber them.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "ranks")
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    number = F.monotonically_increasing_id()
    dealt.select(key, number.alias("number")).write.parquet(path)
    stored = spark.read.parquet(path).select(key, F.shiftright("number", 33).alias("range"), F.col("number").bitwiseAND((1 << 33) - 1).alias("place"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("range").agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select("range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    return stored.join(starts, "range").select(key, (F.col("start") + F.col("place")).alias("rank"))


def neighbours(rows: DataFrame, key: str, order: list[str], places: int) -> DataFrame:
    """(a, b, distance): the keys of all rows at most ``places`` apart, b after a.

    Ranks are cut into blocks. A row is compared within its block, and the first rows of a block are
    also carried to the one before, so no pair is lost at a border and no task grows with the table.
    """
    size = max(1000, places)
    placed = ranked(rows, key, order)
    block = F.floor(F.col("rank") / size)
    carried = placed.filter((F.col("rank") % size < places) & (F.col("rank") >= size))
    blocks = placed.withColumns({"block": block, "own": F.lit(True)}).unionByName(carried.withColumns({"block": block - 1, "own": F.lit(False)}))
    after = F.collect_list(key).over(Window.partitionBy("block").orderBy("rank").rowsBetween(1, places))
    pairs = blocks.select(F.col(key).alias("a"), "own", after.alias("after")).filter("own").select("a", F.posexplode("after").alias("at", "b"))
    return pairs.select("a", "b", (F.col("at") + 1).cast("int").alias("distance"))
