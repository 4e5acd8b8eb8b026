"""Deliveries: how the landed rows of each feed group in time."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unifold.functions import reference_sql as _r
from unifold.functions.text import blank_to_null
from unifold.sources.tables import FEED_TABLES, read_table

QUIET_TIME = dt.timedelta(hours=1)


def deliveries(rows: DataFrame, gap: dt.timedelta = QUIET_TIME) -> DataFrame:
    """Group rows (source_table, ipp, loaded_at) into deliveries that ``gap`` or more of quiet time parts.

    Returns source_table, started_at, ended_at, n_rows and ids, the distinct non-blank ids.

    All rows of one slot as long as the gap belong to one delivery. So only the first and last
    landing of each slot are put in order, whose number depends on the calendar, not on the rows.
    """
    micros = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    slotted = rows.select("source_table", blank_to_null(F.col("ipp")).alias("ipp"), "loaded_at", F.floor(micros / (gap // dt.timedelta(microseconds=1))).alias("slot"))
    slots = slotted.groupBy("source_table", "slot").agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"), F.count(F.lit(1)).alias("n_rows"))
    order = Window.partitionBy("source_table").orderBy("slot")
    quiet = F.col("first") - F.lag("last").over(order) >= F.lit(gap)
    starts = slots.withColumn("started_at", F.when(F.coalesce(quiet, F.lit(True)), F.col("first")))
    within = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dealt = starts.withColumn("started_at", F.last("started_at", ignorenulls=True).over(within))
    totals = dealt.groupBy("source_table", "started_at").agg(F.max("last").alias("ended_at"), F.sum("n_rows").alias("n_rows"))
    each = slotted.filter("ipp is not null").select("source_table", "slot", "ipp").distinct()
    each = each.join(dealt.select("source_table", "slot", "started_at"), ["source_table", "slot"])
    ids = each.select("source_table", "started_at", "ipp").distinct().groupBy("source_table", "started_at").agg(F.count(F.lit(1)).alias("ids"))
    return totals.join(ids, ["source_table", "started_at"], "left").na.fill(0, ["ids"]).select("source_table", "started_at", "ended_at", "n_rows", "ids")


def feed_delivery_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries of the four feeds, to spot missing, split or unusually small ones."""
    feeds = [read_table(spark, root, name).select(F.lit(name).alias("source_table"), "ipp", "loaded_at") for name in FEED_TABLES]
    return deliveries(reduce(DataFrame.unionByName, feeds))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_LANDED = " UNION ALL ".join(f"SELECT '{name}' AS source_table, {_r.clean('ipp')} AS ipp, loaded_at FROM {name}" for name in FEED_TABLES)

DELIVERIES_SQL = f"""WITH landed AS ({_LANDED}),
marked AS (SELECT *, coalesce(loaded_at - lag(loaded_at) OVER w >= INTERVAL 1 HOUR, true) AS opens FROM landed
           WINDOW w AS (PARTITION BY source_table ORDER BY loaded_at)),
numbered AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY source_table ORDER BY loaded_at ROWS UNBOUNDED PRECEDING) AS delivery FROM marked)
SELECT source_table, min(loaded_at) AS started_at, max(loaded_at) AS ended_at, count(*) AS n_rows, count(DISTINCT ipp) AS ids
FROM numbered GROUP BY source_table, delivery"""
