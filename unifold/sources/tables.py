"""Access to the landed feed tables.

Each feed is one table whose columns are nullable strings exactly as sent, plus a
``loaded_at`` landing timestamp. A folder holds one ``<name>.parquet`` per table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PATIENTS = "patient_records"
REGISTRY = "ipp_registry"
ADDRESSES = "patient_addresses"
OPPOSITION = "research_opposition"
REVIEWS = "review_pairs"
CSV_DROPS = "csv_drops"

FEED_TABLES = (PATIENTS, REGISTRY, ADDRESSES, OPPOSITION)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections push down to the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ntz_literal(ts) -> Column:
    """A ``timestamp_ntz`` literal that does not depend on any time zone.

    Accepts a ``datetime``, a ``date`` (midnight) or ISO text; a Python datetime is
    passed as text so that neither the Python nor the session time zone shifts it.
    """
    if isinstance(ts, dt.datetime):
        ts = ts.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(ts, dt.date):
        ts = ts.isoformat()
    return F.lit(str(ts)).cast("timestamp_ntz")


@dataclass(frozen=True)
class Feeds:
    """The four raw identity feeds, as DataFrames of string columns."""

    patients: DataFrame
    registry: DataFrame
    addresses: DataFrame
    opposition: DataFrame

    def where(self, condition: Column) -> "Feeds":
        """Apply the same row condition (for example a load cut-off) to every feed."""
        return Feeds(
            self.patients.filter(condition),
            self.registry.filter(condition),
            self.addresses.filter(condition),
            self.opposition.filter(condition),
        )

    def loaded_before(self, ts) -> "Feeds":
        """The feeds as they stood before landing time ``ts`` (exclusive)."""
        return self.where(F.col("loaded_at") < ntz_literal(ts))

    def items(self) -> list[tuple[str, DataFrame]]:
        return [
            (PATIENTS, self.patients),
            (REGISTRY, self.registry),
            (ADDRESSES, self.addresses),
            (OPPOSITION, self.opposition),
        ]


def read_feeds(spark: SparkSession, root: str) -> Feeds:
    return Feeds(
        read_table(spark, root, PATIENTS),
        read_table(spark, root, REGISTRY),
        read_table(spark, root, ADDRESSES),
        read_table(spark, root, OPPOSITION),
    )
