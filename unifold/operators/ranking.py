"""Top-1 per group with a total, explicit order.

``keep_first`` is written as ``row_number() over (partition by keys order by ...) = 1``.
Spark plans that shape with a ``WindowGroupLimit`` on both sides of the shuffle,
so each map task already reduces a hot key (a test patient, the null id) to one
row before anything is exchanged: a key holding a third of the input costs the
same shuffle as any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__unifold_rank"


def rank_within(keys: Sequence[str | Column], order: Sequence[Column]) -> Column:
    """``row_number()`` over the given partition and order."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of every group of ``keys`` under ``order`` (nulls in keys group together).

    ``order`` must be total over distinct rows for a deterministic result; exact
    repeated rows tie harmlessly because any of them gives the same output.
    """
    return df.withColumn(_RANK, rank_within(keys, order)).filter(F.col(_RANK) == 1).drop(_RANK)


def present_first(c: Column | str) -> Column:
    """Sort key that puts rows where ``c`` is set before rows where it is null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull().desc()


def absent_first(c: Column | str) -> Column:
    """Sort key that puts rows where ``c`` is null before rows where it is set."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull().desc()
