"""Nesting child rows into one ordered array per parent key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_sorted(
    df: DataFrame,
    key: str,
    item: Column,
    sort_by: Sequence[Column],
    alias: str,
) -> DataFrame:
    """One row per ``key`` with ``alias`` = array of ``item`` ordered by ``sort_by``.

    The sort keys travel with the item inside a struct, so ``sort_array`` orders
    the collected list ascending with binary strings and nulls first, whatever
    the order in which shuffle blocks arrive. ``collect_list`` runs as a partial
    aggregate on the map side. The array is the document's content, so its size
    is bounded by one entity's history, not by the table.
    """
    keyed = F.struct(*[s.alias(f"k{i}") for i, s in enumerate(sort_by)], item.alias("item"))
    return df.groupBy(key).agg(
        F.transform(F.sort_array(F.collect_list(keyed)), lambda x: x["item"]).alias(alias)
    )
