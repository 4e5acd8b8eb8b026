"""Identifier resolution: registry rows to a one-hop crosswalk, and re-keying feeds.

A registry row retires an id onto a principal id. The crosswalk maps every
registered id to its canonical id by **one** hop (A retired onto B retired onto C
maps A to B); multi-hop resolution is a separate job (see ``operators.graph``).

Joins against the crosswalk are plain left equi-joins without hints: the
crosswalk grows with the population, so Spark (with adaptive execution) decides
at run time whether it is small enough to broadcast, and splits skewed keys such
as a test patient or null ids on the feed side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifold.functions.codes import RETIRED_STATUS
from unifold.functions.dates import parse_mixed_date
from unifold.functions.text import blank_to_null, normalize_upper
from unifold.operators.ranking import keep_first


def resolve_canonical(
    registry: DataFrame,
    id_col: str = "ipp",
    status_col: str = "statut",
    target_col: str = "ipp_principal",
    retired: str = RETIRED_STATUS,
) -> DataFrame:
    """Per registry row: cleaned id, normalised status and the id it resolves to.

    The canonical id is the cleaned principal when the status is retired and a
    principal is present, otherwise the row's own id. A principal on any other
    status is ignored; the target need not be registered. Every other input
    column is carried along unchanged.
    """
    ipp = blank_to_null(F.col(id_col))
    principal = blank_to_null(F.col(target_col))
    status = normalize_upper(F.col(status_col))
    canonical = F.when((status == F.lit(retired)) & principal.isNotNull(), principal).otherwise(ipp)
    return registry.select(
        ipp.alias("ipp"),
        status.alias("status"),
        canonical.alias("canonical_ipp"),
        *[F.col(c) for c in registry.columns if c != id_col],
    )


def crosswalk(registry: DataFrame, date_col: str = "date_modification") -> DataFrame:
    """One row per distinct cleaned id (null included): ``ipp, canonical_ipp``.

    Among several registry rows for one id, the row with the latest parsed
    modification date wins (nulls last), then the smallest canonical id (nulls
    last). Exact repeated rows change nothing.
    """
    resolved = resolve_canonical(registry).select(
        "ipp", "canonical_ipp", parse_mixed_date(F.col(date_col)).alias("changed_on")
    )
    best = keep_first(
        resolved,
        ["ipp"],
        [F.col("changed_on").desc_nulls_last(), F.col("canonical_ipp").asc_nulls_last()],
    )
    return best.select("ipp", "canonical_ipp")


def crosswalk_with_dates(registry: DataFrame, date_col: str = "date_modification") -> DataFrame:
    """As ``crosswalk`` but keeps the chosen row's parsed modification date as ``changed_on``."""
    resolved = resolve_canonical(registry).select(
        "ipp", "canonical_ipp", parse_mixed_date(F.col(date_col)).alias("changed_on")
    )
    return keep_first(
        resolved,
        ["ipp"],
        [F.col("changed_on").desc_nulls_last(), F.col("canonical_ipp").asc_nulls_last()],
    )


def rekey(df: DataFrame, xwalk: DataFrame, id_col: str = "ipp") -> DataFrame:
    """Clean ``id_col`` and add ``canonical_ipp``: the crosswalk's id, else the id itself.

    Many-to-one against a crosswalk with one row per id, so the row count never
    changes; a null id stays null and matches nothing.
    """
    cleaned = df.withColumn(id_col, blank_to_null(F.col(id_col)))
    mapping = xwalk.select(F.col("ipp").alias(id_col), F.col("canonical_ipp").alias("__xw_canonical"))
    joined = cleaned.join(mapping, on=id_col, how="left")
    return joined.withColumn(
        "canonical_ipp", F.coalesce(F.col("__xw_canonical"), F.col(id_col))
    ).drop("__xw_canonical")


def unique_registry_rows(registry: DataFrame) -> DataFrame:
    """Exactly one raw registry row per cleaned id (null ids form one group).

    Preference: latest parsed ``date_modification`` (nulls last), smallest cleaned
    principal, smallest status text, smallest date text, earliest ``loaded_at``.
    The id is shown cleaned; other columns stay raw.
    """
    keyed = registry.withColumn("ipp", blank_to_null(F.col("ipp")))
    return keep_first(
        keyed,
        ["ipp"],
        [
            parse_mixed_date(F.col("date_modification")).desc_nulls_last(),
            blank_to_null(F.col("ipp_principal")).asc_nulls_last(),
            F.col("statut").asc_nulls_last(),
            F.col("date_modification").asc_nulls_last(),
            F.col("loaded_at").asc_nulls_last(),
        ],
    ).select("ipp", "statut", "ipp_principal", "date_modification", "loaded_at")
