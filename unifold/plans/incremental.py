"""Incremental maintenance of the published documents.

A document depends only on the feed rows whose canonical id is its id. When a
batch of rows lands, the documents that can change are those of the canonical
ids the batch touches: for every id in the batch (any feed, the registry
included), its canonical id under the crosswalk before the batch and under the
crosswalk after it. Only those documents are recomputed, from the rows filed
under an id that maps to them; the rest are carried over unchanged. Touched ids
that no longer own a patient record lose their document.

The recomputation keeps every shuffle proportional to the touched rows: the
touched id set is usually small, so the scope filter on each feed runs as a
(runtime-chosen) broadcast semi-join before any aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unifold.functions.text import blank_to_null
from unifold.operators.identity import crosswalk
from unifold.plans.patients import consolidate_with
from unifold.plans.settings import DocumentSettings
from unifold.session import cut_lineage
from unifold.sources.tables import Feeds, ntz_literal


def _ids(df: DataFrame) -> DataFrame:
    return df.select(blank_to_null(F.col("ipp")).alias("ipp"))


def touched_ids(batch: Feeds, before: DataFrame, after: DataFrame) -> DataFrame:
    """Canonical ids (null included) whose documents a batch of feed rows may change."""
    ids = reduce(DataFrame.unionByName, [_ids(df) for _, df in batch.items()]).distinct()

    def mapped(xwalk: DataFrame) -> DataFrame:
        m = xwalk.select(F.col("ipp"), F.col("canonical_ipp").alias("mapped"))
        return ids.join(m, "ipp", "left").select(
            F.coalesce(F.col("mapped"), F.col("ipp")).alias("canonical_ipp")
        )

    return mapped(before).unionByName(mapped(after)).distinct()


def _null_safe_semi(df: DataFrame, keys: DataFrame, left: Column, key: str) -> DataFrame:
    k = keys.select(F.col(key).alias("__k"))
    return df.join(k, left.eqNullSafe(F.col("__k")), "left_semi")


def documents_for(
    feeds: Feeds, xwalk: DataFrame, touched: DataFrame, settings: DocumentSettings = DocumentSettings()
) -> DataFrame:
    """Documents of the ``touched`` canonical ids only, exactly as a full rebuild would give them."""
    scope_ids = (
        xwalk.join(touched, xwalk["canonical_ipp"].eqNullSafe(touched["canonical_ipp"]), "left_semi")
        .select("ipp")
        .unionByName(touched.select(F.col("canonical_ipp").alias("ipp")))
        .distinct()
    )

    def scoped(df: DataFrame) -> DataFrame:
        return _null_safe_semi(df, scope_ids, blank_to_null(F.col("ipp")), "ipp")

    docs = consolidate_with(
        xwalk, scoped(feeds.patients), scoped(feeds.addresses), scoped(feeds.opposition), settings
    )
    return _null_safe_semi(docs, touched, F.col("canonical_ipp"), "canonical_ipp")


def upsert_documents(target: DataFrame, fresh: DataFrame, touched: DataFrame) -> DataFrame:
    """Replace the touched ids' documents: drop them all, add back those still produced."""
    keep = target.join(
        touched.select(F.col("canonical_ipp").alias("__k")),
        F.col("canonical_ipp").eqNullSafe(F.col("__k")),
        "left_anti",
    )
    return keep.unionByName(fresh.select(*target.columns))


def apply_window(
    target: DataFrame,
    feeds: Feeds,
    start,
    end,
    settings: DocumentSettings = DocumentSettings(),
) -> DataFrame:
    """``target`` (the documents of rows loaded before ``start``) brought up to ``end``."""
    before = crosswalk(feeds.loaded_before(start).registry)
    upto = feeds.loaded_before(end)
    after = crosswalk(upto.registry)
    batch = upto.where(F.col("loaded_at") >= ntz_literal(start))
    touched = cut_lineage(touched_ids(batch, before, after))
    fresh = documents_for(upto, after, touched, settings)
    return upsert_documents(target, fresh, touched)


def changed_documents(
    feeds: Feeds, t0, t1, settings: DocumentSettings = DocumentSettings()
) -> DataFrame:
    """Documents added, removed or changed between the load cut-offs ``t0`` and ``t1``.

    Only touched ids can differ, so only their documents are built, on both sides.
    """
    old_feeds, new_feeds = feeds.loaded_before(t0), feeds.loaded_before(t1)
    before, after = crosswalk(old_feeds.registry), crosswalk(new_feeds.registry)
    batch = new_feeds.where(F.col("loaded_at") >= ntz_literal(t0))
    touched = cut_lineage(touched_ids(batch, before, after))
    old = documents_for(old_feeds, before, touched, settings).select("canonical_ipp", F.col("patient_json").alias("old_json"))
    new = documents_for(new_feeds, after, touched, settings).select("canonical_ipp", F.col("patient_json").alias("new_json"))
    both = old.alias("o").join(new.alias("n"), F.col("o.canonical_ipp").eqNullSafe(F.col("n.canonical_ipp")), "full_outer")
    kind = (
        F.when(F.col("o.old_json").isNull(), "added")
        .when(F.col("n.new_json").isNull(), "removed")
        .when(F.col("o.old_json") != F.col("n.new_json"), "changed")
    )
    return both.select(
        F.coalesce(F.col("o.canonical_ipp"), F.col("n.canonical_ipp")).alias("canonical_ipp"),
        kind.alias("change_kind"),
        F.col("o.old_json").alias("old_json"),
        F.col("n.new_json").alias("new_json"),
    ).filter(F.col("change_kind").isNotNull())


# --------------------------------------------------------------------------- versioned tables


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as version ``version`` of the table at ``root``, replacing only that version.

    Re-running the same version (a replayed batch) rewrites the same folder, so writes
    are idempotent. An empty version keeps its columns.
    """
    df.write.mode("overwrite").parquet(f"{root}/version={version}")


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root}/version={version}")


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The highest version that was written to its end, or None."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return None
    finished = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{root}/version=*/_SUCCESS")) or []
    return max((int(file.getPath().getParent().getName().partition("=")[2]) for file in finished), default=None)
