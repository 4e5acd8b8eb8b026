"""Clerical review log: current decision per unordered pair of ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unifold.functions.text import blank_to_null


def ordered_pair(a: Column, b: Column) -> tuple[Column, Column]:
    """(smaller, larger) in binary order, a null id counting as the smaller."""
    a_first = a.isNull() | (b.isNotNull() & (a <= b))
    return F.when(a_first, a).otherwise(b), F.when(a_first, b).otherwise(a)


def current_decisions(reviews: DataFrame) -> DataFrame:
    """One row per unordered pair of cleaned ids with its current review.

    The current review is the latest ``reviewed_at``, ties to the largest
    ``pair_id``. Written as one aggregate with ``max_by`` so that a pair reviewed
    many times is reduced on the map side. Columns: ``ipp_a, ipp_b, decision,
    reviewer, reviewed_at, pair_id, reviews``.
    """
    lo, hi = ordered_pair(blank_to_null(F.col("ipp_a")), blank_to_null(F.col("ipp_b")))
    keyed = reviews.select(
        lo.alias("ipp_a"), hi.alias("ipp_b"), "decision", "reviewer", "reviewed_at", "pair_id"
    )
    current = F.max_by(
        F.struct("decision", "reviewer", "reviewed_at", "pair_id"),
        F.struct("reviewed_at", "pair_id"),
    )
    return (
        keyed.groupBy("ipp_a", "ipp_b")
        .agg(current.alias("c"), F.count(F.lit(1)).alias("reviews"))
        .select("ipp_a", "ipp_b", "c.decision", "c.reviewer", "c.reviewed_at", "c.pair_id", "reviews")
    )


def canonical_decisions(decisions: DataFrame, xwalk: DataFrame) -> DataFrame:
    """Current decisions re-keyed to canonical ids, one row per canonical pair.

    Both ids go through the crosswalk (else stay themselves), the pair is
    re-ordered, pairs collapsing onto one id are dropped, and when several id
    pairs land on the same canonical pair the latest review wins (ties to the
    largest ``pair_id``). Columns: ``canonical_a, canonical_b, decision, reviewed_at, pair_id``.
    """
    xa = xwalk.select(F.col("ipp").alias("ipp_a"), F.col("canonical_ipp").alias("ca"))
    xb = xwalk.select(F.col("ipp").alias("ipp_b"), F.col("canonical_ipp").alias("cb"))
    mapped = decisions.join(xa, "ipp_a", "left").join(xb, "ipp_b", "left")
    ca = F.coalesce(F.col("ca"), F.col("ipp_a"))
    cb = F.coalesce(F.col("cb"), F.col("ipp_b"))
    lo, hi = ordered_pair(ca, cb)
    keyed = mapped.select(
        lo.alias("canonical_a"), hi.alias("canonical_b"), "decision", "reviewed_at", "pair_id"
    ).filter(
        F.col("canonical_a").isNotNull()
        & F.col("canonical_b").isNotNull()
        & (F.col("canonical_a") != F.col("canonical_b"))
    )
    latest = F.max_by(F.struct("decision", "reviewed_at", "pair_id"), F.struct("reviewed_at", "pair_id"))
    return keyed.groupBy("canonical_a", "canonical_b").agg(latest.alias("c")).select(
        "canonical_a", "canonical_b", "c.decision", "c.reviewed_at", "c.pair_id"
    )
