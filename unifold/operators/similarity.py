"""Exact set-similarity joins on short strings by prefix filtering.

Two names are compared through their sets of 3-character substrings (Jaccard
similarity). Rather than comparing every pair in a block, each name emits only
the first ``|A| - ceil(t * |A|) + 1`` grams of its gram set under one global
order; two sets with Jaccard >= t always share one of those prefix grams, so
joining on (block, gram) finds every qualifying pair without enumerating the
others, and the exact similarity is then computed only for those candidates.
The global order puts the rarest grams first, so the join keys are selective and
a gram shared by many names rarely appears in a prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trigram_set(name: Column) -> Column:
    """Distinct, sorted 3-character substrings; a name under 3 characters is its own gram."""
    n = F.length(name)
    grams = F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(name, i, 3))
    return F.when(n < 3, F.array(name)).otherwise(F.array_sort(F.array_distinct(grams)))


def jaccard(a: Column, b: Column) -> Column:
    """|A ∩ B| / |A ∪ B| as a double."""
    return (F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))).cast("double")


def similar_pairs(
    rows: DataFrame,
    id_col: str,
    block_col: str,
    text_col: str,
    threshold: float,
) -> DataFrame:
    """All pairs (id_a < id_b) in the same block with different texts and Jaccard >= threshold.

    Returns ``id_a, id_b, similarity``. Exact: no qualifying pair is missed. Ids are
    unique. Each distinct text of a block is compared once; rows with equal texts never
    meet, and only similar texts are expanded to their ids.
    """
    owners = rows.select(
        F.col(id_col).alias("id"),
        F.col(block_col).alias("block"),
        F.col(text_col).alias("text"),
    )
    base = owners.select("block", "text").distinct().withColumn("grams", trigram_set(F.col("text")))
    exploded = base.select("block", "text", "grams", F.explode("grams").alias("gram"))
    # one global gram order, rarest first, so that prefixes are made of selective grams
    frequency = exploded.groupBy("gram").agg(F.count(F.lit(1)).alias("gram_rows"))
    by_rarity = Window.partitionBy("block", "text").orderBy("gram_rows", "gram")
    size = F.size("grams")
    prefix_len = size - F.ceil(size * F.lit(threshold) - F.lit(1e-9)) + 1
    prefixed = (
        exploded.join(frequency, "gram")
        .withColumn("gram_rank", F.row_number().over(by_rarity))
        .filter(F.col("gram_rank") <= prefix_len)
        .select("block", "text", "grams", "gram")
    )
    a = prefixed.alias("a")
    b = prefixed.alias("b")
    candidates = (
        a.join(b, (F.col("a.block") == F.col("b.block")) & (F.col("a.gram") == F.col("b.gram")))
        .filter(F.col("a.text") < F.col("b.text"))
        .select(
            "a.block",
            F.col("a.text").alias("text_a"),
            F.col("b.text").alias("text_b"),
            F.col("a.grams").alias("ga"),
            F.col("b.grams").alias("gb"),
        )
        .dropDuplicates(["block", "text_a", "text_b"])
    )
    inter = F.size(F.array_intersect("ga", "gb"))
    union = F.size(F.array_union("ga", "gb"))
    need = F.ceil(union * F.lit(threshold) - F.lit(1e-9))
    similar = candidates.filter(inter >= need).select(
        "block", "text_a", "text_b", (inter / union).cast("double").alias("similarity")
    )
    for side in "ab":
        similar = similar.join(owners.toDF(f"own_{side}", "block", f"text_{side}"), ["block", f"text_{side}"])
    return similar.filter("own_a <> own_b").select(
        F.least("own_a", "own_b").alias("id_a"), F.greatest("own_a", "own_b").alias("id_b"), "similarity"
    )
