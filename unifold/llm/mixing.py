"""Mixing sources to target weights by systematic sampling.

Every source has a target number of words. Its documents are expected in the mix
``target / words`` times each. The expected copies are summed up along the source,
one offset is added, and a document is taken once for every whole number that the
running sum passes at it. Documents lie along the sum in the order of a hash, or in one
that takes them from there in equal strides. Of ``OFFSETS`` evenly spread offsets with a
random start in each of these orders, each source gets the one whose words come closest
to its target, which matters to sources with few documents.

The running sum is worked out in two steps: the documents of a source are spread over
cells by that hash, the cells are counted, and ranks are then counted within
cells. A source that holds most of the corpus is thus shared out over many tasks.

Null texts count as empty. Documents without a source form a source of their own,
the last one. Repeated rows are separate documents. Reruns give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unifold.llm.scan import WORD_PATTERN
from unifold.session import cut_lineage

_STEPS = 1 << 20
OFFSETS = 8
#: Primes, so that a stride meets every document once.
STRIDES = (1, 101, 211, 307, 401, 503, 601, 701)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Target words for each row of (source_key, source_size).

    Sources in order of their key weigh ``weights``, repeated. They share the sum of all
    sizes by weight. No target exceeds ``most`` times the source's size; what that leaves
    over is shared among the others. Raising a common level per unit of weight until the
    sum is reached gives the same shares: sources are met in the order in which they fill.
    """
    in_order = Window.orderBy("source_key")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    by_fill = Window.orderBy(F.col("full") / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(by_fill), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_fill), F.lit(0))
    return (
        sources.withColumn("weight", weight)
        .withColumn("full", most * F.col("source_size"))
        .withColumn("level", left / weight_left)
        .withColumn("level", F.max("level").over(everything))
        .select("source_key", "source_size", F.least(F.col("full").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def mixed_copies(docs: DataFrame, carried: Sequence[str], weights: Sequence[int] = (1, 2, 3), most: int = 3, cells: int = 256, seed: int = 5) -> DataFrame:
    """How often the mix takes each document: (document, size, source_size, target, copies).

    ``document`` is a struct of the ``carried`` columns, so their names cannot clash.
    """
    tie = F.xxhash64("doc_id", "text")
    rows = docs.select(
        F.struct(*(docs[name] for name in carried)).alias("document"),
        F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), F.col("source"))).alias("source_key"),
        word_count(F.col("text")).alias("size"),
        tie.alias("tie"),
    ).withColumn("cell", F.pmod("tie", F.lit(cells)).cast("int"))
    place = ["source_key", "cell"]
    sizes = cut_lineage(rows.drop("document"))
    counted = cut_lineage(sizes.groupBy(*place).agg(F.count("*").alias("n"), F.sum("size").alias("words")))
    targets = source_targets(counted.groupBy("source_key").agg(F.sum("words").alias("source_size")), weights, most)
    earlier = Window.partitionBy("source_key").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    starts = starts.withColumn("documents", F.sum("n").over(Window.partitionBy("source_key"))).drop("n", "words").join(targets, "source_key")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rank = F.col("before") + F.row_number().over(Window.partitionBy(*place).orderBy("tie", "size"))

    position = F.pmod((F.col("rank") - 1) * F.col("stride"), F.col("documents"))
    passed = F.floor(F.col("offset") + rate * (position + 1)) - F.floor(F.col("offset") + rate * position)
    copies = F.least(F.lit(most), passed).cast("long")

    first = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(_STEPS)) / F.lit(_STEPS * OFFSETS)
    choices = F.array(*(F.struct(F.lit(stride).alias("stride"), F.lit(k / OFFSETS).alias("offset")) for stride in STRIDES for k in range(OFFSETS)))
    tried = sizes.join(starts, place).withColumn("rank", rank).select("*", F.inline(choices)).withColumn("offset", first + F.col("offset"))
    taken = tried.groupBy("source_key", "target", "stride", "offset").agg(F.sum(copies * F.col("size")).alias("words"))
    miss = F.struct(F.abs(F.col("words") - F.col("target")), "stride", "offset")
    closest = cut_lineage(taken.groupBy("source_key").agg(F.min(miss).alias("best")).select("source_key", "best.stride", "best.offset"))
    placed = rows.join(starts.join(closest, "source_key"), place).withColumn("rank", rank)
    return placed.select("document", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns."""
    taken = mixed_copies(docs, docs.columns, weights, most).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
