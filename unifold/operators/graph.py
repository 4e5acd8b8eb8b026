"""Graph jobs on identifier links, written as iterated DataFrame joins.

Identity graphs are sparse and shallow (a person has a handful of ids), so both
algorithms converge in a few rounds; each round is a join and an aggregate, and
its result is checkpointed to the shared folder so plans and lineage stay flat
however many rounds are needed. The driver only tests whether a round changed
anything; no data passes through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifold.session import cut_lineage


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Label every node with the smallest id (binary order) of its connected component.

    ``edges``: columns ``src, dst`` (undirected, non-null). ``nodes``: optional
    extra isolated nodes in a column ``node``. Returns ``node, component, size``.

    Every round re-links neighbours twice: first the higher neighbours of each node to
    its lowest one, then the lower neighbours. Components shrink to stars around their
    smallest id, and a chain needs a number of rounds that grows with the logarithm of
    its length. Per-node minima are partial aggregates, so a hub id with many links does
    not pile up in one task before the shuffle.
    """
    ends = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links = cut_lineage(ends.filter("src <> dst").distinct())
    seen = None
    while (now := _fingerprint(links)) != seen:
        seen = now
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        nearest = both.groupBy("src").agg(F.min("dst").alias("lowest"))
        raised = both.filter("dst > src").join(nearest, "src")
        raised = cut_lineage(raised.select(F.col("dst").alias("src"), F.least("src", "lowest").alias("dst")).distinct())
        lowest = raised.groupBy("src").agg(F.min("dst").alias("lowest"))
        lowered = raised.join(lowest, "src").select(F.col("dst").alias("src"), F.col("lowest").alias("dst"))
        own = lowest.select("src", F.col("lowest").alias("dst"))
        links = cut_lineage(lowered.filter("src <> dst").unionByName(own).distinct())

    everyone = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    if nodes is not None:
        everyone = everyone.unionByName(nodes.select("node"))
    labels = everyone.distinct().join(links.withColumnRenamed("src", "node"), "node", "left")
    labels = cut_lineage(labels.select("node", F.coalesce("dst", "node").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links, whatever their order."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())


def _jumps_to_ends(links: DataFrame) -> DataFrame:
    """Every ``src`` with the node where its walk ends, or with one on the cycle it runs into.

    All jumps are joined with themselves, so each round doubles their length. The nodes
    that jumps land on only grow fewer; once their number stays the same, every walk has
    reached its end or its cycle.
    """
    jumps = cut_lineage(links.select("src", "dst", F.lit(1).cast("long").alias("hops")))
    seen = None
    while (landed := jumps.agg(F.countDistinct("dst")).first()[0]) != seen:
        seen = landed
        ahead = jumps.select(F.col("src").alias("dst"), F.col("dst").alias("next"), F.col("hops").alias("more"))
        longer = F.col("hops") + F.coalesce("more", F.lit(0))
        jumps = cut_lineage(jumps.join(ahead, "dst", "left").select("src", F.coalesce("next", "dst").alias("dst"), longer.alias("hops")))
    return jumps


def follow_chains(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Walk single-successor links from every start to the end of its chain.

    ``links``: ``src, dst`` with at most one row per ``src`` (a functional graph).
    ``starts``: column ``node``. Returns ``node, terminal, hops, in_cycle``:

    * a walk that reaches an id without successor ends there, ``hops`` edges later;
    * a walk that reaches an id a second time is a cycle: ``terminal`` is the
      smallest id on the cycle and ``hops`` counts edges up to that repeat arrival.

    The number of rounds grows with the logarithm of the longest chain.
    """
    jumps = _jumps_to_ends(links)
    landed = jumps.select(F.col("dst").alias("src")).distinct()
    looped = cut_lineage(links.join(landed, "src", "left_semi").select("src", "dst"))
    on_cycle = looped.select("src")
    cycles = cut_lineage(connected_components(looped).select(F.col("node").alias("dst"), F.col("component").alias("terminal"), "size"))
    into = jumps.join(on_cycle.withColumnRenamed("src", "dst"), "dst", "left_semi").select("src")
    tails = _jumps_to_ends(links.join(into, "src", "left_semi").join(on_cycle, "src", "left_anti"))

    ended = jumps.join(into, "src", "left_anti").select("src", F.col("dst").alias("terminal"), "hops", F.lit(False).alias("in_cycle"))
    caught = tails.join(cycles, "dst").select("src", "terminal", (F.col("hops") + F.col("size")).alias("hops"), F.lit(True).alias("in_cycle"))
    around = cycles.select(F.col("dst").alias("src"), "terminal", F.col("size").alias("hops"), F.lit(True).alias("in_cycle"))
    found = ended.unionByName(caught).unionByName(around).withColumnRenamed("src", "node")
    return starts.select("node").join(found, "node", "left").select(
        "node",
        F.coalesce("terminal", "node").alias("terminal"),
        F.coalesce("hops", F.lit(0)).cast("int").alias("hops"),
        F.coalesce("in_cycle", F.lit(False)).alias("in_cycle"),
    )
