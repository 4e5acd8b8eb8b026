"""Judging page addresses by host rules and by a list of addresses.

Addresses are compared in a canonical form. A blocked Bloom filter of the listed ones
is small enough to send everywhere: it has a fixed number of blocks, whatever the
length of the list. Addresses that miss it cannot be listed and are settled on the
spot. Only the possible hits are joined with the list itself, which removes the false
ones. Everything is made of Spark's own functions.

Null addresses and those without ``://`` have an empty host and path and are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LANES = 8
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
#: Parameters that say where a visitor came from, not what the page shows.
_TRACKING = r"^(?:utm_[^=]*|ref)(?:=|$)"


class HostRule(NamedTuple):
    """Allow or block a host and its subdomains below a path."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, _PARTS, 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical(url: Column) -> Column:
    """Host without ``www.``, path without a closing slash, and the query.

    The query's parameters are sorted and lose those for tracking. Scheme and fragment go.
    """
    given = F.split(F.coalesce(F.regexp_extract(url, _PARTS, 3), F.lit("")), "&")
    kept = F.array_join(F.array_sort(F.filter(given, lambda x: (x != "") & ~x.rlike(_TRACKING))), "&")
    page = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", ""))
    return F.concat(page, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = (F.concat(F.lit("."), host).endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    """One bit in each of a block's 64-bit lanes."""
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, F.pmod(F.xxhash64(key, F.lit(lane)), F.lit(64)).cast("int")) for lane in range(_LANES)]


def bloom_filter(listed: DataFrame, key: str, blocks: int = 1 << 16) -> DataFrame:
    """At most ``blocks`` rows of (block, eight 64-bit lanes)."""
    bits = [bit.alias(f"lane{lane}") for lane, bit in enumerate(_bits(F.col(key)))]
    return (
        listed.select(_block(F.col(key), blocks).alias("block"), *bits)
        .groupBy("block")
        .agg(*(F.bit_or(f"lane{lane}").alias(f"lane{lane}") for lane in range(_LANES)))
    )


def find_listed(urls: DataFrame, listed: DataFrame, key: str, blocks: int = 1 << 16) -> DataFrame:
    """``urls`` with the columns of ``listed`` beside the rows whose key is listed, else nulls.

    ``key`` is a column of both. ``listed`` names each key once. The filter holds
    ``blocks`` times 64 bytes; a list too long for it costs more joined rows, but never a
    wrong result.
    """
    bits = _bits(F.col(key))
    tested = urls.withColumn("block", _block(F.col(key), blocks)).join(F.broadcast(bloom_filter(listed, key, blocks)), "block", "left")
    possible = F.coalesce(reduce(Column.__and__, (F.col(f"lane{lane}").bitwiseAND(bit) != 0 for lane, bit in enumerate(bits))), F.lit(False))
    hits = tested.where(possible).select(*urls.columns).join(listed, key, "left")
    return hits.unionByName(tested.where(~possible).select(*urls.columns), allowMissingColumns=True)


def judged_urls(pages: DataFrame, rules: Sequence[HostRule], key: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, fitting rule and verdict of every page.

    Where no rule fits, the first capture of an address is allowed and later ones are
    blocked: the list holds the addresses that several pages share, each with its lowest
    page id.
    """
    source = pages.select(pages[key].alias("page"), pages[url].alias("url"))
    rows = source.select("page", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), canonical(F.col("url")).alias("address"))
    listed = rows.where("address != ''").groupBy("address").agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    found = find_listed(rows, listed, "address").withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    repeated = F.when(F.col("first") < F.col("page"), "block").otherwise("allow")
    return found.select(F.col("page").alias(key), "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", repeated).alias("verdict"))
