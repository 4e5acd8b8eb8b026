"""Looking up which dated entry was in force on a day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unifold.session import stored

#: Keys with at most so many entries compare each day with all of them.
PAIRED = 100

#: The calendar from year 1 to 9999 has fewer than 2 ** DOUBLINGS days.
DOUBLINGS = 22


def _day(date: Column) -> Column:
    return F.datediff(date, F.lit("0001-01-01").cast("date"))


def _spans_of_day(day: Column) -> Column:
    """The span of every length (1, 2, 4 ... days) that holds a day."""
    lengths = F.sequence(F.lit(0), F.lit(DOUBLINGS))
    return F.transform(lengths, lambda k: F.struct(k.alias("length"), F.floor(day / F.pow(F.lit(2), k)).alias("number")))


def _spans_of_period(first: Column, last: Column) -> Column:
    """The fewest spans that make up a period, at most two of each length; none if it ends before it starts."""

    def taken(k: Column) -> Column:
        size = F.pow(F.lit(2), k)
        start, end = F.ceil(first / size), F.floor((last + 1) / size)
        left, right = (start % 2 == 1) & (start < end), (end % 2 == 1) & (start < end)
        return F.array_compact(F.array(F.when(left, F.struct(k.alias("length"), start.alias("number"))), F.when(right, F.struct(k.alias("length"), (end - 1).alias("number")))))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(DOUBLINGS)), taken))


def in_force(days: DataFrame, entries: DataFrame, key: str, day: str, start: str, end: str, tie_break: Sequence[str], value: Column) -> DataFrame:
    """Each distinct (key, day) with the ``value`` of the entry in force, or null.

    An entry is in force from ``start`` to ``end``, both days included; a missing bound is open.
    The latest start wins, a missing one counting as the earliest; then the lowest ``tie_break``.

    A day is compared with the entries of its key where these are few, as nearly always. Elsewhere
    each period is cut into a few spans of 1, 2, 4 ... days, and of each span only the winning entry
    is kept, already before the shuffle. A day then looks at the 23 spans around it, so a key with a
    million entries is no hot spot.
    """
    wanted = days.select(key, day).distinct()
    late = -F.coalesce(_day(F.col(start)), F.lit(-1))
    order = F.struct(late.alias("late"), *tie_break, value.alias("value"))
    first, last = F.coalesce(_day(F.col(start)), F.lit(0)), F.coalesce(_day(F.col(end)), F.lit(2**DOUBLINGS - 1))
    entries = stored(entries.select(key, order.alias("entry"), first.alias("first"), last.alias("last")), "dated-entries")
    crowded = entries.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > PAIRED).select(key)
    paired = wanted.join(entries.join(crowded, key, "left_anti"), key).filter(_day(F.col(day)).between(F.col("first"), F.col("last")))

    spans = entries.join(crowded, key, "left_semi").select(key, "entry", F.explode(_spans_of_period(F.col("first"), F.col("last"))).alias("span"))
    winners = spans.groupBy(key, "span").agg(F.min("entry").alias("entry"))
    around = wanted.join(crowded, key, "left_semi").select(key, day, F.explode(_spans_of_day(_day(F.col(day)))).alias("span"))
    found = paired.select(key, day, "entry").unionByName(around.join(winners, [key, "span"]).select(key, day, "entry"))
    best = found.groupBy(key, day).agg(F.min("entry").alias("entry"))
    return wanted.join(best, [key, day], "left").select(key, day, F.col("entry.value").alias("value"))
