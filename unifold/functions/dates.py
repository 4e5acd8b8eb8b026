"""Date parsing for feeds that mix several day-first layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts, tried in this order; the first that reads the whole text wins.
DATE_LAYOUTS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd-MM-yyyy", "yyyy/MM/dd")


def layout_shape(layout: str) -> str:
    """Regex of the exact text shape of a layout: each letter one ASCII digit, separators as is."""
    body = "".join("[0-9]" if ch.isalpha() else ("\\" + ch if ch in "/-." else ch) for ch in layout)
    return f"^{body}\\z"


def parse_mixed_date(c: Column | str, layouts: tuple[str, ...] = DATE_LAYOUTS) -> Column:
    """Parse text in the first matching layout, else null.

    The text is not trimmed: padding, one-digit fields, two-digit years, time
    suffixes and impossible calendar dates all give null. Each layout is tried
    only on text of exactly its shape, so the strict parser (``try_to_date``)
    runs once per value instead of failing through the other layouts.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.when(col.rlike(layout_shape(layout)), F.try_to_date(col, layout)) for layout in layouts])


def iso_date(c: Column | str) -> Column:
    """Render a date as yyyy-MM-dd text; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "yyyy-MM-dd")
