"""Text normalisation expressions.

The rules are deliberately narrow so that results are reproducible:

* only U+0020 is stripped at the ends (tabs and no-break spaces stay);
* whitespace runs are collapsed after stripping, so a leading tab becomes a
  leading space rather than disappearing;
* accent folding is a fixed list of French letters, not Unicode decomposition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented letters folded to plain ASCII, upper case then lower case, with the
# plain letter at the same position in FOLDED_TO.
ACCENTED = "ÉÈÊËÀÂÄÙÛÜÎÏÔÖÇéèêëàâäùûüîïôöç"
FOLDED_TO = "EEEEAAAUUUIIOOCeeeeaaauuuiiooc"

# Java regex class \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_RUN = r"\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Strip U+0020 at both ends; an empty result becomes null."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def collapse_whitespace(c: Column | str) -> Column:
    """Replace every run of whitespace characters by a single space."""
    return F.regexp_replace(_col(c), WHITESPACE_RUN, " ")


def fold_accents(c: Column | str) -> Column:
    """Map the fixed list of accented letters to their plain letters; keep the rest."""
    return F.translate(_col(c), ACCENTED, FOLDED_TO)


def normalize_upper(c: Column | str) -> Column:
    """Strip, blank to null, collapse whitespace, upper-case, fold accents (names, codes)."""
    return fold_accents(F.upper(collapse_whitespace(blank_to_null(c))))


def normalize_lower(c: Column | str) -> Column:
    """Strip, blank to null, collapse whitespace, lower-case, fold accents (places)."""
    return fold_accents(F.lower(collapse_whitespace(blank_to_null(c))))


def title_case(c: Column | str) -> Column:
    """normalize_lower, then capitalise the first letter after each space."""
    return F.initcap(normalize_lower(c))


def is_ascii_digits(c: Column | str) -> Column:
    """True when the value is a non-empty run of the digits 0-9 and nothing else.

    ``\\z`` anchors at the very end, so a trailing newline does not slip through.
    Null input gives null, which filters treat as false.
    """
    return _col(c).rlike(r"^[0-9]+\z")
