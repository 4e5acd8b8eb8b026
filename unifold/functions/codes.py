"""Recoding of coded values after normalize_upper."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from unifold.functions.text import normalize_upper

# Raw gender codes (after normalize_upper) and the value they stand for.
GENDER_CODES: dict[str, Sequence[str]] = {
    "male": ("M", "H", "HOMME", "MALE", "1"),
    "female": ("F", "FEMME", "FEMALE", "2"),
}

# Research-opposition answers (after normalize_upper): True means the patient opts out.
OPPOSITION_CODES: dict[bool, Sequence[str]] = {
    True: ("O", "OUI", "TRUE", "1", "OPPOSE", "OPPOSEE"),
    False: ("N", "NON", "FALSE", "0"),
}

# Address type labels (after normalize_upper) that mark an address as old.
OLD_ADDRESS_LABELS = ("ANCIENNE", "OLD")

# Registry statuses (after normalize_upper).
RETIRED_STATUS = "DEPRECIE"
KNOWN_STATUSES = ("ACTIF", "DEPRECIE")

# Address type labels (after normalize_upper) that the feed is documented to send.
KNOWN_ADDRESS_LABELS = ("ACTUELLE", "DOMICILE", "ANCIENNE", "OLD")


def recode(c: Column, vocabulary: Mapping, default, default_type: str | None = None) -> Column:
    """Map normalised codes to values with a ``CASE WHEN ... IN (...)`` chain."""
    norm = normalize_upper(c)
    expr = None
    for value, codes in vocabulary.items():
        cond = norm.isin(*codes)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    fallback = F.lit(default)
    if default_type is not None:
        fallback = fallback.cast(default_type)
    return fallback if expr is None else expr.otherwise(fallback)


def recode_gender(c: Column | str) -> Column:
    """male, female or unknown; never null."""
    col = F.col(c) if isinstance(c, str) else c
    return recode(col, GENDER_CODES, "unknown")


def recode_opposition(c: Column | str) -> Column:
    """True (opted out), False or null for anything unrecognised.

    The letter O means yes and the digit 0 means no.
    """
    col = F.col(c) if isinstance(c, str) else c
    return recode(col, OPPOSITION_CODES, None, "boolean")


def known_code(c: Column | str, codes: Sequence[str]) -> Column:
    """True when the normalised value is one of ``codes``."""
    col = F.col(c) if isinstance(c, str) else c
    return normalize_upper(col).isin(*codes)


def classify_address_use(type_col: Column | str, end_date: Column) -> Column:
    """'old' when the address has an end date (even a future one) or an old label, else 'home'."""
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    return (
        F.when(end_date.isNotNull() | normalize_upper(t).isin(*OLD_ADDRESS_LABELS), F.lit("old"))
        .otherwise(F.lit("home"))
    )
