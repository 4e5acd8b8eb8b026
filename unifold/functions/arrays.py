"""JSON array text and array-element cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from unifold.functions.text import blank_to_null

STRING_ARRAY = "array<string>"


_STRING = r'"(?:[^"\\]++|\\.)*+"|\'(?:[^\'\\]++|\\.)*+\''
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SCALAR = rf"(?:{_STRING}|{_NUMBER}|true|false|null)"
_WHOLE = rf"(?s)^\s*+\[\s*+(?:{_SCALAR}\s*+(?:,\s*+{_SCALAR}\s*+)*+)?+\]\s*+$"


def parse_json_array(c: Column | str) -> Column:
    """Parse text that is one JSON array of scalars into array<string>.

    Numbers keep their literal text and single-quoted strings are accepted. JSON null
    elements stay null. Anything else in or around the array gives null, as does null.
    """
    text = F.col(c) if isinstance(c, str) else c
    elements = F.regexp_extract_all(text, F.lit(f"(?s){_SCALAR}"), 0)
    as_strings = F.transform(elements, lambda e: F.when(e.rlike("^[-0-9]"), F.concat(F.lit('"'), e, F.lit('"'))).otherwise(e))
    array = F.concat(F.lit("["), F.array_join(as_strings, ","), F.lit("]"))
    return F.when(text.rlike(_WHOLE), F.from_json(array, STRING_ARRAY))


def parse_given_names(c: Column | str) -> Column:
    """Given names from JSON array text, without outer spaces and with capitalised words.

    Blank names become null; order, repeats, accents and inner spaces stay.
    """
    return clean_name_elements(parse_json_array(c))


def clean_name_elements(names: Column) -> Column:
    """The clean form of each name of an array."""
    return F.transform(names, lambda name: F.initcap(blank_to_null(name)))
