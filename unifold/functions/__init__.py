"""Column expressions: text cleaning, code recoding, date and JSON parsing.

Every function takes and returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from unifold.functions.text import (
    blank_to_null,
    collapse_whitespace,
    fold_accents,
    normalize_lower,
    normalize_upper,
    title_case,
    is_ascii_digits,
)
from unifold.functions.dates import parse_mixed_date, iso_date, DATE_LAYOUTS
from unifold.functions.codes import (
    recode,
    recode_gender,
    recode_opposition,
    classify_address_use,
    GENDER_CODES,
    OPPOSITION_CODES,
    OLD_ADDRESS_LABELS,
)
from unifold.functions.arrays import parse_json_array, clean_name_elements, parse_given_names

__all__ = [
    "collapse_whitespace",
    "title_case",
    "is_ascii_digits",
    "parse_mixed_date",
    "iso_date",
    "DATE_LAYOUTS",
    "recode",
    "recode_opposition",
    "GENDER_CODES",
    "OPPOSITION_CODES",
    "OLD_ADDRESS_LABELS",
    "clean_name_elements",
    "parse_given_names",
]
