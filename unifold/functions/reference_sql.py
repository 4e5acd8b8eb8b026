"""DuckDB spellings of the column rules, used to write independent reference SQL.

Each job module keeps, beside its Spark code, a reference query for DuckDB
built from these fragments; the test suite runs both engines over the same
tables and compares the rows. The fragments restate each rule without Spark:
strict layout checks before date parsing (DuckDB's parser is lenient), an
explicit whitespace class, and title case spelled out word by word.
"""

from __future__ import annotations

from unifold.functions.codes import GENDER_CODES, OLD_ADDRESS_LABELS, OPPOSITION_CODES, RETIRED_STATUS
from unifold.functions.text import ACCENTED, FOLDED_TO  # re-exported for reference queries


def _in_list(codes) -> str:
    return ", ".join(f"'{c}'" for c in codes)


def clean(x: str) -> str:
    return f"nullif(trim({x}, ' '), '')"


def _collapse(x: str) -> str:
    return f"regexp_replace({clean(x)}, '[\\t\\n\\v\\f\\r ]+', ' ', 'g')"


def up(x: str) -> str:
    return f"translate(upper({_collapse(x)}), '{ACCENTED}', '{FOLDED_TO}')"


def low(x: str) -> str:
    return f"translate(lower({_collapse(x)}), '{ACCENTED}', '{FOLDED_TO}')"


def capitalise_words(x: str) -> str:
    return f"array_to_string(list_transform(string_split({x}, ' '), lambda w: upper(w[1]) || w[2:]), ' ')"


def title(x: str) -> str:
    return capitalise_words(low(x))


def date(x: str) -> str:
    layouts = [
        ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
        ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"),
        ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
        ("[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
    ]
    parts = [
        f"CASE WHEN regexp_full_match({x}, '{rx}') THEN CAST(try_strptime({x}, '{fmt}') AS DATE) END"
        for rx, fmt in layouts
    ]
    return "coalesce(" + ", ".join(parts) + ")"


def gender(x: str) -> str:
    return (
        f"CASE WHEN {up(x)} IN ({_in_list(GENDER_CODES['male'])}) THEN 'male' "
        f"WHEN {up(x)} IN ({_in_list(GENDER_CODES['female'])}) THEN 'female' ELSE 'unknown' END"
    )


def answer(x: str) -> str:
    return (
        f"CASE WHEN {up(x)} IN ({_in_list(OPPOSITION_CODES[True])}) THEN true "
        f"WHEN {up(x)} IN ({_in_list(OPPOSITION_CODES[False])}) THEN false END"
    )


def digits(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '[0-9]+'), false)"


def json_array(x: str) -> str:
    single = f"replace({x}, '''', '\"')"
    return (
        f"CASE WHEN json_valid({x}) AND json_type({x}) = 'ARRAY' THEN from_json({x}, '[\"VARCHAR\"]') "
        f"WHEN json_valid({single}) AND json_type({single}) = 'ARRAY' THEN from_json({single}, '[\"VARCHAR\"]') END"
    )


def given_names(x: str) -> str:
    element = f"CASE WHEN {clean('n')} IS NULL THEN NULL ELSE {capitalise_words('lower(' + clean('n') + ')')} END"
    return f"list_transform({json_array(x)}, lambda n: {element})"


def address_use(type_col: str, end_date: str) -> str:
    return (
        f"CASE WHEN {end_date} IS NOT NULL OR coalesce({up(type_col)} IN ({_in_list(OLD_ADDRESS_LABELS)}), false) "
        "THEN 'old' ELSE 'home' END"
    )


def crosswalk_cte() -> str:
    """``xwalk(ipp, canonical_ipp)``: the one-hop crosswalk, one row per cleaned id."""
    return f"""xwalk AS (
  SELECT ipp, canonical_ipp FROM (
    SELECT ipp, canonical_ipp,
           row_number() OVER (PARTITION BY ipp ORDER BY d DESC NULLS LAST, canonical_ipp ASC NULLS LAST) AS rn
    FROM (
      SELECT {clean('ipp')} AS ipp,
             CASE WHEN {up('statut')} = '{RETIRED_STATUS}' AND {clean('ipp_principal')} IS NOT NULL
                  THEN {clean('ipp_principal')} ELSE {clean('ipp')} END AS canonical_ipp,
             {date('date_modification')} AS d
      FROM ipp_registry) r) ranked
  WHERE rn = 1)"""


def rekeyed(table: str, alias: str) -> str:
    """CTE ``alias``: ``table`` with cleaned ``ipp`` and ``canonical_ipp`` through the crosswalk."""
    return f"""{alias} AS (
  SELECT t.* EXCLUDE (ipp), {clean('t.ipp')} AS ipp,
         coalesce(x.canonical_ipp, {clean('t.ipp')}) AS canonical_ipp
  FROM {table} t LEFT JOIN xwalk x ON x.ipp = {clean('t.ipp')})"""
