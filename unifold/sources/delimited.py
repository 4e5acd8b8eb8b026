"""Delimited (CSV) feeds: reading files, and parsing whole files stored as text values.

Rules shared by both paths: UTF-8, a header line, comma separator, double-quote
quoting with a doubled quote as escape, quoted fields that span lines, LF or CRLF
line ends, a leading byte-order mark ignored. Parsing is permissive: short records
are padded with nulls, extra fields dropped, empty and quoted empty fields are
null, surrounding spaces kept, every value a string.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"

# A quote opens a quoted value only where a field starts; elsewhere it is a character.
# Possessive quantifiers keep the Java regex engine from backtracking or recursing
# deeply on long fields.
QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD = QUOTED.replace("((", "(?:(") + r"[^,\r\n]*+"
# One record: fields and the commas between them; a line without either is skipped.
RECORD_PATTERN = rf"(?:{_FIELD}|[^,\r\n]++|(?=,))(?:,(?:{_FIELD}|[^,\r\n]*+))*+"
# One field of a record that has been given a leading comma.
FIELD_PATTERN = rf",({_FIELD}|[^,]*+)"


# A line that ends inside a quoted field, or holds only blanks: Spark reads it right only
# when it reads the file as a whole.
_UNSPLITTABLE = r'^(?:(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]|"")*+$|^[\x00-\x20]+$'


def file_heads(spark: SparkSession, root: str) -> DataFrame:
    """Per CSV file below ``root``: its path as ``drop_id``, ``feed``, the header line as ``body``, and ``multiline``.

    ``multiline`` tells whether a quoted field holds a line break. Large files are read in parts.
    """
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = spark.read.text(root).select(F.col("_metadata.file_path").alias("drop_id"), "feed", "value", place.alias("place"))
    lines = lines.where("value <> ''").withColumn("open", F.col("value").rlike(_UNSPLITTABLE))
    first = F.min_by(F.struct("value", "open"), "place")
    heads = lines.groupBy("drop_id", "feed").agg(first.alias("first"), F.max("open").alias("multiline"))
    return heads.select("drop_id", "feed", F.col("first.value").alias("body"), F.col("first.open").alias("open_header"), "multiline")


def literal_path(uri: str) -> str:
    """A file's path from its URI, with pattern characters taken as they are."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(uri))


def header_text(spark: SparkSession, uri: str) -> str:
    """The header of a file whose header holds line breaks, as CSV."""
    fields = spark.read.csv(literal_path(uri), multiLine=True, escape='"').first()
    return ",".join('"' + (field or "").replace('"', '""') + '"' for field in fields)


def read_columns(spark: SparkSession, uris: list[str], places: dict[str, int], width: int, multiline: bool) -> DataFrame:
    """The named columns, by place, of files that share a header of ``width`` fields."""
    schema = ", ".join(f"c{k} string" for k in range(width))
    rows = spark.read.csv([literal_path(uri) for uri in uris], schema=schema, header=True, multiLine=multiline, escape='"')
    return rows.select(*(F.col(f"c{place}").alias(name) for name, place in places.items()))


def read_delimited(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a file or folder of CSV files into nullable string columns named by the header.

    ``multiline=True`` accepts quoted line breaks but reads each file in one task;
    pass ``False`` for large single-line feeds so files split across tasks.
    """
    files = spark.read.csv(path, header=True, multiLine=multiline, escape='"')
    return files.toDF(*(name.removeprefix(BOM) for name in files.columns))


def _unquote(field: Column) -> Column:
    inner = F.replace(F.regexp_extract(field, f"^{QUOTED}", 1), F.lit('""'), F.lit('"'))
    rest = F.regexp_replace(field, f"^{QUOTED}", "")
    value = F.when(field.startswith('"'), F.concat(inner, rest)).otherwise(field)
    return F.nullif(value, F.lit(""))


def split_records(body: Column) -> Column:
    """A whole CSV text to its non-empty records (header first), line breaks inside quotes kept."""
    text = F.regexp_replace(body, f"^{BOM}", "")
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def first_record(body: Column) -> Column:
    """The first record (the header) of a whole CSV text, read without splitting the rest."""
    text = F.regexp_replace(body, f"^{BOM}", "")
    return F.regexp_extract(text, f"^[\\r\\n]*({RECORD_PATTERN})", 1)


def split_fields(record: Column) -> Column:
    """One CSV record to its field values: unquoted, doubled quotes undone, empty to null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def header_names(fields: Column) -> Column:
    """Header fields as column names; an empty one becomes ``_cN`` (N zero-based).

    A name that an earlier field has already taken gets its position added, ``name_N``.
    """
    def named(name: Column, i: Column) -> Column:
        taken = F.array_position(fields, name) <= i
        return F.when(taken, F.concat_ws("_", name, i)).otherwise(F.coalesce(name, F.concat(F.lit("_c"), i.cast("string"))))

    return F.transform(fields, named)


def parse_csv_texts(files: DataFrame, body_col: str = "body", keep: tuple[str, ...] = ("drop_id", "feed")) -> DataFrame:
    """Parse every stored CSV file into one row per data record.

    Returns the ``keep`` columns, ``record_no`` (1-based among the file's data
    records), ``n_fields`` and ``n_header`` (field counts) and ``fields``, a map
    from header name to value. Each file is parsed by the task that holds its row;
    records are exploded from there, so no file is collected anywhere.
    """
    records = files.select(*keep, split_records(F.col(body_col)).alias("records"))
    with_header = records.select(
        *keep,
        header_names(split_fields(F.col("records")[0])).alias("header"),
        F.posexplode(F.col("records")).alias("record_no", "record"),
    ).filter(F.col("record_no") > 0)
    values = with_header.withColumn("values", split_fields(F.col("record")))
    n_header = F.size("header")
    names = F.array_distinct("header")
    padded = F.transform(names, lambda name: F.try_element_at(F.col("values"), F.array_position("header", name).cast("int")))
    return values.select(
        *keep,
        F.col("record_no").cast("int").alias("record_no"),
        F.size("values").alias("n_fields"),
        n_header.alias("n_header"),
        "header",
        F.map_from_arrays(names, padded).alias("fields"),
    )
