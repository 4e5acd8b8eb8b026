"""Document jobs: the Patient structure, its parts and reports over the documents."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unifold.functions import reference_sql as _r
from unifold.operators.graph import connected_components
from unifold.operators.identity import crosswalk
from unifold.plans.address_jobs import latest_addresses_cte, usable_addresses_cte
from unifold.plans.identity_jobs import identity_links
from unifold.plans.opposition_jobs import OPPOSITION_STATUS_SQL
from unifold.plans.patient_jobs import survivors_cte
from unifold.plans.patients import (
    address_history,
    build_documents,
    clean_patients,
    consolidate,
    consolidate_with,
    enrich,
    identifier_entry,
    latest_addresses,
    name_entries,
    opposition_answers,
    opposition_status,
    survivor_records,
    usable_addresses,
)
from unifold.plans.settings import DocumentSettings
from unifold.sources.tables import ADDRESSES, OPPOSITION, PATIENTS, REGISTRY, read_feeds, read_table


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    xwalk = crosswalk(read_table(spark, root, REGISTRY))
    surv = survivor_records(clean_patients(read_table(spark, root, PATIENTS), xwalk))
    history = address_history(latest_addresses(usable_addresses(read_table(spark, root, ADDRESSES), xwalk)))
    status = opposition_status(opposition_answers(read_table(spark, root, OPPOSITION), xwalk))
    return enrich(surv, history, status)


def _survivors(spark: SparkSession, root: str) -> DataFrame:
    xwalk = crosswalk(read_table(spark, root, REGISTRY))
    return survivor_records(clean_patients(read_table(spark, root, PATIENTS), xwalk))


def consolidated_documents(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """One Patient document per canonical id, with its compact JSON."""
    return consolidate(read_feeds(spark, root), settings)


def enriched_survivors(spark: SparkSession, root: str) -> DataFrame:
    """Survivors with their address history and current research answer attached."""
    return _enriched(spark, root).select("canonical_ipp", "address", "research_opposition", "collection_date")


def identifiers(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """The identifier list of each consolidated patient."""
    return _survivors(spark, root).select("canonical_ipp", identifier_entry(settings.id_system).alias("identifier"))


def names(spark: SparkSession, root: str) -> DataFrame:
    """The official and optional usual name entries of each consolidated patient."""
    return _survivors(spark, root).select("canonical_ipp", name_entries().alias("name"))


def documents_without_json(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """The ten-field Patient structure for every consolidated patient."""
    return build_documents(_enriched(spark, root), settings, with_json=False)


def document_json(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """Each Patient structure rendered as compact JSON with null fields left out."""
    return consolidated_documents(spark, root, settings).select("canonical_ipp", "patient_json")


def first_documents(docs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` documents with the smallest canonical ids (binary order, null first)."""
    return docs.orderBy(F.col("canonical_ipp").asc_nulls_first()).limit(n)


def head_sample(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """Preview of the first five documents in id order."""
    return first_documents(consolidated_documents(spark, root, settings)).select("canonical_ipp", "patient_json")


def flatten(docs: DataFrame) -> DataFrame:
    """One analytic row per document and address entry (one row when there is none)."""
    exploded = docs.select(
        "canonical_ipp",
        "gender",
        "birthDate",
        "active",
        "extension",
        "name",
        F.posexplode_outer("address").alias("p", "a"),
    )
    return exploded.select(
        "canonical_ipp",
        (F.col("p") + 1).cast("int").alias("address_pos"),
        "gender",
        F.to_date("birthDate").alias("birth_date"),
        "active",
        F.col("extension")[0]["valueBoolean"].alias("opted_out"),
        F.col("name")[0]["family"].alias("family"),
        F.col("a.use").alias("use"),
        F.col("a.line")[0].alias("line"),
        F.col("a.city").alias("city"),
        F.col("a.postalCode").alias("postal_code"),
        F.col("a.country").alias("country"),
        F.to_date(F.col("a.period.start")).alias("period_start"),
        F.to_date(F.col("a.period.end")).alias("period_end"),
    )


def flatten_documents(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """Consolidated documents flattened to one row per patient address."""
    return flatten(consolidated_documents(spark, root, settings))


def structure_violations(docs: DataFrame) -> DataFrame:
    """One row per document and violated minimum-content rule."""
    given = F.col("name")[0]["given"]
    rules = [
        ("missing_id", F.col("id").isNull()),
        ("missing_family", F.col("name")[0]["family"].isNull()),
        ("empty_given", given.isNull() | (F.size(given) == 0) | F.exists(given, lambda x: x.isNull())),
        ("missing_birth_date", F.col("birthDate").isNull()),
        ("gender_unknown", F.col("gender") == "unknown"),
        ("address_without_start", F.exists("address", lambda a: a["period"]["start"].isNull())),
        ("address_without_postal_code", F.exists("address", lambda a: a["postalCode"].isNull())),
        ("death_before_birth", F.to_date("deceasedDateTime") < F.to_date("birthDate")),
    ]
    found = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )
    return docs.select("canonical_ipp", F.explode(found).alias("rule"))


def document_structure_validation(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """Violations of minimum Patient content rules in the consolidated documents."""
    return structure_violations(consolidated_documents(spark, root, settings))


def summary_by_gender(docs: DataFrame) -> DataFrame:
    """Population counts per gender: activity, deaths, research answers, addresses."""
    answer = F.col("extension")[0]["valueBoolean"]
    return docs.groupBy("gender").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("active")).alias("active"),
        F.count_if(F.col("deceasedDateTime").isNotNull()).alias("deceased"),
        F.count_if(F.coalesce(answer, F.lit(False))).alias("opted_out"),
        F.count_if(F.coalesce(~answer, F.lit(False))).alias("opted_in"),
        F.count_if(F.col("extension").isNull()).alias("no_answer"),
        F.count_if(F.col("address").isNull()).alias("no_address"),
    )


def consolidation_summary(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """Summary of the consolidated population by gender."""
    return summary_by_gender(consolidated_documents(spark, root, settings))


def may_enter_research() -> Column:
    """Whether a document's patient has an id, is active, not deceased and not opted out."""
    answer = F.col("extension")[0]["valueBoolean"]
    return (
        F.col("canonical_ipp").isNotNull()
        & F.col("active")
        & F.col("deceasedDateTime").isNull()
        & (F.col("extension").isNull() | F.coalesce(~answer, F.lit(False)))
    )


def research_eligible(docs: DataFrame) -> DataFrame:
    """Documents that may enter research, and whether the patient gave an answer."""
    return docs.filter(may_enter_research()).select("canonical_ipp", F.col("extension").isNotNull().alias("answer_known"))


def research_eligible_patients(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """Consolidated patients who may be included in research."""
    return research_eligible(consolidated_documents(spark, root, settings))


def current_home() -> Column:
    """A document's home address with the latest start (earliest position on ties), or null.

    Picked inside each row with a fold over its own array, so no shuffle is needed.
    """
    homes = F.filter("address", lambda a: a["use"] == "home")

    def better(acc, a):
        newer = a["period"]["start"].isNotNull() & (
            acc["period"]["start"].isNull() | (a["period"]["start"] > acc["period"]["start"])
        )
        return F.when(newer, a).otherwise(acc)

    return F.aggregate(F.slice(homes, 2, 1 << 30), F.try_element_at(homes, F.lit(1)), better)


def current_home_address(docs: DataFrame) -> DataFrame:
    """The current home address of every document that has one."""
    return docs.select("canonical_ipp", current_home().alias("address")).filter(F.col("address").isNotNull())


def current_address(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """Each consolidated patient's current home address."""
    return current_home_address(consolidated_documents(spark, root, settings))


def linked_crosswalk(xwalk: DataFrame, components: DataFrame) -> DataFrame:
    """Crosswalk whose target is the identity cluster of the one-hop canonical id.

    ``components``: ``node, component``. Ids that are cluster nodes but not
    registered get a row too, so their feed rows move to the cluster as well.
    """
    comp = components.select(F.col("node"), F.col("component"))
    ids = xwalk.select("ipp").unionByName(comp.select(F.col("node").alias("ipp"))).distinct()
    base = ids.join(xwalk, "ipp", "left").select(
        "ipp", F.coalesce(F.col("canonical_ipp"), F.col("ipp")).alias("base")
    )
    linked = base.join(comp, base["base"] == comp["node"], "left")
    return linked.select("ipp", F.coalesce(F.col("component"), F.col("base")).alias("canonical_ipp"))


def linked_consolidation(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """Documents consolidated over identity clusters that also merge review-confirmed duplicates."""
    links, nodes = identity_links(spark, root)
    comps = connected_components(links, nodes)
    xwalk = linked_crosswalk(crosswalk(read_table(spark, root, REGISTRY)), comps)
    return consolidate_with(
        xwalk,
        read_table(spark, root, PATIENTS),
        read_table(spark, root, ADDRESSES),
        read_table(spark, root, OPPOSITION),
        settings,
    )


def largest(docs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest documents by JSON length (a top-k, ties by id), with their address counts."""
    sized = docs.select(
        "canonical_ipp",
        F.length("patient_json").alias("json_chars"),
        F.coalesce(F.size("address"), F.lit(0)).alias("addresses"),
    )
    return sized.orderBy(F.col("json_chars").desc(), F.col("canonical_ipp").asc_nulls_first()).limit(k)


def largest_documents(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """The 20 largest consolidated documents, to watch documents growing toward row-size limits."""
    return largest(consolidated_documents(spark, root, settings))


def over_size(docs: DataFrame, max_bytes: int, max_addresses: int) -> DataFrame:
    """The documents whose JSON text or address array is over its limit, with their sizes."""
    addresses = F.coalesce(F.array_size("address"), F.lit(0)).cast("long")
    sized = docs.select("canonical_ipp", F.octet_length("patient_json").cast("long").alias("json_bytes"), addresses.alias("addresses"))
    flagged = sized.withColumns({"over_bytes": F.col("json_bytes") > max_bytes, "over_addresses": F.col("addresses") > max_addresses})
    return flagged.filter("over_bytes OR over_addresses")


def document_size_watch(spark: SparkSession, root: str, max_bytes: int = 2000, max_addresses: int = 6) -> DataFrame:
    """Consolidated documents over a size limit, found before identity clusters outgrow a row."""
    return over_size(consolidated_documents(spark, root), max_bytes, max_addresses)


# --------------------------------------------------------------------------- reference SQL (DuckDB)


def _document_json_sql(settings: DocumentSettings = DocumentSettings()) -> str:
    """``canonical_ipp, patient_json`` built as text, field by field, null fields left out."""
    def iso(c: str) -> str:
        return f"to_json(strftime({c}, '%Y-%m-%d'))"

    def name_obj(use: str, family: str) -> str:
        return (
            f"""'{{"use":"{use}"' || coalesce(',"family":' || to_json({family}), '') """
            f"""|| coalesce(',"given":' || to_json(given_names), '') || '}}'"""
        )

    address_obj = (
        """'{"use":' || to_json(use) || ',"line":' || to_json([line])"""
        """ || coalesce(',"city":' || to_json(city), '') || coalesce(',"postalCode":' || to_json(postal_code), '')"""
        """ || coalesce(',"country":' || to_json(country), '')"""
        f""" || ',"period":{{' || concat_ws(',', '"start":' || {iso('period_start')}, '"end":' || {iso('period_end')}) || '}}}}'"""
    )
    return f"""WITH {survivors_cte()}, {usable_addresses_cte()}, {latest_addresses_cte()},
h AS (SELECT canonical_ipp,
             '[' || string_agg({address_obj}, ',' ORDER BY line ASC NULLS FIRST, postal_code ASC NULLS FIRST, city ASC NULLS FIRST) || ']' AS address_json
      FROM l GROUP BY canonical_ipp),
o AS (SELECT canonical_ipp, research_opposition FROM ({OPPOSITION_STATUS_SQL}))
SELECT s.canonical_ipp,
  '{{"resourceType":"Patient"' || coalesce(',"id":' || to_json(s.canonical_ipp), '')
  || ',"identifier":[{{"system":' || to_json('{settings.id_system}') || coalesce(',"value":' || to_json(s.canonical_ipp), '') || '}}]'
  || ',"active":' || CASE WHEN s.validity_end_date IS NULL OR s.validity_end_date >= DATE '{settings.as_of.isoformat()}' THEN 'true' ELSE 'false' END
  || ',"name":[' || {name_obj('official', 'family_name')}
  || CASE WHEN usual_name IS NOT NULL AND family_name IS NOT NULL AND usual_name <> family_name THEN ',' || {name_obj('usual', 'usual_name')} ELSE '' END || ']'
  || ',"gender":' || to_json(gender)
  || coalesce(',"birthDate":' || {iso('birth_date')}, '')
  || coalesce(',"deceasedDateTime":' || {iso('deceased_date')}, '')
  || coalesce(',"address":' || h.address_json, '')
  || CASE WHEN o.research_opposition IS NOT NULL THEN ',"extension":[{{"url":' || to_json('{settings.opt_out_url}')
          || ',"valueBoolean":' || CASE WHEN o.research_opposition THEN 'true' ELSE 'false' END || '}}]' ELSE '' END
  || '}}' AS patient_json
FROM s LEFT JOIN h ON h.canonical_ipp = s.canonical_ipp LEFT JOIN o ON o.canonical_ipp = s.canonical_ipp"""


DOCUMENT_JSON_SQL = _document_json_sql()

FIRST_DOCUMENTS_SQL = f"SELECT * FROM ({DOCUMENT_JSON_SQL}) ORDER BY canonical_ipp ASC NULLS FIRST LIMIT 5"


def _document_parts_sql(settings: DocumentSettings = DocumentSettings()) -> str:
    """CTEs ``s`` (survivors), ``u``/``l`` (address rows), ``h`` (address lists), ``o`` (answers)
    and ``d`` (one row per document with its parts)."""
    address = (
        "{'use': use, 'line': [line], 'city': city, 'postalCode': postal_code, 'country': country, "
        "'period': {'start': strftime(period_start, '%Y-%m-%d'), 'end': strftime(period_end, '%Y-%m-%d')}}"
    )
    return f"""{survivors_cte()}, {usable_addresses_cte()}, {latest_addresses_cte()},
h AS (SELECT canonical_ipp,
             list({address} ORDER BY line ASC NULLS FIRST, postal_code ASC NULLS FIRST, city ASC NULLS FIRST) AS address
      FROM l GROUP BY canonical_ipp),
o AS (SELECT canonical_ipp, research_opposition, collection_date FROM ({OPPOSITION_STATUS_SQL})),
d AS (SELECT s.*, h.address, o.research_opposition, o.collection_date,
             s.validity_end_date IS NULL OR s.validity_end_date >= DATE '{settings.as_of.isoformat()}' AS active
      FROM s LEFT JOIN h ON h.canonical_ipp = s.canonical_ipp LEFT JOIN o ON o.canonical_ipp = s.canonical_ipp)"""


_PARTS = _document_parts_sql()
_SETTINGS = DocumentSettings()

ENRICHED_SURVIVORS_SQL = f"WITH {_PARTS} SELECT canonical_ipp, address, research_opposition, collection_date FROM d"

IDENTIFIERS_SQL = f"""WITH {_PARTS}
SELECT canonical_ipp, [{{'system': '{_SETTINGS.id_system}', 'value': canonical_ipp}}] AS identifier FROM s"""

NAMES_SQL = f"""WITH {_PARTS}
SELECT canonical_ipp,
  CASE WHEN usual_name IS NOT NULL AND family_name IS NOT NULL AND usual_name <> family_name
       THEN [{{'use': 'official', 'family': family_name, 'given': given_names}},
             {{'use': 'usual', 'family': usual_name, 'given': given_names}}]
       ELSE [{{'use': 'official', 'family': family_name, 'given': given_names}}] END AS name
FROM s"""

FLATTENED_DOCUMENTS_SQL = f"""WITH {_PARTS},
numbered AS (SELECT *, CAST(row_number() OVER (PARTITION BY canonical_ipp
                 ORDER BY line ASC NULLS FIRST, postal_code ASC NULLS FIRST, city ASC NULLS FIRST) AS INTEGER) AS address_pos FROM l)
SELECT d.canonical_ipp, n.address_pos, d.gender, d.birth_date, d.active, d.research_opposition AS opted_out,
       d.family_name AS family, n.use, n.line, n.city, n.postal_code, n.country, n.period_start, n.period_end
FROM d LEFT JOIN numbered n ON n.canonical_ipp = d.canonical_ipp"""

STRUCTURE_VIOLATIONS_SQL = f"""WITH {_PARTS},
flags AS (
  SELECT canonical_ipp, list_filter([
    CASE WHEN canonical_ipp IS NULL THEN 'missing_id' END,
    CASE WHEN family_name IS NULL THEN 'missing_family' END,
    CASE WHEN given_names IS NULL OR len(given_names) = 0
              OR len(list_filter(given_names, lambda x: x IS NULL)) > 0 THEN 'empty_given' END,
    CASE WHEN birth_date IS NULL THEN 'missing_birth_date' END,
    CASE WHEN gender = 'unknown' THEN 'gender_unknown' END,
    CASE WHEN len(list_filter(address, lambda a: a.period.start IS NULL)) > 0 THEN 'address_without_start' END,
    CASE WHEN len(list_filter(address, lambda a: a.postalCode IS NULL)) > 0 THEN 'address_without_postal_code' END,
    CASE WHEN deceased_date < birth_date THEN 'death_before_birth' END
  ], lambda x: x IS NOT NULL) AS rules FROM d)
SELECT canonical_ipp, unnest(rules) AS rule FROM flags"""

SUMMARY_BY_GENDER_SQL = f"""WITH {_PARTS}
SELECT gender, count(*) AS patients, count(*) FILTER (WHERE active) AS active,
       count(*) FILTER (WHERE deceased_date IS NOT NULL) AS deceased,
       count(*) FILTER (WHERE research_opposition) AS opted_out,
       count(*) FILTER (WHERE NOT research_opposition) AS opted_in,
       count(*) FILTER (WHERE research_opposition IS NULL) AS no_answer,
       count(*) FILTER (WHERE address IS NULL) AS no_address
FROM d GROUP BY gender"""

RESEARCH_ELIGIBLE_SQL = f"""WITH {_PARTS}
SELECT canonical_ipp, research_opposition IS NOT NULL AS answer_known FROM d
WHERE canonical_ipp IS NOT NULL AND active AND deceased_date IS NULL
  AND (research_opposition IS NULL OR NOT research_opposition)"""

CURRENT_HOME_ADDRESS_SQL = f"""WITH {_PARTS},
numbered AS (SELECT *, row_number() OVER (PARTITION BY canonical_ipp
                 ORDER BY line ASC NULLS FIRST, postal_code ASC NULLS FIRST, city ASC NULLS FIRST) AS pos FROM l),
best AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY canonical_ipp ORDER BY period_start DESC NULLS LAST, pos ASC) AS rn
  FROM numbered WHERE use = 'home') WHERE rn = 1)
SELECT b.canonical_ipp,
  {{'use': use, 'line': [line], 'city': city, 'postalCode': postal_code, 'country': country,
   'period': {{'start': strftime(period_start, '%Y-%m-%d'), 'end': strftime(period_end, '%Y-%m-%d')}}}} AS address
FROM best b JOIN s ON s.canonical_ipp = b.canonical_ipp"""

LARGEST_DOCUMENTS_SQL = f"""SELECT canonical_ipp, length(patient_json) AS json_chars,
       CAST(coalesce(json_array_length(patient_json, '$.address'), 0) AS INTEGER) AS addresses
FROM ({DOCUMENT_JSON_SQL}) ORDER BY json_chars DESC, canonical_ipp ASC NULLS FIRST LIMIT 20"""

_FEED_VIEWS = ("patient_records", "ipp_registry", "patient_addresses", "research_opposition")


def loaded_before_sql(sql: str, cutoff: str, suffix: str) -> str:
    """``sql`` (a ``WITH`` query over the feed views) restricted to rows landed before ``cutoff``.

    Every feed view the query reads is replaced by a filtered copy named with ``suffix``.
    """
    body = re.sub(
        r"\b(FROM|JOIN)\s+(" + "|".join(_FEED_VIEWS) + r")\b",
        lambda m: f"{m.group(1)} {m.group(2)}_{suffix}",
        sql.strip(),
    )
    cuts = ",\n".join(
        f"{v}_{suffix} AS (SELECT * FROM {v} WHERE loaded_at < TIMESTAMP '{cutoff}')" for v in _FEED_VIEWS
    )
    assert body.startswith("WITH ")
    return f"WITH {cuts},\n{body[len('WITH '):]}"


DOCUMENTS_SQL = f"""WITH {_PARTS},
j AS ({DOCUMENT_JSON_SQL})
SELECT d.canonical_ipp, 'Patient' AS resourceType, d.canonical_ipp AS id,
  [{{'system': '{_SETTINGS.id_system}', 'value': d.canonical_ipp}}] AS identifier,
  d.active,
  CASE WHEN d.usual_name IS NOT NULL AND d.family_name IS NOT NULL AND d.usual_name <> d.family_name
       THEN [{{'use': 'official', 'family': d.family_name, 'given': d.given_names}},
             {{'use': 'usual', 'family': d.usual_name, 'given': d.given_names}}]
       ELSE [{{'use': 'official', 'family': d.family_name, 'given': d.given_names}}] END AS name,
  d.gender, strftime(d.birth_date, '%Y-%m-%d') AS birthDate, strftime(d.deceased_date, '%Y-%m-%d') AS deceasedDateTime,
  d.address,
  CASE WHEN d.research_opposition IS NOT NULL
       THEN [{{'url': '{_SETTINGS.opt_out_url}', 'valueBoolean': d.research_opposition}}] END AS extension,
  j.patient_json
FROM d LEFT JOIN j ON j.canonical_ipp IS NOT DISTINCT FROM d.canonical_ipp"""

DOCUMENTS_WITHOUT_JSON_SQL = f"SELECT * EXCLUDE (patient_json) FROM ({DOCUMENTS_SQL})"

JSONL_LINES_SQL = f"SELECT patient_json AS value FROM ({DOCUMENT_JSON_SQL})"

SAMPLE_LINES_SQL = f"SELECT patient_json AS value FROM ({FIRST_DOCUMENTS_SQL})"

EXPORT_COUNT_SQL = f"SELECT count(*) AS patients FROM ({DOCUMENT_JSON_SQL})"

PUBLISHED_OUTPUTS_SQL = f"""SELECT 'jsonl' AS output, patient_json FROM ({DOCUMENT_JSON_SQL})
UNION ALL SELECT 'parquet', patient_json FROM ({DOCUMENT_JSON_SQL})
UNION ALL SELECT 'sample', patient_json FROM ({FIRST_DOCUMENTS_SQL})"""

ROUNDTRIP_ISSUES_SQL = "SELECT CAST(NULL AS VARCHAR) AS canonical_ipp, CAST(NULL AS VARCHAR) AS issue WHERE false"


def _linked_crosswalk_ctes() -> str:
    """CTEs replacing ``xwalk`` by the crosswalk onto identity clusters (needs ``WITH RECURSIVE``)."""
    one_hop = _r.crosswalk_cte().replace("xwalk AS (", "xwalk_hop AS (", 1)
    return f"""{one_hop},
lk_cur AS (
  SELECT ipp_a, ipp_b, decision FROM (
    SELECT a AS ipp_a, b AS ipp_b, decision,
           row_number() OVER (PARTITION BY least(a, b), greatest(a, b) ORDER BY reviewed_at DESC, pair_id DESC) AS rn
    FROM (SELECT {_r.clean('ipp_a')} AS a, {_r.clean('ipp_b')} AS b, decision, reviewed_at, pair_id FROM review_pairs))
  WHERE rn = 1),
lk_links AS (
  SELECT ipp AS src, canonical_ipp AS dst FROM xwalk_hop
  WHERE ipp IS NOT NULL AND canonical_ipp IS NOT NULL AND canonical_ipp <> ipp
  UNION SELECT ipp_a, ipp_b FROM lk_cur WHERE decision = 'match' AND ipp_a IS NOT NULL AND ipp_b IS NOT NULL),
lk_edges AS (SELECT src, dst FROM lk_links UNION SELECT dst, src FROM lk_links),
lk_nodes AS (SELECT src AS node FROM lk_edges UNION SELECT ipp FROM xwalk_hop WHERE ipp IS NOT NULL),
lk_reach(node, other) AS (
  SELECT node, node FROM lk_nodes
  UNION SELECT r.node, e.dst FROM lk_reach r JOIN lk_edges e ON e.src = r.other),
lk_comp AS (SELECT node, min(other) AS component FROM lk_reach GROUP BY node),
xwalk AS (
  SELECT ids.ipp, coalesce(c.component, ids.base) AS canonical_ipp FROM (
    SELECT i.ipp, coalesce(h.canonical_ipp, i.ipp) AS base
    FROM (SELECT ipp FROM xwalk_hop UNION SELECT node FROM lk_nodes) i LEFT JOIN xwalk_hop h ON h.ipp = i.ipp) ids
  LEFT JOIN lk_comp c ON c.node = ids.base)"""


LINKED_DOCUMENTS_SQL = re.sub(
    r"\bWITH\b", "WITH RECURSIVE", DOCUMENTS_SQL.replace(_r.crosswalk_cte(), _linked_crosswalk_ctes())
)
