"""Identifier jobs: crosswalk, re-keying, registry checks and identity graphs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifold.functions.text import blank_to_null, is_ascii_digits, normalize_upper
from unifold.operators.graph import connected_components, follow_chains
from unifold.operators.identity import crosswalk, crosswalk_with_dates, resolve_canonical, unique_registry_rows
from unifold.plans.reviews import current_decisions
from unifold.sources.tables import (
    ADDRESSES,
    FEED_TABLES,
    OPPOSITION,
    PATIENTS,
    REGISTRY,
    REVIEWS,
    ntz_literal,
    read_table,
)
from unifold.functions import reference_sql as _r

REKEYED_FEEDS = (PATIENTS, ADDRESSES, OPPOSITION)


def id_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Every registered id mapped to its canonical id, one hop, one row per id."""
    return crosswalk(read_table(spark, root, REGISTRY))


def resolve_canonical_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per registry row, before de-duplication: cleaned id, status and resolved id."""
    return resolve_canonical(read_table(spark, root, REGISTRY)).select("ipp", "status", "canonical_ipp")


def unique_registry(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one registry row per cleaned id, by a deterministic preference."""
    return unique_registry_rows(read_table(spark, root, REGISTRY))


def rekey_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per feed and cleaned id with the canonical id they are re-keyed to.

    Rows are counted per id before the crosswalk join, so the join sees one row
    per distinct id instead of every feed row.
    """
    xwalk = crosswalk(read_table(spark, root, REGISTRY)).withColumnRenamed("canonical_ipp", "mapped")
    parts = []
    for table in REKEYED_FEEDS:
        counts = (
            read_table(spark, root, table)
            .groupBy(blank_to_null(F.col("ipp")).alias("ipp"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        keyed = counts.join(xwalk, "ipp", "left").select(
            F.lit(table).alias("source_table"),
            "ipp",
            F.coalesce(F.col("mapped"), F.col("ipp")).alias("canonical_ipp"),
            "n",
        )
        parts.append(keyed)
    return reduce(DataFrame.unionByName, parts)


def digit_id_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Address rows whose cleaned id is a plain run of ASCII digits, id shown cleaned."""
    addresses = read_table(spark, root, ADDRESSES)
    cleaned = addresses.withColumn("ipp", blank_to_null(F.col("ipp")))
    return cleaned.filter(is_ascii_digits(F.col("ipp")))


def addresses_with_line(spark: SparkSession, root: str) -> DataFrame:
    """Address rows whose street line is not blank, raw columns unchanged."""
    addresses = read_table(spark, root, ADDRESSES)
    return addresses.filter(blank_to_null(F.col("ligne_adresse")).isNotNull())


def ids_per_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Per canonical id, the sorted array of registered ids resolving to it."""
    xwalk = crosswalk(read_table(spark, root, REGISTRY)).filter(
        F.col("ipp").isNotNull() & F.col("canonical_ipp").isNotNull()
    )
    return (
        xwalk.groupBy("canonical_ipp")
        .agg(F.sort_array(F.collect_set("ipp")).alias("ids"))
        .select("canonical_ipp", "ids", F.size("ids").alias("n"))
    )


def registry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Registered ids whose rows disagree on status or principal."""
    registry = read_table(spark, root, REGISTRY)
    variants = (
        registry.select(
            blank_to_null(F.col("ipp")).alias("ipp"),
            normalize_upper(F.col("statut")).alias("status"),
            blank_to_null(F.col("ipp_principal")).alias("principal"),
        )
        .filter(F.col("ipp").isNotNull())
        .groupBy("ipp", "status", "principal")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        variants.groupBy("ipp")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("n_rows"))
        .filter(F.col("variants") >= 2)
    )


def unregistered_patient_ids(spark: SparkSession, root: str) -> DataFrame:
    """Patient-record ids absent from the registry, with their row counts."""
    patients = read_table(spark, root, PATIENTS)
    registered = (
        read_table(spark, root, REGISTRY)
        .select(blank_to_null(F.col("ipp")).alias("ipp"))
        .filter(F.col("ipp").isNotNull())
    )
    counts = (
        patients.select(blank_to_null(F.col("ipp")).alias("ipp"))
        .filter(F.col("ipp").isNotNull())
        .groupBy("ipp")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return counts.join(registered, "ipp", "left_anti")


def dominant_ids(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Ids holding at least ``min_share`` of a feed's rows, such as test patients.

    The table total is a scalar subquery, evaluated once and inlined as a value.
    """
    parts = []
    for table in FEED_TABLES:
        feed = read_table(spark, root, table)
        total = feed.select(F.count(F.lit(1))).scalar()
        counts = feed.groupBy(blank_to_null(F.col("ipp")).alias("ipp")).agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        parts.append(
            counts.filter(F.col("n_rows") >= total * F.lit(min_share)).select(
                F.lit(table).alias("source_table"),
                "ipp",
                "n_rows",
                (F.col("n_rows") / total).cast("double").alias("share"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def retired_id_late_usage(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows still filed under an id after the registry retired it, per feed and id."""
    retired = (
        crosswalk_with_dates(read_table(spark, root, REGISTRY))
        .filter(
            F.col("ipp").isNotNull()
            & (F.col("canonical_ipp") != F.col("ipp"))
            & F.col("changed_on").isNotNull()
        )
        .select("ipp", "changed_on")
    )
    parts = []
    for table in REKEYED_FEEDS:
        per_day = (
            read_table(spark, root, table)
            .groupBy(
                blank_to_null(F.col("ipp")).alias("ipp"),
                F.to_date(F.col("loaded_at")).alias("load_date"),
            )
            .agg(F.count(F.lit(1)).alias("n"))
        )
        late = (
            per_day.join(retired, "ipp")
            .filter(F.col("load_date") > F.col("changed_on"))
            .groupBy("ipp")
            .agg(F.sum("n").alias("late_rows"))
        )
        parts.append(late.select(F.lit(table).alias("source_table"), "ipp", "late_rows"))
    return reduce(DataFrame.unionByName, parts)


def daily_load_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct cleaned ids landed per feed and day."""
    parts = []
    for table in FEED_TABLES:
        feed = read_table(spark, root, table)
        parts.append(
            feed.groupBy(F.to_date(F.col("loaded_at")).alias("load_date"))
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.countDistinct(blank_to_null(F.col("ipp"))).alias("ids"),
            )
            .select(F.lit(table).alias("source_table"), "load_date", "n_rows", "ids")
        )
    return reduce(DataFrame.unionByName, parts)


def multi_hop_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Every registered id followed along retirement chains to its final id, cycles detected."""
    xwalk = crosswalk(read_table(spark, root, REGISTRY)).filter(F.col("ipp").isNotNull())
    links = xwalk.filter(F.col("canonical_ipp") != F.col("ipp")).select(
        F.col("ipp").alias("src"), F.col("canonical_ipp").alias("dst")
    )
    walked = follow_chains(links, xwalk.select(F.col("ipp").alias("node")))
    return walked.select(
        F.col("node").alias("ipp"), F.col("terminal").alias("terminal_ipp"), "hops", "in_cycle"
    )


def identity_links(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Undirected id links (retirements and confirmed duplicate reviews) and registered ids."""
    xwalk = crosswalk(read_table(spark, root, REGISTRY)).filter(F.col("ipp").isNotNull())
    retire_links = xwalk.filter(
        F.col("canonical_ipp").isNotNull() & (F.col("canonical_ipp") != F.col("ipp"))
    ).select(F.col("ipp").alias("src"), F.col("canonical_ipp").alias("dst"))
    review_links = (
        current_decisions(read_table(spark, root, REVIEWS))
        .filter(
            (F.col("decision") == "match")
            & F.col("ipp_a").isNotNull()
            & F.col("ipp_b").isNotNull()
        )
        .select(F.col("ipp_a").alias("src"), F.col("ipp_b").alias("dst"))
    )
    return retire_links.unionByName(review_links), xwalk.select(F.col("ipp").alias("node"))


def id_link_components(spark: SparkSession, root: str) -> DataFrame:
    """Identity clusters: ids linked by retirements or confirmed duplicate reviews."""
    links, nodes = identity_links(spark, root)
    comps = connected_components(links, nodes)
    return comps.select(
        F.col("node").alias("ipp"),
        F.col("component").alias("component_ipp"),
        F.col("size").alias("component_size"),
    )


def crosswalk_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids of the ``new`` crosswalk that resolve to another id than in ``old``.

    An id that ``old`` does not hold stood for itself.
    """
    earlier = old.select("ipp", F.col("canonical_ipp").alias("earlier"))
    both = new.filter("ipp IS NOT NULL").join(earlier, "ipp", "left")
    moved = both.select("ipp", F.coalesce("earlier", "ipp").alias("old_canonical_ipp"), F.col("canonical_ipp").alias("new_canonical_ipp"))
    return moved.filter("old_canonical_ipp <> new_canonical_ipp")


def id_changes_between_loads(spark: SparkSession, root: str, t0=dt.datetime(2025, 1, 1), t1=dt.datetime(2026, 1, 1)) -> DataFrame:
    """Ids that other systems must re-key after the registry rows landed from ``t0`` up to ``t1``."""
    registry = read_table(spark, root, REGISTRY)
    old, new = (crosswalk(registry.filter(F.col("loaded_at") < ntz_literal(t))) for t in (t0, t1))
    return crosswalk_changes(old, new)


def canonical_id_fan_in(spark: SparkSession, root: str) -> DataFrame:
    """Per canonical id: registered ids resolving to it and feed rows filed under them.

    Rows are counted per cleaned id first; only those counts meet the crosswalk,
    and a final aggregate sums them per canonical id.
    """
    xwalk = crosswalk(read_table(spark, root, REGISTRY)).filter(F.col("ipp").isNotNull())
    registered = xwalk.groupBy("canonical_ipp").agg(F.count(F.lit(1)).alias("registered_ids"))
    mapping = xwalk.select("ipp", F.col("canonical_ipp").alias("mapped"))
    parts = []
    for table, column in ((PATIENTS, "patient_rows"), (ADDRESSES, "address_rows"), (OPPOSITION, "answer_rows")):
        counts = (
            read_table(spark, root, table)
            .groupBy(blank_to_null(F.col("ipp")).alias("ipp"))
            .agg(F.count(F.lit(1)).alias("n"))
            .join(mapping, "ipp", "left")
            .select(F.coalesce(F.col("mapped"), F.col("ipp")).alias("canonical_ipp"), F.lit(column).alias("kind"), "n")
        )
        parts.append(counts)
    rows = reduce(DataFrame.unionByName, parts).filter(F.col("canonical_ipp").isNotNull())
    per_kind = rows.groupBy("canonical_ipp").pivot("kind", ["patient_rows", "address_rows", "answer_rows"]).agg(F.sum("n"))
    joined = registered.join(per_kind, "canonical_ipp", "full_outer")
    return joined.select(
        "canonical_ipp",
        F.coalesce(F.col("registered_ids"), F.lit(0)).cast("long").alias("registered_ids"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("patient_rows", "address_rows", "answer_rows")],
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)


ID_CROSSWALK_SQL = f"WITH {_r.crosswalk_cte()} SELECT ipp, canonical_ipp FROM xwalk"

RESOLVED_IDS_SQL = f"""
SELECT {_r.clean('ipp')} AS ipp, {_r.up('statut')} AS status,
       CASE WHEN {_r.up('statut')} = 'DEPRECIE' AND {_r.clean('ipp_principal')} IS NOT NULL
            THEN {_r.clean('ipp_principal')} ELSE {_r.clean('ipp')} END AS canonical_ipp
FROM ipp_registry"""

UNIQUE_REGISTRY_ROWS_SQL = f"""
SELECT ipp, statut, ipp_principal, date_modification, loaded_at FROM (
  SELECT {_r.clean('ipp')} AS ipp, statut, ipp_principal, date_modification, loaded_at,
         row_number() OVER (PARTITION BY {_r.clean('ipp')}
           ORDER BY {_r.date('date_modification')} DESC NULLS LAST, {_r.clean('ipp_principal')} ASC NULLS LAST,
                    statut ASC NULLS LAST, date_modification ASC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
  FROM ipp_registry) WHERE rn = 1"""

REKEY_COUNTS_SQL = f"""
WITH {_r.crosswalk_cte()},
rows AS (
  SELECT 'patient_records' AS source_table, {_r.clean('ipp')} AS ipp FROM patient_records
  UNION ALL SELECT 'patient_addresses', {_r.clean('ipp')} FROM patient_addresses
  UNION ALL SELECT 'research_opposition', {_r.clean('ipp')} FROM research_opposition)
SELECT source_table, r.ipp, coalesce(x.canonical_ipp, r.ipp) AS canonical_ipp, count(*) AS n
FROM rows r LEFT JOIN xwalk x ON x.ipp = r.ipp
GROUP BY source_table, r.ipp, coalesce(x.canonical_ipp, r.ipp)"""

DIGIT_ID_ADDRESSES_SQL = f"""
SELECT {_r.clean('ipp')} AS ipp, ligne_adresse, code_postal, ville, pays, type_adresse, date_debut, date_fin, loaded_at
FROM patient_addresses WHERE {_r.digits(_r.clean('ipp'))}"""

ADDRESSES_WITH_LINE_SQL = f"""
SELECT * FROM patient_addresses WHERE {_r.clean('ligne_adresse')} IS NOT NULL"""

IDS_PER_CANONICAL_SQL = f"""
WITH {_r.crosswalk_cte()}
SELECT canonical_ipp, list_sort(list(DISTINCT ipp)) AS ids, CAST(count(DISTINCT ipp) AS INTEGER) AS n
FROM xwalk WHERE ipp IS NOT NULL AND canonical_ipp IS NOT NULL GROUP BY canonical_ipp"""

REGISTRY_CONFLICTS_SQL = f"""
SELECT ipp, count(*) AS variants, sum(n) AS n_rows FROM (
  SELECT {_r.clean('ipp')} AS ipp, {_r.up('statut')} AS s, {_r.clean('ipp_principal')} AS p, count(*) AS n
  FROM ipp_registry WHERE {_r.clean('ipp')} IS NOT NULL GROUP BY ALL)
GROUP BY ipp HAVING count(*) >= 2"""

UNREGISTERED_PATIENT_IDS_SQL = f"""
SELECT {_r.clean('ipp')} AS ipp, count(*) AS n_rows FROM patient_records
WHERE {_r.clean('ipp')} IS NOT NULL
  AND {_r.clean('ipp')} NOT IN (SELECT {_r.clean('ipp')} FROM ipp_registry WHERE {_r.clean('ipp')} IS NOT NULL)
GROUP BY 1"""

DOMINANT_IDS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source_table, ipp, n_rows, n_rows / total AS share FROM (
  SELECT {_r.clean('ipp')} AS ipp, count(*) AS n_rows, (SELECT count(*) FROM {t}) AS total FROM {t} GROUP BY 1)
  WHERE n_rows >= 0.01 * total"""
    for t in ("patient_records", "ipp_registry", "patient_addresses", "research_opposition")
)

DAILY_LOAD_VOLUMES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source_table, CAST(loaded_at AS DATE) AS load_date, count(*) AS n_rows,
  count(DISTINCT {_r.clean('ipp')}) AS ids FROM {t} GROUP BY 2"""
    for t in ("patient_records", "ipp_registry", "patient_addresses", "research_opposition")
)

RETIRED_ID_LATE_USAGE_SQL = f"""
WITH retired AS (
  SELECT ipp, d FROM (
    SELECT ipp, canonical_ipp, d,
           row_number() OVER (PARTITION BY ipp ORDER BY d DESC NULLS LAST, canonical_ipp ASC NULLS LAST) AS rn
    FROM (SELECT {_r.clean('ipp')} AS ipp,
                 CASE WHEN {_r.up('statut')} = 'DEPRECIE' AND {_r.clean('ipp_principal')} IS NOT NULL
                      THEN {_r.clean('ipp_principal')} ELSE {_r.clean('ipp')} END AS canonical_ipp,
                 {_r.date('date_modification')} AS d FROM ipp_registry))
  WHERE rn = 1 AND ipp IS NOT NULL AND canonical_ipp <> ipp AND d IS NOT NULL),
rows AS (
  SELECT 'patient_records' AS source_table, {_r.clean('ipp')} AS ipp, loaded_at FROM patient_records
  UNION ALL SELECT 'patient_addresses', {_r.clean('ipp')}, loaded_at FROM patient_addresses
  UNION ALL SELECT 'research_opposition', {_r.clean('ipp')}, loaded_at FROM research_opposition)
SELECT source_table, r.ipp, count(*) AS late_rows FROM rows r JOIN retired x ON x.ipp = r.ipp
WHERE CAST(r.loaded_at AS DATE) > x.d GROUP BY 1, 2"""

CANONICAL_ID_FAN_IN_SQL = f"""WITH {_r.crosswalk_cte()},
reg AS (SELECT canonical_ipp, count(*) AS registered_ids FROM xwalk WHERE ipp IS NOT NULL GROUP BY 1),
{_r.rekeyed('patient_records', 'p')}, {_r.rekeyed('patient_addresses', 'a')}, {_r.rekeyed('research_opposition', 'o')},
rows AS (SELECT canonical_ipp, 'p' AS k FROM p UNION ALL SELECT canonical_ipp, 'a' FROM a UNION ALL SELECT canonical_ipp, 'o' FROM o),
per AS (SELECT canonical_ipp, count(*) FILTER (WHERE k = 'p') AS patient_rows, count(*) FILTER (WHERE k = 'a') AS address_rows,
               count(*) FILTER (WHERE k = 'o') AS answer_rows FROM rows WHERE canonical_ipp IS NOT NULL GROUP BY 1)
SELECT coalesce(reg.canonical_ipp, per.canonical_ipp) AS canonical_ipp, coalesce(registered_ids, 0) AS registered_ids,
       coalesce(patient_rows, 0) AS patient_rows, coalesce(address_rows, 0) AS address_rows, coalesce(answer_rows, 0) AS answer_rows
FROM reg FULL OUTER JOIN per ON reg.canonical_ipp = per.canonical_ipp"""

MULTI_HOP_SQL = f"""WITH RECURSIVE {_r.crosswalk_cte()},
links AS (SELECT ipp AS src, canonical_ipp AS dst FROM xwalk WHERE ipp IS NOT NULL AND canonical_ipp <> ipp),
walk(start, cur, hops, path, done, cyc) AS (
  SELECT ipp, ipp, 0, [ipp], false, false FROM xwalk WHERE ipp IS NOT NULL
  UNION ALL
  SELECT w.start, l.dst, w.hops + 1, list_append(w.path, l.dst), list_contains(w.path, l.dst), list_contains(w.path, l.dst)
  FROM walk w JOIN links l ON l.src = w.cur WHERE NOT w.done),
ends AS (
  SELECT w.* FROM walk w LEFT JOIN links l ON l.src = w.cur
  WHERE w.cyc OR (l.src IS NULL AND NOT w.done))
SELECT start AS ipp,
       CASE WHEN cyc THEN list_min(path[list_position(path, cur) + 0:len(path) - 1]) ELSE cur END AS terminal_ipp,
       CAST(hops AS INTEGER) AS hops, cyc AS in_cycle
FROM ends"""

LINK_COMPONENTS_SQL = f"""WITH RECURSIVE {_r.crosswalk_cte()},
cur AS (
  SELECT ipp_a, ipp_b, decision FROM (
    SELECT a AS ipp_a, b AS ipp_b, decision,
           row_number() OVER (PARTITION BY least(a, b), greatest(a, b) ORDER BY reviewed_at DESC, pair_id DESC) AS rn
    FROM (SELECT {_r.clean('ipp_a')} AS a, {_r.clean('ipp_b')} AS b, decision, reviewed_at, pair_id FROM review_pairs))
  WHERE rn = 1),
links AS (
  SELECT ipp AS src, canonical_ipp AS dst FROM xwalk WHERE ipp IS NOT NULL AND canonical_ipp IS NOT NULL AND canonical_ipp <> ipp
  UNION SELECT ipp_a, ipp_b FROM cur WHERE decision = 'match' AND ipp_a IS NOT NULL AND ipp_b IS NOT NULL),
edges AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
nodes AS (SELECT src AS node FROM edges UNION SELECT ipp FROM xwalk WHERE ipp IS NOT NULL),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other)
SELECT node AS ipp, min(other) AS component_ipp, count(DISTINCT other) AS component_size FROM reach GROUP BY node"""
