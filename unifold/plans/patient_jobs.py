"""Patient-record jobs: conformed and cleaned records, survivors and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unifold.functions.text import blank_to_null, normalize_upper
from unifold.operators.identity import crosswalk, rekey
from unifold.operators.ranking import keep_first
from unifold.operators.similarity import similar_pairs
from unifold.plans.patients import (
    CLEAN_PATIENT_COLUMNS,
    active_flag,
    clean_patients,
    survivor_order,
    survivor_records,
)
from unifold.plans.settings import DEFAULT_AS_OF
from unifold.sources.tables import PATIENTS, REGISTRY, read_table
from unifold.functions import reference_sql as _r

# Raw patient feed column -> target layout column, in output order.
PATIENT_LAYOUT = (
    ("ipp", "ipp"),
    ("nom_naissance", "family_name"),
    ("nom_usuel", "usual_name"),
    ("prenoms", "given_names_text"),
    ("date_naissance", "birth_date_text"),
    ("sexe", "gender_code"),
    ("date_deces", "deceased_date_text"),
    ("date_fin_validite", "validity_end_text"),
)


def conform_patient_columns(spark: SparkSession, root: str) -> DataFrame:
    """The raw patient feed renamed to the target layout; extras dropped, values unchanged."""
    patients = read_table(spark, root, PATIENTS)
    return patients.select(*[F.col(src).alias(dst) for src, dst in PATIENT_LAYOUT])


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_patients(read_table(spark, root, PATIENTS), crosswalk(read_table(spark, root, REGISTRY)))


def cleaned_patients(spark: SparkSession, root: str) -> DataFrame:
    """Every raw patient record as one typed, normalised row under its canonical id."""
    return _clean(spark, root)


def survivors(spark: SparkSession, root: str) -> DataFrame:
    """One whole record per canonical id by the survivorship preferences."""
    return survivor_records(_clean(spark, root))


def active_as_of(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each surviving record flagged active or not on ``as_of``."""
    return survivor_records(_clean(spark, root)).select(
        "canonical_ipp", "validity_end_date", active_flag(F.col("validity_end_date"), as_of).alias("active")
    )


def count_patients(spark: SparkSession, root: str) -> DataFrame:
    """The number of consolidated patients; all null ids together count as one."""
    clean = _clean(spark, root)
    return clean.agg(
        (
            F.countDistinct("canonical_ipp")
            + F.coalesce(F.max(F.col("canonical_ipp").isNull().cast("long")), F.lit(0))
        ).cast("long").alias("patients")
    )


def deceased_active(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Survivors marked active although they carry a death date."""
    surv = survivor_records(_clean(spark, root))
    return surv.filter(
        F.col("deceased_date").isNotNull() & active_flag(F.col("validity_end_date"), as_of)
    ).select("canonical_ipp", "deceased_date", "validity_end_date")


def survivor_decision_reasons(spark: SparkSession, root: str) -> DataFrame:
    """For ids with several distinct records, the first preference separating the top two."""
    distinct_rows = _clean(spark, root).select(*CLEAN_PATIENT_COLUMNS).distinct()
    counts = distinct_rows.groupBy("canonical_ipp").agg(F.count(F.lit(1)).alias("records"))
    rn = F.row_number().over(Window.partitionBy("canonical_ipp").orderBy(*survivor_order()))
    top2 = distinct_rows.withColumn("rn", rn).filter(F.col("rn") <= 2)
    pair = top2.groupBy("canonical_ipp").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "rn",
                    F.col("validity_end_date").isNull().alias("v"),
                    F.col("birth_date").isNull().alias("b"),
                    F.col("family_name").isNull().alias("f"),
                    "ipp",
                )
            )
        ).alias("top")
    )
    first, second = F.col("top")[0], F.col("top")[1]
    decided = (
        F.when(first["v"] != second["v"], "validity")
        .when(first["b"] != second["b"], "birth_date")
        .when(first["f"] != second["f"], "family_name")
        .when(~first["ipp"].eqNullSafe(second["ipp"]), "ipp")
        .otherwise("tie_break")
    )
    return (
        counts.filter(F.col("records") >= 2)
        .join(pair, counts["canonical_ipp"].eqNullSafe(pair["canonical_ipp"]))
        .select(counts["canonical_ipp"], "records", decided.alias("decided_by"))
    )


def conflicting_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Canonical ids whose records disagree on birth date or on male versus female."""
    clean = _clean(spark, root).filter(F.col("canonical_ipp").isNotNull())
    known_gender = F.when(F.col("gender") != "unknown", F.col("gender"))
    stats = clean.groupBy("canonical_ipp").agg(
        F.countDistinct("birth_date").alias("birth_dates"),
        F.countDistinct(known_gender).alias("genders"),
        F.count(F.lit(1)).alias("records"),
    )
    return stats.filter((F.col("birth_dates") >= 2) | (F.col("genders") >= 2))


def latest_usual_name(spark: SparkSession, root: str) -> DataFrame:
    """Per canonical id, the most recently loaded known usual surname and its load time."""
    patients = read_table(spark, root, PATIENTS)
    keyed = rekey(patients, crosswalk(read_table(spark, root, REGISTRY))).select(
        "canonical_ipp", normalize_upper("nom_usuel").alias("usual_name"), "loaded_at"
    )
    best = keep_first(
        keyed,
        ["canonical_ipp"],
        [
            F.col("usual_name").isNotNull().desc(),
            F.col("loaded_at").desc_nulls_last(),
            F.col("usual_name").asc_nulls_last(),
        ],
    )
    return best.select(
        "canonical_ipp",
        "usual_name",
        F.when(F.col("usual_name").isNotNull(), F.col("loaded_at")).alias("loaded_at"),
    )


def distinct_patients_monthly(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct canonical patients touched per load month (HyperLogLog++).

    Rows are first reduced to one row per cleaned id holding its set of load
    months (a map-side partial aggregate; at most one entry per month), so the
    crosswalk join sees each id once; only fixed-size sketches are then shuffled
    per month.
    """
    patients = read_table(spark, root, PATIENTS)
    months_per_id = patients.groupBy(blank_to_null(F.col("ipp")).alias("ipp")).agg(
        F.collect_set(F.trunc(F.to_date(F.col("loaded_at")), "month")).alias("months")
    )
    keyed = rekey(months_per_id, crosswalk(read_table(spark, root, REGISTRY)))
    per_month = keyed.filter(F.col("canonical_ipp").isNotNull()).select(
        "canonical_ipp", F.explode("months").alias("load_month")
    )
    return per_month.groupBy("load_month").agg(
        F.approx_count_distinct("canonical_ipp", rsd).cast("double").alias("patients_est")
    )


def top_blocking_keys(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most crowded (birth date, surname prefix) blocks with their sizes.

    Counts are exact (a partial aggregate per key), and only the top ``k`` rows
    leave the final stage.
    """
    surv = survivor_records(_clean(spark, root))
    key = F.concat(
        F.coalesce(F.date_format("birth_date", "yyyy-MM-dd"), F.lit("")),
        F.lit("|"),
        F.coalesce(F.substring("family_name", 1, 3), F.lit("")),
    )
    counts = surv.groupBy(key.alias("block_key")).agg(F.count(F.lit(1)).cast("double").alias("rows_est"))
    return counts.orderBy(F.col("rows_est").desc(), F.col("block_key").asc()).limit(k)


def duplicate_candidates_from(surv: DataFrame) -> DataFrame:
    """Pairs of survivors with the same birth date and known gender and a shared name.

    Two equi-joins, one per matching name field, so only pairs that qualify are
    ever formed. Pairs that share both names come from the first join alone.
    """
    base = surv.filter(
        F.col("canonical_ipp").isNotNull() & F.col("birth_date").isNotNull() & (F.col("gender") != "unknown")
    ).select(
        "canonical_ipp",
        "family_name",
        "birth_date",
        "gender",
        F.try_element_at(F.col("given_names"), F.lit(1)).alias("first_given"),
    )

    def pairs(on: str) -> DataFrame:
        side = base.filter(F.col(on).isNotNull())
        a, b = side.alias("a"), side.alias("b")
        cond = (
            (F.col("a.birth_date") == F.col("b.birth_date"))
            & (F.col("a.gender") == F.col("b.gender"))
            & (F.col(f"a.{on}") == F.col(f"b.{on}"))
            & (F.col("a.canonical_ipp") < F.col("b.canonical_ipp"))
        )
        return a.join(b, cond).select(
            F.col("a.canonical_ipp").alias("canonical_a"),
            F.col("b.canonical_ipp").alias("canonical_b"),
            F.coalesce(F.col("a.family_name") == F.col("b.family_name"), F.lit(False)).alias("same_family"),
            F.coalesce(F.col("a.first_given") == F.col("b.first_given"), F.lit(False)).alias("same_first_given"),
        )

    return pairs("family_name").unionByName(pairs("first_given").filter(~F.col("same_family")))


def duplicate_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Probable duplicate patients whose ids are not linked."""
    return duplicate_candidates_from(survivor_records(_clean(spark, root)))


def similar_name_pairs(spark: SparkSession, root: str, threshold: float = 0.6) -> DataFrame:
    """Patients born the same day whose family names are similar (trigram Jaccard) but not equal."""
    surv = survivor_records(_clean(spark, root)).filter(
        F.col("canonical_ipp").isNotNull() & F.col("birth_date").isNotNull() & F.col("family_name").isNotNull()
    )
    pairs = similar_pairs(surv, "canonical_ipp", "birth_date", "family_name", threshold)
    return pairs.select(
        F.col("id_a").alias("canonical_a"), F.col("id_b").alias("canonical_b"), "similarity"
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)


def _clean_patients_cte() -> str:
    return f"""{_r.crosswalk_cte()},
{_r.rekeyed('patient_records', 'p')},
c AS (
  SELECT ipp, canonical_ipp, {_r.up('nom_naissance')} AS family_name, {_r.up('nom_usuel')} AS usual_name,
         {_r.given_names('prenoms')} AS given_names, {_r.date('date_naissance')} AS birth_date,
         {_r.gender('sexe')} AS gender, {_r.date('date_deces')} AS deceased_date,
         {_r.date('date_fin_validite')} AS validity_end_date, loaded_at, nom_usuel
  FROM p)"""


SURVIVOR_ORDER_SQL = """(validity_end_date IS NULL) DESC, (birth_date IS NOT NULL) DESC, (family_name IS NOT NULL) DESC,
  ipp DESC NULLS LAST, canonical_ipp ASC NULLS LAST, family_name ASC NULLS LAST, usual_name ASC NULLS LAST,
  CAST(to_json(given_names) AS VARCHAR) ASC NULLS LAST, birth_date ASC NULLS LAST, gender ASC NULLS LAST,
  deceased_date ASC NULLS LAST, validity_end_date ASC NULLS LAST"""

CLEAN_COLUMNS_SQL = "ipp, canonical_ipp, family_name, usual_name, given_names, birth_date, gender, deceased_date, validity_end_date"


def survivors_cte() -> str:
    """``s``: one survivor per canonical id, after ``c`` (clean patients)."""
    return f"""{_clean_patients_cte()},
s AS (SELECT {CLEAN_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY canonical_ipp ORDER BY {SURVIVOR_ORDER_SQL}) AS rn FROM c) WHERE rn = 1)"""


CLEAN_PATIENTS_SQL = f"WITH {_clean_patients_cte()} SELECT {CLEAN_COLUMNS_SQL} FROM c"

SURVIVOR_RECORDS_SQL = f"WITH {survivors_cte()} SELECT * FROM s"

CONFORM_PATIENT_COLUMNS_SQL = "SELECT " + ", ".join(f"{src} AS {dst}" for src, dst in PATIENT_LAYOUT) + " FROM patient_records"

ACTIVE_AS_OF_SQL = f"""WITH {survivors_cte()}
SELECT canonical_ipp, validity_end_date,
       validity_end_date IS NULL OR validity_end_date >= DATE '{DEFAULT_AS_OF.isoformat()}' AS active FROM s"""

COUNT_PATIENTS_SQL = f"""WITH {_clean_patients_cte()}
SELECT count(DISTINCT canonical_ipp) + coalesce(max(CASE WHEN canonical_ipp IS NULL THEN 1 ELSE 0 END), 0) AS patients FROM c"""

DECEASED_ACTIVE_SQL = f"""WITH {survivors_cte()}
SELECT canonical_ipp, deceased_date, validity_end_date FROM s
WHERE deceased_date IS NOT NULL
  AND (validity_end_date IS NULL OR validity_end_date >= DATE '{DEFAULT_AS_OF.isoformat()}')"""

CONFLICTING_ATTRIBUTES_SQL = f"""WITH {_clean_patients_cte()}
SELECT canonical_ipp, count(DISTINCT birth_date) AS birth_dates,
       count(DISTINCT CASE WHEN gender <> 'unknown' THEN gender END) AS genders, count(*) AS records
FROM c WHERE canonical_ipp IS NOT NULL GROUP BY canonical_ipp
HAVING count(DISTINCT birth_date) >= 2 OR count(DISTINCT CASE WHEN gender <> 'unknown' THEN gender END) >= 2"""

LATEST_USUAL_NAME_SQL = f"""WITH {_clean_patients_cte()}
SELECT canonical_ipp, usual_name, CASE WHEN usual_name IS NOT NULL THEN loaded_at END AS loaded_at FROM (
  SELECT canonical_ipp, usual_name, loaded_at,
         row_number() OVER (PARTITION BY canonical_ipp
           ORDER BY (usual_name IS NOT NULL) DESC, loaded_at DESC NULLS LAST, usual_name ASC NULLS LAST) AS rn
  FROM c) WHERE rn = 1"""

DUPLICATE_CANDIDATES_SQL = f"""WITH {survivors_cte()},
b AS (SELECT canonical_ipp, family_name, birth_date, gender, given_names[1] AS first_given FROM s
      WHERE canonical_ipp IS NOT NULL AND birth_date IS NOT NULL AND gender <> 'unknown')
SELECT a.canonical_ipp AS canonical_a, z.canonical_ipp AS canonical_b,
       coalesce(a.family_name = z.family_name, false) AS same_family,
       coalesce(a.first_given = z.first_given, false) AS same_first_given
FROM b a JOIN b z ON a.birth_date = z.birth_date AND a.gender = z.gender AND a.canonical_ipp < z.canonical_ipp
WHERE a.family_name = z.family_name OR a.first_given = z.first_given"""

SURVIVOR_DECISION_REASONS_SQL = f"""WITH {_clean_patients_cte()},
d AS (SELECT DISTINCT {CLEAN_COLUMNS_SQL} FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY canonical_ipp ORDER BY {SURVIVOR_ORDER_SQL}) AS rn,
             count(*) OVER (PARTITION BY canonical_ipp) AS records FROM d)
SELECT f.canonical_ipp, f.records,
  CASE WHEN (f.validity_end_date IS NULL) <> (g.validity_end_date IS NULL) THEN 'validity'
       WHEN (f.birth_date IS NULL) <> (g.birth_date IS NULL) THEN 'birth_date'
       WHEN (f.family_name IS NULL) <> (g.family_name IS NULL) THEN 'family_name'
       WHEN f.ipp IS DISTINCT FROM g.ipp THEN 'ipp' ELSE 'tie_break' END AS decided_by
FROM r f JOIN r g ON f.canonical_ipp IS NOT DISTINCT FROM g.canonical_ipp AND f.rn = 1 AND g.rn = 2"""

TOP_BLOCKING_KEYS_SQL = f"""WITH {survivors_cte()}
SELECT coalesce(strftime(birth_date, '%Y-%m-%d'), '') || '|' || coalesce(family_name[1:3], '') AS block_key,
       CAST(count(*) AS DOUBLE) AS rows_est
FROM s GROUP BY 1 ORDER BY rows_est DESC, block_key ASC LIMIT 20"""


def _grams_sql(x: str) -> str:
    return (f"CASE WHEN length({x}) < 3 THEN [{x}] ELSE "
            f"list_distinct(list_transform(range(1, length({x}) - 1), lambda i: substring({x}, i, 3))) END")


SIMILAR_NAMES_SQL = f"""WITH {survivors_cte()},
g AS (SELECT canonical_ipp, birth_date, family_name, {_grams_sql('family_name')} AS grams FROM s
      WHERE canonical_ipp IS NOT NULL AND birth_date IS NOT NULL AND family_name IS NOT NULL),
pairs AS (SELECT a.canonical_ipp AS canonical_a, b.canonical_ipp AS canonical_b,
             len(list_intersect(a.grams, b.grams)) AS i, len(list_distinct(list_concat(a.grams, b.grams))) AS u
      FROM g a JOIN g b ON a.birth_date = b.birth_date AND a.canonical_ipp < b.canonical_ipp AND a.family_name <> b.family_name)
SELECT canonical_a, canonical_b, CAST(i AS DOUBLE) / u AS similarity FROM pairs WHERE i * 10 >= 6 * u"""
