"""Finding the known patients that newly received records belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifold.operators.identity import crosswalk
from unifold.plans.ingest_jobs import FEED_COLUMNS, parse_drops
from unifold.plans.patients import clean_patients, survivor_records
from unifold.sources.tables import CSV_DROPS, PATIENTS, REGISTRY, read_table

TRAITS = ("birth_date", "gender", "family_name", "first_given")


def _with_first_given(clean: DataFrame) -> DataFrame:
    return clean.withColumn("first_given", F.try_element_at("given_names", F.lit(1)))


def probable_patients(people: DataFrame, known: DataFrame) -> DataFrame:
    """Each distinct combination of ``TRAITS`` in ``people`` with the known patients it may be.

    They share the birth date, a known gender, and the family name or the first given name.
    """
    asked = people.select(*TRAITS).filter("birth_date IS NOT NULL AND gender <> 'unknown'").distinct()
    held = known.select(*TRAITS, F.col("canonical_ipp").alias("candidate"))

    def sharing(name: str) -> DataFrame:
        return asked.join(held.select("birth_date", "gender", name, "candidate"), ["birth_date", "gender", name]).select(*TRAITS, "candidate")

    both = sharing("family_name").unionByName(sharing("first_given"))
    return both.groupBy(*TRAITS).agg(F.sort_array(F.collect_set("candidate")).alias("probable"))


def match_records(records: DataFrame, survivors: DataFrame) -> DataFrame:
    """Per cleaned record: its known patient, the probable ones, or none.

    Records that repeat the same traits are looked up once.
    """
    known = _with_first_given(survivors.filter("canonical_ipp IS NOT NULL"))
    found = _with_first_given(records).join(known.select("canonical_ipp", F.lit(True).alias("known")), "canonical_ipp", "left")
    probable = probable_patients(found.filter("known IS NULL"), known).alias("p")
    same = F.col("r.known").isNull()
    for trait in TRAITS:
        same &= F.col(f"r.{trait}").eqNullSafe(F.col(f"p.{trait}"))
    outcome = F.when(F.col("known"), "known").when(F.col("probable").isNotNull(), "probable").otherwise("unmatched")
    candidates = F.when(F.col("known"), F.array("canonical_ipp")).otherwise(F.coalesce("probable", F.array().cast("array<string>")))
    return found.alias("r").join(probable, same, "left").select("drop_id", "record_no", outcome.alias("outcome"), candidates.alias("candidates"))


def incoming_patient_matching(spark: SparkSession, root: str) -> DataFrame:
    """Match every patient record in the received CSV files against the known patients."""
    xwalk = crosswalk(read_table(spark, root, REGISTRY))
    records = parse_drops(read_table(spark, root, CSV_DROPS).filter(F.col("feed") == "patients"))
    columns = [F.try_element_at("fields", F.lit(name)).alias(name) for name in FEED_COLUMNS["patients"]]
    received = clean_patients(records.select("drop_id", "record_no", *columns), xwalk, carried=("drop_id", "record_no"))
    return match_records(received, survivor_records(clean_patients(read_table(spark, root, PATIENTS), xwalk)))
