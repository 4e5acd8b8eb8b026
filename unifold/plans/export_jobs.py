"""Publishing jobs: the whole export run, each sink, and the round-trip check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifold.plans.ingest_jobs import read_csv_feeds
from unifold.plans.patients import DOCUMENT_FIELDS, consolidate, nest_documents
from unifold.plans.settings import DocumentSettings
from unifold.session import scratch_path
from unifold.sources.sinks import JSONL_DIR, PARQUET_DIR, SAMPLE_DIR, publish, read_lines, write_jsonl, write_parquet, write_sample
from unifold.sources.tables import Feeds, read_feeds


def export_patients(spark: SparkSession, feeds_root: str, output_root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """The whole batch job: consolidate, publish the three outputs, return the document count.

    The count is read from the written Parquet, so it describes what was published.
    """
    written = publish_feeds(read_feeds(spark, feeds_root), output_root, settings)
    return written.agg(F.count(F.lit(1)).cast("long").alias("patients"))


def publish_feeds(feeds: Feeds, output_root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """Consolidate any feeds, publish the three outputs and return the published documents."""
    publish(nest_documents(consolidate(feeds, settings)), output_root)
    return feeds.patients.sparkSession.read.parquet(f"{output_root}/{PARQUET_DIR}")


def export_csv_patients(spark: SparkSession, csv_root: str, output_root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """Publish documents straight from received CSV files, in one folder ``feed=<name>`` per feed."""
    return publish_feeds(read_csv_feeds(spark, csv_root), output_root, settings).select("canonical_ipp", "patient_json")


def patient_export_run(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """Export run into a fresh folder under the shared checkpoint folder."""
    return export_patients(spark, root, scratch_path(spark, "export"), settings)


def publish_outputs(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """Publish the documents and return what each output holds when read back."""
    out = scratch_path(spark, "publish")
    docs = consolidate(read_feeds(spark, root), settings)
    publish(nest_documents(docs), out)
    parts = [
        read_lines(spark, f"{out}/{JSONL_DIR}").select(F.lit("jsonl").alias("output"), F.col("value").alias("patient_json")),
        spark.read.parquet(f"{out}/{PARQUET_DIR}").select(F.lit("parquet").alias("output"), "patient_json"),
        read_lines(spark, f"{out}/{SAMPLE_DIR}").select(F.lit("sample").alias("output"), F.col("value").alias("patient_json")),
    ]
    return reduce(DataFrame.unionByName, parts)


def jsonl_sink(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """Write the documents' JSON as a JSON Lines folder and read the lines back."""
    path = f"{scratch_path(spark, 'jsonl')}/{JSONL_DIR}"
    docs = consolidate(read_feeds(spark, root), settings)
    write_jsonl(docs, path)
    return read_lines(spark, path)


def parquet_sink(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """Write the documents, nested columns included, as Parquet and read them back."""
    path = f"{scratch_path(spark, 'parquet')}/{PARQUET_DIR}"
    write_parquet(consolidate(read_feeds(spark, root), settings), path)
    return spark.read.parquet(path)


def sample_sink(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """Write the five first documents as one JSON Lines file and read it back."""
    path = f"{scratch_path(spark, 'sample')}/{SAMPLE_DIR}"
    write_sample(consolidate(read_feeds(spark, root), settings), path)
    return read_lines(spark, path)


def roundtrip_issues(spark: SparkSession, output_root: str) -> DataFrame:
    """Ids whose JSON Lines document and Parquet document disagree, or exist in one output only.

    Each JSON line is parsed back with the Parquet ``patient`` type and keyed by
    its ``id``; keys (null included) are matched with a null-safe full outer join.
    """
    parquet = spark.read.parquet(f"{output_root}/{PARQUET_DIR}")
    patient_type = parquet.schema["patient"].dataType
    jsonl = read_lines(spark, f"{output_root}/{JSONL_DIR}").select(
        F.from_json("value", patient_type).alias("doc")
    ).select(F.col("doc.id").alias("k"), F.col("doc").alias("from_jsonl"))
    stored = parquet.select(F.col("patient.id").alias("k"), F.col("patient").alias("from_parquet"))
    both = jsonl.alias("j").join(stored.alias("p"), F.col("j.k").eqNullSafe(F.col("p.k")), "full_outer")
    in_j = F.col("j.from_jsonl").isNotNull()
    in_p = F.col("p.from_parquet").isNotNull()
    issue = (
        F.when(~in_j, "missing_in_jsonl")
        .when(~in_p, "missing_in_parquet")
        .when(~F.to_json("j.from_jsonl").eqNullSafe(F.to_json("p.from_parquet")), "differs")
    )
    return both.select(
        F.coalesce(F.col("j.k"), F.col("p.k")).alias("canonical_ipp"), issue.alias("issue")
    ).filter(F.col("issue").isNotNull())


def jsonl_roundtrip_check(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """Export, then check that the JSON Lines and Parquet outputs hold the same documents."""
    out = scratch_path(spark, "export")
    export_patients(spark, root, out, settings).collect()
    return roundtrip_issues(spark, out)


DOCUMENT_COLUMNS = ("canonical_ipp",) + DOCUMENT_FIELDS + ("patient_json",)
