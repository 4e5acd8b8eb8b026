"""Streaming jobs over the landed feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from unifold.operators.identity import crosswalk, rekey
from unifold.plans.incremental import documents_for, touched_ids, upsert_documents, write_version
from unifold.plans.ingest_jobs import ingest_drops, read_raw_records
from unifold.plans.opposition_jobs import LATE_AFTER_DAYS
from unifold.plans.settings import DocumentSettings
from unifold.functions.codes import recode_opposition
from unifold.functions.dates import parse_mixed_date
from unifold.session import cut_lineage, scratch_path
from unifold.sources.tables import CSV_DROPS, FEED_TABLES, OPPOSITION, REGISTRY, Feeds, read_table
from unifold.streaming.sources import BATCH_BYTES, run_to_completion, table_stream
from unifold.streaming.tables import current_table, previous_version, upsert_batch


# --------------------------------------------------------------------------- raw file ingestion


def ingest_file_stream(drops: DataFrame, table_root: str, checkpoint: str) -> None:
    """Append the records of every arriving CSV file to the raw feed tables, each file once."""
    writer = drops.writeStream.foreachBatch(lambda batch, _id: ingest_drops(batch, table_root))
    run_to_completion(writer, checkpoint)


def feed_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the received CSV files into the raw feed tables; a restart adds nothing twice."""
    table_root, checkpoint = scratch_path(spark, "raw_stream"), scratch_path(spark, "raw_stream_ckpt")
    for _ in range(2):
        ingest_file_stream(table_stream(spark, root, CSV_DROPS, max_bytes=BATCH_BYTES), table_root, checkpoint)
    return read_raw_records(spark, table_root)


# --------------------------------------------------------------------------- research opposition


def status_choice() -> F.Column:
    """max_by ordering equivalent to the status preference (known, latest date, opting out)."""
    return F.struct(
        F.col("research_opposition").isNotNull(),
        F.col("collection_date").isNotNull(),
        F.col("collection_date"),
        F.coalesce(F.col("research_opposition"), F.lit(False)),
    )


def opposition_status_stream(answers: DataFrame, xwalk: DataFrame, table_root: str, checkpoint: str) -> None:
    """Keep each canonical id's research answer current as answers arrive.

    The per-id choice is a stateful streaming ``max_by`` aggregate, so state holds
    one row per id; each micro-batch upserts the ids it changed into the table.
    """
    keyed = rekey(answers, xwalk).select(
        "canonical_ipp",
        recode_opposition("opposition").alias("research_opposition"),
        parse_mixed_date("date_recueil").alias("collection_date"),
    )
    best = keyed.groupBy("canonical_ipp").agg(
        F.max_by(F.struct("research_opposition", "collection_date"), status_choice()).alias("s")
    ).select("canonical_ipp", "s.research_opposition", "s.collection_date")
    writer = best.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: upsert_batch(batch, batch_id, table_root, ["canonical_ipp"])
    )
    run_to_completion(writer, checkpoint)


def stream_opposition_status(spark: SparkSession, root: str) -> DataFrame:
    """Opt-out status maintained by a stream over the answers, the registry as a static lookup."""
    table_root, checkpoint = scratch_path(spark, "status"), scratch_path(spark, "status_ckpt")
    xwalk = crosswalk(read_table(spark, root, REGISTRY))
    opposition_status_stream(table_stream(spark, root, OPPOSITION, max_bytes=BATCH_BYTES), xwalk, table_root, checkpoint)
    return current_table(spark, table_root)


def daily_answer_counts_stream(answers: DataFrame, table_root: str, checkpoint: str, grace_days: int = LATE_AFTER_DAYS) -> None:
    """Count answers per collection day and answer, rejecting rows landed too late.

    Lateness is a property of each row (landed on or after midnight ``grace_days + 1``
    days after its collection day), so the filter is stateless and the result does
    not depend on arrival order. The count state holds one row per day and answer.
    """
    typed = answers.select(
        recode_opposition("opposition").alias("answer"),
        parse_mixed_date("date_recueil").alias("collection_date"),
        "loaded_at",
    )
    on_time = typed.filter(
        F.col("collection_date").isNotNull()
        & (F.col("loaded_at") < F.date_add(F.col("collection_date"), grace_days + 1).cast("timestamp_ntz"))
    )
    counts = on_time.groupBy("collection_date", "answer").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: upsert_batch(batch, batch_id, table_root, ["collection_date", "answer"])
    )
    run_to_completion(writer, checkpoint)


def opposition_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily answer counts maintained by a stream, answers more than 30 days late dropped."""
    table_root, checkpoint = scratch_path(spark, "daily"), scratch_path(spark, "daily_ckpt")
    daily_answer_counts_stream(table_stream(spark, root, OPPOSITION, max_bytes=BATCH_BYTES), table_root, checkpoint)
    return current_table(spark, table_root)


# --------------------------------------------------------------------------- documents


def _feed_union(streams: dict[str, DataFrame]) -> DataFrame:
    tagged = [df.withColumn("source_table", F.lit(name)) for name, df in streams.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


class DocumentStream:
    """Micro-batch maintenance of the documents table from the four feed streams.

    Each batch's rows are first stored in one raw table partitioned by feed and
    batch id (a replayed batch overwrites its own partitions, in a single write);
    the documents the batch touches are then rebuilt from the raw rows up to that
    batch and upserted into a new version of the documents table.
    """

    def __init__(self, spark: SparkSession, schemas: dict, raw_root: str, docs_root: str, settings: DocumentSettings):
        self.spark = spark
        self.schemas = schemas
        self.raw_root = raw_root
        self.docs_root = docs_root
        self.settings = settings
        columns: dict[str, StructField] = {}
        for schema in schemas.values():
            for field in schema.fields:
                columns.setdefault(field.name, field)
        self.raw_schema = StructType(
            list(columns.values()) + [StructField("source_table", StringType()), StructField("batch", LongType())]
        )

    def _raw(self, name: str) -> DataFrame:
        rows = self.spark.read.schema(self.raw_schema).parquet(self.raw_root)
        return rows.filter(F.col("source_table") == name).select(*self.schemas[name].fieldNames(), "batch")

    def _feeds(self, cond) -> Feeds:
        return Feeds(*[self._raw(name).filter(cond).drop("batch") for name in FEED_TABLES])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # stored spread out, so that every later read of the raw rows runs on all cores
        rows = batch.select(*[F.col(f.name) for f in self.raw_schema.fields if f.name != "batch"])
        (
            rows.withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_table", "batch")
            .parquet(self.raw_root)
        )
        upto = self._feeds(F.col("batch") <= batch_id)
        before = crosswalk(self._feeds(F.col("batch") < batch_id).registry)
        after = crosswalk(upto.registry)
        touched = cut_lineage(touched_ids(self._feeds(F.col("batch") == batch_id), before, after))
        fresh = documents_for(upto, after, touched, self.settings)
        prev = previous_version(self.spark, self.docs_root, batch_id, fresh.schema)
        write_version(upsert_documents(prev, fresh, touched), self.docs_root, batch_id)


def document_stream(
    spark: SparkSession,
    streams: dict[str, DataFrame],
    raw_root: str,
    docs_root: str,
    checkpoint: str,
    settings: DocumentSettings = DocumentSettings(),
) -> None:
    """Run the documents stream until the feed streams have no more data."""
    schemas = {name: df.schema for name, df in streams.items()}
    job = DocumentStream(spark, schemas, raw_root, docs_root, settings)
    writer = _feed_union(streams).writeStream.foreachBatch(job.apply)
    run_to_completion(writer, checkpoint)


def stream_consolidate_patients(spark: SparkSession, root: str, settings: DocumentSettings = DocumentSettings()) -> DataFrame:
    """Patient documents maintained by a stream over the four feeds."""
    raw_root, docs_root = scratch_path(spark, "stream_raw"), scratch_path(spark, "stream_docs")
    checkpoint = scratch_path(spark, "stream_docs_ckpt")
    streams = {name: table_stream(spark, root, name, max_bytes=BATCH_BYTES) for name in FEED_TABLES}
    document_stream(spark, streams, raw_root, docs_root, checkpoint, settings)
    return current_table(spark, docs_root)
