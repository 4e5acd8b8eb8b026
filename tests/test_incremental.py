"""Incremental upserts, dated history and streams against full rebuilds."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from unifold.plans.incremental import latest_version
from unifold.plans.opposition_jobs import current_opposition
from unifold.sources.tables import FEED_TABLES, OPPOSITION, REGISTRY, ntz_literal, read_table
from unifold.streaming import jobs
from unifold.streaming.jobs import opposition_status_stream
from unifold.streaming.sources import table_stream
from unifold.streaming.tables import current_table
from unifold.operators.identity import crosswalk


def pairs(df):
    return sorted(((r.canonical_ipp or ""), r.patient_json) for r in df.select("canonical_ipp", "patient_json").collect())


def land_slices(spark, src, folder, name, cuts):
    df = read_table(spark, src, name)
    bounds = [None] + cuts + [None]
    for k in range(len(bounds) - 1):
        part = df
        if bounds[k] is not None:
            part = part.filter(F.col("loaded_at") >= ntz_literal(bounds[k]))
        if bounds[k + 1] is not None:
            part = part.filter(F.col("loaded_at") < ntz_literal(bounds[k + 1]))
        part.toPandas().to_parquet(f"{folder}/{name}_{k}.parquet", index=False, coerce_timestamps="us")


def test_status_stream_equals_batch(spark, odd):
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="status-")
    land_slices(spark, odd, landing, OPPOSITION, [dt.datetime(2024, 2, 1), dt.datetime(2024, 8, 1)])
    schema = read_table(spark, odd, OPPOSITION).schema
    xwalk = crosswalk(read_table(spark, odd, REGISTRY))
    for _ in range(2):
        opposition_status_stream(table_stream(spark, landing, OPPOSITION, schema, max_files=1), xwalk,
                                 f"{work}/table", f"{work}/ckpt")
    got = sorted(map(str, current_table(spark, f"{work}/table").select("canonical_ipp", "research_opposition", "collection_date").collect()))
    want = sorted(map(str, current_opposition(spark, odd).collect()))
    assert got == want


def test_daily_counts_stream_restart_equals_batch(spark, odd):
    from unifold.plans.opposition_jobs import answers_per_day
    from unifold.streaming.jobs import daily_answer_counts_stream

    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="daily-")
    land_slices(spark, odd, landing, OPPOSITION, [dt.datetime(2024, 1, 10), dt.datetime(2024, 6, 1), dt.datetime(2025, 3, 1)])
    schema = read_table(spark, odd, OPPOSITION).schema
    for _ in range(2):
        daily_answer_counts_stream(table_stream(spark, landing, OPPOSITION, schema, max_files=1), f"{work}/table", f"{work}/ckpt")
    got = sorted(map(str, current_table(spark, f"{work}/table").select("collection_date", "answer", "n").collect()))
    want = sorted(map(str, answers_per_day(read_table(spark, odd, OPPOSITION)).collect()))
    assert got == want


@pytest.mark.parametrize("query, table", [("opposition_daily_counts", "daily"), ("stream_opposition_status", "status"), ("stream_consolidate_patients", "stream_docs")])
def test_small_files_share_a_batch(spark, odd, monkeypatch, query, table):
    landing = tempfile.mkdtemp(prefix="landing-")
    for name in FEED_TABLES:
        read_table(spark, odd, name).repartition(3).write.parquet(f"{landing}/{name}.parquet")
    monkeypatch.setattr(jobs, "scratch_path", lambda _spark, name: f"{landing}/work/{name}")
    assert getattr(jobs, query)(spark, landing).count() > 0
    assert latest_version(spark, f"{landing}/work/{table}") == 0
