"""Jobs without reference SQL, checked against exact or brute-force answers on the odd tables."""

import datetime as dt
import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from unifold.operators.identity import crosswalk, rekey
from unifold.plans import identity_jobs, linkage_jobs, patient_jobs
from unifold.sources.tables import read_feeds, read_table


def test_monthly_distinct_estimate_within_five_percent(spark, odd):
    feeds = read_feeds(spark, odd)
    keyed = rekey(feeds.patients, crosswalk(feeds.registry)).filter("canonical_ipp is not null")
    exact = {
        r.m: r.n
        for r in keyed.groupBy(F.trunc(F.to_date("loaded_at"), "month").alias("m"))
        .agg(F.countDistinct("canonical_ipp").alias("n")).collect()
    }
    est = {r.load_month: r.patients_est for r in patient_jobs.distinct_patients_monthly(spark, odd).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_top_blocking_keys_are_the_largest(spark, odd):
    surv = patient_jobs.survivors(spark, odd).collect()
    counts = Counter(
        f"{r.birth_date.isoformat() if r.birth_date else ''}|{(r.family_name or '')[:3]}" for r in surv
    )
    got = {r.block_key: r.rows_est for r in patient_jobs.top_blocking_keys(spark, odd).collect()}
    assert len(got) == min(20, len(counts))
    twentieth = sorted(counts.values(), reverse=True)[len(got) - 1]
    for key, est in got.items():
        assert est == counts[key]
        assert counts[key] >= twentieth


def test_similar_names_on_real_rows(spark, odd):
    surv = [r for r in patient_jobs.survivors(spark, odd).collect()
            if r.canonical_ipp and r.birth_date and r.family_name]

    def grams(s):
        return {s} if len(s) < 3 else {s[i:i + 3] for i in range(len(s) - 2)}

    by_day = defaultdict(list)
    for r in surv:
        by_day[r.birth_date].append(r)
    want = set()
    for rows in by_day.values():
        for a in rows:
            for b in rows:
                if a.canonical_ipp < b.canonical_ipp and a.family_name != b.family_name:
                    ga, gb = grams(a.family_name), grams(b.family_name)
                    if len(ga & gb) / len(ga | gb) >= 0.6:
                        want.add((a.canonical_ipp, b.canonical_ipp))
    got = {(r.canonical_a, r.canonical_b) for r in patient_jobs.similar_name_pairs(spark, odd).collect()}
    assert got == want


def test_multi_hop_on_real_registry(spark, odd):
    xw = {r.ipp: r.canonical_ipp for r in identity_jobs.id_crosswalk(spark, odd).collect() if r.ipp is not None}
    succ = {k: v for k, v in xw.items() if v != k}
    got = {r.ipp: (r.terminal_ipp, r.hops, r.in_cycle) for r in identity_jobs.multi_hop_resolution(spark, odd).collect()}
    assert set(got) == set(xw)
    for start in xw:
        seen, path, cur, hops = {start: 0}, [start], start, 0
        result = None
        while cur in succ:
            cur, hops = succ[cur], hops + 1
            if cur in seen:
                result = (min(path[seen[cur]:]), hops, True)
                break
            seen[cur] = len(path)
            path.append(cur)
        assert got[start] == (result or (cur, hops, False))


def test_match_model_tells_held_out_pairs_apart(spark):
    """Made-up people, each recorded twice; their neighbours share the birth date but not the names."""
    people, pairs = [], []
    for k in range(80):
        name, day = "".join(chr(65 + (k * step) % 26) for step in (1, 3, 7, 11)), dt.date(1950 + k // 2, 5, 17)
        people += [(f"a{k:02}", name, None, [name[::-1]], day, "female"), (f"b{k:02}", name, None, [name[::-1]], day, "female")]
        pairs += [(f"a{k:02}", f"b{k:02}", True), (f"a{k:02}", f"b{k ^ 1:02}", False)]
    surv = spark.createDataFrame(
        people, "canonical_ipp string, family_name string, usual_name string, given_names array<string>, birth_date date, gender string"
    )
    labels = spark.createDataFrame(pairs, "canonical_a string, canonical_b string, is_match boolean")
    data = linkage_jobs.comparison_features(labels, surv).withColumn("label", F.col("is_match").cast("double"))
    held_out = F.substring("canonical_a", 3, 1).isin("0", "5")
    scored = linkage_jobs.train_match_model(data.filter(~held_out)).transform(data.filter(held_out)).select("label", "prediction").collect()
    assert Counter(r.label for r in scored) == {0.0: 16, 1.0: 16}
    assert all(r.label == r.prediction for r in scored)


def test_no_patients_count_as_zero(spark, odd, monkeypatch):
    monkeypatch.setattr(patient_jobs, "read_table", lambda *args: read_table(*args).limit(0))
    assert [row.patients for row in patient_jobs.count_patients(spark, odd).collect()] == [0]
