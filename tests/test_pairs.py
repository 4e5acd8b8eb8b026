"""Pair-producing operators against brute force on rows built here."""

import datetime as dt
import itertools
import random


from unifold.operators.similarity import similar_pairs
from unifold.plans.patient_jobs import duplicate_candidates_from


def grams(s):
    return {s} if len(s) < 3 else {s[i:i + 3] for i in range(len(s) - 2)}


def test_similar_pairs_are_exact(spark):
    rnd = random.Random(11)
    stems = ["MARTIN", "MARTINS", "MARTINEZ", "BERNARD", "BERNARDI", "LE", "LEA", "DUBOIS", "DUBOS", "X"]
    rows = [(f"id{i:03d}", rnd.choice(["d1", "d2"]), rnd.choice(stems)) for i in range(80)]
    df = spark.createDataFrame(rows, "id string, block string, text string")
    got = {(r.id_a, r.id_b): r.similarity for r in similar_pairs(df, "id", "block", "text", 0.6).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(rows), 2):
        if a[1] != b[1] or a[2] == b[2]:
            continue
        ga, gb = grams(a[2]), grams(b[2])
        sim = len(ga & gb) / len(ga | gb)
        if sim >= 0.6:
            want[(a[0], b[0])] = sim
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12


def test_duplicate_candidates_match_brute_force(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(60):
        rows.append((
            f"p{i:02d}",
            rnd.choice(["MARTIN", "PETIT", None]),
            [rnd.choice(["Jean", "Anne"])] if rnd.random() < 0.8 else None,
            rnd.choice([dt.date(1990, 1, 1), dt.date(1991, 1, 1), None]),
            rnd.choice(["male", "female", "unknown"]),
        ))
    df = spark.createDataFrame(rows, "canonical_ipp string, family_name string, given_names array<string>, birth_date date, gender string")
    got = {(r.canonical_a, r.canonical_b): (r.same_family, r.same_first_given) for r in duplicate_candidates_from(df).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(rows), 2):
        if a[3] is None or a[3] != b[3] or a[4] == "unknown" or a[4] != b[4]:
            continue
        fam = a[1] is not None and a[1] == b[1]
        first = bool(a[2]) and bool(b[2]) and a[2][0] == b[2][0]
        if fam or first:
            want[(a[0], b[0])] = (fam, first)
    assert got == want
