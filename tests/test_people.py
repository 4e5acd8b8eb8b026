"""Grouping and judging of look-alike records, against plain Python on small invented people."""

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from unifold.operators import periods
from unifold.operators.neighbours import neighbours
from unifold.plans import linkage_jobs, people_jobs
from unifold.plans.people_jobs import FIELDS, agreement_levels, expected_weights, people_from_evidence

RECORDS = "canonical_ipp string, family_name string, usual_name string, given_names array<string>, birth_date date, gender string"


def invented_people(spark, n=150):
    random = np.random.default_rng(8)
    day = [None, dt.date(1980, 1, 1), dt.date(1990, 2, 2)]
    rows = [
        (f"{k:04d}", [None, "MARTIN", "DUBOIS"][random.choice(3, p=[0.1, 0.6, 0.3])], None, [None, [], ["Léa"], ["Max", "Léa"]][random.choice(4, p=[0.05, 0.05, 0.5, 0.4])],
         day[random.choice(3, p=[0.1, 0.6, 0.3])], ["male", "female", "unknown"][random.choice(3, p=[0.5, 0.4, 0.1])])
        for k in range(n)
    ]
    pairs = sorted({tuple(sorted(random.choice(n, 2, replace=False))) for _ in range(90)})
    labels = [(f"{a:04d}", f"{b:04d}", bool(random.random() < 0.5)) for a, b in pairs] + [("0000", "gone", True)]
    return rows, spark.createDataFrame(rows, RECORDS), labels, spark.createDataFrame(labels, "canonical_a string, canonical_b string, is_match boolean")


def test_no_single_change_improves_the_groups(spark):
    rows, records, labels, labelled = invented_people(spark)
    decided = {(a, b): 2 if match else -3 for a, b, match in labels}
    kinds = {row[0]: (row[4], row[5], row[1], (row[3] or [None])[0]) for row in rows}

    def value(a, b):
        one, other = kinds[a], kinds[b]
        if (min(a, b), max(a, b)) in decided:
            return decided[min(a, b), max(a, b)]
        if one[:2] != other[:2] or None in one[:2] or one[1] == "unknown":
            return -3
        return {0: -3, 1: -1, 2: 1}[sum(x == y and x is not None for x, y in zip(one[2:], other[2:]))]

    found = people_from_evidence(records, labelled).collect()
    groups = defaultdict(list)
    for row in found:
        groups[row.person_ipp].append(row.canonical_ipp)
    assert sorted(row.canonical_ipp for row in found) == sorted(kinds)
    assert all(person == min(own) for person, own in groups.items())
    assert all(row.group_size == len(groups[row.person_ipp]) for row in found)
    worth = {(a, g): sum(value(a, x) for x in own if x != a) for a in kinds for g, own in groups.items()}
    for row in found:
        assert worth[row.canonical_ipp, row.person_ipp] >= max(0, *(worth[row.canonical_ipp, g] for g in groups if g != row.person_ipp))
    for one, other in itertools.combinations(groups, 2):
        assert sum(worth[a, other] for a in groups[one]) <= 0
    assert people_from_evidence(records.limit(0), labelled.limit(0)).isEmpty()


def test_neighbours_cross_every_border(spark):
    random = np.random.default_rng(1)
    rows = [(f"{k:05d}", None if k % 7 == 0 else f"n{random.integers(0, 40)}") for k in range(2503)]
    places = sorted(rows, key=lambda row: (row[1] is not None, row[1] or "", row[0]))
    wanted = {(places[i][0], places[j][0], j - i) for i in range(len(places)) for j in range(i + 1, min(i + 6, len(places)))}
    found = neighbours(spark.createDataFrame(rows, "id string, name string").repartition(5), "id", ["name", "id"], 5).collect()
    assert len(found) == 5 * 2503 - 15 and {tuple(row) for row in found} == wanted


def test_weights_tell_one_person_from_two():
    random = np.random.default_rng(2)
    one = random.random(4000) < 0.4
    levels = {field: np.where(random.random(4000) < np.where(one, 0.9, 0.3), "same", np.where(random.random(4000) < 0.2, "missing", "other")) for field in FIELDS}
    patterns = pd.DataFrame(levels).value_counts(sort=False).rename("n").reset_index()
    weights, share = expected_weights(patterns)
    assert abs(share - 0.4) < 0.05
    learned = weights.set_index(["field", "level"])
    for field in FIELDS:
        assert abs(learned.one_person[field, "same"] - 0.9) < 0.05 and learned.weight[field, "other"] < 0 < learned.weight[field, "same"]


def test_agreement_levels(spark):
    born = dt.date(1980, 3, 8)
    people = [
        ("a", "MARTIN", None, ["Léa", "Max"], born, "female"), ("b", "MARTIM", None, ["Max", "Léa", "Léa"], dt.date(1980, 8, 3), "male"),
        ("c", "DUBOIS", "MARTIN", ["Léa"], born, "unknown"), ("d", None, None, None, None, "female"), ("e", "PETITJEAN", None, ["Max", "Zoé"], dt.date(1999, 12, 31), "female"),
    ]
    pairs = spark.createDataFrame([("a", x) for x in "bcde"] + [("a", "gone")], "canonical_a string, canonical_b string")
    found = {row.canonical_b: tuple(row)[2:] for row in agreement_levels(pairs, spark.createDataFrame(people, RECORDS)).collect()}
    assert found == {
        "b": ("near", "same", "near", "other"), "c": ("renamed", "part", "same", "missing"),
        "d": ("missing", "missing", "missing", "same"), "e": ("other", "shared", "other", "same"),
    }


def test_decisions_do_not_change_unsupervised_weights(spark, odd, monkeypatch):
    def scores():
        return sorted(map(tuple, people_jobs.match_weights_unsupervised(spark, odd).collect()))

    first, read = scores(), people_jobs.read_people

    def swapped(*args):
        people = read(*args)
        reviews = people.reviews.selectExpr("pair_id", "ipp_b ipp_a", "ipp_a ipp_b", "'unsure' decision", "reviewer", "reviewed_at")
        return people_jobs.People(people.records, reviews, people.crosswalk)

    monkeypatch.setattr(people_jobs, "read_people", swapped)
    assert first and first == scores() and all(a < b and 0 <= p <= 1 for a, b, p in first)


def test_model_beats_the_rule_on_held_out_reviews(spark, data_root):
    row = people_jobs.match_model_evaluation(spark, f"{data_root}/sf0.01").first()
    right = {judge: row[f"{judge}_true_pos"] + row.labelled - row.matches - row[f"{judge}_false_pos"] for judge in ("rule", "model")}
    assert right["model"] > max(right["rule"], row.matches, row.labelled - row.matches)
    assert row.model_recall == row.model_true_pos / row.matches


def test_match_model_trains_on_a_stored_table(spark, small):
    training, survivors = linkage_jobs._training_set(spark, small)
    for table in (training, survivors):
        assert table.inputFiles() and not any("patient_records" in file for file in table.inputFiles())


def test_people_are_cleaned_once(spark, small):
    records = people_jobs.read_people(spark, small).records
    assert records.inputFiles() and not any("_records" in file for file in records.inputFiles())


def test_few_and_many_entries_give_the_same_address(spark, monkeypatch):
    days = spark.sql("select string(id % 3) as who, date_add(date'2020-01-01', int(id * 5)) as day from range(60)")
    entries = spark.sql("""select string(id % 2) as who, string(id % 4) as line, id,
      if(id % 7 = 0, null, date_add(date'2020-01-01', int(id * 11 % 200))) as since,
      if(id % 5 = 0, null, date_add(date'2020-01-01', int(id * 17 % 300))) as until from range(40)""")

    def found(paired):
        monkeypatch.setattr(periods, "PAIRED", paired)
        rows = periods.in_force(days, entries, "who", "day", "since", "until", ["line"], F.struct("id")).collect()
        return sorted((row.who, row.day, row.value and row.value.id) for row in rows)

    few = found(100)
    assert len(few) == 60 and few == found(0)


def test_parts_searched_together_stay_apart(spark, monkeypatch):
    _, records, _, labels = invented_people(spark)

    def found(nodes):
        monkeypatch.setattr(people_jobs, "SEARCHED", nodes)
        return sorted(map(tuple, people_from_evidence(records, labels).collect()))

    assert found(1) == found(1000)
