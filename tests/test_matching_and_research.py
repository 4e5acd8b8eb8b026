"""Matching received records, the research extract, size limits and id changes, on made-up rows."""

import datetime as dt
import hashlib

from unifold.plans.document_jobs import over_size
from unifold.plans.identity_jobs import crosswalk_changes
from unifold.plans.matching_jobs import match_records
from unifold.plans.research_jobs import write_research_extract

PERSON = "canonical_ipp string, family_name string, given_names array<string>, birth_date date, gender string"
DAY, OTHER_DAY = dt.date(1971, 3, 9), dt.date(1980, 1, 1)


def test_records_find_their_patients(spark):
    survivors = spark.createDataFrame([
        ("81", "ORVAL", ["LISE"], DAY, "female"),
        ("82", "ORVAL", ["MARA"], DAY, "female"),
        ("83", "TESSON", ["LISE"], DAY, "female"),
        ("84", "ORVAL", ["LISE"], DAY, "male"),
        ("85", None, None, DAY, "unknown"),
        (None, "ORVAL", ["LISE"], DAY, "female"),
    ], PERSON)
    records = spark.createDataFrame([
        (1, 1, "81", "ORVAL", ["LISE"], DAY, "female"),
        (1, 2, None, "ORVAL", ["LISE"], DAY, "female"),
        (1, 3, None, "ORVAL", ["LISE"], DAY, "female"),
        (2, 1, "99", None, ["LISE"], DAY, "female"),
        (2, 2, "98", "ORVAL", None, OTHER_DAY, "female"),
        (2, 3, None, "ORVAL", ["LISE"], DAY, "unknown"),
        (2, 4, None, None, None, None, None),
    ], "drop_id long, record_no int, " + PERSON)
    found = {(r.drop_id, r.record_no): (r.outcome, r.candidates) for r in match_records(records, survivors).collect()}
    assert found == {
        (1, 1): ("known", ["81"]),
        (1, 2): ("probable", ["81", "82", "83"]),
        (1, 3): ("probable", ["81", "82", "83"]),
        (2, 1): ("probable", ["81", "83"]),
        (2, 2): ("unmatched", []),
        (2, 3): ("unmatched", []),
        (2, 4): ("unmatched", []),
    }


def test_extract_withholds_rare_traits_and_replaces_the_earlier_one(spark, tmp_path):
    home = [("home", "44100", ("2020-01-01",)), ("home", "35000", ("2022-01-01",)), ("old", "75001", ("2023-01-01",))]
    answer = [(False,)]
    docs = spark.createDataFrame([
        ("81", True, None, "female", "1971-03-09", home, None),
        ("82", True, None, "female", "1979-12-31", home[1:], answer),
        ("83", True, None, "female", "1980-01-01", home, None),
        ("84", True, None, "male", None, None, None),
        ("85", True, None, "male", None, home[2:], None),
        ("86", True, "2024-01-01", "male", None, None, None),
        ("87", True, None, "male", None, None, [(True,)]),
        ("88", False, None, "male", None, None, None),
        (None, True, None, "male", None, None, None),
    ], "canonical_ipp string, active boolean, deceasedDateTime string, gender string, birthDate string, "
       "address array<struct<use:string,postalCode:string,period:struct<start:string>>>, extension array<struct<valueBoolean:boolean>>")

    def written(k):
        return {tuple(r) for r in write_research_extract(docs, f"{tmp_path}/extract", "s", k).collect()}

    def name(ipp):
        return hashlib.sha256(f"s{ipp}".encode()).hexdigest()

    common = {(name("81"), "female", 1970, "35"), (name("82"), "female", 1970, "35"), (name("84"), "male", None, None), (name("85"), "male", None, None)}
    assert written(1) == common | {(name("83"), "female", 1980, "35")}
    assert written(2) == common
    assert written(3) == set()


def test_only_documents_over_a_limit_are_listed(spark):
    docs = spark.createDataFrame([("81", "é" * 5, [1]), ("82", "e" * 9, [1, 2]), ("83", "e", [1, 2, 3]), (None, "e" * 11, None)],
                                 "canonical_ipp string, patient_json string, address array<int>")
    rows = {tuple(r) for r in over_size(docs, 9, 2).collect()}
    assert rows == {("81", 10, 1, True, False), ("83", 1, 3, False, True), (None, 11, 0, True, False)}


def test_changed_ids_turn_the_old_mapping_into_the_new(spark):
    schema = "ipp string, canonical_ipp string"
    old = spark.createDataFrame([("71", "71"), ("72", "82"), ("73", "83"), (None, None)], schema)
    new = spark.createDataFrame([("71", "81"), ("72", "72"), ("73", "83"), ("74", "84"), ("75", "75"), (None, None)], schema)
    assert {tuple(r) for r in crosswalk_changes(old, new).collect()} == {("71", "71", "81"), ("72", "82", "72"), ("74", "74", "84")}
