"""CSV parsing, sinks and the publish round trip."""

import csv
import io
import os
import tempfile
from unifold.sources.delimited import parse_csv_texts, read_delimited
from unifold.sources.sinks import read_lines, write_jsonl, write_sample

# made-up feed files with the awkward shapes a landing zone receives
BODIES = [
    (1, "adresses", '﻿ipp,ligne_adresse,code_postal\r\n1,"2, rue ""Haute""",75001\r\n\r\n2,"multi\nline",\r\n3\r\n4,a,b,c,d\r\n'),
    (2, "patients", 'ipp,nom_naissance,\n5, spaced ,x\n6,"",\n'),
    (3, "opposition_recherche", "ipp,opposition\n"),
    (4, "identifiants_ipp", "ipp,statut,extra\n7,ACTIF,z\n"),
    (5, "opposition_recherche", 'a,b,c\n,2,3\n7,ab"cd,9\n,,\n"x""y"z,"",4\n'),
]


def python_records(body):
    body = body.lstrip("﻿")
    recs = list(csv.reader(io.StringIO(body, newline="")))
    header = [h if h != "" else f"_c{i}" for i, h in enumerate(recs[0])]
    out = []
    for rec in recs[1:]:
        if not rec:
            continue
        vals = [rec[i] if i < len(rec) else None for i in range(len(header))]
        out.append(dict(zip(header, [None if v == "" else v for v in vals])))
    return out


def drops(spark):
    return spark.createDataFrame(BODIES, "drop_id long, feed string, body string")


def test_parse_csv_texts_matches_python_csv(spark):
    got = {}
    for r in parse_csv_texts(drops(spark)).collect():
        got.setdefault(r.drop_id, []).append((r.record_no, dict(r.fields)))
    for drop_id, _, body in BODIES:
        want = python_records(body)
        mine = [f for _, f in sorted(got.get(drop_id, []))]
        assert mine == want, drop_id
    assert [n for n, _ in sorted(got[1])] == [1, 2, 3, 4]


def test_read_delimited_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    for drop_id, feed, body in BODIES[:1]:
        with open(os.path.join(folder, f"{drop_id}.csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    df = read_delimited(spark, folder)
    assert df.columns == ["ipp", "ligne_adresse", "code_postal"]
    rows = sorted(df.collect(), key=lambda r: r.ipp)
    assert rows[0].ligne_adresse == '2, rue "Haute"'
    assert rows[1].ligne_adresse == "multi\nline" and rows[1].code_postal is None
    assert rows[2].ligne_adresse is None
    assert len(rows) == 4


def test_sinks_overwrite_and_sample_is_one_file(spark):
    root = tempfile.mkdtemp(prefix="sinks-")
    docs = spark.createDataFrame([(f"{i:03d}", f'{{"id":"é{i}"}}') for i in range(12)] + [(None, "{}")],
                                 "canonical_ipp string, patient_json string")
    write_jsonl(docs, f"{root}/jsonl")
    write_jsonl(docs, f"{root}/jsonl")
    assert sorted(r.value for r in read_lines(spark, f"{root}/jsonl").collect()) == sorted(r.patient_json for r in docs.collect())
    write_sample(docs, f"{root}/sample")
    files = [f for f in os.listdir(f"{root}/sample") if f.startswith("part-")]
    assert len(files) == 1
    assert [r.value for r in read_lines(spark, f"{root}/sample").collect()] == ["{}", '{"id":"é0"}', '{"id":"é1"}', '{"id":"é2"}', '{"id":"é3"}']


def test_repeated_header_names_get_their_position(spark):
    files = spark.createDataFrame([(1, "x", "a,b,a\n1,2,3\n"), (2, "x", "a,b\n4,5\n")], "drop_id long, feed string, body string")
    found = {r.drop_id: dict(r.fields) for r in parse_csv_texts(files).collect()}
    assert found == {1: {"a": "1", "b": "2", "a_2": "3"}, 2: {"a": "4", "b": "5"}}


def test_documents_from_csv_files(spark, tmp_path):
    from unifold.plans.export_jobs import export_csv_patients

    # made-up people and answers; the last file lacks a column and is left out
    files = {
        "patients": ["prenoms,ipp,nom_naissance,nom_usuel,date_naissance,sexe,date_deces,date_fin_validite,\n\"[\"\"lior\"\"]\",61,Sandoval,,1988-12-01,F,,,\n",
                     "ipp,nom_naissance\n62,Lost\n"],
        "identifiants_ipp": ["ipp,statut,ipp_principal,date_modification\n51,DEPRECIE,61,2020-01-01\n"],
        "adresses": ["ipp,ligne_adresse,code_postal,ville,pays,type_adresse,date_debut,date_fin\n51,\"4, impasse Bleue\",29200,BREST,,,,\n"],
        "opposition_recherche": ["ipp,opposition,date_recueil\n51,non,2023-03-03\n"],
    }
    for feed, bodies in files.items():
        (tmp_path / "in" / f"feed={feed}").mkdir(parents=True)
        for k, body in enumerate(bodies):
            (tmp_path / "in" / f"feed={feed}" / f"{k}.csv").write_text(body, encoding="utf-8")
    for _ in range(2):
        (row,) = export_csv_patients(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert row.canonical_ipp == "61"
    assert '"family":"SANDOVAL","given":["Lior"]' in row.patient_json
    assert '"line":["4, impasse Bleue"],"city":"Brest"' in row.patient_json and '"valueBoolean":false' in row.patient_json


def test_round_trip_check_reports_each_difference(spark, tmp_path):
    from unifold.plans.export_jobs import JSONL_DIR, PARQUET_DIR, roundtrip_issues

    stored = [(("1", "male"),), (("2", "male"),), (("3", "male"),)]
    spark.createDataFrame(stored, "patient struct<id: string, gender: string>").write.parquet(f"{tmp_path}/{PARQUET_DIR}")
    lines = ['{"id":"1","gender":"male"}', '{"id":"2","gender":"female"}', '{"id":"4","gender":"male"}']
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{tmp_path}/{JSONL_DIR}")
    found = {r.canonical_ipp: r.issue for r in roundtrip_issues(spark, str(tmp_path)).collect()}
    assert found == {"2": "differs", "3": "missing_in_jsonl", "4": "missing_in_parquet"}
