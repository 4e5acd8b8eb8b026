"""All stages of the corpus pipeline, one after the other, on a small invented table."""

import numpy as np

import corpus_pipeline


def test_pipeline_packs_one_of_each_group(spark, tmp_path):
    # made-up sentences of invented words; the documents 3 and 4 are copies of 1, and 5 is too short
    words = ["mira", "tolen", "vask", "hibu", "dorrel", "senka", "plim", "oruda", "kest", "wanil", "jofra", "ulmet"]
    prose = lambda seed: " ".join(" ".join(np.random.default_rng([seed, k]).choice(words, 9)).capitalize() + "." for k in range(12))
    rows = [(1, prose(1)), (2, prose(2)), (3, prose(1)), (4, prose(1) + " Kest."), (5, "Kest."), (6, None)]
    docs = spark.createDataFrame([(doc, text, "en", "web", len(text or "")) for doc, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    placed = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    assert {r.doc_id for r in placed} == {1, 2}
    assert all(r.offset + r.length <= 1024 and len(r.ids) == r.length for r in placed)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").isEmpty()
