"""The language model: base scores against a plain recount, scores as normalised and better on held-out text."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from unifold.llm import language_model
from unifold.llm.language_model import BilinearModel, scored_documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, score string, n long"


def tokens(text):
    return [*WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)})), None]


def base_scores(texts, held_out):
    counts = Counter(token for k, text in enumerate(texts) if not held_out(k) for token in tokens(text))
    divisor = counts.total() + 0.1 * (len(counts) + 1)
    for k, text in enumerate(texts):
        own = tokens(text)
        yield k, held_out(k), len(own), sum(t in counts for t in own), counts.total(), sum(math.log10((counts[t] + 0.1) / divisor) for t in own)


def test_scores(spark, monkeypatch):
    random = np.random.default_rng(4)
    # made-up texts of two "languages" whose words never mix, and odd rows
    texts = [" ".join(f"{'xy'[k % 2]}{w}" for w in random.geometric(0.03, 200)) for k in range(150)]
    texts += [None, "", " \n ", "É é A a a", "never-seen words-here", "x1 " * 3000, texts[0], texts[0]]
    monkeypatch.setattr(language_model, "COMMON", 100)
    docs = spark.createDataFrame([(k, text, "own", k) for k, text in enumerate(texts)], SCHEMA).repartition(3, "doc_id")
    found = sorted(scored_documents(docs, F.col("doc_id") % 5 == 0).collect())
    for row, wanted in zip(found, base_scores(texts, lambda k: k % 5 == 0), strict=True):
        assert tuple(row)[:5] == wanted[:5]
        assert math.isclose(row.base_score, wanted[5], rel_tol=1e-9)
        assert row.score < 0
    held = [row for row in found[:150] if row.held_out]
    assert sum(row.score for row in held) > sum(row.base_score for row in held) + 0.1 * sum(row.n_tokens for row in held)


def test_tables_without_rows_or_without_texts_to_learn_from(spark):
    docs = spark.createDataFrame([(None, "a b", "own", 1), (2, None, "own", 2)], SCHEMA)
    assert scored_documents(docs.limit(0), F.lit(True)).isEmpty()
    found = sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in scored_documents(docs, F.lit(True)).collect())
    assert found == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]


def test_probabilities_of_all_outcomes_add_up_to_one():
    n = 1 + language_model.WORDS + language_model.ENDINGS
    random = np.random.default_rng(2)
    model = BilinearModel(random.dirichlet(np.ones(n)))
    text = random.integers(0, n, 3000)
    whole, at = language_model.places(pa.array([text.astype("<u2").tobytes()]))
    for _ in range(5):
        model.learn(*language_model.around(whole, at), random)
    ends = np.array([[*text[:7], last] for last in range(n)]).astype("<u2")
    whole, at = language_model.places(pa.array([row.tobytes() for row in ends]))
    logs = model.log_probabilities(whole, at).reshape(n, 8)[:, -1]
    assert math.isclose((10**logs).sum(), 1, rel_tol=1e-4)


def test_all_rounds_together_learn_from_every_place():
    random = np.random.default_rng(1)
    for size in (1, 7, 3 * language_model.LEAST):
        at = np.arange(size) + 5
        rounds = [language_model.places_of_round(at, step, random) for step in range(language_model.ROUNDS)]
        assert set(np.concatenate(rounds)) == set(at)
        assert all(len(taken) >= language_model.LEAST for taken in rounds)
