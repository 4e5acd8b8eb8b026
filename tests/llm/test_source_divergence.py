"""The divergence report against a plain recount of small invented texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from unifold.llm import source_divergence
from unifold.llm.source_divergence import divergence_report

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_report(rows, least, most):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    report = []
    for (lang, source), own in counts.items():
        kept = [term for term, n in holders[lang].items() if n >= least]

        def shares(groups):
            summed = {term: sum(counts[g][term] for g in groups) for term in kept}
            return {term: 1 + 10**9 * (n + 1) // (sum(summed.values()) + len(kept)) for term, n in summed.items()}

        def apart(p, q):
            return {term: (p[term] - q[term]) ** 2 // q[term] for term in kept}

        p, whole = shares([(lang, source)]), shares([g for g in counts if g[0] == lang])
        pairs = {other: sum(apart(p, shares([(lang, other)])).values()) for of, other in counts if of == lang and other != source}
        terms = {term: value for term, value in apart(p, whole).items() if own[term] and p[term] > whole[term]}
        for part, values, limit in (("pair", pairs, None), ("term", terms, most)):
            ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:limit]
            report += [(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)]
    return sorted(report)


def rows():
    # made-up texts: nulls, no terms, accents, letters beyond two bytes, digits and NUL between letters, repeats
    texts = ["Ab ab,cd", "ab cd\x00ef", "ÉA éa x 😀 ab", None, "", "12 34", "cd cd cd ef", "ef É1ab", "Ab ab,cd"]
    return [(text, lang, source) for k, text in enumerate(texts * 3) for lang, source in [(("en", None, "de")[k % 3], ("a", "b", None, "é", "z")[k % 5])]] + [("once", "fr", "a"), (None, "fr", "b")]


@pytest.mark.parametrize("full_after", [None, 5])
def test_report_equals_a_plain_recount(spark, monkeypatch, full_after):
    given = rows()
    docs = spark.createDataFrame([(*row, "own", k) for k, row in enumerate(given)], "text string, lang string, source string, value string, number long")
    if full_after:
        for name in ("BLOCK_ENTRIES", "OPEN_ENTRIES"):
            monkeypatch.setattr(source_divergence, name, full_after)
        monkeypatch.setattr(source_divergence, "slices", lambda batches, _: (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows)))
    found = divergence_report(docs.repartition(3), terms=4)
    assert sorted(map(tuple, found.collect())) == plain_report(given, 3, 4)


def test_tables_without_rows_or_terms(spark):
    docs = spark.createDataFrame([(None, None, "a"), ("1", None, "b")], "text string, lang string, source string")
    assert divergence_report(docs.limit(0)).isEmpty()
    assert sorted(map(tuple, divergence_report(docs).collect())) == [("", "a", "pair", "b", 0, 1), ("", "b", "pair", "a", 0, 1)]


def test_limits_of_memory_change_nothing(monkeypatch):
    random = np.random.default_rng(3)
    ids = np.sort(random.integers(0, 40, 300))
    columns = [ids, np.arange(300) % 17, random.integers(1, 1000, 300), np.full(300, 7)]
    batches = [pa.RecordBatch.from_arrays([pa.array(c[k : k + 9]) for c in columns], names=list("abcd")) for k in range(0, 300, 9)]
    block = pa.table({"lang": ["x", "y"] * 50, "term": [f"t{k}".translate(str.maketrans("0123456789", "abcdefghij")) for k in range(100)], "source": ["s"] * 100, "count": range(100), "docs": [1] * 100})

    def results():
        sums, entries = Counter(), []
        for batch in source_divergence._shared_terms(iter(batches)):
            for a, b, value in zip(*(column.to_pylist() for column in batch.columns)):
                sums[a, b] += value
        for batch in source_divergence._runs(block, 3):
            for row in batch.to_pylist():
                assert row["terms"] == sorted(row["terms"]) and row["first"] == row["terms"][0]
                entries += [(row["lang"], *entry) for entry in zip(row["terms"], row["sources"], row["counts"], row["docs"])]
        return sums, sorted(entries)

    whole = results()
    monkeypatch.setattr(source_divergence, "PAIRS", 5)
    monkeypatch.setattr(source_divergence, "RUN_ENTRIES", 5)
    assert results() == whole and len(whole[1]) == 100
