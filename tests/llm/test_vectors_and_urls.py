"""Vector search against brute force, and address rules on invented addresses."""

import numpy as np

from unifold.llm import url_filter, vector_search
from unifold.llm.jobs import HOST_RULES


def test_neighbours_against_brute_force(spark):
    random = np.random.default_rng(1)
    points = random.normal(size=(600, 16)).astype(np.float32)
    points[100:160] = points[7]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] * 16), (903, [float("nan")] * 16), (904, [1.0])]
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in sorted(vector_search.nearest_neighbours(vectors, every=20).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = points.astype(np.float64)
    hits = 0
    for query in range(0, 600, 20):
        scores = exact @ exact[query]
        best = [k for k in np.lexsort((np.arange(600), -scores)) if k != query][:20]
        hits += len(set(best) & {k for k, _ in found[query]})
        assert len(found[query]) == 20 and all(abs(score - scores[k]) < 1e-12 for k, score in found[query])
    assert set(found) == set(range(0, 600, 20)) and hits >= 0.9 * 600
    assert vector_search.nearest_neighbours(vectors.limit(0), every=20).isEmpty()


def test_small_tables_give_full_answers(spark):
    for size in (12, 30):
        points = np.random.default_rng(size).normal(size=(size, 8))
        vectors = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
        found = vector_search.nearest_neighbours(vectors, every=5).groupBy("query_id").count().collect()
        assert {r["count"] for r in found} == {min(20, size - 1)} and len(found) == -(-size // 5)


def test_repeated_ids_are_listed_once(spark):
    points = np.random.default_rng(2).normal(size=(40, 8))
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    again = rows[:30] + [(3, (points[3] + 1).tolist())]
    vectors = spark.createDataFrame(rows + again, "vec_id long, embedding array<double>")
    points[3] = min(points[3].tolist(), (points[3] + 1).tolist())
    found = {}
    for r in sorted(vector_search.nearest_neighbours(vectors, every=20).collect()):
        found.setdefault(r.query_id, []).append(r.vec_id)
    for query in (0, 20):
        scores = points @ points[query]
        assert found[query] == [k for k in np.argsort(-scores).tolist() if k != query][:20]


def test_near_copies_do_not_crowd_out_others(spark):
    random = np.random.default_rng(4)
    points = random.normal(size=(3000, 32))
    points[2000:] = points[7] + random.normal(size=(1000, 32)) * 0.05
    points /= np.linalg.norm(points, axis=1)[:, None]
    vectors = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest_neighbours(vectors, every=20).where("query_id < 2000").collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for query in range(0, 2000, 20):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(found[query] & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * 100


def test_pages_named_in_the_query_are_apart(spark):
    urls = ["http://a.org/i?id=1&x=2", "http://a.org/i?id=2", "http://a.org/i?x=2&utm_source=m&id=1#top", "http://a.org/i?ref=b", "http://a.org/i", "http://a.org/i?reference=b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_filter.judged_urls(pages, ()).collect()}
    assert [found[k] for k in range(6)] == ["allow", "allow", "block", "allow", "block", "allow"]


def test_address_rules_and_repeats(spark):
    urls = [
        "https://www.Example.com/en/x", "http://example.com/en/x?q", "http://shop.net/es/", "http://net/fr/1#a", "https://badnet/fr/1", None, "no address",
        "http://a.org/p/", "https://www.a.org/p?ref=1", "http://a.org",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged_urls(pages, HOST_RULES).collect()}
    assert [found[k][2:] for k in range(5)] == [("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("net/es/", "block"), ("net/fr/", "block"), (None, "allow")]
    assert found[5] == found[6] == ("", "", None, "allow")
    assert [found[k][3] for k in (7, 8, 9)] == ["allow", "block", "allow"]


def test_full_filter_gives_the_same_matches(spark):
    urls = spark.range(3000).selectExpr("concat('u', id) address")
    listed = spark.range(0, 3000, 7).selectExpr("concat('u', id) address", "id")
    for blocks in (1, 1 << 12):
        found = url_filter.find_listed(urls, listed, "address", blocks)
        assert found.count() == 3000 and found.where("id is not null").count() == listed.count()
