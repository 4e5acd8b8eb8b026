"""Crosswalk, re-keying and identity graphs against brute-force answers on made-up ids."""

import random


from unifold.operators.graph import connected_components, follow_chains
from unifold.operators.identity import crosswalk, rekey, resolve_canonical

REG = "ipp string, statut string, ipp_principal string, date_modification string, loaded_at timestamp"


def registry(spark, rows):
    return spark.createDataFrame([r + (None,) for r in rows], REG)


def test_one_hop_and_pinned_duplicates(spark):
    # made-up registry rows: a chain, a stale duplicate, a principal on a live row
    reg = registry(spark, [
        ("A", "DEPRECIE", "B", "2021-01-01"),
        ("B", "déprécié ", " C ", "2021-01-01"),
        ("C", "ACTIF", None, "2020-01-01"),
        ("D", "ACTIF", None, "2015-01-01"),
        ("D", "DEPRECIE", "C", "2021-01-01"),
        ("D", "DEPRECIE", "C", "2021-01-01"),
        ("E", "ACTIF", "C", "2020-01-01"),
        ("F", "DEPRECIE", None, "2020-01-01"),
        ("G", "DEPR", "C", None),
        (" ", "ACTIF", None, None),
    ])
    got = {r.ipp: r.canonical_ipp for r in crosswalk(reg).collect()}
    assert got == {"A": "B", "B": "C", "C": "C", "D": "C", "E": "E", "F": "F", "G": "G", None: None}


def test_tie_on_date_goes_to_smallest_canonical(spark):
    reg = registry(spark, [("X", "DEPRECIE", "Z", "2021-01-01"), ("X", "DEPRECIE", "Y", "01/01/2021"), ("X", "ACTIF", None, None)])
    assert {r.ipp: r.canonical_ipp for r in crosswalk(reg).collect()} == {"X": "Y"}


def test_rekey_keeps_every_row(spark):
    reg = registry(spark, [("A", "DEPRECIE", "B", "2021-01-01"), ("A", "ACTIF", None, "2010-01-01")])
    feed = spark.createDataFrame([(" A ",), ("A",), ("Q",), (None,), ("  ",)], "ipp string")
    out = rekey(feed, crosswalk(reg)).collect()
    assert len(out) == 5
    assert sorted((r.ipp or "", r.canonical_ipp or "") for r in out) == [("", ""), ("", ""), ("A", "B"), ("A", "B"), ("Q", "Q")]


def test_resolve_keeps_every_registry_row(spark):
    reg = registry(spark, [("A", "DEPRECIE", "B", None)] * 3)
    assert resolve_canonical(reg).count() == 3


def brute_walk(succ, start):
    seen, path, cur, hops = {start: 0}, [start], start, 0
    while cur in succ:
        cur = succ[cur]
        hops += 1
        if cur in seen:
            cycle = path[seen[cur]:]
            return min(cycle), hops, True
        seen[cur] = len(path)
        path.append(cur)
    return cur, hops, False


def test_follow_chains_matches_brute_force(spark):
    rnd = random.Random(7)
    nodes = [f"{i:03d}" for i in range(60)]
    succ = {n: rnd.choice(nodes) for n in nodes if rnd.random() < 0.7}
    succ = {k: v for k, v in succ.items() if k != v}
    succ["900"] = "901"
    succ["901"] = "900"
    links = spark.createDataFrame(list(succ.items()), "src string, dst string")
    starts = spark.createDataFrame([(n,) for n in nodes + ["900"]], "node string")
    got = {r.node: (r.terminal, r.hops, r.in_cycle) for r in follow_chains(links, starts).collect()}
    for n in nodes + ["900"]:
        assert got[n] == brute_walk(succ, n), n


def test_long_chain_is_followed_to_its_end(spark):
    links = spark.range(1000).selectExpr("format_string('%04d', id) src", "format_string('%04d', id + 1) dst")
    walked = follow_chains(links, links.selectExpr("src node"))
    assert walked.filter("terminal = '1000' and hops = 1000 - cast(node as int) and not in_cycle").count() == 1000


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:02d}" for i in range(50)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(35)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    e = spark.createDataFrame(edges, "src string, dst string")
    extra = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r.node: (r.component, r.size) for r in connected_components(e, extra).collect()}
    assert got == want
