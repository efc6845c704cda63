"""Bought-together graph jobs against SQL, union-find and a dense linear solve."""

from __future__ import annotations

import os

import numpy as np
import pytest

from lakelark.operators.graph import connected_components, incidence, weighted_pagerank
from lakelark.plans import shop_graph as sg
from tests.conftest import assert_same_bag, duck, rows_of

DATASETS = ["odd", "sf0.1"]


def _root(dataset):
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset)


@pytest.mark.parametrize("job,sql", [(sg.product_pairs_in_carts, sg.PRODUCT_PAIRS_IN_CARTS_SQL),
                                     (sg.shop_price_history, sg.SHOP_PRICE_HISTORY_SQL)],
                         ids=["pairs", "price_history"])
@pytest.mark.parametrize("dataset", DATASETS)
def test_matches_sql(spark, job, sql, dataset):
    root = _root(dataset)
    df = job(spark, root)
    cols, expected = duck(root, sql)
    assert df.columns == cols
    assert_same_bag(rows_of(df), expected)


def _carts(root):
    _, rows = duck(root, f"SELECT DISTINCT cart_id, product_id FROM ({sg.LATEST_LINES_SQL})")
    carts: dict[int, set[int]] = {}
    for c, p in rows:
        carts.setdefault(c, set()).add(p)
    return carts


@pytest.mark.parametrize("dataset", DATASETS)
def test_components_match_union_find(spark, dataset):
    root = _root(dataset)
    carts = _carts(root)
    parent = {p: p for ps in carts.values() for p in ps}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for ps in carts.values():
        ps = sorted(ps)
        for p in ps[1:]:
            a, b = find(ps[0]), find(p)
            parent[max(a, b)] = min(a, b)
    comp = {p: find(p) for p in parent}
    members: dict[int, list[int]] = {}
    for p, c in comp.items():
        members.setdefault(c, []).append(p)
    expected = [(p, min(members[c]), len(members[c])) for p, c in comp.items()]
    got = rows_of(sg.product_co_purchase_components(spark, root))
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_pagerank_matches_linear_solve(spark, dataset):
    root = _root(dataset)
    carts = _carts(root)
    nodes = sorted({p for ps in carts.values() for p in ps})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for ps in carts.values():
        for a in ps:
            for b in ps:
                if a != b:
                    w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for a in range(n):
        m[:, a] = w[a] / out[a] if out[a] > 0 else 1.0 / n
    rank = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {r.product_id: r.rank for r in sg.product_copurchase_rank(spark, root).collect()}
    assert len(got) == n
    for p in nodes:
        assert abs(got[p] - rank[idx[p]]) <= 1e-6 * rank[idx[p]]


def test_graph_on_hand_built_carts(spark):
    lines = spark.createDataFrame(
        [(1, 10), (1, 11), (1, 11), (2, 11), (2, 12), (3, 20), (4, 30), (4, 31), (5, 30),
         (5, 31)], "cart_id bigint, product_id bigint")
    inc = incidence(lines)
    comps = {r.product_id: (r.component_id, r.component_size)
             for r in connected_components(inc).collect()}
    assert comps == {10: (10, 3), 11: (10, 3), 12: (10, 3), 20: (20, 1), 30: (30, 2),
                     31: (30, 2)}
    pairs = sorted(rows_of(sg.co_purchase_pairs(inc, 2)))
    assert pairs == [(30, 31, 2)]
    ranks = {r.product_id: r.rank for r in weighted_pagerank(inc).collect()}
    assert abs(sum(ranks.values()) - 1.0) < 1e-9


def _brute_pairs(carts, s):
    from collections import Counter
    c = Counter()
    for ps in carts.values():
        ps = sorted(set(ps))
        for i, a in enumerate(ps):
            for b in ps[i + 1:]:
                c[(a, b)] += 1
    return sorted((a, b, n) for (a, b), n in c.items() if n >= s)


@pytest.mark.parametrize("support", [1, 2, 3])
def test_pairs_with_large_carts_match_brute_force(spark, support):
    # Made-up carts: three large ones (of several blocks) that
    # overlap each other and the small ones, plus small carts.
    carts = {1: list(range(0, 12)), 2: list(range(6, 20)), 3: list(range(10, 25)) + [40],
             4: [1, 2], 5: [1, 2, 30], 6: [30, 31], 7: [30, 31, 7], 8: [40, 41], 9: [11, 13],
             10: [2, 2, 15]}
    lines = spark.createDataFrame([(c, p) for c, ps in carts.items() for p in ps],
                                  "cart_id bigint, product_id bigint")
    got = sorted(rows_of(sg.co_purchase_pairs(incidence(lines), support, block=5)))
    assert got == _brute_pairs(carts, support)


def test_components_on_a_long_chain(spark):
    # Made-up carts linking products 0-1, 1-2, ..., 299-300 into one long chain,
    # plus a separate pair.
    rows = [(i, i) for i in range(300)] + [(i, i + 1) for i in range(300)] + [(900, 1000),
                                                                               (900, 1001)]
    lines = spark.createDataFrame(rows, "cart_id bigint, product_id bigint")
    got = {r.product_id: (r.component_id, r.component_size)
           for r in connected_components(incidence(lines)).collect()}
    assert all(got[p] == (0, 301) for p in range(301))
    assert got[1000] == got[1001] == (1000, 2)
