"""Approximate sales statistics checked against exact brute-force answers."""

from __future__ import annotations

import math

import pytest

from lakelark.plans import sales_sketches as sk
from tests.conftest import duck


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_distinct_customers_within_bound(spark, dataset, request):
    root = request.getfixturevalue("odd" if dataset == "odd" else "sf001")
    got = {r.sale_date: (r.sales_rows, r.approx_customers)
           for r in sk.approx_distinct_customers_by_day(spark, root).collect()}
    _, exact = duck(root, "SELECT CAST(time_id AS DATE), count(*), count(DISTINCT cust_id) "
                          "FROM sh_sales WHERE time_id IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for day, rows, n in exact:
        g_rows, est = got[day]
        assert g_rows == rows
        if n < 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_quantiles_within_rank_bound(spark, dataset, request):
    root = request.getfixturevalue("odd" if dataset == "odd" else "sf001")
    got = sk.approx_amount_quantiles_by_channel(spark, root).collect()
    _, groups = duck(root, "SELECT channel_id, list(CAST(amount_sold AS DOUBLE) ORDER BY "
                           "amount_sold) FROM sh_sales GROUP BY channel_id")
    values = {k: v for k, v in groups}
    assert len(got) == len(values)
    for r in got:
        vals = values[r.channel_id]
        n = len(vals)
        assert r.sales_rows == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == est]
            assert positions, f"{est} is not a value of channel {r.channel_id}"
            assert min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_heavy_products(spark, dataset, request):
    root = request.getfixturevalue("odd" if dataset == "odd" else "sf001")
    got = {r.prod_id: r.est_share for r in sk.approx_heavy_products(spark, root).collect()}
    _, shares = duck(root, "SELECT prod_id, count(*) / (SELECT count(*) FROM sh_sales) "
                           "FROM sh_sales GROUP BY prod_id")
    for pid, share in shares:
        if share >= 0.01:
            assert pid in got and abs(got[pid] - share) <= 0.001
        if share < 0.005:
            assert pid not in got
