"""Cart consistency on hand-built carts and on the given pages."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from lakelark.plans.shop_quality import (SHOP_CART_CONSISTENCY_SQL, cart_consistency,
                                         shop_cart_consistency)
from lakelark.sources.shop_pages import parse_pages
from tests.conftest import assert_same_bag, duck, rows_of

PAGE_DDL = ("page_id bigint, fetch_id bigint, endpoint string, fetched_at timestamp_ntz, "
            "skip bigint, lim bigint, http_status bigint, body string")


def test_disagreeing_figures_are_reported(spark):
    # Made-up carts: one consistent, one with a wrong total and quantity, one
    # missing its discounted total, one empty cart stating one product.
    line = {"id": 1, "price": 2.5, "quantity": 2, "total": 5.0, "discountedTotal": 4.5}
    carts = [
        {"id": 1, "userId": 1, "products": [line, line], "total": 10.0, "discountedTotal": 9.0,
         "totalProducts": 2, "totalQuantity": 4},
        {"id": 2, "userId": 1, "products": [line], "total": 6.0, "discountedTotal": 4.5,
         "totalProducts": 1, "totalQuantity": 3},
        {"id": 3, "userId": 2, "products": [line], "total": 5.001, "totalProducts": 1,
         "totalQuantity": 2},
        {"id": 4, "userId": 2, "products": [], "total": 0, "discountedTotal": 0,
         "totalProducts": 1, "totalQuantity": 0},
    ]
    body = json.dumps({"carts": carts, "total": 4, "skip": 0, "limit": 100})
    pages = spark.createDataFrame(
        [(1, 1, "carts", dt.datetime(2023, 12, 29, 6), 0, 100, 200, body)], PAGE_DDL)
    got = sorted((r.cart_id, r.figure, r.stated, r.computed)
                 for r in cart_consistency(parse_pages(pages)).collect())
    assert got == [(2, "total", 6.0, 5.0), (2, "total_quantity", 3.0, 2.0),
                   (3, "discounted_total", None, 4.5), (4, "total_products", 1.0, 0.0)]


@pytest.mark.parametrize("dataset", ["odd", "sf0.1"])
def test_matches_sql_on_given_pages(spark, dataset):
    root = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    df = shop_cart_consistency(spark, root)
    cols, expected = duck(root, SHOP_CART_CONSISTENCY_SQL)
    assert df.columns == cols
    assert_same_bag(rows_of(df), expected)


def test_sql_agrees_on_hand_built_carts(spark, tmp_path):
    import duckdb
    line = {"id": 1, "price": 2.5, "quantity": 2, "total": 5.0, "discountedTotal": 4.5}
    # Made-up cart with a wrong total.
    body = json.dumps({"carts": [{"id": 2, "userId": 1, "products": [line], "total": 6.0,
                                  "discountedTotal": 4.5, "totalProducts": 1,
                                  "totalQuantity": 2}], "total": 1})
    con = duckdb.connect()
    con.execute("CREATE TABLE shop_pages AS SELECT 1::BIGINT page_id, 1::BIGINT fetch_id, "
                "'carts' endpoint, TIMESTAMP '2023-12-29 06:00:00' fetched_at, 0::BIGINT skip, "
                "100::BIGINT lim, 200::BIGINT http_status, ? body", [body])
    rows = con.execute(SHOP_CART_CONSISTENCY_SQL).fetchall()
    assert [(r[1], r[3], r[4], r[5]) for r in rows] == [(2, "total", 6.0, 5.0)]
