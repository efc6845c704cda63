"""Shop page extraction against DuckDB statements, and the validation rules on
hand-built pages."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from lakelark.plans import shop_extract as se
from lakelark.sources.shop_pages import parse_pages
from tests.conftest import assert_same_bag, duck, rows_of

CASES = [
    (se.shop_products_extract, se.SHOP_PRODUCTS_EXTRACT_SQL),
    (se.shop_users_extract, se.SHOP_USERS_EXTRACT_SQL),
    (se.shop_carts_extract, se.SHOP_CARTS_EXTRACT_SQL),
    (se.shop_record_quarantine, se.SHOP_RECORD_QUARANTINE_SQL),
    (se.shop_page_audit, se.SHOP_PAGE_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["odd", "sf0.01", "sf0.1"])
def test_matches_sql(spark, job, sql, dataset, request):
    import os
    root = (request.getfixturevalue("odd") if dataset == "odd"
            else os.path.join(os.environ["TEST_DATA_DIR"], dataset))
    df = job(spark, root)
    cols, expected = duck(root, sql)
    assert df.columns == cols
    assert_same_bag(rows_of(df), expected)


PAGE_DDL = ("page_id bigint, fetch_id bigint, endpoint string, fetched_at timestamp_ntz, "
            "skip bigint, lim bigint, http_status bigint, body string")


def _page(page_id, endpoint, records, skip=0, status=200, total=None, raw=None, day=29):
    body = raw if raw is not None else json.dumps(
        {endpoint: records, "total": total if total is not None else len(records),
         "skip": skip, "limit": 100})
    return (page_id, page_id, endpoint, dt.datetime(2023, 12, day, 6), skip, 100, status, body)


def test_product_validation_and_copies(spark):
    # Made-up product records exercising each validity rule.
    good = {"id": 1, "title": " Lamp ", "category": "home", "price": 6.8, "rating": 4,
            "stock": 3, "extra": [1, 2]}
    pages = [
        _page(1, "products", [good,
                              {**good, "id": 2, "title": None},
                              {**good, "id": 3, "price": "9.99"},
                              {**good, "id": 4, "stock": 2.5},
                              {k: v for k, v in good.items() if k != "rating"} | {"id": 5},
                              {**good, "id": "6"}]),
        _page(2, "products", [{**good, "price": 7.5, "brand": "Acme"}]),
        _page(3, "products", [], raw='{"products": [{"id": 9'),
        _page(4, "products", [good], status=503, raw='{"message": "retry"}'),
    ]
    parsed = parse_pages(spark.createDataFrame(pages, PAGE_DDL))
    rows = se.products_from_pages(parsed).collect()
    assert [(r.product_id, r.product_name, r.price, r.brand, r.stock) for r in rows] == [
        (1, " Lamp ", 7.5, "Acme", 3)]
    reasons = sorted(((r.page_id, r.record_id or -1, r.reason)
                      for r in se.quarantine_from_pages(parsed).collect()))
    assert reasons == [(1, -1, "wrong_type:id"), (1, 2, "missing_or_null:title"),
                       (1, 3, "wrong_type:price"), (1, 4, "wrong_type:stock"),
                       (1, 5, "missing_or_null:rating"), (3, -1, "unparseable_page")]


def test_cart_lines(spark):
    # Made-up carts: an empty cart, a zero-quantity line, a repeated product and
    # a cart repeated on a second page of the same day.
    line = {"id": 3, "title": "x", "price": 10, "quantity": 3, "total": 30,
            "discountPercentage": 50, "discountedTotal": 15}
    carts = [{"id": 60, "userId": 2, "products": [line, {**line, "quantity": 0, "total": 0,
                                                          "discountedTotal": 0}]},
             {"id": 61, "userId": 1, "products": []},
             {"id": 62, "userId": 1, "products": [{**line, "price": None}, line]}]
    pages = [_page(1, "carts", carts), _page(2, "carts", carts[:1], skip=100, total=3)]
    parsed = parse_pages(spark.createDataFrame(pages, PAGE_DDL))
    rows = sorted((r.cart_id, r.quantity, r.order_date)
                  for r in se.cart_lines_from_pages(parsed).collect())
    assert rows == [(60, 0, dt.date(2024, 2, 29)), (60, 3, dt.date(2024, 2, 29)),
                    (62, 3, dt.date(2024, 3, 2))]
    audit = se.page_audit(parsed).collect()
    assert [(a.pages_seen, a.records, a.listed_total) for a in audit] == [(1, 3, 3), (1, 1, 3)]


def test_cart_figures_may_be_spelled_as_strings(spark, tmp_path):
    # Made-up lines: whole doubles and number strings count, fractions, words and nulls do not.
    line = {"id": 3, "price": 10, "quantity": 3, "total": 30, "discountedTotal": 15}
    lines = [{**line, "quantity": 2.0}, {**line, "price": "10.5"}, {**line, "quantity": "4"},
             {**line, "quantity": 2.5}, {**line, "price": "ten"}, {**line, "total": None},
             {**line, "price": True}]
    carts = [{"id": "60", "userId": 2.0, "products": lines}, {"id": 61, "userId": "x", "products": [line]}]
    parsed = parse_pages(spark.createDataFrame([_page(1, "carts", carts)], PAGE_DDL))
    rows = se.cart_lines_from_pages(parsed).collect()
    assert sorted((r.cart_id, r.user_id, r.quantity, r.price) for r in rows) == [
        (60, 2, 2, 10.0), (60, 2, 3, 10.5), (60, 2, 4, 10.0)]
    rejected = se.land_line_quarantine(parsed, se.Lake(spark, str(tmp_path), new=True)).collect()
    assert sorted(r.reason for r in rejected) == [
        "missing_or_null:total", "wrong_type:price", "wrong_type:price", "wrong_type:quantity"]
    assert [(r.record_id, r.reason) for r in se.quarantine_from_pages(parsed).collect()] == [
        (61, "wrong_type:userId")]
