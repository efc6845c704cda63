"""Snapshot history jobs against DuckDB statements, on odd and regular data."""

from __future__ import annotations

import datetime as dt

import pytest

from lakelark.plans import history as hi
from lakelark.plans import lake_profile as lp
from lakelark.session import new_work_dir
from lakelark.sinks.lake import Lake
from tests.conftest import assert_same_bag, duck, rows_of

CASES = [
    (hi.product_snapshot_changes, hi.PRODUCT_SNAPSHOT_CHANGES_SQL),
    (hi.customer_history_scd2, hi.CUSTOMER_HISTORY_SCD2_SQL),
    (hi.product_dimension_merge, hi.PRODUCT_DIMENSION_MERGE_SQL),
    (lp.lake_profile, lp.LAKE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_matches_sql(spark, job, sql, dataset, request):
    root = request.getfixturevalue("odd" if dataset == "odd" else "sf001")
    df = job(spark, root)
    cols, expected = duck(root, sql)
    assert df.columns == cols
    assert_same_bag(rows_of(df), expected)


#: Invented customers: 1 changes and changes back, 2 leaves and returns, 3 comes late with a null.
CUSTOMER_DAYS = [[(1, "a"), (2, "x"), (2, "x")], [(1, "b"), (3, None)], [(1, "a"), (2, "x"), (3, None)]]


@pytest.mark.parametrize("order", [[0, 1, 2], [0, 0, 1, 1, 2, 2]], ids=["once", "twice"])
def test_days_merged_one_by_one(spark, order):
    lake = Lake(spark, new_work_dir(spark, "test_lake"), new=True)
    days = [dt.date(2024, 1, 1 + 2 * i) for i in range(3)]
    for i in order:
        # A later application opens the stored history anew.
        day = spark.createDataFrame(CUSTOMER_DAYS[i], "cust_id long, name string")
        hi.merge_customer_day(Lake(spark, lake.root), day, days[i])
        hi.merge_product_day(Lake(spark, lake.root), day.withColumnRenamed("cust_id", "prod_id"), days[i])
    a, b, c = days
    found = sorted(map(tuple, hi.customer_history(Lake(spark, lake.root)).collect()), key=str)
    assert found == sorted([(1, "a", a, b, False), (1, "b", b, c, False), (1, "a", c, None, True), (2, "x", a, b, False),
                            (2, "x", c, None, True), (3, None, b, None, True)], key=str)
    products = sorted(map(tuple, hi.merged_products(Lake(spark, lake.root)).collect()))
    assert products == [(1, "a", a, c, 2, True), (2, "x", a, c, 1, True), (3, None, b, c, 1, True)]
    with pytest.raises(ValueError):
        hi.merge_customer_day(Lake(spark, lake.root), day, a)
