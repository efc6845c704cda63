"""Segments checked by the k-means fixed point; the forecast by held-out accuracy."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakelark.plans import sales_ml as ml
from lakelark.sources.lake import read_table
from tests.conftest import duck


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_rfm_features_and_segments(spark, dataset):
    root = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    seg = ml.customer_rfm_segments(spark, root)
    rows = seg.collect()
    _, exact = duck(root, """
        SELECT cust_id, datediff('day', max(CAST(time_id AS DATE)),
               (SELECT max(CAST(time_id AS DATE)) FROM sh_sales) + 1), count(*), sum(amount_sold)
        FROM sh_sales WHERE time_id IS NOT NULL GROUP BY cust_id""")
    assert sorted((r.cust_id, r.recency_days, r.frequency, r.monetary) for r in rows) == \
        sorted(exact)
    assert {r.segment for r in rows} == set(range(ml.SEGMENTS))
    # Each customer sits nearest to the centre of its own segment (in the
    # standardised feature space the model used).
    x = np.array([[np.log1p(r.recency_days), np.log1p(r.frequency),
                   np.sign(float(r.monetary)) * np.log1p(abs(float(r.monetary)))] for r in rows])
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = np.array([r.segment for r in rows])
    centres = np.array([z[labels == s].mean(axis=0) for s in range(ml.SEGMENTS)])
    nearest = np.argmin(((z[:, None, :] - centres[None]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() > 0.99
    spend = [float(np.mean([float(r.monetary) for r in rows if r.segment == s]))
             for s in range(ml.SEGMENTS)]
    assert spend == sorted(spend, reverse=True)


def test_forecast_beats_mean_on_held_out_weeks(spark, sf001):
    sales = read_table(spark, sf001, "sh_sales")
    cutoff = dt.date(2022, 12, 1)
    history = ml.daily_totals(sales, cutoff)
    origin = history.select(F.min("sale_date")).first()[0]
    model = ml.fit_forecaster(history, origin)
    pred = {r.forecast_date: r.forecast_amount
            for r in ml.forecast_days(model, spark, cutoff, 28, origin).collect()}
    actual = {r.sale_date: float(r.total_sold) for r in ml.daily_totals(sales)
              .where((F.col("sale_date") >= cutoff) &
                     (F.col("sale_date") < cutoff + dt.timedelta(days=28))).collect()}
    mean = np.mean([float(r.total_sold) for r in history.collect()])
    model_err = np.mean([abs(pred[d] - v) for d, v in actual.items()])
    mean_err = np.mean([abs(mean - v) for v in actual.values()])
    assert model_err < mean_err


def test_forecast_shape(spark, sf001):
    df = ml.daily_revenue_forecast(spark, sf001)
    rows = df.collect()
    assert len(rows) == ml.FORECAST_DAYS
    assert rows[0].forecast_date == dt.date(2023, 12, 31)
    assert all(r.forecast_amount is not None for r in rows)
