"""The paged API scan against page files: offsets requested and records read once."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakelark.plans.shop_extract import products_from_pages
from lakelark.sources.paged_api import page_offsets, read_listing
from lakelark.sources.shop_pages import parse_pages


def _write_listing(folder: str, endpoint: str, total: int, page_size: int = 100) -> None:
    # Made-up product records served from files instead of an HTTP API.
    os.makedirs(os.path.join(folder, endpoint), exist_ok=True)
    for skip in page_offsets(total, page_size):
        recs = [{"id": i + 1, "title": f"p{i + 1}", "category": "c", "price": 1.5,
                 "rating": 4, "stock": 2} for i in range(skip, min(skip + page_size, total))]
        with open(os.path.join(folder, endpoint, f"{skip}.json"), "w") as fh:
            json.dump({endpoint: recs, "total": total, "skip": skip, "limit": page_size}, fh)


@pytest.mark.parametrize("total,pages", [(0, 1), (100, 1), (101, 2), (250, 3)])
def test_offsets_and_records(spark, total, pages):
    folder = tempfile.mkdtemp(prefix="pages-")
    _write_listing(folder, "products", total)
    raw = read_listing(spark, f"file://{folder}/{{endpoint}}/{{skip}}.json", "products")
    assert raw.select("skip").distinct().count() == pages
    assert raw.where(F.col("http_status") != 200).count() == 0
    ids = [r.product_id for r in products_from_pages(parse_pages(raw)).collect()]
    assert sorted(ids) == list(range(1, total + 1))


def test_missing_page_is_kept_with_its_status(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    _write_listing(folder, "products", 250)
    os.remove(os.path.join(folder, "products", "100.json"))
    raw = read_listing(spark, f"file://{folder}/{{endpoint}}/{{skip}}.json", "products")
    assert raw.count() == 3
    assert raw.where(F.col("skip") == 100).first().http_status != 200
