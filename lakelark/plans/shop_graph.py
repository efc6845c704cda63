"""Bought-together analytics over the latest run's carts, and shop price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelark.functions.money import growth_pct
from lakelark.operators.graph import connected_components, incidence, weighted_pagerank
from lakelark.plans.shop_extract import (SHOP_CARTS_EXTRACT_SQL, SHOP_PRODUCTS_EXTRACT_SQL, land_newest,
                                         products_from_pages)
from lakelark.plans.shop_models import shop_staging
from lakelark.session import new_work_dir
from lakelark.sinks.lake import Lake
from lakelark.sources.lake import read_table
from lakelark.sources.shop_pages import parse_pages

DEFAULT_MIN_SUPPORT = 2


def latest_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cart lines of the latest run day that has any, landed once."""
    lake = Lake(spark, new_work_dir(spark, "shop_lake"), new=True)
    land_newest(read_table(spark, root, "shop_pages"), lake, ["orders"])
    return shop_staging(lake)["stg_shop_orders"]


#: Products of a cart that are paired with others in one go.
BLOCK_PRODUCTS = 500


def co_purchase_pairs(inc: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT,
                      block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Unordered product pairs held together by at least ``min_support`` carts.

    A product in fewer than ``min_support`` carts cannot be in such a pair, so
    those products go first (the a-priori rule).  Each cart's products are dealt
    into blocks of about ``block``, and every two blocks of a cart are joined
    under a key of their own, so no task has to pair up a whole large cart.
    """
    frequent = (inc.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_support).select("product_id"))
    kept = inc.join(frequent, "product_id", "left_semi")
    sizes = kept.groupBy("cart_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = (kept.join(sizes, "cart_id")
             .withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    a = dealt.select("cart_id", F.col("own").alias("i"), F.col("other").alias("j"),
                     F.col("product_id").alias("product_a"))
    b = dealt.select("cart_id", F.col("other").alias("i"), F.col("own").alias("j"),
                     F.col("product_id").alias("product_b"))
    return (a.join(b, ["cart_id", "i", "j"]).where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("carts"))
            .where(F.col("carts") >= min_support))


def product_pairs_in_carts(spark: SparkSession, root: str,
                           min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Pairs of products bought together in at least ``min_support`` of the latest carts."""
    return co_purchase_pairs(incidence(latest_lines(spark, root)), min_support)


def product_co_purchase_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the latest run's bought-together graph."""
    return connected_components(incidence(latest_lines(spark, root)))


def product_copurchase_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of the latest run's products on the weighted bought-together graph."""
    return weighted_pagerank(incidence(latest_lines(spark, root)))


def shop_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every price change of a product between consecutive run days it was listed."""
    products = products_from_pages(parse_pages(read_table(spark, root, "shop_pages")))
    # One row per product and run day: each window holds a product's listing days.
    w = Window.partitionBy("product_id").orderBy("snapshot_date")
    return (products.select("product_id", "snapshot_date", "price")
            .withColumn("old_price", F.lag("price").over(w))
            .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price")))
            .select("product_id", "snapshot_date", "old_price",
                    F.col("price").alias("new_price"),
                    growth_pct(F.col("price"), F.col("old_price")).alias("change_pct")))


# DuckDB statements stating what the pair count and price history return.
def _latest_lines_sql() -> str:
    return (f"SELECT * FROM ({SHOP_CARTS_EXTRACT_SQL}) x WHERE snapshot_date = "
            f"(SELECT max(snapshot_date) FROM ({SHOP_CARTS_EXTRACT_SQL}) y)")


def _products_sql() -> str:
    return SHOP_PRODUCTS_EXTRACT_SQL


PRODUCT_PAIRS_IN_CARTS_SQL = f"""
WITH inc AS (SELECT DISTINCT cart_id, product_id FROM ({_latest_lines_sql()}))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS carts
FROM inc a JOIN inc b ON a.cart_id = b.cart_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2"""

SHOP_PRICE_HISTORY_SQL = f"""
WITH p AS (SELECT product_id, snapshot_date, price,
                  lag(price) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS old_price
           FROM ({_products_sql()}))
SELECT product_id, snapshot_date, old_price, price AS new_price,
       CASE WHEN old_price = 0 THEN NULL ELSE (price - old_price) / old_price * 100.0 END
         AS change_pct
FROM p WHERE old_price IS NOT NULL AND old_price <> price"""

LATEST_LINES_SQL = _latest_lines_sql()

PRODUCT_CO_PURCHASE_COMPONENTS_SQL = f"""
WITH RECURSIVE inc AS (SELECT DISTINCT cart_id, product_id FROM ({LATEST_LINES_SQL})),
links AS (SELECT DISTINCT a.product_id AS src, b.product_id AS dst
          FROM inc a JOIN inc b ON a.cart_id = b.cart_id),
reach(node, label) AS (
  SELECT DISTINCT product_id, product_id FROM inc
  UNION
  SELECT l.dst, r.label FROM reach r JOIN links l ON r.node = l.src),
comp AS (SELECT node AS product_id, min(label) AS component_id FROM reach GROUP BY node)
SELECT product_id, component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size
FROM comp"""
