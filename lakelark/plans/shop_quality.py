"""Consistency of the shop's carts: stated totals against the cart's own lines.

Each cart record states its total, discounted total, number of lines and
total quantity.  The lines are summed inside the record with array
functions, so no cart is exploded or shuffled; a cart is one record in one
task however many lines it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelark.plans.shop_extract import duckdb_latest_records, duckdb_rejection_reason
from lakelark.sources.lake import read_table
from lakelark.sources.shop_pages import (CART_FIELDS, LINE_FIELDS, latest_copy, parse_pages,
                                         rejection_reason, validated_records)

# Money totals may differ by rounding to the cent; half a cent is tolerated.
MONEY_TOLERANCE = 0.005


def cart_consistency(parsed: DataFrame) -> DataFrame:
    """Carts of every run day whose stated figures disagree with their valid lines.

    One row per (run day, cart, figure): snapshot_date, cart_id, user_id,
    figure ('total', 'discounted_total', 'total_products', 'total_quantity'),
    stated and computed.  A missing stated figure counts as a disagreement.
    Carts are deduplicated per run day as in the cart extract.
    """
    v = validated_records(parsed, "carts", CART_FIELDS).where(F.col("reason").isNull())
    rec = F.col("rec")
    carts = v.select(
        "run_day", "page_id", "pos",
        F.try_variant_get(rec, "$.id", "bigint").alias("cart_id"),
        F.try_variant_get(rec, "$.userId", "bigint").alias("user_id"),
        F.try_variant_get(rec, "$.total", "double").alias("total"),
        F.try_variant_get(rec, "$.discountedTotal", "double").alias("discounted_total"),
        F.try_variant_get(rec, "$.totalProducts", "double").alias("total_products"),
        F.try_variant_get(rec, "$.totalQuantity", "double").alias("total_quantity"),
        F.filter(F.try_variant_get(rec, "$.products", "array<variant>"),
                 lambda line: rejection_reason(line, LINE_FIELDS).isNull()).alias("lines"))
    best = latest_copy(carts, "cart_id", ["user_id", "total", "discounted_total",
                                          "total_products", "total_quantity", "lines"])

    def line_sum(path: str, spark_type: str):
        values = F.transform("lines", lambda line: F.try_variant_get(line, path, spark_type))
        return F.aggregate(values, F.lit(0).cast(spark_type), lambda acc, x: acc + x)

    computed = {
        "total": line_sum("$.total", "double"),
        "discounted_total": line_sum("$.discountedTotal", "double"),
        "total_products": F.size("lines").cast("double"),
        "total_quantity": line_sum("$.quantity", "bigint").cast("double"),
    }
    checks = F.array(*[F.struct(F.lit(name).alias("figure"), F.col(name).alias("stated"),
                                value.alias("computed"))
                       for name, value in computed.items()])
    out = best.select(F.col("run_day").alias("snapshot_date"), "cart_id", "user_id",
                      F.inline(checks))
    money = F.col("figure").isin("total", "discounted_total")
    off = F.when(money, F.abs(F.col("stated") - F.col("computed")) > MONEY_TOLERANCE) \
        .otherwise(F.col("stated") != F.col("computed"))
    return out.where(F.col("stated").isNull() | off)


def shop_cart_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Carts whose stated totals, line count or quantity disagree with their lines."""
    return cart_consistency(parse_pages(read_table(spark, root, "shop_pages")))


def _consistency_sql() -> str:
    extra = (", CAST(json_extract(rec, '$.total') AS DOUBLE) AS total"
             ", CAST(json_extract(rec, '$.discountedTotal') AS DOUBLE) AS discounted_total"
             ", CAST(json_extract(rec, '$.totalProducts') AS DOUBLE) AS total_products"
             ", CAST(json_extract(rec, '$.totalQuantity') AS DOUBLE) AS total_quantity"
             ", CAST(json_extract(rec, '$.products') AS JSON[]) AS lines")
    valid = f"list_filter(lines, lambda line: ({duckdb_rejection_reason(LINE_FIELDS, 'line')}) IS NULL)"
    return f"""
WITH carts AS ({duckdb_latest_records("carts", CART_FIELDS, "cart_id", extra)}),
sums AS (
  SELECT snapshot_date, cart_id, user_id, total, discounted_total, total_products,
         total_quantity, {valid} AS ok FROM carts),
figures AS (
  SELECT snapshot_date, cart_id, user_id, 'total' AS figure, total AS stated,
         coalesce(list_sum(list_transform(ok, lambda l: CAST(json_extract(l, '$.total') AS DOUBLE))),
                  0.0) AS computed FROM sums
  UNION ALL
  SELECT snapshot_date, cart_id, user_id, 'discounted_total', discounted_total,
         coalesce(list_sum(list_transform(ok, lambda l: CAST(json_extract(l, '$.discountedTotal')
                                                        AS DOUBLE))), 0.0) FROM sums
  UNION ALL
  SELECT snapshot_date, cart_id, user_id, 'total_products', total_products,
         CAST(len(ok) AS DOUBLE) FROM sums
  UNION ALL
  SELECT snapshot_date, cart_id, user_id, 'total_quantity', total_quantity,
         CAST(coalesce(list_sum(list_transform(ok, lambda l: CAST(json_extract(l, '$.quantity')
                                                              AS BIGINT))), 0) AS DOUBLE) FROM sums)
SELECT * FROM figures
WHERE stated IS NULL
   OR (figure IN ('total', 'discounted_total') AND abs(stated - computed) > {MONEY_TOLERANCE})
   OR (figure NOT IN ('total', 'discounted_total') AND stated <> computed)"""


SHOP_CART_CONSISTENCY_SQL = _consistency_sql()
