"""Extraction of the shop API's pages into landed product, user and cart snapshots.

Each run day's listings become one snapshot per table, partitioned by
``snapshot_date`` in the lake; invalid records and unreadable pages are set
aside in a quarantine table with the reason, so bad input is kept, not lost.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelark.functions.dates import date_offset
from lakelark.session import new_work_dir
from lakelark.sinks.lake import Lake
from lakelark.sources.lake import read_table
from lakelark.sources.shop_pages import (CART_FIELDS, ENDPOINT_FIELDS, LINE_FIELDS,
                                         LISTING_PAGE_SIZE, NUMBER, PRODUCT_FIELDS, USER_FIELDS,
                                         field_value, latest_copy, parse_pages, records,
                                         rejection_reason, validated_records)
from lakelark.steps import try_all

ORDER_BASE_DATE = _dt.date(2024, 1, 1)
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "price", "brand", "rating",
                   "stock", "snapshot_date"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "age", "gender", "city", "state",
                "country", "snapshot_date"]
LINE_COLUMNS = ["cart_id", "user_id", "product_id", "order_date", "quantity", "price",
                "total", "discounted_total", "snapshot_date"]


def products_from_pages(parsed: DataFrame) -> DataFrame:
    """Valid product records, one per run day and product id."""
    v = validated_records(parsed, "products", PRODUCT_FIELDS).where(F.col("reason").isNull())
    rec = F.col("rec")
    cols = {f.column: field_value(rec, f) for f in PRODUCT_FIELDS}
    cols["brand"] = F.try_variant_get(rec, "$.brand", "string")
    v = v.select("run_day", "page_id", "pos", *[c.alias(n) for n, c in cols.items()])
    best = latest_copy(v, "product_id", [c for c in cols if c != "product_id"])
    return best.withColumnRenamed("run_day", "snapshot_date").select(*PRODUCT_COLUMNS)


def users_from_pages(parsed: DataFrame) -> DataFrame:
    """Valid user records with city, state and country lifted out of the address."""
    v = validated_records(parsed, "users", USER_FIELDS).where(F.col("reason").isNull())
    rec = F.col("rec")
    cols = {f.column: field_value(rec, f) for f in USER_FIELDS if f.column}
    v = v.select("run_day", "page_id", "pos", *[c.alias(n) for n, c in cols.items()])
    best = latest_copy(v, "user_id", [c for c in cols if c != "user_id"])
    return best.withColumnRenamed("run_day", "snapshot_date").select(*USER_COLUMNS)


def line_values(lines: Column) -> Column:
    """An array of raw cart lines as typed values; what is missing or no such number is NULL."""
    return F.transform(lines, lambda line: F.struct(*[field_value(line, f).alias(f.column) for f in LINE_FIELDS]))


def cart_lines_from_carts(carts: DataFrame, base: _dt.date = ORDER_BASE_DATE) -> DataFrame:
    """Explode carts (run_day, cart_id, user_id and typed ``lines``) into lines with all their values."""
    return (carts.select("run_day", "cart_id", "user_id", F.explode("lines").alias("line"))
            .select("cart_id", "user_id", "line.product_id", date_offset(base, F.col("cart_id") - 1).alias("order_date"),
                    *[f"line.{f.column}" for f in LINE_FIELDS[1:]], F.col("run_day").alias("snapshot_date"))
            .dropna(subset=[f.column for f in LINE_FIELDS]))


def rejected_lines_from_carts(carts: DataFrame) -> DataFrame:
    """Lines of validated carts that are left out, as JSON, with the reason."""
    return (carts.select(F.col("run_day").alias("snapshot_date"), "cart_id", F.explode("lines").alias("line"))
            .withColumn("reason", rejection_reason(F.col("line"), LINE_FIELDS))
            .where(F.col("reason").isNotNull())
            .withColumn("line", F.to_json("line")))


def carts_from_pages(parsed: DataFrame) -> DataFrame:
    """Valid carts, one per run day and cart id, with their raw line array."""
    v = validated_records(parsed, "carts", CART_FIELDS).where(F.col("reason").isNull())
    rec = F.col("rec")
    v = v.select("run_day", "page_id", "pos",
                 field_value(rec, CART_FIELDS[0]).alias("cart_id"),
                 field_value(rec, CART_FIELDS[1]).alias("user_id"),
                 F.try_variant_get(rec, "$.products", "array<variant>").alias("lines"))
    return latest_copy(v, "cart_id", ["user_id", "lines"])


def cart_lines_from_pages(parsed: DataFrame, base: _dt.date = ORDER_BASE_DATE) -> DataFrame:
    """Cart lines with an order date derived from the cart id, per run day."""
    carts = carts_from_pages(parsed).withColumn("lines", line_values(F.col("lines")))
    return cart_lines_from_carts(carts, base).select(*LINE_COLUMNS)


def quarantine_from_pages(parsed: DataFrame) -> DataFrame:
    """Every rejected page or record: page_id, endpoint, record_id and reason."""
    bad_pages = (parsed.where((F.col("http_status") == 200) & F.col("doc").isNull())
                 .select("page_id", "endpoint", F.lit(None).cast("bigint").alias("record_id"),
                         F.lit("unparseable_page").alias("reason")))
    out = bad_pages
    for endpoint, fields in ENDPOINT_FIELDS.items():
        bad = (validated_records(parsed, endpoint, fields)
               .where(F.col("reason").isNotNull())
               .select("page_id", F.lit(endpoint).alias("endpoint"), "record_id", "reason"))
        out = out.unionByName(bad)
    return out


def page_audit(parsed: DataFrame) -> DataFrame:
    """Completeness of each paged listing: expected versus received pages and records."""
    readable = F.col("doc").isNotNull()
    per_fetch = parsed.groupBy("fetch_id").agg(
        F.max("endpoint").alias("endpoint"),
        F.count(F.lit(1)).alias("pages_seen"),
        F.count(F.when(F.col("http_status") != 200, 1)).alias("failed_pages"),
        F.count(F.when((F.col("http_status") == 200) & ~readable, 1)).alias("unreadable_pages"),
        F.max(F.when(readable, F.try_variant_get("doc", "$.total", "bigint"))).alias(
            "listed_total"),
        F.countDistinct(F.when(readable, F.col("skip"))).alias("good_offsets"),
        F.count(F.when(readable, 1)).alias("readable_pages"))
    ids = None
    for endpoint in ENDPOINT_FIELDS:
        r = records(parsed, endpoint).select(
            "fetch_id", F.try_variant_get("rec", "$.id", "bigint").alias("rid"))
        ids = r if ids is None else ids.unionByName(r)
    per_ids = ids.groupBy("fetch_id").agg(F.countDistinct("rid").alias("records"))
    expected = F.when(F.col("listed_total").isNotNull(), F.greatest(
        F.ceil(F.col("listed_total") / LISTING_PAGE_SIZE), F.lit(1))).cast("bigint")
    return (per_fetch.join(per_ids, "fetch_id", "left")
            .withColumn("records", F.coalesce("records", F.lit(0)).cast("bigint"))
            .withColumn("expected_offsets", expected)
            .withColumn("repeated_pages", F.col("readable_pages") - F.col("good_offsets"))
            .withColumn("complete", F.coalesce(
                (F.col("good_offsets") == F.col("expected_offsets")) &
                (F.col("records") == F.col("listed_total")), F.lit(False)))
            .select("fetch_id", "endpoint", "pages_seen", "failed_pages", "unreadable_pages",
                    "listed_total", "expected_offsets", "good_offsets", "repeated_pages",
                    "records", "complete"))


# -- landing ---------------------------------------------------------------------
#: The landed tables, and how parsed pages become their rows.
EXTRACTS = {"products": products_from_pages, "users": users_from_pages, "orders": cart_lines_from_pages}


def run_days(pages: DataFrame) -> list[_dt.date]:
    """Days on which pages were fetched, in order."""
    return sorted(r[0] for r in pages.select(F.to_date("fetched_at")).where("fetched_at is not null").distinct().collect())


def land_day(pages: DataFrame, lake: Lake, day: _dt.date, tables: Iterable[str] = EXTRACTS,
             quarantine: bool = True) -> dict[str, int]:
    """Land one run day's snapshots from its pages alone; returns the rows of each table.

    What the extract rejects is set aside under the same day.  Landing a day again replaces it.
    """
    at = F.lit(day).cast("timestamp_ntz")
    parsed = parse_pages(pages.where((F.col("fetched_at") >= at) & (F.col("fetched_at") < at + F.expr("interval 1 day"))))
    rows = {t: EXTRACTS[t](parsed) for t in tables}
    if quarantine:
        rows |= {"_quarantine": quarantine_from_pages(parsed),
                 "_line_quarantine": rejected_lines_from_carts(carts_from_pages(parsed))}
    return try_all("shop extract", {
        t: lambda t=t: lake.write_snapshot(rows[t].drop("snapshot_date"), t, day) for t in rows})


def land_newest(pages: DataFrame, lake: Lake, tables: Iterable[str] = EXTRACTS) -> None:
    """Land of each table only the newest run day with usable records, parsing no earlier one."""
    wanted = set(tables)
    for day in reversed(run_days(pages)):
        if wanted:
            wanted = {t for t, n in land_day(pages, lake, day, sorted(wanted), quarantine=False).items() if not n}


def land_snapshots(df: DataFrame, lake: Lake, table: str) -> DataFrame:
    """Write each run day of ``df`` as that day's snapshot (a rerun replaces the day)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("snapshot_date").parquet(lake.path(table)))
    lake.landed.add(table)
    return lake.snapshots(table).select(*df.columns)


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return parse_pages(read_table(spark, root, "shop_pages"))


def _lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_work_dir(spark, "shop_lake"), new=True)


def shop_products_extract(spark: SparkSession, root: str) -> DataFrame:
    """Land one product snapshot per run day from the product listing pages."""
    parsed = _parsed(spark, root)
    lake = _lake(spark)
    land_quarantine(parsed, lake)
    return land_snapshots(products_from_pages(parsed), lake, "products")


def shop_users_extract(spark: SparkSession, root: str) -> DataFrame:
    """Land one user snapshot per run day from the user listing pages."""
    parsed = _parsed(spark, root)
    lake = _lake(spark)
    land_quarantine(parsed, lake)
    return land_snapshots(users_from_pages(parsed), lake, "users")


def shop_carts_extract(spark: SparkSession, root: str) -> DataFrame:
    """Land the cart lines of every run day, with order dates derived from cart ids."""
    parsed = _parsed(spark, root)
    lake = _lake(spark)
    land_quarantine(parsed, lake)
    land_line_quarantine(parsed, lake)
    return land_snapshots(cart_lines_from_pages(parsed), lake, "orders")


def land_line_quarantine(parsed: DataFrame, lake: Lake) -> DataFrame:
    """Set rejected lines of valid carts aside in a table of their own."""
    path = lake.path("_line_quarantine")
    rejected_lines_from_carts(carts_from_pages(parsed)).write.mode("overwrite").parquet(path)
    return lake.spark.read.parquet(path)


def land_quarantine(parsed: DataFrame, lake: Lake) -> DataFrame:
    quarantine_from_pages(parsed).write.mode("overwrite").parquet(lake.path("_quarantine"))
    return lake.spark.read.parquet(lake.path("_quarantine"))


def shop_record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write and return every shop page or record the extract rejects, with the reason."""
    return land_quarantine(_parsed(spark, root), _lake(spark))


def shop_page_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per paged listing: pages expected from its total versus pages received."""
    return page_audit(_parsed(spark, root))


# -- DuckDB statements stating what each extract returns ----------------------------
_DUCK_KIND = {
    "integer": "IN ('BIGINT', 'UBIGINT')",
    "number": "IN ('BIGINT', 'UBIGINT', 'DOUBLE')",
    "string": "= 'VARCHAR'",
    "object": "= 'OBJECT'",
    "array": "= 'ARRAY'",
}


def _duck_path(path: str) -> str:
    return "$." + ".".join(f'"{p}"' for p in path.split("."))


def duckdb_rejection_reason(fields, rec: str = "rec") -> str:
    arms = []
    for f in fields:
        t = f"json_type({rec}, '{_duck_path(f.path)}')"
        arms.append(f"WHEN {t} IS NULL OR {t} = 'NULL' THEN 'missing_or_null:{f.path}'")
        valid = f"{t} {_DUCK_KIND[f.kind]}" if f.kind in _DUCK_KIND else f"{_duck_expr(f, rec)} IS NOT NULL"
        arms.append(f"WHEN NOT ({valid}) THEN 'wrong_type:{f.path}'")
    return "CASE " + " ".join(arms) + " END"


def _duck_expr(f, rec: str = "rec") -> str:
    text = f"json_extract_string({rec}, '{_duck_path(f.path)}')"
    if f.spark_type == "string":
        return text
    if f.kind in ("whole", "numeric"):
        number = f"CASE WHEN regexp_matches({text}, '{NUMBER}') THEN TRY_CAST({text} AS DOUBLE) END"
        return number if f.kind == "numeric" else (
            f"CASE WHEN ({number}) = floor({number}) "
            f"THEN TRY_CAST(TRY_CAST({text} AS DECIMAL(38,9)) AS BIGINT) END")
    sql_type = "BIGINT" if f.spark_type == "bigint" else "DOUBLE"
    return f"CAST(json_extract({rec}, '{_duck_path(f.path)}') AS {sql_type})"


def _duck_value(f, rec: str = "rec") -> str:
    return f"{_duck_expr(f, rec)} AS {f.column}"


def _duck_records(endpoint: str) -> str:
    return f"""
SELECT page_id, fetch_id, CAST(fetched_at AS DATE) AS run_day,
       unnest(range(len(arr))) AS pos, unnest(arr) AS rec
FROM (SELECT *, CAST(json_extract(body, '$.{endpoint}') AS JSON[]) AS arr FROM shop_pages
      WHERE endpoint = '{endpoint}' AND http_status = 200 AND json_valid(body))"""


def duckdb_latest_records(endpoint: str, fields, key: str, extra: str = "") -> str:
    values = ", ".join(_duck_value(f) for f in fields if f.column)
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT run_day AS snapshot_date, {values}{extra},
         row_number() OVER (PARTITION BY run_day, {_duck_expr(fields[0])}
                            ORDER BY page_id DESC, pos DESC) AS rn
  FROM ({_duck_records(endpoint)}) WHERE {duckdb_rejection_reason(fields)} IS NULL) WHERE rn = 1"""


SHOP_PRODUCTS_EXTRACT_SQL = f"""
SELECT product_id, product_name, category, price, brand, rating, stock, snapshot_date
FROM ({duckdb_latest_records("products", PRODUCT_FIELDS, "product_id",
                    ", json_extract_string(rec, '$.brand') AS brand")})"""

SHOP_USERS_EXTRACT_SQL = f"""
SELECT user_id, first_name, last_name, age, gender, city, state, country, snapshot_date
FROM ({duckdb_latest_records("users", USER_FIELDS, "user_id")})"""

SHOP_CARTS_EXTRACT_SQL = f"""
WITH carts AS ({duckdb_latest_records("carts", CART_FIELDS, "cart_id",
                             ", CAST(json_extract(rec, '$.products') AS JSON[]) AS lines")}),
lines AS (SELECT snapshot_date, cart_id, user_id, unnest(lines) AS line FROM carts)
SELECT cart_id, user_id, {_duck_value(LINE_FIELDS[0], "line")},
       CAST(DATE '2024-01-01' + CAST(cart_id - 1 AS INTEGER) AS DATE) AS order_date,
       {", ".join(_duck_value(f, "line") for f in LINE_FIELDS[1:])}, snapshot_date
FROM lines WHERE {duckdb_rejection_reason(LINE_FIELDS, "line")} IS NULL"""

SHOP_RECORD_QUARANTINE_SQL = "SELECT page_id, endpoint, NULL::BIGINT AS record_id, " \
    "'unparseable_page' AS reason FROM shop_pages WHERE http_status = 200 AND NOT json_valid(body)" \
    + "".join(f"""
UNION ALL SELECT page_id, '{e}' AS endpoint,
  CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(rec, '$.id') AS BIGINT) END AS record_id, reason
FROM (SELECT *, {duckdb_rejection_reason(fields)} AS reason FROM ({_duck_records(e)})) WHERE reason IS NOT NULL"""
              for e, fields in ENDPOINT_FIELDS.items())

SHOP_PAGE_AUDIT_SQL = f"""
WITH p AS (SELECT *, http_status = 200 AND json_valid(body) AS readable FROM shop_pages),
ids AS ({" UNION ALL ".join(
    f"SELECT fetch_id, TRY_CAST(json_extract(rec, '$.id') AS BIGINT) AS rid FROM ({_duck_records(e)})"
    for e in ENDPOINT_FIELDS)}),
per_ids AS (SELECT fetch_id, count(DISTINCT rid) AS records FROM ids GROUP BY fetch_id),
f AS (
  SELECT fetch_id, max(endpoint) AS endpoint, count(*) AS pages_seen,
         count(*) FILTER (WHERE http_status <> 200) AS failed_pages,
         count(*) FILTER (WHERE http_status = 200 AND NOT readable) AS unreadable_pages,
         max(CASE WHEN readable THEN CAST(json_extract(body, '$.total') AS BIGINT) END)
           AS listed_total,
         count(DISTINCT CASE WHEN readable THEN skip END) AS good_offsets,
         count(*) FILTER (WHERE readable) AS readable_pages
  FROM p GROUP BY fetch_id)
SELECT f.fetch_id, endpoint, pages_seen, failed_pages, unreadable_pages, listed_total,
       CAST(greatest(ceil(listed_total / 100), 1) AS BIGINT) AS expected_offsets,
       good_offsets, readable_pages - good_offsets AS repeated_pages,
       coalesce(records, 0) AS records,
       coalesce(good_offsets = greatest(ceil(listed_total / 100), 1)
                AND coalesce(records, 0) = listed_total, false) AS complete
FROM f LEFT JOIN per_ids USING (fetch_id)"""
