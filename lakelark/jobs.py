"""Command-line entry points of the daily pipeline: extract, load, transform, check, report.

    python -m lakelark.jobs extract --source sales --jdbc-url URL --jdbc-schema SH --lake DIR
    python -m lakelark.jobs extract --source sales --tables DIR --lake DIR
    python -m lakelark.jobs extract --source shop --api-url TEMPLATE --lake DIR
    python -m lakelark.jobs load --source sales --lake DIR --warehouse DIR
    python -m lakelark.jobs load --source shop --lake DIR --warehouse DIR
    python -m lakelark.jobs transform --lake DIR --warehouse DIR [--target T] [--exclude M ...]
    python -m lakelark.jobs check --source sales|shop --warehouse DIR [--target T]
    python -m lakelark.jobs report --warehouse DIR

Each command is one Spark application; any scheduler can run them in order.
The lake and warehouse folders must be shared storage on a cluster.  ``check`` ends with
status 1 if a check of the stored tables fails.
"""

from __future__ import annotations

import argparse
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelark.plans import daily_runs, sales_extract, sales_load, shop_extract, shop_models
from lakelark.session import build_session
from lakelark.sinks.lake import Lake
from lakelark.sinks.warehouse import Warehouse
from lakelark.sources.calendar import calendar_dimension
from lakelark.sources.paged_api import read_listing

SHOP_ENDPOINTS = ["products", "users", "carts"]


def extract_sales(spark: SparkSession, lake: Lake, source, day: _dt.date) -> None:
    """Land the dimensions, then the fact: in full without a mark, incrementally with one."""
    sales_extract.extract_dimensions(source, lake, day)
    sales_extract.extract_incremental(source, lake, day)


def extract_shop(spark: SparkSession, lake: Lake, api_url: str) -> None:
    """Fetch every listing's raw pages, land them, then land the validated snapshots."""
    run_ts = _dt.datetime.now(_dt.timezone.utc)
    fetch_base = int(run_ts.timestamp()) * 10
    pages: DataFrame | None = None
    for i, endpoint in enumerate(SHOP_ENDPOINTS):
        listing = read_listing(spark, api_url, endpoint, fetch_id=fetch_base + i)
        pages = listing if pages is None else pages.unionByName(listing)
    raw_path = lake.path("pages")
    (pages.withColumn("page_id", F.col("fetch_id") * 100_000_000 + F.col("page_id"))
     .withColumn("snapshot_date", F.to_date("fetched_at"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(raw_path))
    shop_extract.land_day(lake.snapshots("pages"), lake, run_ts.date())
    lake.write_snapshot(calendar_dimension(spark), "dates", run_ts.date())


def load_sales(lake: Lake, wh: Warehouse) -> DataFrame:
    """Replace the dimensions from their latest snapshots, load pending fact batches, audit."""
    staged = {n: lake.latest_snapshot(n).drop("snapshot_date")
              for n in sales_extract.DIMENSION_TABLES}
    sales_load.load_dimensions_from(wh, staged)
    sales_load.load_fact(lake.batches(sales_extract.FACT_TABLE), wh)
    return sales_load.table_audit(wh)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="lakelark.jobs")
    ap.add_argument("command", choices=["extract", "load", "transform", "check", "report"])
    ap.add_argument("--source", choices=["sales", "shop"], default="sales")
    ap.add_argument("--lake")
    ap.add_argument("--warehouse")
    ap.add_argument("--warehouse-name", default="lakelark")
    ap.add_argument("--tables", help="folder of source tables to extract from instead of JDBC")
    ap.add_argument("--jdbc-url")
    ap.add_argument("--jdbc-schema", default="sh")
    ap.add_argument("--api-url", help="page URL template with {endpoint}, {limit}, {skip}")
    ap.add_argument("--day", type=_dt.date.fromisoformat,
                    default=_dt.datetime.now(_dt.timezone.utc).date())
    ap.add_argument("--target", default="analytics")
    ap.add_argument("--exclude", nargs="*", default=[])
    args = ap.parse_args(argv)

    spark = build_session()
    lake = Lake(spark, args.lake) if args.lake else None
    wh = Warehouse(spark, args.warehouse, args.warehouse_name) if args.warehouse else None
    if args.command == "extract" and args.source == "sales":
        if args.jdbc_url:
            from lakelark.sources.jdbc import jdbc_source
            source = jdbc_source(spark, args.jdbc_url, args.jdbc_schema)
        else:
            source = sales_extract.lake_source(spark, args.tables)
        extract_sales(spark, lake, source, args.day)
    elif args.command == "extract":
        extract_shop(spark, lake, args.api_url)
    elif args.command == "load" and args.source == "sales":
        load_sales(lake, wh).show(truncate=False)
    elif args.command == "load":
        shop_models.load_shop(lake, wh).show(truncate=False)
    elif args.command == "report":
        daily_runs.stored_reports(wh).show(1000, truncate=False)
    elif args.command == "check":
        found = daily_runs.check_sales(wh) if args.source == "sales" else daily_runs.check_shop(wh, args.target)
        failures = found.collect()
        for r in failures:
            print(f"{r.model}.{r.column_name} {r.check_name}: {r.failures}")
        if any(r.failures for r in failures):
            raise SystemExit(1)
    else:
        shop_models.run_transform(lake, wh, args.target, exclude=tuple(args.exclude)) \
            .show(truncate=False)


if __name__ == "__main__":
    main()
