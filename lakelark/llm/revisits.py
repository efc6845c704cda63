"""Resolve not-modified captures of a web archive to the response they confirm.

A crawler that asks again for a page it has may get "304 Not Modified": no body,
some headers.  Such a capture stands for the latest earlier full response of the
same canonical URL, if the validators agree.  Its record is then the stored
response's headers, updated by those headers that a 304 may change.

The as-of join runs on captures in order of URL and time, cut into slices that may
split a URL: within a slice a window finds the latest full response, and what a
slice must know of earlier ones comes from one row per URL and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelark.session import new_work_dir

#: Headers of a 304 that describe its own message, not the stored response.
OWN_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type",
               "keep-alive", "proxy-authenticate", "proxy-authorization",
               "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, default port, fragment, tracking and a last slash."""
    out = F.regexp_replace(F.trim(url), r"#.*$", "")
    out = F.regexp_replace(out, r"(?i)([?&])(?:(?:utm_[a-z]+|fbclid|gclid)=[^&]*(?:&|$))+", "$1")
    out = F.regexp_replace(out, r"[?&]+$", "")
    host = F.lower(F.regexp_extract(out, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1))
    rest = F.regexp_extract(out, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*(.*)$", 1)
    return F.concat(F.regexp_replace(F.regexp_replace(host, r"^www\d*\.", ""), r":(80|443)$", ""),
                    F.regexp_replace(rest, r"/(?=\?|$)", ""))


def header_map(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ in case only, the last stays."""
    lowered = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    entries = F.coalesce(lowered, F.array().cast("array<struct<key:string,value:string>>"))
    names = F.transform(entries, lambda e: e["key"])
    last = F.filter(entries, lambda e, i: F.size(names) - F.array_position(F.reverse(names), e["key"]) == i)
    return F.map_from_entries(last)


def _weak(tag: Column) -> Column:
    return F.regexp_replace(F.trim(tag), r"^W/", "")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Match every 304 of ``captures`` with the response it confirms.

    ``captures`` has record_id, url, captured_at, status and headers (map of
    strings).  Returns one row per 304: record_id, url, captured_at, refers_to (the
    record_id of the latest full response, status 200, captured strictly earlier
    under the same canonical URL), outcome and headers.  The outcome is

    * ``resolved``: the entity tags agree (weakly) or, if either lacks one, the
      last-modified dates; the headers are the stored ones updated by the 304's;
    * ``unverified``: neither validator is there on both sides;
    * ``changed``: the validators differ;
    * ``missing``: there is no earlier full response, or URL or time is null.

    Other than for ``resolved``, the headers are the 304's own.  Of full responses
    captured at the same time the greatest record_id counts.  Repeated rows are
    answered as often as they occur.  An empty table gives no rows.
    """
    path = new_work_dir(captures.sparkSession, "revisits")
    rows = captures.where("status in (200, 304)").select(
        "record_id", "url", "captured_at", (F.col("status") == 304).alias("again"),
        header_map(F.col("headers")).alias("headers"), canonical_url(F.col("url")).alias("page"))
    partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # At one time, revisits come first, so that they see strictly earlier responses only.
    (rows.repartitionByRange(partitions, "page", "captured_at", F.desc("again"), "record_id")
     .withColumn("slice", F.spark_partition_id()).write.parquet(path))
    rows = captures.sparkSession.read.parquet(path)

    response = F.when(~F.col("again") & F.col("page").isNotNull() & F.col("captured_at").isNotNull(),
                      F.struct("captured_at", "record_id", "headers"))
    in_slice = (Window.partitionBy("page", "slice").orderBy("captured_at", F.desc("again"), "record_id")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    slices = rows.groupBy("page", "slice").agg(
        F.max_by(response, F.when(response.isNotNull(), F.struct("captured_at", "record_id"))).alias("latest"),
        F.max(F.when(response.isNotNull(), F.col("captured_at"))).alias("until"))
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("page", "slice", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    carried = carried.where("carried is not null")
    own, old = F.col("headers"), F.col("stored.headers")
    found = (rows.withColumn("near", F.last(response, ignorenulls=True).over(in_slice)).where("again")
             .join(carried, ["page", "slice"], "left")
             .withColumn("stored", F.when(F.col("captured_at").isNotNull(), F.coalesce("near", "carried"))))

    tags = _weak(own["etag"]) == _weak(old["etag"])
    same = F.coalesce(tags, F.trim(own["last-modified"]) == F.trim(old["last-modified"]))
    outcome = (F.when(F.col("stored").isNull(), "missing").when(same.isNull(), "unverified")
               .when(same, "resolved").otherwise("changed"))
    news = F.map_filter(own, lambda k, _: ~k.isin(OWN_HEADERS))
    merged = F.map_concat(F.map_filter(old, lambda k, _: ~F.map_contains_key(news, k)), news)
    return (found.withColumn("outcome", outcome)
            .select("record_id", "url", "captured_at",
                    F.col("stored.record_id").alias("refers_to"), "outcome",
                    F.when(F.col("outcome") == "resolved", merged).otherwise(own).alias("headers")))
