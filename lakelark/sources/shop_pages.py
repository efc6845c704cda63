"""Parsing raw pages of the paged shop API into validated records.

Every page body is parsed once with ``try_parse_json`` into a VARIANT; an
invalid body gives NULL instead of failing the job.  A record's fields are
read with ``variant_get`` and their JSON types checked with
``schema_of_variant``, so validation (present, non-null, integer / number /
string / object) runs JVM-side with no Python in the path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
#: A number as JSON or a string spells it.
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
DIGITS = r"^-?[0-9]{1,18}$"


@dataclass(frozen=True)
class Field:
    """A required JSON field, its expected JSON type and its output column."""

    path: str          # JSON path below the record, e.g. "address.city"
    # "integer", "number", "string", "object" or "array"; "numeric" also takes strings that
    # spell a number, and "whole" such values without a fraction (2.0 counts as 2).
    kind: str
    column: str | None = None
    spark_type: str | None = None


# Required fields of each endpoint's records, in the order they are checked.
PRODUCT_FIELDS = [
    Field("id", "integer", "product_id", "bigint"),
    Field("title", "string", "product_name", "string"),
    Field("category", "string", "category", "string"),
    Field("price", "number", "price", "double"),
    Field("rating", "number", "rating", "double"),
    Field("stock", "integer", "stock", "bigint"),
]
USER_FIELDS = [
    Field("id", "integer", "user_id", "bigint"),
    Field("firstName", "string", "first_name", "string"),
    Field("lastName", "string", "last_name", "string"),
    Field("age", "integer", "age", "bigint"),
    Field("gender", "string", "gender", "string"),
    Field("address", "object"),
    Field("address.city", "string", "city", "string"),
    Field("address.state", "string", "state", "string"),
    Field("address.country", "string", "country", "string"),
]
CART_FIELDS = [
    Field("id", "whole", "cart_id", "bigint"),
    Field("userId", "whole", "user_id", "bigint"),
    Field("products", "array"),
]
LINE_FIELDS = [
    Field("id", "whole", "product_id", "bigint"),
    Field("quantity", "whole", "quantity", "bigint"),
    Field("price", "numeric", "price", "double"),
    Field("total", "numeric", "total", "double"),
    Field("discountedTotal", "numeric", "discounted_total", "double"),
]
ENDPOINT_FIELDS = {"products": PRODUCT_FIELDS, "users": USER_FIELDS, "carts": CART_FIELDS}
LISTING_PAGE_SIZE = 100


def parse_pages(pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Pages with the parsed body ``doc`` (NULL when unparseable) and the UTC run day.

    ``carry`` names extra input columns to keep (an event-time column, say).
    """
    return pages.select(
        "page_id", "fetch_id", "endpoint", "fetched_at", "skip", "http_status", *carry,
        F.when(F.col("http_status") == 200, F.try_parse_json("body")).alias("doc"),
        F.to_date("fetched_at").alias("run_day"))


def _json_path(path: str) -> str:
    return "$" + "".join(f"['{p}']" for p in path.split("."))


def json_type(record: Column, path: str, kind: str | None = None) -> Column:
    """The JSON type name of a field: NULL when absent, 'VOID' for a JSON null.

    For a field expected to be an array or an object only that much is
    checked (by whether it casts), since naming the full type of a nested
    value would walk all of it.
    """
    value = F.try_variant_get(record, _json_path(path), "variant")
    if kind in ("array", "object"):
        target = "array<variant>" if kind == "array" else "map<string,variant>"
        return (F.when(value.isNull(), F.lit(None).cast("string"))
                .when(F.is_variant_null(value), F.lit("VOID"))
                .when(F.try_variant_get(value, "$", target).isNotNull(), F.lit(kind.upper()))
                .otherwise(F.lit("OTHER")))
    if kind in ("whole", "numeric"):
        return (F.when(value.isNull(), F.lit(None).cast("string"))
                .when(F.is_variant_null(value), F.lit("VOID"))
                .when(_spelled_value(value, kind).isNotNull(), F.lit(kind.upper()))
                .otherwise(F.lit("OTHER")))
    return F.schema_of_variant(value)


def _spelled_value(value: Column, kind: str) -> Column:
    """A number, or a string that spells one, as a double or (``whole``) a bigint; else NULL."""
    text = F.try_variant_get(value, "$", "string")
    if kind == "numeric":
        return F.when(text.rlike(NUMBER), text.try_cast("double"))
    # Nearly all whole numbers are plain digits; only others are looked at more closely.
    number = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.coalesce(F.when(text.rlike(DIGITS), text.try_cast("bigint")),
                      F.when(number == F.floor(number), text.try_cast("decimal(38,9)").try_cast("bigint")))


def _type_ok(t: Column, kind: str) -> Column:
    if kind == "integer":
        return t.isin(*INTEGER_TYPES)
    if kind == "number":
        return t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    if kind == "string":
        return t == "STRING"
    if kind == "object":
        return t.startswith("OBJECT")
    if kind == "array":
        return t.startswith("ARRAY")
    if kind in ("whole", "numeric"):
        return t == kind.upper()
    raise ValueError(kind)


def _reason_from_types(types: list[Column], fields: list[Field]) -> Column:
    reason = F.lit(None).cast("string")
    for t, f in reversed(list(zip(types, fields))):
        reason = (F.when(t.isNull() | (t == "VOID"), F.lit(f"missing_or_null:{f.path}"))
                  .when(~_type_ok(t, f.kind), F.lit(f"wrong_type:{f.path}"))
                  .otherwise(reason))
    return reason


def rejection_reason(record: Column, fields: list[Field]) -> Column:
    """The first failing field's reason, or NULL for a valid record."""
    return _reason_from_types([json_type(record, f.path, f.kind) for f in fields], fields)


def field_value(record: Column, f: Field) -> Column:
    if f.kind in ("whole", "numeric"):
        return _spelled_value(F.try_variant_get(record, _json_path(f.path), "variant"), f.kind)
    return F.try_variant_get(record, _json_path(f.path), f.spark_type)


def records(parsed: DataFrame, endpoint: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of the endpoint's record array in a readable 200 page.

    Columns: page_id, fetch_id, run_day, the ``carry`` columns, pos (position
    in the page) and rec.
    """
    # An unreadable page has a NULL document and so explodes into no rows;
    # filtering on the document would parse every body twice.
    arr = F.try_variant_get(F.col("doc"), f"$['{endpoint}']", "array<variant>")
    return (parsed.where(F.col("endpoint") == endpoint)
            .select("page_id", "fetch_id", "run_day", *carry,
                    F.posexplode(arr).alias("pos", "rec")))


def validated_records(parsed: DataFrame, endpoint: str, fields: list[Field],
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """:func:`records` with each record's ``reason`` (NULL when valid) and ``record_id``.

    The JSON types are computed per array element before the explode, so a
    later filter on ``reason`` cannot be pushed below them and recompute them.
    """
    names = [f"__t{i}" for i in range(len(fields))]
    arr = F.try_variant_get(F.col("doc"), f"$['{endpoint}']", "array<variant>")
    typed = F.transform(arr, lambda r: F.struct(
        r.alias("rec"), *[json_type(r, f.path, f.kind).alias(n) for n, f in zip(names, fields)]))
    recs = (parsed.where(F.col("endpoint") == endpoint)
            .select("page_id", "fetch_id", "run_day", *carry,
                    F.posexplode(typed).alias("pos", "item"))
            .select("page_id", "fetch_id", "run_day", *carry, "pos", "item.*"))
    id_type = F.col(names[0]) if (fields[0].path, fields[0].kind) == ("id", "integer") else json_type(F.col("rec"), "id")
    rid = F.when(id_type.isin(*INTEGER_TYPES), F.try_variant_get(F.col("rec"), "$.id", "bigint"))
    return (recs.withColumn("reason", _reason_from_types([F.col(n) for n in names], fields))
            .withColumn("record_id", rid).drop(*names))


def latest_copy(valid: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """One row per (run day, key): the copy from the greatest page (then position).

    ``max_by`` is a partial aggregate, so a record repeated on many pages is
    combined map-side.
    """
    order = F.struct("page_id", "pos")
    return (valid.groupBy("run_day", key)
            .agg(F.max_by(F.struct(*value_cols), order).alias("best"))
            .select("run_day", key, "best.*"))
