"""Publishing landed tables to a second warehouse over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakelark.sinks.lake import Lake

SHOP_PUBLISHED = ["products", "users", "dates", "orders"]


def publish_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                  batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Replace ``table`` in the target database with ``df`` (created if absent).

    ``truncate`` keeps the target's definition and grants on overwrite;
    ``partitions`` caps the number of concurrent connections.
    """
    out = df.coalesce(partitions) if partitions else df
    writer = (out.write.format("jdbc").mode("overwrite").option("url", url)
              .option("dbtable", table).option("batchsize", str(batch_size))
              .option("truncate", "true"))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish_latest_shop(lake: Lake, url: str, schema: str = "STAGING",
                        properties: dict | None = None,
                        tables: list[str] = SHOP_PUBLISHED) -> list[str]:
    """Publish the latest snapshot of each shop table as ``<schema>.<TABLE>``.

    Every table is tried; the job fails afterwards if any failed.
    """
    done, errors = [], []
    for t in tables:
        target = f"{schema}.{t.upper()}"
        try:
            publish_table(lake.latest_snapshot(t).drop("snapshot_date"), url, target, properties)
            done.append(target)
        except Exception as exc:  # every table is tried before failing
            errors.append(f"{t}: {exc}")
    if errors:
        raise RuntimeError("publish failed for " + "; ".join(errors))
    return done
