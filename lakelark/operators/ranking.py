"""Top-k per group that stays bounded when one group holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_col: Column | None = None,
                    salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    A hot group is first cut into ``salt_buckets`` pieces by a hash of
    ``salt_col``; each piece keeps its own top ``k`` and the final ranking
    sees at most ``k * salt_buckets`` rows per group.  ``order`` must be a
    total order (end it with a unique column) for a deterministic result.
    """
    salt = F.pmod(F.xxhash64(salt_col if salt_col is not None else F.struct(*df.columns)),
                  F.lit(salt_buckets))
    pieces = Window.partitionBy(*group_cols, "__salt").orderBy(*order)
    pre = (df.withColumn("__salt", salt)
             .withColumn("__pre", F.row_number().over(pieces))
             .where(F.col("__pre") <= k)
             .drop("__pre", "__salt"))
    whole = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(whole)).where(F.col(rank_col) <= k)
