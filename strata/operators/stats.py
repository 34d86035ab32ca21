"""Exact order statistics per group without gathering a group's rows in one buffer.

Values are first counted per (group, value) with partial aggregation, so a group
with many repeated values shrinks to its distinct values; a running sum over the
distinct values sorted within each group (a spillable window) then locates the
middle ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Median of ``value`` per ``keys``: the mean of the two middle values for an even count."""
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(
        *keys, value,
        F.sum("_c").over(w).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
    )
    low_rank = F.floor((F.col("_n") + 1) / 2)
    high_rank = F.floor(F.col("_n") / 2) + 1
    return ranked.groupBy(*keys).agg(
        ((F.min(F.when(F.col("_cum") >= low_rank, F.col(value)))
          + F.min(F.when(F.col("_cum") >= high_rank, F.col(value)))) / 2).alias(name)
    )
