"""Equi-joins that stay balanced when a few keys hold a large share of one side.

The heavy keys of the large side are found with a Misra-Gries summary (at most
``k`` candidates, so the list is small by construction). Rows of heavy keys on
the large side are spread over ``buckets`` salt values; only the matching rows
of the other side are copied once per salt value. Other keys keep salt 0 and
join as usual, so no key's rows meet in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.sketches import misra_gries


def heavy_keys(df: DataFrame, key: str, share: float = 0.01, k: int = 1000) -> list[int]:
    """Keys holding at least about ``share`` of the rows (a bounded candidate list)."""
    summary, n = misra_gries(df, key, k)
    if n == 0:
        return []
    slack = n / (k + 1)
    # At most k keys: the summary holds no more counters than that.
    return [r[key] for r in summary.where(F.col("count") >= F.lit(share * n - slack)).select(key).collect()]


def salted_join(
    large: DataFrame,
    small: DataFrame,
    large_key: str,
    small_key: str,
    condition: Column | None = None,
    how: str = "inner",
    buckets: int = 32,
    share: float = 0.01,
) -> DataFrame:
    """Join ``large`` to ``small`` on ``large_key == small_key`` (and ``condition``), salting heavy keys."""
    hot = heavy_keys(large, large_key, share)
    is_hot_large = F.col(large_key).isin(hot)
    salted_large = large.withColumn(
        "_salt", F.when(is_hot_large, F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), F.lit(buckets))).otherwise(0)
    )
    salts = F.when(F.col(small_key).isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn("_salt_s", F.explode(salts))
    cond = (F.col(large_key) == F.col(small_key)) & (F.col("_salt") == F.col("_salt_s"))
    if condition is not None:
        cond = cond & condition
    return salted_large.join(salted_small, cond, how).drop("_salt", "_salt_s")
