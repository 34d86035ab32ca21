"""Small-memory summaries: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HLL sketches, which merge across tasks and across
groups (day sketches union into month sketches without re-reading rows).
Quantiles use Spark's Greenwald-Khanna ``percentile_approx``, which returns
actual input values. Heavy hitters use Misra-Gries summaries: each task keeps at
most ``k`` counters, summaries are merged by key and pruned again, and every
count is underestimated by at most N / (k + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hll_estimate(sketch: Column | str) -> Column:
    """Distinct-count estimate of an HLL sketch, as double."""
    return F.hll_sketch_estimate(sketch).cast("double")


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction to at most k counters: subtract the (k+1)-th largest count."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _partial_summary(key: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            n += len(pdf)
            vc = pdf[key].value_counts(dropna=True)
            acc = _prune(acc.add(vc, fill_value=0).astype("int64"), k)
        # One extra row (null key) carries the task's row count.
        keys = [*acc.index.astype("int64").tolist(), None]
        yield pd.DataFrame({key: pd.array(keys, dtype="Int64"), "count": [*acc.values.tolist(), n]})

    return summarize


def misra_gries(df: DataFrame, key: str, k: int = 2000) -> tuple[DataFrame, int]:
    """Merged Misra-Gries summary of an integer key and the number of rows summarised.

    Each task summarises its rows with k counters; the per-task summaries (at
    most k rows each) are summed per key and pruned once more with the same
    rule, keeping the N / (k + 1) error bound of a mergeable summary. Returns
    (summary with at most k rows of key and count, N).
    """
    from strata.workspace import materialize

    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("count", T.LongType())])
    partial = materialize(df.select(F.col(key).cast("long").alias(key)).mapInPandas(_partial_summary(key, k), schema))
    n = partial.where(F.col(key).isNull()).agg(F.sum("count")).first()[0] or 0
    merged = partial.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("count").alias("count"))
    # The (k+1)-th largest merged count, found with a top-(k+1) query.
    top = merged.orderBy(F.col("count").desc()).limit(k + 1)
    cut_row = top.agg(F.count(F.lit(1)).alias("n"), F.min("count").alias("c")).first()
    cut = cut_row["c"] if cut_row["n"] > k else 0
    return merged.withColumn("count", F.col("count") - F.lit(cut)).where(F.col("count") > 0), n
