"""Global positions in a total order, computed without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task. Here
the frame is range-partitioned and sorted by Spark, checkpointed so both passes
see the same partitions, and each row's position is its partition's offset (from
a per-partition count, one row per partition) plus its index within the
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ``order`` (which should be a total order)."""
    spark = df.sparkSession
    from strata.workspace import checkpoint_root

    checkpoint_root(spark)
    ranked = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ranked.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + local + 1)
        .drop("_pid", "_mid", "_offset")
    )
