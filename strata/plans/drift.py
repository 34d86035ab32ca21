"""Silver columns whose values are distributed differently from one landing month to the next.

Numbers are compared by the largest distance between two months' cumulative shares,
text by the largest change of any value's share. Each month of a numeric column is kept as a
thousand quantiles of a mergeable sketch, so no month's values are gathered or sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.casts import strip_ws

QUANTILES = 1000
LEAST_DISTANCE = 0.05
CERTAINTY = 1.63  # of the two-sample test at the 1 % level
RESULT = ("entity", "column_name", "month", "values_before", "values_now", "distance", "drifted")


def _months(silver: DataFrame) -> DataFrame:
    """Each landing month with silver rows, and the one before it."""
    months = silver.select("month").distinct()
    return months.withColumn("before", F.lag("month").over(Window.orderBy("month"))).where("before is not null")


def _numbers(silver: DataFrame, months: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = silver.select("month", F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).cast("double").alias("value")) for name in columns
    ]))).where("value is not null and not isnan(value)")
    at = [(i + 0.5) / QUANTILES for i in range(QUANTILES)]
    known = values.groupBy("column_name", "month").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("value", at, 20 * QUANTILES).alias("points"))
    paired = _paired(months, known, columns, ("n", "points"))

    def distances(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        share = lambda points, values: np.searchsorted(points, values, "right") / QUANTILES
        for batch in batches:
            found = []
            for one, two in zip(batch["points_before"], batch["points_now"]):
                both = None if one is None or two is None else np.concatenate([one, two])
                found.append(None if both is None else float(np.abs(share(one, both) - share(two, both)).max()))
            yield batch[["column_name", "month", "values_before", "values_now"]].assign(distance=pd.Series(found, batch.index, "float64"))

    return paired.select(
        "column_name", "month", F.col("n_before").alias("values_before"), F.col("n_now").alias("values_now"), "points_before", "points_now"
    ).mapInPandas(distances, "column_name string, month date, values_before bigint, values_now bigint, distance double")


def _texts(silver: DataFrame, months: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = silver.select("month", F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lower(strip_ws(F.col(name))).alias("value")) for name in columns
    ]))).where("value is not null")
    counts = values.groupBy("column_name", "month", "value").agg(F.count(F.lit(1)).alias("k"))
    sizes = _paired(months, counts.groupBy("column_name", "month").agg(F.sum("k").alias("n")), columns, ("n",))
    now = counts.join(months, "month").select("column_name", "month", "value", F.col("k").alias("now"), F.lit(0).alias("earlier"))
    earlier = counts.withColumnRenamed("month", "before").join(months, "before").select(
        "column_name", "month", "value", F.lit(0).alias("now"), F.col("k").alias("earlier")
    )
    both = now.unionByName(earlier).groupBy("column_name", "month", "value").agg(F.sum("now").alias("now"), F.sum("earlier").alias("earlier"))
    change = F.max(F.abs(F.col("now") / F.col("n_now") - F.col("earlier") / F.col("n_before")))
    distances = both.join(sizes.where("n_now > 0 and n_before > 0"), ["column_name", "month"]).groupBy("column_name", "month").agg(change.alias("distance"))
    return sizes.join(distances, ["column_name", "month"], "left").select(
        "column_name", "month", F.col("n_before").alias("values_before"), F.col("n_now").alias("values_now"), "distance"
    )


def _paired(months: DataFrame, known: DataFrame, columns: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Every column and month with ``values`` of that month (``_now``) and of the one before (``_before``); counts are 0 without any."""
    wanted = months.withColumn("column_name", F.explode(F.array(*map(F.lit, columns))))
    side = lambda month, ending: known.select("column_name", F.col("month").alias(month), *[F.col(v).alias(v + ending) for v in values])
    joined = wanted.join(side("month", "_now"), ["column_name", "month"], "left").join(side("before", "_before"), ["column_name", "before"], "left")
    return joined.na.fill(0, ["n_now", "n_before"])


def landing_drift(silver: DataFrame, entity: str, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """Per column and landing month after the first: values compared, ``distance`` from the month before, and whether it ``drifted``.

    ``silver`` carries ``_landed_at``. Nulls and NaN are left out; text is compared without regard to case and surrounding
    white space. ``distance`` is null where a month has no values, and within 0.01 of the exact one.
    """
    month = F.trunc(F.to_date(F.to_utc_timestamp("_landed_at", F.current_timezone())), "month")
    rows = silver.select(month.alias("month"), *numbers, *texts)
    months = _months(rows)
    parts = ([_numbers(rows, months, numbers)] if numbers else []) + ([_texts(rows, months, texts)] if texts else [])
    found = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    chance = CERTAINTY * F.sqrt(1 / F.nullif("values_before", F.lit(0)) + 1 / F.nullif("values_now", F.lit(0)))
    drifted = F.coalesce((F.col("distance") > LEAST_DISTANCE) & (F.col("distance") > chance), F.lit(False))
    return found.withColumns({"entity": F.lit(entity), "drifted": drifted}).select(*RESULT)
