"""Alerts for expected daily files that do not land, while other files keep arriving."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strata.sources.landing import is_read
from strata.streaming.streams import run_stream, write_batch_rows

DAY_MS = 86_400_000


def _find_gaps(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Report each gap of one entity once, when its first day is over.

    The state holds the day and time of the latest delivery, and whether the gap after it is reported.
    """
    last_day, last_landed, reported = state.get if state.exists else (None, None, False)
    gaps = []
    if not state.hasTimedOut:
        latest: dict[int, int] = {}  # the latest delivery of each day
        for batch in batches:
            for day, landed in batch[batch["delivered"]].groupby("day")["landed"].max().items():
                latest[int(day)] = max(int(landed), latest.get(int(day), 0))
        for day, landed in sorted(latest.items()):
            if last_day is not None and day > last_day + 1 and not reported:
                gaps.append((key[0], last_day + 1, last_landed))
            if day == last_day:
                landed = max(landed, last_landed)
            last_day, last_landed, reported = day, landed, False
    if last_day is not None:
        # The watermark stands one millisecond before the latest day on which anything landed.
        over = (last_day + 2) * DAY_MS - 2
        if not reported and state.getCurrentWatermarkMs() >= over:
            gaps.append((key[0], last_day + 1, last_landed))
            reported = True
        state.update((last_day, last_landed, reported))
        if not reported:
            state.setTimeoutTimestamp(over)
    yield pd.DataFrame(gaps, columns=["entity", "day", "landed"])


def missing_deliveries(landings: DataFrame) -> DataFrame:
    """Gaps in the daily deliveries of each entity, from a stream of landed objects (path, entity, landed_at).

    Every entity is expected to deliver a file that the bronze scan reads on each UTC day after
    its first one. A day is over once any object, read or not, has landed on a later day; so the
    landings of others reveal a silent entity. Objects must arrive in the order of their days;
    those without a landing time are left out. One row per gap: entity, missing_day (its first
    day) and last_landed_at (the latest delivery before it).
    """
    landed = landings.where(F.col("landed_at").isNotNull()).select(
        F.coalesce("entity", F.lit("")).alias("entity"), F.unix_micros("landed_at").alias("landed"),
        F.coalesce(is_read(F.col("path")) & F.col("path").isNotNull() & F.col("entity").isNotNull(), F.lit(False)).alias("delivered"),
    )
    day = F.floor(F.col("landed") / (DAY_MS * 1000)).cast("int")
    days = landed.withColumn("day", day).withColumn("day_start", F.timestamp_millis(F.col("day").cast("long") * DAY_MS))
    gaps = days.withWatermark("day_start", "1 millisecond").groupBy("entity").applyInPandasWithState(
        _find_gaps, "entity string, day int, landed long", "day int, landed long, reported boolean",
        "append", GroupStateTimeout.EventTimeTimeout,
    )
    return gaps.select(
        "entity", F.date_from_unix_date("day").alias("missing_day"), F.timestamp_micros("landed").alias("last_landed_at")
    )


def alert_missing_deliveries(landings: DataFrame, alerts: str, checkpoint: str):
    """Store the alerts of a stream of landed objects in the folder ``alerts``, each once also after a restart."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_rows(batch, alerts, batch_id)

    return run_stream(missing_deliveries(landings).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts stored so far."""
    schema = "entity string, missing_day date, last_landed_at timestamp, _batch long"
    return spark.read.schema(schema).parquet(alerts).drop("_batch")
