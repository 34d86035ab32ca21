"""Audit columns: where a row came from and when a layer processed it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def source_file_lineage(df: DataFrame, name: str = "_source_file") -> DataFrame:
    """Add the URI of the file each row was read from (right after a file scan)."""
    return df.withColumn(name, F.col("_metadata.file_path"))


def stamp(df: DataFrame, name: str, ts: datetime | None = None) -> DataFrame:
    """Add one instant for the whole write: ``ts`` when given, else the query start time."""
    value = F.lit(ts).cast("timestamp") if ts is not None else F.current_timestamp()
    return df.withColumn(name, value)


def ingest_timestamp(df: DataFrame, ts: datetime | None = None) -> DataFrame:
    """Add ``_bronze_ingested_at``, one instant for the whole write."""
    return stamp(df, "_bronze_ingested_at", ts)


def processed_timestamp(df: DataFrame, ts: datetime | None = None) -> DataFrame:
    """Add ``dw_processed_at``, one instant for the whole write."""
    return stamp(df, "dw_processed_at", ts)
