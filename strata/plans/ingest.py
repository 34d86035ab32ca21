"""Raw landing folder -> bronze Parquet.

Every CSV delivery of an entity is read as text, bound by header name, tagged
with its source file and one load time for the run, and written over the bronze
folder. The plan is scan -> project -> write with no shuffle, so it scales with
the number of file splits.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.operators.audit import ingest_timestamp
from strata.sources.landing import read_csv_folder
from strata.workspace import run_timestamp

log = logging.getLogger(__name__)


def bronze_frame(
    spark: SparkSession,
    raw_folder: str,
    columns: Sequence[str] | None = None,
    run_ts: datetime | None = None,
    options: dict | None = None,
    headers: DataFrame | None = None,
) -> DataFrame:
    """The bronze rows of a raw folder, not yet written."""
    df = read_csv_folder(spark, raw_folder, columns=columns, options=options, headers=headers)
    return ingest_timestamp(df, run_ts or run_timestamp())


def write_bronze(df: DataFrame, bronze_folder: str) -> None:
    """Replace the bronze folder with unpartitioned Parquet."""
    df.write.mode("overwrite").parquet(bronze_folder)


def raw_to_bronze(
    spark: SparkSession,
    raw_folder: str,
    bronze_folder: str,
    columns: Sequence[str] | None = None,
    run_ts: datetime | None = None,
    options: dict | None = None,
    headers: DataFrame | None = None,
) -> str:
    """Read every landed CSV file as text and replace the bronze folder.

    Reports the outcome through logging and re-raises read or write errors.
    Returns the bronze folder.
    """
    try:
        df = bronze_frame(spark, raw_folder, columns, run_ts, options, headers)
        write_bronze(df, bronze_folder)
    except Exception:
        log.exception("bronze ingestion failed: %s -> %s", raw_folder, bronze_folder)
        raise
    log.info("bronze ingestion done: %s -> %s", raw_folder, bronze_folder)
    return bronze_folder


def read_bronze(spark: SparkSession, bronze_folder: str) -> DataFrame:
    """Read a bronze folder without merging Parquet schemas."""
    return spark.read.option("mergeSchema", False).parquet(bronze_folder)
