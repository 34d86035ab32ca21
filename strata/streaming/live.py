"""Daily sales totals that stay right while raw files keep arriving.

One stream takes each new file through every layer: bronze rows, silver rows, the
current version of each sale, and the totals per sale date. Every step of a
micro-batch can be repeated without changing the result, so a stream that stopped
anywhere goes on from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.contracts import Contract
from strata.operators.audit import ingest_timestamp
from strata.operators.contract import apply_contract
from strata.operators.latest import pick_per_key
from strata.plans.current import latest_sales
from strata.plans.incremental import merge_batch, sales_merge_order
from strata.plans.sales import daily_revenue
from strata.sources.landing import read_csv_files
from strata.streaming.streams import new_raw_files, run_stream, write_batch_rows
from strata.workspace import materialize, store_list

DAILY_SCHEMA = "sale_date date, sales bigint, revenue double, units bigint, customers bigint, avg_ticket double, _batch long"


def touched_days(silver: DataFrame, batch: DataFrame) -> DataFrame:
    """Every date that any version of a sale in ``batch`` has ever had, from all ``silver`` rows so far."""
    return silver.join(batch.select("id").distinct(), "id", "left_semi").select("data_venda").distinct()


def follow_sales(spark: SparkSession, raw_folder: str, lake: str, table: str, checkpoint: str, contract: Contract,
                 columns: Sequence[str], max_files_per_trigger: int | None = None):
    """Bring ``bronze``, ``silver`` and ``daily`` under ``lake`` and the current sales ``table`` up to date with the raw files.

    Files may arrive in any order: a sale's version from the latest landed file holds,
    so a correction moves the sale's amount (and date), and an older version that comes
    late changes nothing. A file's landing time is its modification time. Only the
    dates that a sale of the micro-batch has, or had before, are summed anew.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        files = store_list(batch)
        if files.isEmpty():
            return
        rows = ingest_timestamp(read_csv_files(session, raw_folder, files, columns, landed_column="_landed_at"))
        bronze = write_batch_rows(rows, f"{lake}/bronze", batch_id)
        silver = apply_contract(bronze, contract, keep=("_source_file", "_landed_at"))
        new = write_batch_rows(silver, f"{lake}/silver", batch_id)
        current = merge_batch(session, table, latest_sales(new, contract), "id", sales_merge_order(contract))
        days = materialize(touched_days(session.read.schema(silver.schema).parquet(f"{lake}/silver"), new))
        totals = daily_revenue(current.join(days, "data_venda", "left_semi"))
        # A date whose last sale moved away has a row without totals.
        write_batch_rows(days.select(F.col("data_venda").alias("sale_date")).join(totals, "sale_date", "left"), f"{lake}/daily", batch_id)

    return run_stream(
        new_raw_files(spark, raw_folder, max_files_per_trigger).writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )


def read_daily_summary(spark: SparkSession, lake: str) -> DataFrame:
    """The totals per sale date after the latest micro-batch."""
    daily = spark.read.schema(DAILY_SCHEMA).parquet(f"{lake}/daily")
    return pick_per_key(daily, "sale_date", ["_batch"]).where("sales > 0").drop("_batch")
