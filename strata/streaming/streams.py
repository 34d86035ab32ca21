"""Streaming jobs: raw files to bronze, bronze to silver, dedup, upsert, daily totals."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.utils import AnalysisException

from strata.contracts import Contract
from strata.operators.audit import ingest_timestamp
from strata.operators.contract import apply_contract
from strata.operators.latest import pick_per_key
from strata.plans.incremental import is_absent, merge_batch
from strata.sources.landing import READ_GLOB, read_csv_files
from strata.workspace import materialize, session_settings, store_list


# A file is new however long before the newest one it is dated. Spark keeps every
# processed file's name on the driver for that.
FILE_MEMORY = "36500d"

# How much a micro-batch reads unless a number of files is given. Each micro-batch lists the folder and
# looks into what earlier ones have stored, so many small ones cost far more than a few large ones.
BATCH_BYTES = 16 << 30


# How many tasks look up a micro-batch's files. Spark would start one for each file, up to 10,000.
LOOKUP_TASKS = 64
LOOKUP_LIMIT = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def few_lookups(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, at most ``LOOKUP_TASKS`` tasks look up the files of a stream."""
    return session_settings(spark, {LOOKUP_LIMIT: min(int(spark.conf.get(LOOKUP_LIMIT)), LOOKUP_TASKS)})


def run_stream(writer, available_now: bool = True):
    with few_lookups(SparkSession.active()):
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
        query.awaitTermination()
    return query


def _file_stream(spark: SparkSession, schema: str | T.StructType, max_files_per_trigger: int | None) -> DataStreamReader:
    """A reader of files in the order of their modification times, in micro-batches of bounded size."""
    size = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {"maxBytesPerTrigger": BATCH_BYTES}
    return spark.readStream.schema(schema).options(maxFileAge=FILE_MEMORY, **size)


def new_raw_files(spark: SparkSession, raw_folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the CSV files of a raw folder (uri, modificationTime); their contents are not read."""
    files = _file_stream(spark, "path string, modificationTime timestamp, length long, content binary", max_files_per_trigger)
    with few_lookups(spark):
        found = files.format("binaryFile").load(f"{raw_folder.rstrip('/')}/{READ_GLOB}")
    return found.select(F.col("_metadata.file_path").alias("uri"), "modificationTime")


def write_batch_rows(rows: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Store a micro-batch's rows under ``_batch=<id>``, replaced if the batch is replayed; the stored rows."""
    tagged = rows.withColumn("_batch", F.lit(batch_id))
    tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(folder)
    return rows.sparkSession.read.schema(tagged.schema).parquet(folder).where(F.col("_batch") == batch_id).drop("_batch")


def landed_row_files(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows of a folder's Parquet files, in the order of the files' modification times."""
    return _file_stream(spark, schema, max_files_per_trigger).parquet(folder)


# Raw CSV files -> bronze ------------------------------------------------------------------

def raw_files_to_bronze(
    spark: SparkSession,
    raw_folder: str,
    bronze_folder: str,
    checkpoint: str,
    columns: Sequence[str] | None = None,
    max_files_per_trigger: int | None = None,
):
    """Stream new CSV files of a raw folder, in modification-time order, into bronze.

    The file stream only discovers files (their contents are not read by it);
    each micro-batch reads its files with the header-aware CSV reader and writes
    them to the partition ``_batch=<id>``, replaced if the batch is replayed.
    """
    files = new_raw_files(spark, raw_folder, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = store_list(batch)
        if not new.isEmpty():
            write_batch_rows(ingest_timestamp(read_csv_files(batch.sparkSession, raw_folder, new, columns)), bronze_folder, batch_id)

    return run_stream(files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def read_streamed_bronze(spark: SparkSession, bronze_folder: str) -> DataFrame:
    """Bronze rows written by the raw-file stream."""
    return spark.read.parquet(bronze_folder).drop("_batch")


# Bronze -> silver ----------------------------------------------------------------

def bronze_to_silver_stream(
    spark: SparkSession,
    bronze_folder: str,
    silver_folder: str,
    checkpoint: str,
    contract: Contract,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
):
    """Apply the silver contract to bronze files as they arrive; append via the file sink."""
    source = landed_row_files(spark, bronze_folder, schema, max_files_per_trigger)
    silver = apply_contract(source, contract)  # dw_processed_at: the micro-batch time
    return run_stream(silver.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", silver_folder))


def silver_lineage_stream(
    spark: SparkSession, landed_folder: str, schema: T.StructType, contract: Contract, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Silver rows with ``_source_file`` and ``_landed_at`` from a stream of landed-row files."""
    source = landed_row_files(spark, landed_folder, schema, max_files_per_trigger)
    return apply_contract(source, contract, keep=("_source_file", "_landed_at"), stamp=False)


# Dedup: first-landed version per id ------------------------------------------------------------

def first_landed_writer(contract: Contract, out_path: str, keep_days: int = 180) -> Callable[[DataFrame, int], DataFrame]:
    """A micro-batch writer that emits, and returns, each sale id once: its earliest-landed version (ties: smaller path, then smaller values).

    Files arrive in landing order, so an id's first version is in the first
    micro-batch that holds the id. Each batch picks, per id, its smallest row by
    (landing time, path, values) with a grouped ``min_by`` (pre-aggregated per
    task, so a hot id never gathers in one task), drops ids emitted by earlier
    batches (the emitted table is the dedup state), and writes the rest under
    ``_batch=<id>``; a replayed batch rewrites only its own partition. Ids first
    landed more than ``keep_days`` before the batch are no longer looked up.
    """
    cols = contract.column_names
    order = ["_landed_at", "_source_file", *[c for c in cols if c != "id"]]

    def write_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        first = pick_per_key(batch.select(*cols, "_source_file", "_landed_at"), "id", order, latest=False)
        first = materialize(first.select(*cols, F.col("_landed_at").alias("landed_at")))  # read twice below
        try:
            earliest = first.agg(F.min("landed_at")).first()[0]
            seen = spark.read.parquet(out_path).where(F.col("_batch") < batch_id)
            if earliest is not None:
                seen = seen.where(F.col("landed_at") >= F.lit(earliest) - F.expr(f"INTERVAL {keep_days} DAYS"))
            first = first.join(seen.select("id"), "id", "left_anti")
        except AnalysisException as error:
            if not is_absent(error):
                raise
        return write_batch_rows(first, out_path, batch_id)

    return write_batch


def dedup_first_landed(stream: DataFrame, contract: Contract, out_path: str, checkpoint: str, keep_days: int = 180):
    """Emit each sale id of a stream once, by ``first_landed_writer``."""
    writer = first_landed_writer(contract, out_path, keep_days)
    return run_stream(stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint))


def read_emitted(spark: SparkSession, out_path: str) -> DataFrame:
    """Rows emitted by the dedup stream."""
    return spark.read.parquet(out_path).drop("_batch")


# Upsert: latest landed record per id ---------------------------------------------------------

def upsert_stream(stream: DataFrame, table: str, checkpoint: str, key: str, order: Sequence[str],
                  extra_min: str | None = None):
    """Merge each micro-batch into a current table of the catalog by ``key`` (the winner by ``order`` stays).

    The batch is reduced to one row per key first, then merged; replaying a batch
    after a restart merges the same rows again and changes nothing.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        extras = [F.min(extra_min).alias("first_seen_at")] if extra_min else []
        reduced = pick_per_key(batch, key, list(order), latest=True, extra_aggs=extras)
        merge_batch(batch.sparkSession, table, reduced, key, order, keep_min=["first_seen_at"] if extra_min else [])

    return run_stream(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))


# Daily totals with a watermark --------------------------------------------------------------

def event_time(day: Column) -> Column:
    """The instant at which a date begins in UTC, in any session time zone."""
    return F.from_utc_timestamp(day.cast("timestamp"), F.current_timezone())


def daily_revenue_stream(silver: DataFrame, lateness: str = "365 days") -> DataFrame:
    """Running totals per sale date; event time is the sale date at 00:00 UTC."""
    valid = F.col("valor_total").isNotNull() & ~F.isnan("valor_total")
    return (
        silver.withColumn("_event", event_time(F.col("data_venda")))
        .withWatermark("_event", lateness)
        .groupBy("_event", "data_venda")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.coalesce(F.sum(F.when(valid, F.col("valor_total").cast("double"))), F.lit(0.0)).alias("revenue"),
        )
        .select(F.col("data_venda").alias("sale_date"), "sales", "revenue")
    )


def write_updates(totals: DataFrame, path: str, checkpoint: str):
    """Store each micro-batch's updated totals under ``_batch=<id>`` (replays overwrite)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_rows(batch, path, batch_id)

    return run_stream(totals.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def latest_totals(spark: SparkSession, path: str) -> DataFrame:
    """The latest emitted total per sale date."""
    updates = spark.read.parquet(path)
    return pick_per_key(updates, "sale_date", ["_batch"], latest=True).select("sale_date", "sales", "revenue")

