"""Join sales with customer records that may land after them.

Sales and customer records arrive as two streams in landing order. A sale whose customer
is known when it lands is released at once; any other waits for the customer's first
record, and is released without one when its patience runs out. What a sale is joined with
depends only on landing times, so one stream may run ahead of the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.contracts import Contract
from strata.operators.joins import salted_join
from strata.plans.current import customer_history
from strata.streaming.streams import first_landed_writer, run_stream, write_batch_rows
from strata.workspace import materialize

SALE_COLUMNS = ["id", "cliente_id", "data_venda", "valor_total", "landed_at"]
WAITING_SCHEMA = "id int, cliente_id int, data_venda date, valor_total float, landed_at timestamp"
RELEASED_SCHEMA = f"{WAITING_SCHEMA}, outcome string, released_at timestamp, customer_estado string, customer_cidade string"
PATIENCE_DAYS = 30


def _days_later(at: Column, days: int) -> Column:
    """The instant ``days`` times 24 hours after ``at``, whatever the session's time zone does in between."""
    return F.timestamp_micros(F.unix_micros(at) + F.lit(days * 86_400_000_000))


def match_customers(sales: DataFrame, records: DataFrame, customer_contract: Contract, patience_days: int = PATIENCE_DAYS) -> DataFrame:
    """Each sale with its outcome, the time of its release, and its customer's state and city at that time.

    The outcome is ``known`` if the customer's first record landed with the sale or before it,
    ``late`` if it landed within ``patience_days`` after it, else ``unmatched``. ``records``
    holds silver customer rows with ``_source_file`` and ``_landed_at``.
    """
    buyers = sales.select(F.col("cliente_id").alias("id")).distinct()
    history = customer_history(records.join(buyers, "id", "left_semi"), customer_contract)
    versions = history.select(
        F.col("id").alias("_customer"), "valid_from", "valid_to", F.col("estado").alias("customer_estado"),
        F.col("cidade").alias("customer_cidade"), F.min("valid_from").over(Window.partitionBy("id")).alias("_first"),
    )
    given_up = _days_later(F.col("landed_at"), patience_days)
    met = F.greatest("landed_at", "_first")
    valid = (F.col("_first") <= given_up) & (F.col("valid_from") <= met) & (F.col("valid_to").isNull() | (met < F.col("valid_to")))
    joined = salted_join(sales, versions, "cliente_id", "_customer", valid, "left")
    unmatched = F.col("_first").isNull()
    return joined.select(
        *SALE_COLUMNS,
        F.when(unmatched, "unmatched").when(F.col("_first") <= F.col("landed_at"), "known").otherwise("late").alias("outcome"),
        F.when(unmatched, given_up).otherwise(met).alias("released_at"), "customer_estado", "customer_cidade",
    )


def _stored(spark: SparkSession, schema: str, *folders: str) -> DataFrame:
    return spark.read.schema(f"{schema}, _batch long").parquet(*folders)


def _known_customers(spark: SparkSession, lake: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema, T.StructField("_batch", T.LongType())])).parquet(f"{lake}/customers")


def release_sales(
    sales: DataFrame, customers: DataFrame, lake: str, checkpoint: str, sales_contract: Contract, customer_contract: Contract,
    patience_days: int = PATIENCE_DAYS,
):
    """Join two streams of silver rows (with ``_source_file`` and ``_landed_at``), releasing each sale once.

    A sale id counts in its first-landed version. ``lake`` keeps the sales and customer
    records seen, the released sales, and the sales that wait after each of the last two
    micro-batches. A sale is released when customer records have landed beyond the time
    of its release, so that none can change it any more. A micro-batch that is repeated
    after a stop writes the same rows again.
    """
    both = sales.select(F.struct("*").alias("sale")).unionByName(customers.select(F.struct("*").alias("customer")), allowMissingColumns=True)
    keep_first = first_landed_writer(sales_contract, f"{lake}/sales")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = batch.where("customer is not null").select("customer.*")
        write_batch_rows(records, f"{lake}/customers", batch_id)
        new = keep_first(batch.where("sale is not null").select("sale.*"), batch_id).select(*SALE_COLUMNS)
        # Rows are stored in one of two places in turn, so those of two micro-batches ago are replaced.
        held = new
        if batch_id > 0:
            before = _stored(spark, WAITING_SCHEMA, f"{lake}/waiting/{(batch_id - 1) % 2}")
            held = new.unionByName(before.where(F.col("_batch") == batch_id - 1).drop("_batch"))
        known = _known_customers(spark, lake, records.schema).where(F.col("_batch") <= batch_id)
        seen_until = known.agg(F.max(F.unix_micros("_landed_at"))).first()[0]
        matched = materialize(match_customers(materialize(held), known, customer_contract, patience_days))
        due = F.coalesce(F.unix_micros("released_at") < F.lit(seen_until), F.lit(False))
        write_batch_rows(matched.where(due), f"{lake}/released", batch_id)
        waiting = matched.where(~due).select(*SALE_COLUMNS).withColumn("_batch", F.lit(batch_id).cast("long"))
        waiting.write.mode("overwrite").parquet(f"{lake}/waiting/{batch_id % 2}")

    return run_stream(both.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def released_sales(spark: SparkSession, lake: str) -> DataFrame:
    """The sales released so far, each once."""
    return _stored(spark, RELEASED_SCHEMA, f"{lake}/released").drop("_batch")


def settled_sales(spark: SparkSession, lake: str, customer_contract: Contract, patience_days: int = PATIENCE_DAYS) -> DataFrame:
    """All sales once both streams have ended: those released, and those still waiting as they stand then.

    Nothing is written, so the streams may go on afterwards.
    """
    released = released_sales(spark, lake)
    held = _stored(spark, WAITING_SCHEMA, f"{lake}/waiting/*")
    newest = held.agg(F.max("_batch")).first()[0]
    waiting = held.where(F.col("_batch") == F.lit(newest)).drop("_batch").join(released.select("id"), "id", "left_anti")
    fields = [T.StructField(column.name, column.data_type) for column in customer_contract.columns]
    lineage = [T.StructField("_source_file", T.StringType()), T.StructField("_landed_at", T.TimestampType())]
    known = _known_customers(spark, lake, T.StructType(fields + lineage))
    return released.unionByName(match_customers(materialize(waiting), known, customer_contract, patience_days))
