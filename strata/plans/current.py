"""Current state from repeated deliveries: latest sales, customer upserts, history.

Sales ids and customer ids land many times (corrections, re-sent files, status
changes). The current row of a key is the one from the latest landed file, with
fixed tie-breakers, so the result does not depend on processing order: merging
deliveries one at a time and merging them all at once give the same table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.contracts import Contract
from strata.operators.joins import salted_join
from strata.operators.latest import pick_per_key
from strata.plans.context import silver_contract, silver_with_lineage
from strata.sources.landing import base_name
from strata.workspace import materialize


def _value_columns(contract: Contract, key: str = "id") -> list[str]:
    return [c for c in contract.column_names if c != key]


def latest_sales(silver_lineage: DataFrame, contract: Contract) -> DataFrame:
    """One row per sale id: the version from the latest landed file.

    Ties go to the greater file path, then to the greatest values in contract
    order (nulls lowest, NaN highest). Columns: contract columns, landed_at and
    source_file (base name).
    """
    order = ["_landed_at", "_source_file", *_value_columns(contract)]
    picked = pick_per_key(silver_lineage, "id", order, latest=True)
    return picked.select(
        *contract.column_names,
        F.col("_landed_at").alias("landed_at"),
        base_name(F.col("_source_file")).alias("source_file"),
    )


def month_end_sales(silver_lineage: DataFrame, contract: Contract) -> DataFrame:
    """One row per sale id and ``known_month``: the version that held at the end of that month."""
    order = ["_landed_at", "_source_file", *_value_columns(contract)]
    return pick_per_key(silver_lineage, ["id", "known_month"], order, latest=True).select(*contract.column_names, "known_month")


def current_sales(spark: SparkSession, root: str, cutoff: datetime | None = None) -> DataFrame:
    """Current sales from the landed tables, optionally only from files landed by ``cutoff``."""
    silver = silver_with_lineage(spark, root, "vendas")
    if cutoff is not None:
        silver = silver.where(F.col("_landed_at") <= F.lit(cutoff))
    return latest_sales(silver, silver_contract(spark, root, "vendas"))


def latest_customers(silver_lineage: DataFrame, contract: Contract) -> DataFrame:
    """One row per customer id: the latest landed record, plus when the id was first seen.

    Columns: contract columns, updated_at (the chosen record's landed_at) and
    first_seen_at (the id's earliest landed_at).
    """
    order = ["_landed_at", "_source_file", *_value_columns(contract)]
    picked = pick_per_key(
        silver_lineage, "id", order, latest=True,
        extra_aggs=[F.min("_landed_at").alias("first_seen_at")],
    )
    return picked.select(
        *contract.column_names, F.col("_landed_at").alias("updated_at"), "first_seen_at"
    )


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    """Current customers from the landed tables (one row per id)."""
    silver = silver_with_lineage(spark, root, "clientes")
    return latest_customers(silver, silver_contract(spark, root, "clientes"))


def customer_history(silver_lineage: DataFrame, contract: Contract) -> DataFrame:
    """Customer versions as validity intervals (type 2 slowly changing dimension).

    Per id and landing time one record is chosen as for the current table; taken
    in landing order, a record opens a version only when some contract column
    differs from the previous record (null equal to null). Columns: contract
    columns, version, valid_from, valid_to, is_current.
    """
    values = _value_columns(contract)
    per_landing = pick_per_key(
        silver_lineage, ["id", "_landed_at"], ["_source_file", *values], latest=True
    )
    by_id = Window.partitionBy("id").orderBy("_landed_at")
    same = [F.col(c).eqNullSafe(F.lag(c).over(by_id)) for c in values]
    unchanged = same[0]
    for s in same[1:]:
        unchanged = unchanged & s
    opened = per_landing.withColumn(
        "_opens", F.when(F.lag("_landed_at").over(by_id).isNull(), True).otherwise(~unchanged)
    ).where("_opens")
    by_version = Window.partitionBy("id").orderBy("_landed_at")
    return opened.select(
        *contract.column_names,
        F.row_number().over(by_version).cast("int").alias("version"),
        F.col("_landed_at").alias("valid_from"),
        F.lead("_landed_at").over(by_version).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def customer_history_frame(spark: SparkSession, root: str) -> DataFrame:
    """Customer history (validity intervals) from the landed tables."""
    silver = silver_with_lineage(spark, root, "clientes")
    return customer_history(silver, silver_contract(spark, root, "clientes"))


def with_customer_version(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Sales with the columns of the customer version valid when each sale's file landed (point-in-time join).

    An equi-join on the customer id plus the interval condition; a customer has
    few versions, so each sale meets only its own customer's rows. Customers
    holding a large share of sales (the walk-in customer) are salted so their
    sales spread over many tasks.
    """
    within = (F.col("valid_from") <= F.col("landed_at")) & (
        F.col("valid_to").isNull() | (F.col("landed_at") < F.col("valid_to"))
    )
    versions = history.withColumnRenamed("id", "_cid")
    return salted_join(materialize(sales), versions, "cliente_id", "_cid", within, "left").drop("_cid", "valid_from", "valid_to")


def sales_with_customer_asof(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Sales with their customer's status, place and version as they stood when the sale's file landed."""
    versions = history.select(
        "id", "valid_from", "valid_to",
        F.col("status").alias("customer_status"), F.col("estado").alias("customer_estado"),
        F.col("cidade").alias("customer_cidade"), F.col("version").alias("customer_version"),
    )
    sold = sales.select("id", "cliente_id", "data_venda", "valor_total", "landed_at")
    return with_customer_version(sold, versions).select(
        "id", "cliente_id", "data_venda", "valor_total",
        "customer_status", "customer_estado", "customer_cidade", "customer_version",
    )


def change_feed(before: DataFrame, after: DataFrame, contract: Contract) -> DataFrame:
    """Ids inserted, updated or deleted between two current-sales snapshots."""
    cols = contract.column_names
    a = before.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    b = after.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    j = a.join(b, F.col("a_id") == F.col("b_id"), "full_outer")
    same = None
    for c in cols[1:]:
        eq = F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
        same = eq if same is None else (same & eq)
    change = (
        F.when(F.col("a_id").isNull(), F.lit("insert"))
        .when(F.col("b_id").isNull(), F.lit("delete"))
        .when(~same, F.lit("update"))
    )
    def pick(c: str):
        return F.when(F.col("b_id").isNull(), F.col(f"a_{c}")).otherwise(F.col(f"b_{c}"))

    return j.select(
        F.coalesce("b_id", "a_id").alias("id"), change.alias("change"),
        pick("valor_total").alias("valor_total"), pick("quantidade").alias("quantidade"),
        pick("metodo_pagto").alias("metodo_pagto"),
    ).where(F.col("change").isNotNull())
