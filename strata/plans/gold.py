"""Gold layer for reporting: a fact table of current sales with date, customer and product dimensions.

Keys are computed from what a dimension row stands for (a customer's id and version,
a product's id, a day), never handed out in order, so they mean the same in every run.
Customer and product have an unknown member each, which sales without one refer to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import salted_join
from strata.plans.current import with_customer_version

UNKNOWN_CUSTOMER = 0  # versions begin at 1, so no customer has this key
UNKNOWN_PRODUCT = -(1 << 31) - 1  # below every 32-bit product id


def date_key(day: Column) -> Column:
    """A day as the number yyyymmdd."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.day(day)


def customer_key(customer: Column, version: Column) -> Column:
    """The id in the upper 32 bits and the version in the lower; the unknown member without a version."""
    key = F.shiftleft(customer.cast("bigint"), 32).bitwiseOR(version.cast("bigint"))
    return F.coalesce(key, F.lit(UNKNOWN_CUSTOMER).cast("bigint"))


def product_key(product: Column) -> Column:
    return F.coalesce(product.cast("bigint"), F.lit(UNKNOWN_PRODUCT))


def date_dimension(sales: DataFrame) -> DataFrame:
    """Every calendar day from the first sale to the last."""
    span = sales.agg(F.min("data_venda").alias("first"), F.max("data_venda").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    return days.select(
        date_key(F.col("date")).alias("date_key"), "date", F.year("date").alias("year"), F.month("date").alias("month"),
        F.day("date").alias("day"), F.weekday("date").alias("weekday"),
    )


def _with_unknown(members: DataFrame, key: str, unknown: int) -> DataFrame:
    row = members.sparkSession.range(1).select(F.lit(unknown).cast("bigint").alias(key))
    return members.unionByName(row, allowMissingColumns=True)


def customer_dimension(history: DataFrame) -> DataFrame:
    """One row per customer version, and the unknown customer."""
    keyed = history.select(customer_key(F.col("id"), F.col("version")).alias("customer_key"), "*")
    return _with_unknown(keyed.withColumnsRenamed({"id": "customer_id", "version": "customer_version"}), "customer_key", UNKNOWN_CUSTOMER)


def product_dimension(sales: DataFrame) -> DataFrame:
    """One row per product sold, and the unknown product."""
    products = sales.select(F.col("produto_id").alias("product_id")).where("product_id is not null").distinct()
    return _with_unknown(products.select(product_key(F.col("product_id")).alias("product_key"), "product_id"), "product_key", UNKNOWN_PRODUCT)


def sales_facts(sales: DataFrame, history: DataFrame) -> DataFrame:
    """One row per current sale: keys and measures. The customer is as it stood when the sale's file landed."""
    sold = sales.select("id", "cliente_id", "produto_id", "data_venda", "quantidade", "valor_total", "landed_at")
    return with_customer_version(sold, history.select("id", "version", "valid_from", "valid_to")).select(
        "id", date_key(F.col("data_venda")).cast("int").alias("date_key"),
        customer_key(F.col("cliente_id"), F.col("version")).alias("customer_key"),
        product_key(F.col("produto_id")).alias("product_key"), "quantidade", "valor_total",
    )


def write_gold(spark: SparkSession, sales: DataFrame, history: DataFrame, folder: str) -> None:
    """Replace the gold tables under ``folder``: dim_date, dim_customer, dim_product and fact_sales."""
    tables = {
        "dim_date": date_dimension(sales), "dim_customer": customer_dimension(history),
        "dim_product": product_dimension(sales), "fact_sales": sales_facts(sales, history),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}")


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table with the ids that its keys stand for, looked up in the dimensions."""
    facts, customers, products = (spark.read.parquet(f"{folder}/{name}") for name in ("fact_sales", "dim_customer", "dim_product"))
    members = customers.select(F.col("customer_key").alias("_key"), "customer_id", "customer_version")
    named = salted_join(facts, members, "customer_key", "_key", how="left")
    return named.join(products, "product_key", "left").select(
        "id", "date_key", "customer_key", "product_key", "customer_id", "customer_version", "product_id", "quantidade", "valor_total"
    )
