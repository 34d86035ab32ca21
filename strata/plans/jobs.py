"""Scheduled jobs over the landed tables under a root folder.

Each ``*_job(spark, root)`` reads ``<root>/raw_vendas.parquet``,
``<root>/raw_clientes.parquet``, ``<root>/landed_files.parquet`` and
``<root>/contract_fields.parquet`` as needed and returns its result as a
DataFrame. Jobs that must leave a table behind write it under the session's
checkpoint folder and return it read back.
"""

from __future__ import annotations

import secrets
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import method_key
from strata.operators.audit import ingest_timestamp, processed_timestamp
from strata.operators import contract as contract_ops
from strata.operators.contract import apply_contract
from strata.plans import (
    compaction, current, customers, drift, gold, infer, masking, matching, models, publish, quality, recommend, refine, repair,
    sales,
)
from strata.plans.ingest import raw_to_bronze, read_bronze, write_bronze
from strata.plans.context import contracts, silver_contract, silver_with_lineage
from strata.sources.tables import ENTITY_COLUMNS, LandedTables
from strata.workspace import run_timestamp, scratch_dir

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
T1 = datetime(2026, 3, 1, tzinfo=timezone.utc)
AS_OF = datetime(2025, 12, 31, 23, 59, 59, tzinfo=timezone.utc)


def _write_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _customers_std(spark: SparkSession, root: str) -> DataFrame:
    return customers.standardize(current.current_customers(spark, root))


# Current state -------------------------------------------------------------

def sales_latest_version_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the current sales table (one row per sale id) and return it."""
    return _write_read(spark, current.current_sales(spark, root), "current_sales")


def customer_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the current customer table (one row per customer id) and return it."""
    return _write_read(spark, current.current_customers(spark, root), "current_customers")


def customer_scd2_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the customer history table (validity intervals) and return it."""
    return _write_read(spark, current.customer_history_frame(spark, root), "customer_history")


def sales_with_customer_asof_job(spark: SparkSession, root: str) -> DataFrame:
    return current.sales_with_customer_asof(
        current.current_sales(spark, root), current.customer_history_frame(spark, root)
    )


def gold_star_schema_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the gold tables and return the facts with the ids that their keys stand for."""
    folder = scratch_dir(spark, "gold")
    sales = _write_read(spark, current.current_sales(spark, root), "current_sales")
    history = _write_read(spark, current.customer_history_frame(spark, root), "customer_history")
    gold.write_gold(spark, sales, history, folder)
    return gold.read_facts(spark, folder)


def silver_change_feed_job(spark: SparkSession, root: str, t0: datetime = T0, t1: datetime = T1) -> DataFrame:
    contract = silver_contract(spark, root, "vendas")
    return current.change_feed(
        current.current_sales(spark, root, t0), current.current_sales(spark, root, t1), contract
    )


def silver_as_of_job(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    contract = silver_contract(spark, root, "vendas")
    silver = silver_with_lineage(spark, root, "vendas")
    return silver.where(F.col("_landed_at") <= F.lit(as_of)).select(*contract.column_names)


def exact_duplicate_report_job(spark: SparkSession, root: str) -> DataFrame:
    contract = silver_contract(spark, root, "vendas")
    rows = silver_with_lineage(spark, root, "vendas").select(*contract.column_names)
    values = F.struct(*[F.col(c) for c in contract.column_names])
    per_id = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct(values).alias("versions")
    ).where(F.col("copies") >= 2)
    return per_id.withColumn(
        "kind", F.when(F.col("versions") == 1, F.lit("identical")).otherwise(F.lit("conflicting"))
    )


# Sales reports ---------------------------------------------------------------

def daily_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.daily_revenue(current.current_sales(spark, root))


def revenue_by_payment_method_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_payment_method(current.current_sales(spark, root))


def payment_method_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.payment_method_pivot(current.current_sales(spark, root))


def revenue_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_state(current.current_sales(spark, root), _customers_std(spark, root))


def state_month_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.state_month_rollup(current.current_sales(spark, root), _customers_std(spark, root))


def top_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_customers(current.current_sales(spark, root), current.current_customers(spark, root))


def monthly_revenue_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_revenue_growth(current.current_sales(spark, root))


def revenue_restatement_job(spark: SparkSession, root: str) -> DataFrame:
    month = F.trunc(F.to_date(F.to_utc_timestamp("_landed_at", F.current_timezone())), "month")
    landed = LandedTables(spark, root).raw("vendas").select(F.col("landed_at").alias("_landed_at"))
    known = [row[0] for row in landed.select(month).distinct().collect()]  # calendar months
    rows = silver_with_lineage(spark, root, "vendas").withColumn("known_month", month)
    return sales.revenue_restatement(current.month_end_sales(rows, silver_contract(spark, root, "vendas")), known)


def customer_running_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_running_revenue(current.current_sales(spark, root))


def customer_rfm_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_rfm(current.current_sales(spark, root))


def new_vs_returning_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.new_vs_returning_daily(current.current_sales(spark, root))


def product_sales_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.product_sales_summary(current.current_sales(spark, root))


def co_purchased_products_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.co_purchased_products(current.current_sales(spark, root))


def unit_price_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.unit_price_outliers(current.current_sales(spark, root))


def stratified_day_sample_job(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return sales.stratified_day_sample(current.current_sales(spark, root), seed)


def daily_volume_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.daily_volume_anomalies(current.current_sales(spark, root))


# Customer reports ------------------------------------------------------------

def customer_standardize_job(spark: SparkSession, root: str) -> DataFrame:
    return _customers_std(spark, root)


def contact_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.contact_validation(current.current_customers(spark, root))


def customer_entity_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    rows = silver_with_lineage(spark, root, "clientes")
    return customers.resolve_entities(rows, current.current_customers(spark, root))


def customer_golden_record_job(spark: SparkSession, root: str) -> DataFrame:
    cur = current.current_customers(spark, root)
    people = customers.resolve_entities(silver_with_lineage(spark, root, "clientes"), cur)
    return customers.golden_records(people, customers.standardize(cur), cur)


def customer_status_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.status_transitions(current.customer_history_frame(spark, root))


def signup_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.signup_cohort_retention(
        current.current_sales(spark, root), current.current_customers(spark, root)
    )


def first_purchase_lag_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.first_purchase_lag(
        current.current_sales(spark, root), current.current_customers(spark, root)
    )


def orphan_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.orphan_sales(current.current_sales(spark, root), current.current_customers(spark, root))


def customers_without_sales_job(spark: SparkSession, root: str, as_of: date = date(2026, 6, 30)) -> DataFrame:
    return customers.customers_without_sales(
        current.current_sales(spark, root), current.current_customers(spark, root), as_of
    )


def customer_survival_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_survival(current.current_sales(spark, root), _customers_std(spark, root))


def customer_fuzzy_match_job(spark: SparkSession, root: str) -> DataFrame:
    cur = _write_read(spark, current.current_customers(spark, root), "current_customers")
    people = customers.resolve_entities(silver_with_lineage(spark, root, "clientes"), cur)
    return matching.fuzzy_matches(customers.standardize(cur), people)


# Quality, lineage and audit ------------------------------------------------------

def _bronze(spark: SparkSession, root: str, entity: str) -> DataFrame:
    return LandedTables(spark, root).landed_rows(entity)


def bronze_column_profile_approx_job(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        quality.column_profile_approx(_bronze(spark, root, e), e, list(ENTITY_COLUMNS[e]))
        for e in ENTITY_COLUMNS
    ]
    return parts[0].unionByName(parts[1])


def contract_preflight_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return quality.contract_preflight(t.contract_fields(), t.landed_files())


def rows_per_source_file_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return quality.rows_per_source_file(t.landed_rows("vendas"), t.landed_files())


def schema_drift_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return quality.schema_drift_report(t.landed_files(), t.contract_fields())


def unread_landed_objects_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.unread_landed_objects(LandedTables(spark, root).landed_files())


def masked_lake_copy_job(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Copy the customer deliveries with personal data masked; return the copy's silver rows.

    The same key gives the same masks in every run. Without one a new key is drawn and forgotten.
    """
    lake, contract = scratch_dir(spark, "masked_lake"), silver_contract(spark, root, "clientes")
    raw, bronze, silver = (f"{lake}/{layer}/clientes" for layer in ("raw", "bronze", "silver"))
    columns = ENTITY_COLUMNS["clientes"]
    rows = LandedTables(spark, root).landed_rows("clientes").select(*columns)
    masking.write_masked_deliveries(rows, raw, key or secrets.token_bytes(32))
    raw_to_bronze(spark, raw, bronze, columns)
    refine.bronze_to_silver(spark, bronze, silver, contract)
    return spark.read.parquet(silver).select(*contract.column_names)


def quarantine_rejected_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine table of rejected sales rows beside silver and return it."""
    rows = quality.quarantine(
        _bronze(spark, root, "vendas"), silver_contract(spark, root, "vendas"), list(ENTITY_COLUMNS["vendas"])
    )
    return _write_read(spark, rows, "quarantine_vendas")


def cast_failure_report_job(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        quality.cast_failure_report(_bronze(spark, root, e), silver_contract(spark, root, e), e)
        for e in ENTITY_COLUMNS
    ]
    return parts[0].unionByName(parts[1])


def silver_column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        quality.silver_column_profile(silver_with_lineage(spark, root, e), silver_contract(spark, root, e), e)
        for e in ENTITY_COLUMNS
    ]
    return parts[0].unionByName(parts[1])


def bronze_silver_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        quality.reconciliation(_bronze(spark, root, e), silver_contract(spark, root, e), e)
        for e in ENTITY_COLUMNS
    ]
    return parts[0].unionByName(parts[1])


def silver_format_repair_job(spark: SparkSession, root: str, entity: str = "vendas") -> DataFrame:
    """Write silver rows with amounts and dates in local form repaired, and the record of repairs; return the rows."""
    return repair.write_repaired(
        _bronze(spark, root, entity), silver_contract(spark, root, entity),
        scratch_dir(spark, f"repaired_{entity}"), scratch_dir(spark, f"repairs_{entity}"),
    )


def infer_contract_job(spark: SparkSession, root: str) -> DataFrame:
    """Propose a contract for every entity from its raw text, and write it as a contract document."""
    entities = {entity: (_bronze(spark, root, entity), columns) for entity, columns in ENTITY_COLUMNS.items()}
    return infer.propose_contracts(spark, entities, scratch_dir(spark, "proposed_contracts"))


def landing_drift_job(spark: SparkSession, root: str) -> DataFrame:
    compared = {"vendas": (("quantidade", "valor_total"), ("metodo_pagto",)), "clientes": ((), ("estado", "status"))}
    parts = [drift.landing_drift(silver_with_lineage(spark, root, entity), entity, *columns) for entity, columns in compared.items()]
    return parts[0].unionByName(parts[1])


def late_rows_report_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_rows_report(silver_with_lineage(spark, root, "vendas"))


def freshness_report_job(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        quality.freshness(_bronze(spark, root, e), silver_with_lineage(spark, root, e), e, biz)
        for e, biz in (("vendas", "data_venda"), ("clientes", "data_cadastro"))
    ]
    return parts[0].unionByName(parts[1])


def data_quality_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        quality.quality_scorecard(_bronze(spark, root, e), silver_contract(spark, root, e), e, list(ENTITY_COLUMNS[e]))
        for e in ENTITY_COLUMNS
    ]
    return parts[0].unionByName(parts[1])


def redelivered_files_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    parts = [quality.redelivered_files(t.raw(e), e, list(ENTITY_COLUMNS[e])) for e in ENTITY_COLUMNS]
    return parts[0].unionByName(parts[1])


# Approximate summaries ---------------------------------------------------------

def daily_active_customers_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.daily_active_customers_approx(current.current_sales(spark, root))


def sale_value_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.sale_value_quantiles(current.current_sales(spark, root), method_key(F.col("metodo_pagto")))


def heavy_hitter_customers_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.heavy_hitters(current.current_sales(spark, root))


# Lake layers and catalog tables ----------------------------------------------------

def write_bronze_from_landed(spark: SparkSession, root: str, entity: str, run_ts: datetime | None = None) -> str:
    """Write an entity's landed rows as its bronze Parquet folder; return the folder."""
    rows = LandedTables(spark, root).landed_rows(entity).drop("_landed_at")
    path = scratch_dir(spark, f"bronze_{entity}")
    write_bronze(ingest_timestamp(rows, run_ts or run_timestamp()), path)
    return path


def bronze_to_silver_job(spark: SparkSession, root: str, entity: str = "vendas", strict: bool = False) -> DataFrame:
    """Build the silver folder from the bronze folder by the silver contract; return it read back."""
    bronze = write_bronze_from_landed(spark, root, entity)
    silver = scratch_dir(spark, f"silver_{entity}")
    refine.bronze_to_silver(spark, bronze, silver, silver_contract(spark, root, entity), strict=strict)
    return spark.read.parquet(silver)


def bronze_to_silver_strict_job(spark: SparkSession, root: str) -> DataFrame:
    """Strict silver build: fails, writing nothing, if any value cannot be cast."""
    return bronze_to_silver_job(spark, root, "vendas", strict=True)


def contract_tables_job(spark: SparkSession, root: str, env: str = "dev") -> DataFrame:
    return publish.contract_tables(spark, contracts(spark, root), env)


def publish_silver_job(spark: SparkSession, root: str, entity: str = "vendas") -> DataFrame:
    silver = bronze_to_silver_job(spark, root, entity)
    return publish.publish_into_contract_table(spark, silver, silver_contract(spark, root, entity))


def typed_bronze_table_job(spark: SparkSession, root: str, entity: str = "vendas") -> DataFrame:
    """Fill bronze.bronze_<entity> with bronze text cast to the bronze contract types."""
    bronze = read_bronze(spark, write_bronze_from_landed(spark, root, entity))
    contract = contracts(spark, root).get("bronze", entity)
    return publish.publish_into_contract_table(spark, refine.typed_bronze_frame(bronze, contract), contract)


def required_guard_job(spark: SparkSession, root: str, entity: str = "vendas") -> DataFrame:
    """Null counts of REQUIRED columns over every cast bronze row; load only if all are zero."""
    contract = silver_contract(spark, root, entity)
    bronze = read_bronze(spark, write_bronze_from_landed(spark, root, entity))
    rows = processed_timestamp(refine.typed_bronze_frame(bronze, contract), run_timestamp())
    try:
        return publish.guarded_load(spark, rows, contract)
    except publish.LoadRefused:
        return publish.required_null_counts(rows, contract)


def _silver_sales(spark: SparkSession, root: str, cutoff: datetime | None = None) -> DataFrame:
    rows = LandedTables(spark, root).landed_rows("vendas")
    if cutoff is not None:
        rows = rows.where(F.col("_landed_at") <= F.lit(cutoff))
    return refine.silver_frame(rows.drop("_landed_at"), silver_contract(spark, root, "vendas"))


def _day_counts(df: DataFrame, day: str) -> DataFrame:
    return df.groupBy(F.col(day).alias("day")).agg(F.count(F.lit(1)).alias("row_count"))


def day_partitioned_write_job(spark: SparkSession, root: str) -> DataFrame:
    """Write silver sales with one folder per sale day; return rows per day read back."""
    contract = silver_contract(spark, root, "vendas")
    path = scratch_dir(spark, "silver_vendas_by_day")
    publish.write_day_partitioned(
        _silver_sales(spark, root), path, contract.partition_field, contract.cluster_fields, by_range=True
    )
    return _day_counts(spark.read.parquet(path), contract.partition_field)


def clustered_write_job(spark: SparkSession, root: str) -> DataFrame:
    """Write each sale day as one file sorted by the cluster keys; return each row's place in its file."""
    contract = silver_contract(spark, root, "vendas")
    day = contract.partition_field
    path = scratch_dir(spark, "silver_vendas_clustered")
    publish.write_day_partitioned(_silver_sales(spark, root), path, day, contract.cluster_fields)
    back = spark.read.parquet(path)
    return back.select(
        F.col(day).alias("day"), *contract.cluster_fields, F.col("_metadata.row_index").alias("file_rank")
    )


def sales_day_range_job(
    spark: SparkSession, root: str, start: date = date(2025, 11, 24), end: date = date(2025, 11, 30)
) -> DataFrame:
    """Rows of the day-partitioned silver table within [start, end], reading only those days."""
    contract = silver_contract(spark, root, "vendas")
    day = contract.partition_field
    path = scratch_dir(spark, "silver_vendas_by_day")
    publish.write_day_partitioned(_silver_sales(spark, root), path, day, contract.cluster_fields, by_range=True)
    return read_day_range(spark, path, day, start, end).select(*contract.column_names)


def read_day_range(spark: SparkSession, path: str, day: str, start: date, end: date) -> DataFrame:
    """Read a day-partitioned folder for [start, end]; the filter prunes partitions."""
    return spark.read.parquet(path).where(F.col(day).between(F.lit(start), F.lit(end)))


def late_day_reload_job(spark: SparkSession, root: str, t0: datetime = T0, t1: datetime = T1) -> DataFrame:
    """Rebuild only the sale days touched by files landed in (t0, t1]; return rows per day."""
    contract = silver_contract(spark, root, "vendas")
    day = contract.partition_field
    path = scratch_dir(spark, "silver_vendas_reload")
    publish.write_day_partitioned(_silver_sales(spark, root, t0), path, day, contract.cluster_fields, by_range=True)
    reload_touched_days(spark, root, path, contract, t0, t1)
    return _day_counts(spark.read.parquet(path), day)


def reload_touched_days(spark: SparkSession, root: str, path: str, contract, t0: datetime, t1: datetime) -> None:
    """Replace the day partitions holding a silver row from a file landed in (t0, t1]."""
    day = contract.partition_field
    rows = LandedTables(spark, root).landed_rows("vendas").where(F.col("_landed_at") <= F.lit(t1))
    silver = apply_contract(rows, contract, run_timestamp(), keep=("_landed_at",))
    touched = silver.where(F.col("_landed_at") > F.lit(t0)).select(day).distinct()
    rebuilt = silver.join(touched, day, "left_semi").drop("_landed_at")
    publish.replace_days(rebuilt, path, day)


def compact_silver_files_job(spark: SparkSession, root: str, target_rows: int = 1_000_000) -> DataFrame:
    """Rewrite a many-small-files day-partitioned table into at most ceil(rows/target) files per day."""
    contract = silver_contract(spark, root, "vendas")
    day = contract.partition_field
    table = compaction.fragmented_table(spark, _silver_sales(spark, root), contract, files_per_day=4)
    compaction.compact_table(spark, table, day, target_rows)
    back = spark.table(table)
    return back.groupBy(F.col(day).alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct(F.col("_metadata.file_path")).alias("files")
    )


# Models ------------------------------------------------------------------------------

def customer_churn_model_job(spark: SparkSession, root: str) -> DataFrame:
    return models.churn_model(current.current_sales(spark, root), current.current_customers(spark, root))


def daily_revenue_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return models.revenue_forecast(sales.daily_revenue(current.current_sales(spark, root)))


def customer_segments_kmeans_job(spark: SparkSession, root: str) -> DataFrame:
    return models.customer_segments(current.current_sales(spark, root), current.current_customers(spark, root))


def product_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for every current customer that they have not bought yet."""
    return recommend.recommend_products(current.current_sales(spark, root), current.current_customers(spark, root))


# Single operators over the landed sales ----------------------------------------------
#
# Each runs one step of the bronze/silver build on its own and returns rows
# without paths or clock values, so the step can be checked in isolation.

def _bronze_sales_folder(spark: SparkSession, root: str) -> DataFrame:
    return read_bronze(spark, write_bronze_from_landed(spark, root, "vendas"))


def parquet_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Bronze sales read back from Parquet without schema merging (entity columns)."""
    return _bronze_sales_folder(spark, root).select(*ENTITY_COLUMNS["vendas"])


def bronze_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace a bronze folder that already holds other rows; return what it holds after."""
    path = scratch_dir(spark, "bronze_sink")
    rows = LandedTables(spark, root).landed_rows("vendas").drop("_landed_at")
    # An earlier load with different rows, which the next write must replace.
    write_bronze(ingest_timestamp(rows.withColumn("id", F.lit("stale")), run_timestamp()), path)
    write_bronze(ingest_timestamp(rows, run_timestamp()), path)
    return read_bronze(spark, path).select(*ENTITY_COLUMNS["vendas"])


def silver_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace a silver folder that already holds other rows; return its contract columns after."""
    contract = silver_contract(spark, root, "vendas")
    path = scratch_dir(spark, "silver_sink")
    silver = _silver_sales(spark, root)
    # An earlier load with different rows, which the next write must replace.
    silver.withColumn("id", F.lit(-1)).write.mode("overwrite").parquet(path)
    silver.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*contract.column_names)


def _stamp_counts(df: DataFrame, column: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(column).alias("stamped_rows"),
        F.countDistinct(column).alias("distinct_stamps"),
    )


def ingest_timestamp_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows, stamped rows and distinct load times of one bronze write (one instant per run)."""
    return _stamp_counts(_bronze_sales_folder(spark, root), "_bronze_ingested_at")


def processed_timestamp_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows, stamped rows and distinct processing times of one silver write."""
    return _stamp_counts(bronze_to_silver_job(spark, root), "dw_processed_at")


def contract_project_job(spark: SparkSession, root: str) -> DataFrame:
    """Bronze sales reduced to the contract columns, in contract order, as text."""
    return contract_ops.contract_project(_bronze_sales_folder(spark, root), silver_contract(spark, root, "vendas"))


def contract_cast_job(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze sales row with its contract columns cast (nothing dropped)."""
    return contract_ops.contract_cast(_bronze_sales_folder(spark, root), silver_contract(spark, root, "vendas"))


def required_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Cast rows without those missing a REQUIRED value (before trimming)."""
    contract = silver_contract(spark, root, "vendas")
    return contract_ops.required_filter(contract_ops.contract_cast(_bronze_sales_folder(spark, root), contract), contract)


def trim_strings_job(spark: SparkSession, root: str) -> DataFrame:
    """Cast, filtered rows with their text columns trimmed of spaces."""
    contract = silver_contract(spark, root, "vendas")
    kept = contract_ops.required_filter(contract_ops.contract_cast(_bronze_sales_folder(spark, root), contract), contract)
    return contract_ops.trim_strings(kept, contract_ops.string_columns(contract))
