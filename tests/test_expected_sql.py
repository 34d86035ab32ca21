"""Each job equals its expected SQL (DuckDB over the same landed tables)."""

from __future__ import annotations

import pytest

from strata.plans import jobs
from strata.plans import expected_sql as ref
from tests.compare import diff
from tests.conftest import data_dir

CASES = {
    "sales_latest_version": (jobs.sales_latest_version_job, ref.SALES_LATEST_VERSION_SQL),
    "daily_revenue": (jobs.daily_revenue_job, ref.DAILY_REVENUE_SQL),
    "revenue_by_payment_method": (jobs.revenue_by_payment_method_job, ref.REVENUE_BY_PAYMENT_METHOD_SQL),
    "payment_method_pivot": (jobs.payment_method_pivot_job, ref.PAYMENT_METHOD_PIVOT_SQL),
    "revenue_by_state": (jobs.revenue_by_state_job, ref.REVENUE_BY_STATE_SQL),
    "state_month_rollup": (jobs.state_month_rollup_job, ref.STATE_MONTH_ROLLUP_SQL),
    "top_customers": (jobs.top_customers_job, ref.TOP_CUSTOMERS_SQL),
    "monthly_revenue_growth": (jobs.monthly_revenue_growth_job, ref.MONTHLY_REVENUE_GROWTH_SQL),
    "customer_running_revenue": (jobs.customer_running_revenue_job, ref.CUSTOMER_RUNNING_REVENUE_SQL),
    "customer_rfm": (jobs.customer_rfm_job, ref.CUSTOMER_RFM_SQL),
    "new_vs_returning_daily": (jobs.new_vs_returning_daily_job, ref.NEW_VS_RETURNING_DAILY_SQL),
    "product_sales_summary": (jobs.product_sales_summary_job, ref.PRODUCT_SALES_SUMMARY_SQL),
    "co_purchased_products": (jobs.co_purchased_products_job, ref.CO_PURCHASED_PRODUCTS_SQL),
    "unit_price_outliers": (jobs.unit_price_outliers_job, ref.UNIT_PRICE_OUTLIERS_SQL),
    "daily_volume_anomalies": (jobs.daily_volume_anomalies_job, ref.DAILY_VOLUME_ANOMALIES_SQL),
    "customer_upsert": (jobs.customer_upsert_job, ref.CUSTOMER_UPSERT_SQL),
    "customer_standardize": (jobs.customer_standardize_job, ref.CUSTOMER_STANDARDIZE_SQL),
    "contact_validation": (jobs.contact_validation_job, ref.CONTACT_VALIDATION_SQL),
    "customer_scd2_history": (jobs.customer_scd2_history_job, ref.CUSTOMER_SCD2_HISTORY_SQL),
    "customer_status_transitions": (jobs.customer_status_transitions_job, ref.CUSTOMER_STATUS_TRANSITIONS_SQL),
    "sales_with_customer_asof": (jobs.sales_with_customer_asof_job, ref.SALES_WITH_CUSTOMER_ASOF_SQL),
    "orphan_sales": (jobs.orphan_sales_job, ref.ORPHAN_SALES_SQL),
    "customers_without_sales": (jobs.customers_without_sales_job, ref.CUSTOMERS_WITHOUT_SALES_SQL),
    "signup_cohort_retention": (jobs.signup_cohort_retention_job, ref.SIGNUP_COHORT_RETENTION_SQL),
    "first_purchase_lag": (jobs.first_purchase_lag_job, ref.FIRST_PURCHASE_LAG_SQL),
    "silver_as_of": (jobs.silver_as_of_job, ref.SILVER_AS_OF_SQL),
    "silver_change_feed": (jobs.silver_change_feed_job, ref.SILVER_CHANGE_FEED_SQL),
    "exact_duplicate_report": (jobs.exact_duplicate_report_job, ref.EXACT_DUPLICATE_REPORT_SQL),
    "late_rows_report": (jobs.late_rows_report_job, ref.LATE_ROWS_REPORT_SQL),
    "day_partitioned_write": (jobs.day_partitioned_write_job, ref.DAY_PARTITIONED_WRITE_SQL),
    "clustered_write": (jobs.clustered_write_job, ref.CLUSTERED_WRITE_SQL),
    "sales_day_range": (jobs.sales_day_range_job, ref.SALES_DAY_RANGE_SQL),
    "late_day_reload": (jobs.late_day_reload_job, ref.LATE_DAY_RELOAD_SQL),
    "compact_silver_files": (jobs.compact_silver_files_job, ref.COMPACT_SILVER_FILES_SQL),
    "required_guard": (jobs.required_guard_job, ref.REQUIRED_GUARD_SQL),
    "rows_per_source_file": (jobs.rows_per_source_file_job, ref.ROWS_PER_SOURCE_FILE_SQL),
    "unread_landed_objects": (jobs.unread_landed_objects_job, ref.UNREAD_LANDED_OBJECTS_SQL),
    "contract_preflight": (jobs.contract_preflight_job, ref.CONTRACT_PREFLIGHT_SQL),
    "contract_tables": (jobs.contract_tables_job, ref.CONTRACT_TABLES_SQL),
    "quarantine_rejected_rows": (jobs.quarantine_rejected_rows_job, ref.QUARANTINE_REJECTED_ROWS_SQL),
    "bronze_silver_reconciliation": (jobs.bronze_silver_reconciliation_job, ref.BRONZE_SILVER_RECONCILIATION_SQL),
    "freshness_report": (jobs.freshness_report_job, ref.FRESHNESS_REPORT_SQL),
    "cast_failure_report": (jobs.cast_failure_report_job, ref.CAST_FAILURE_REPORT_SQL),
    "silver_column_profile": (jobs.silver_column_profile_job, ref.SILVER_COLUMN_PROFILE_SQL),
    "data_quality_scorecard": (jobs.data_quality_scorecard_job, ref.DATA_QUALITY_SCORECARD_SQL),
    "redelivered_files": (jobs.redelivered_files_job, ref.REDELIVERED_FILES_SQL),
    "schema_drift_report": (jobs.schema_drift_report_job, ref.SCHEMA_DRIFT_REPORT_SQL),
    "parquet_scan": (jobs.parquet_scan_job, ref.PARQUET_SCAN_SQL),
    "bronze_sink": (jobs.bronze_sink_job, ref.BRONZE_SINK_SQL),
    "silver_sink": (jobs.silver_sink_job, ref.SILVER_SINK_SQL),
    "ingest_timestamp": (jobs.ingest_timestamp_job, ref.INGEST_TIMESTAMP_SQL),
    "processed_timestamp": (jobs.processed_timestamp_job, ref.PROCESSED_TIMESTAMP_SQL),
    "contract_project": (jobs.contract_project_job, ref.CONTRACT_PROJECT_SQL),
    "contract_cast": (jobs.contract_cast_job, ref.CONTRACT_CAST_SQL),
    "required_filter": (jobs.required_filter_job, ref.REQUIRED_FILTER_SQL),
    "trim_strings": (jobs.trim_strings_job, ref.TRIM_STRINGS_SQL),
}

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    problem = diff(job(spark, folder), sql, folder)
    assert problem is None, f"{name} at {scale}: {problem}"
