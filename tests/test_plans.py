"""Plan shape: the layer jobs stay shuffle-free and JVM-side, and filters reach the scan."""

from __future__ import annotations

import datetime as dt
import os

from strata.plans import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_reads_only_its_partitions(spark):
    folder = data_dir("sf0.001")
    df = jobs.sales_day_range_job(spark, folder, dt.date(2025, 11, 24), dt.date(2025, 11, 30))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(data_venda" in plan and "2025-11-24" in plan


def test_current_sales_is_one_shuffle_with_partial_aggregation(spark):
    from strata.plans.current import current_sales

    plan = _plan(current_sales(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in plan or "partial_max" in plan
