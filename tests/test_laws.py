"""Queries without a fixed answer, checked by their laws, exact counterparts or held-out quality."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from strata.functions.text import method_key
from strata.plans import current, jobs, publish
from strata.plans.context import silver_contract
from tests.conftest import data_dir

SF = data_dir("sf0.001")
SF_MODELS = data_dir("sf0.01")


def test_daily_active_customers_within_five_percent(spark):
    approx = {r["sale_date"]: r for r in jobs.daily_active_customers_approx_job(spark, SF).collect()}
    sales = current.current_sales(spark, SF)
    exact_day = {r[0]: r[1] for r in sales.groupBy("data_venda").agg(F.countDistinct("cliente_id")).collect()}
    exact_month = {r[0]: r[1] for r in sales.groupBy(F.trunc("data_venda", "month")).agg(F.countDistinct("cliente_id")).collect()}
    assert set(approx) == set(exact_day)
    for d, r in approx.items():
        assert abs(r["approx_customers"] - exact_day[d]) <= 0.05 * exact_day[d]
        m = d.replace(day=1)
        assert abs(r["approx_month_customers"] - exact_month[m]) <= 0.05 * exact_month[m]


def test_sale_value_quantiles_rank_error(spark):
    got = {r["method"]: r for r in jobs.sale_value_quantiles_approx_job(spark, SF).collect()}
    sales = current.current_sales(spark, SF).where(F.col("valor_total").isNotNull() & ~F.isnan("valor_total"))
    values: dict[str, list[float]] = {}
    for r in sales.select(method_key(F.col("metodo_pagto")).alias("m"), F.col("valor_total").cast("double").alias("v")).collect():
        values.setdefault(r["m"], []).append(r["v"])
    assert set(got) == set(values)
    for m, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[m]["rows"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = next(i for i, v in enumerate(vs, 1) if i >= q * n)
            v = got[m][col]
            assert v in vs
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            assert min(abs(lo - exact_rank), abs(hi - exact_rank)) <= 0.01 * n or lo <= exact_rank <= hi


def test_heavy_hitters_against_exact_counts(spark):
    got = {r["cliente_id"]: r["approx_sales"] for r in jobs.heavy_hitter_customers_approx_job(spark, SF).collect()}
    sales = current.current_sales(spark, SF)
    n = sales.count()
    exact = {r[0]: r[1] for r in sales.groupBy("cliente_id").count().collect()}
    for cid, c in exact.items():
        if c >= 0.005 * n:
            assert cid in got
    for cid, est in got.items():
        assert exact[cid] >= 0.004 * n
        assert abs(est - exact[cid]) <= 0.001 * n


def test_stratified_sample_laws(spark):
    a = jobs.stratified_day_sample_job(spark, SF, seed=7)
    b = jobs.stratified_day_sample_job(spark, SF, seed=7)
    sales = current.current_sales(spark, SF)
    per_day = {r[0]: r[1] for r in sales.groupBy("data_venda").count().collect()}
    got = {}
    for r in a.collect():
        got.setdefault(r["sale_date"], []).append(r["id"])
    assert {d: len(v) for d, v in got.items()} == {d: math.ceil(n / 100) for d, n in per_day.items()}
    assert sorted(r["id"] for r in a.collect()) == sorted(r["id"] for r in b.collect())
    assert a.join(sales.select("id", F.col("data_venda").alias("sale_date")), ["id", "sale_date"], "left_anti").count() == 0


def test_churn_model_auc_on_held_out_customers(spark):
    scored = jobs.customer_churn_model_job(spark, SF_MODELS)
    test = scored.where("in_test").withColumn("label", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="churn_probability").evaluate(test)
    assert auc >= 0.65
    assert scored.where((F.col("id") % 5 != 0) & F.col("in_test")).count() == 0
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_forecast_beats_same_weekday_naive(spark):
    rows = jobs.daily_revenue_forecast_job(spark, SF_MODELS).collect()
    assert len(rows) == 28
    assert {r["sale_date"] for r in rows} == {dt.date(2026, 6, 3) + dt.timedelta(days=i) for i in range(28)}
    mae = sum(abs(r["forecast"] - r["actual"]) for r in rows) / 28
    naive = sum(abs(r["naive"] - r["actual"]) for r in rows) / 28
    assert mae <= naive


def test_kmeans_segments_cover_every_customer(spark):
    seg = jobs.customer_segments_kmeans_job(spark, SF)
    customers = current.current_customers(spark, SF).where("id <> 1")
    assert seg.count() == customers.count()
    assert seg.select("segment").distinct().count() > 1


def test_refused_load_keeps_old_rows(spark):
    contract = silver_contract(spark, SF, "vendas")
    silver = jobs.bronze_to_silver_job(spark, SF)
    publish.guarded_load(spark, silver, contract)
    before = spark.table(f"{contract.dataset}.{contract.table}").count()
    report = jobs.required_guard_job(spark, SF)
    assert not report.first()["load_allowed"]
    assert spark.table(f"{contract.dataset}.{contract.table}").count() == before
    counts = {r["column_name"]: r["null_count"] for r in publish.required_null_counts(silver, contract).collect()}
    assert counts and all(v == 0 for v in counts.values())


def test_publish_silver_replaces_every_day(spark):
    contract = silver_contract(spark, SF, "vendas")
    full = jobs.bronze_to_silver_job(spark, SF)
    publish.publish_into_contract_table(spark, full, contract)
    one_day = full.where(F.col("data_venda") == F.lit(dt.date(2025, 6, 1)))
    back = publish.publish_into_contract_table(spark, one_day, contract)
    assert back.count() == one_day.count()
    assert back.select("data_venda").distinct().count() <= 1


def test_contract_tables_are_idempotent(spark):
    a = jobs.contract_tables_job(spark, SF)
    b = jobs.contract_tables_job(spark, SF)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    props = dict(spark.sql("SHOW TBLPROPERTIES silver.silver_vendas").collect())
    assert props["env"] == "dev" and props["layer"] == "silver" and props["cluster_fields"] == "id,cliente_id"


def test_late_day_reload_leaves_untouched_days_alone(spark, tmp_dir):
    from strata.plans.jobs import T0, T1, _silver_sales, reload_touched_days

    contract = silver_contract(spark, SF, "vendas")
    path = os.path.join(tmp_dir, "by_day")
    publish.write_day_partitioned(_silver_sales(spark, SF, T0), path, contract.partition_field)

    def listing():
        out = {}
        for d in os.listdir(path):
            if d.startswith("data_venda="):
                files = sorted(f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet"))
                out[d] = [(f, os.path.getmtime(os.path.join(path, d, f))) for f in files]
        return out

    before = listing()
    reload_touched_days(spark, SF, path, contract, T0, T1)
    after = listing()
    rows = spark.read.parquet(path)
    expected = _silver_sales(spark, SF, T1)
    assert rows.groupBy("data_venda").count().exceptAll(expected.groupBy("data_venda").count()).count() == 0
    touched = {f"data_venda={r[0]}" for r in rows.select("data_venda").distinct().collect()} - set()
    unchanged = [d for d in before if before[d] == after.get(d)]
    assert unchanged, "some days should keep their files"
    assert set(after) >= set(before) and len(touched) == len(after)


def test_compaction_keeps_rows_and_bounds_files(spark):
    out = jobs.compact_silver_files_job(spark, SF)
    assert out.where(F.col("files") > F.ceil(F.col("row_count") / F.lit(1_000_000))).count() == 0
    silver = jobs._silver_sales(spark, SF)
    assert out.agg(F.sum("row_count")).first()[0] == silver.count()
