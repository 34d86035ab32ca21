"""Late deliveries, long chains and other rows at the edge of a rule, with results written by hand.

All people, sales and files here are made up for the tests.
"""

from __future__ import annotations

import os
import time
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from strata.contracts import ContractSet
from strata.functions.casts import cast_date
from strata.plans import customers, jobs, quality, sales
from strata.plans.refresh import refresh_tables
from strata.sources.landing import read_csv_folder, skip_reason
from strata.streaming import streams
from tests.conftest import data_dir

CUSTOMER = "id int, email string, telefone string"


def write_csv(folder: str, name: str, lines: list[str], days_ago: float = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as file:
        file.write("\n".join(lines) + "\n")
    at = time.time() - 86400 * days_ago
    os.utime(path, (at, at))


def test_text_after_a_date_must_be_a_time(spark):
    values = {
        "2025-03-05": date(2025, 3, 5), "2025-3-5 10:22:00": date(2025, 3, 5), "2025-03-05T10:22:00.5Z": date(2025, 3, 5),
        "2025-03": date(2025, 3, 1), "2025-03-05 garbage": None, "2025-03-05 25:00": None, "2025-02-30": None,
    }
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", cast_date(F.col("v")).alias("d")).collect()
    assert {row.v: row.d for row in rows} == values


def test_a_stream_reads_files_dated_long_before_the_newest(spark, tmp_dir):
    raw, bronze, checkpoint = (f"{tmp_dir}/{name}" for name in ("raw", "bronze", "checkpoint"))
    write_csv(raw, "a.csv", ["id", "1"])
    streams.raw_files_to_bronze(spark, raw, bronze, checkpoint, ["id"])
    write_csv(raw, "b.csv", ["id", "2"], days_ago=20)
    streams.raw_files_to_bronze(spark, raw, bronze, checkpoint, ["id"])
    assert sorted(row.id for row in streams.read_streamed_bronze(spark, bronze).collect()) == ["1", "2"]


def test_event_time_is_midnight_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        rows = spark.createDataFrame([(date(2025, 3, 5), 2.0)], "data_venda date, valor_total float")
        plan = streams.daily_revenue_stream(rows).groupBy("sale_date").count()
        assert plan.first().sale_date == date(2025, 3, 5)
        event = rows.select(F.unix_timestamp(streams.event_time(F.col("data_venda")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert event == 1741132800


def test_a_chain_of_a_thousand_ids_is_one_person(spark):
    rows = [(i, f"p{i + k}@x.com", None) for i in range(1, 1001) for k in (0, 1)] + [(5000, None, None)]
    people = customers.resolve_entities(
        spark.createDataFrame(rows, CUSTOMER), spark.createDataFrame([(i,) for i in (7, 1000, 5000)], "id int")
    )
    assert {tuple(row) for row in people.collect()} == {(7, 1, 2), (1000, 1, 2), (5000, 5000, 1)}


def test_golden_record_takes_each_value_from_the_latest_member_that_has_it(spark):
    std = "id int, nome_std string, email_std string, phone_std string, cidade_std string, estado_std string, status_std string"
    golden = customers.golden_records(
        spark.createDataFrame([(1, 1, 2), (2, 1, 2)], "id int, person_id int, group_size bigint"),
        spark.createDataFrame([(1, "Ana", "a@x", "1", "Rio", "RJ", "ativo"), (2, "Ana B", None, "2", None, "SP", "inativo")], std),
        spark.createDataFrame(
            [(1, datetime(2025, 1, 1), date(2024, 1, 2)), (2, datetime(2025, 2, 1), date(2024, 5, 1))],
            "id int, updated_at timestamp, data_cadastro date",
        ),
    ).first()
    assert golden.asDict() == {
        "person_id": 1, "member_ids": [1, 2], "nome_std": "Ana B", "email_std": "a@x", "phone_std": "2", "cidade_std": "Rio",
        "estado_std": "SP", "status_std": "inativo", "first_signup": date(2024, 1, 2),
    }


def test_pairs_of_products(spark):
    kind = "cliente_id int, data_venda date, produto_id int"
    basket = lambda customer: [(customer, date(2025, 1, 1), product) for product in range(200)]
    assert sales.co_purchased_products(spark.createDataFrame(basket(2), kind)).count() == 0
    found = sales.co_purchased_products(spark.createDataFrame(basket(2) + basket(3) + basket(3)[:5], kind))
    assert found.count() == 200 * 199 // 2
    assert found.where("product_a < product_b and baskets = 2 and support = 1").count() == found.count()


def test_equal_files_landed_at_once_are_no_redelivery(spark):
    rows = [("a.csv", 1, "x"), ("b.csv", 1, "x"), ("c.csv", 2, "x"), ("d.csv", 3, "y")]
    raw = spark.createDataFrame([(name, datetime(2025, 1, day), v) for name, day, v in rows], "source_file string, landed_at timestamp, v string")
    found = quality.redelivered_files(raw, "e", ["v"]).collect()
    assert [(row.file_name, row.original_file) for row in found] == [("c.csv", "a.csv")]


def test_a_folder_named_raw_below_an_entity_is_not_read(spark):
    reasons = {"raw/vendas/raw/x.csv": "subfolder", "raw/vendas/x.csv": None, "file:/raw/lake/raw/vendas/x.csv": None}
    rows = spark.createDataFrame([(path,) for path in reasons], "path string")
    assert {row.path: row.reason for row in rows.select("path", skip_reason(F.col("path")).alias("reason")).collect()} == reasons


def test_paths_with_spaces_and_percent_signs_are_read(spark, tmp_dir):
    write_csv(f"{tmp_dir}/with space", "a b.csv", ["id", "1"])
    write_csv(f"{tmp_dir}/with space", "x%.csv", ["name,id", "n,2"])
    assert {row.id for row in read_csv_folder(spark, f"{tmp_dir}/with space").collect()} == {"1", "2"}


def test_a_missing_column_keeps_the_old_tables_and_stops_that_entity_only(spark, tmp_dir):
    fields = [
        (f"{layer}_{entity}", layer, entity, None, [], 1, "id", "INTEGER", "REQUIRED")
        for layer in ("bronze", "silver") for entity in ("one", "two")
    ]
    contracts = ContractSet.from_fields(spark.createDataFrame(fields, (
        "contract_key string, dataset string, entity string, partition_field string, cluster_fields array<string>, "
        "position int, name string, type string, mode string"
    )))
    for entity in ("one", "two"):
        write_csv(f"{tmp_dir}/raw/{entity}", "a.csv", ["id", "1"])
    assert {row.status for row in refresh_tables(spark, tmp_dir, contracts).collect()} == {"ok"}
    os.replace(f"{tmp_dir}/raw/one/a.csv", f"{tmp_dir}/moved.csv")
    write_csv(f"{tmp_dir}/raw/one", "b.csv", ["other", "2"])
    write_csv(f"{tmp_dir}/raw/two", "b.csv", ["id", "2"])
    report = refresh_tables(spark, tmp_dir, contracts, columns={"one": ["id"]}).collect()
    assert {(row.entity, row.status) for row in report} == {("one", "failed"), ("two", "ok")}
    assert [row.id for row in spark.read.parquet(f"{tmp_dir}/bronze/one").collect()] == ["1"]
    assert spark.read.parquet(f"{tmp_dir}/silver/two").count() == 2


def test_revenue_is_restated_by_late_sales_and_corrections(spark):
    rows = [
        (1, date(2025, 1, 5), 10.0, date(2025, 1, 1)), (1, date(2025, 1, 5), 12.5, date(2025, 3, 1)),  # corrected in March
        (2, date(2025, 1, 9), 5.0, date(2025, 2, 1)), (3, date(2025, 2, 1), float("nan"), date(2025, 2, 1)),
        (3, date(2025, 3, 1), 1.0, date(2025, 3, 1)),  # its date moves out of February
    ]
    versions = spark.createDataFrame(rows, "id int, data_venda date, valor_total float, known_month date")
    found = sales.revenue_restatement(versions, [date(2025, month, 1) for month in (1, 2, 3)])
    assert sorted((row.sale_month.month, row.known_month.month, row.sales, row.revenue, row.prev_revenue) for row in found.collect()) == [
        (1, 1, 1, 10.0, None), (1, 2, 2, 15.0, 10.0), (1, 3, 2, 17.5, 15.0), (2, 2, 1, 0.0, None), (2, 3, 0, 0.0, 0.0), (3, 3, 1, 1.0, None),
    ]


def test_the_last_known_month_equals_the_current_report(spark):
    folder = data_dir("sf0.001")
    restated = jobs.revenue_restatement_job(spark, folder)
    last = restated.agg(F.max("known_month")).first()[0]
    known = {row.sale_month: (row.sales, round(row.revenue, 4)) for row in restated.where(F.col("known_month") == last).collect() if row.sales}
    current = jobs.monthly_revenue_growth_job(spark, folder).collect()
    assert known == {row.month: (row.sales, round(row.revenue, 4)) for row in current if row.sales}
