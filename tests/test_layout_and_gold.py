"""Day partitions of TIMESTAMP fields, merges that leave other buckets alone, and the gold layer's keys."""

from __future__ import annotations

import glob
import os
import uuid
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import functions as F

from strata.contracts import ContractSet
from strata.functions.casts import cast_timestamp
from strata.plans import compaction, gold, publish
from strata.plans.jobs import gold_star_schema_job, sales_with_customer_asof_job
from tests.conftest import data_dir

SEEN = ContractSet.from_dict({"silver_visits": {
    "partition_field": "seen", "cluster_fields": ["id"],
    "columns": [{"name": "id", "type": "INTEGER", "mode": "REQUIRED"}, {"name": "seen", "type": "DATE"}],
}}).get("silver", "visits")


def test_timestamps_keep_their_time_of_day_in_utc(spark):
    cases = {
        "2025-03-05": "2025-03-05 00:00:00", "2025-3-5 7:05": "2025-03-05 07:05:00", "2025-03": "2025-03-01 00:00:00",
        " 2025-03-05T23:10:05.25 ": "2025-03-05 23:10:05.25", "2025-03-05 12:00 +03:00": "2025-03-05 09:00:00",
        "12:30": None, "2025-03-05 garbage": None, "2025-02-30": None, None: None,
    }
    rows = spark.createDataFrame([(text,) for text in cases], "text string")
    found = {row[0]: row[1] for row in rows.select("text", cast_timestamp(F.col("text")).cast("string")).collect()}
    assert found == cases


def test_a_timestamp_field_gives_a_folder_for_each_day(spark, tmp_dir):
    rows = spark.createDataFrame(
        [(1, datetime(2025, 1, 1, 3)), (2, datetime(2025, 1, 1, 23, 59)), (3, datetime(2025, 1, 2)), (4, None)],
        "id int, seen timestamp",
    )
    publish.write_day_partitioned(rows, f"{tmp_dir}/t", "seen")
    folders = {os.path.basename(path) for path in glob.glob(f"{tmp_dir}/t/seen_day=*")}
    assert folders == {"seen_day=2025-01-01", "seen_day=2025-01-02", "seen_day=__HIVE_DEFAULT_PARTITION__"}
    assert spark.read.parquet(f"{tmp_dir}/t").select("id", "seen").orderBy("id").collect() == rows.collect()


def test_a_table_is_rebuilt_when_its_contract_changes(spark):
    days = spark.createDataFrame([(1, date(2025, 1, 1))], "id int, seen date").withColumn("dw_processed_at", F.current_timestamp())
    publish.publish_into_contract_table(spark, days, SEEN)
    timed = replace(SEEN, columns=(SEEN.columns[0], replace(SEEN.columns[1], type="TIMESTAMP")))
    instants = days.withColumn("seen", F.lit(datetime(2025, 1, 1, 8)))
    for _ in range(2):
        loaded = publish.publish_into_contract_table(spark, instants, timed)
        assert [(row["id"], row["seen"]) for row in loaded.collect()] == [(1, datetime(2025, 1, 1, 8))]
    columns = {c.name: c for c in spark.catalog.listColumns("silver.silver_visits")}
    assert columns["seen_day"].isPartition and not columns["seen"].isPartition
    assert columns["id"].description == publish.REQUIRED_COMMENT
    labels = {row["key"]: row["value"] for row in spark.sql("SHOW TBLPROPERTIES silver.silver_visits").collect()}
    assert labels["layer"] == "silver" and labels["cluster_fields"] == "id"


def test_many_tasks_write_a_table_with_several_files_a_day(spark):
    days = [date(2025, 1, day) for day in range(1, 11)]
    rows = spark.createDataFrame([(i, day) for i in range(40) for day in days], "id int, seen date")
    rows = rows.withColumn("dw_processed_at", F.lit(datetime(2025, 2, 1)))
    table = spark.table(compaction.fragmented_table(spark, rows, SEEN, 2, f"visits_{uuid.uuid4().hex}"))
    files = [(row[0], os.path.basename(row[1])) for row in table.select("seen", "_metadata.file_path").distinct().collect()]
    assert {day: sum(other == day for other, _ in files) for day in days} == dict.fromkeys(days, 2)
    assert len({name.split("-")[1] for _, name in files}) > 2
    assert table.select("id", "seen").exceptAll(rows.select("id", "seen")).count() == 0 and table.count() == 400


def test_every_fact_finds_one_row_in_each_dimension(spark):
    for scale in ("sf0.001", "odd"):
        facts = gold_star_schema_job(spark, data_dir(scale)).cache()
        asof = sales_with_customer_asof_job(spark, data_dir(scale))
        expected = {(row["id"], row["cliente_id"] if row["customer_version"] else None, row["customer_version"]) for row in asof.collect()}
        assert {(row["id"], row["customer_id"], row["customer_version"]) for row in facts.collect()} == expected
        assert facts.count() == len(expected)
        assert facts.where("customer_key is null or product_key is null").count() == 0


def test_gold_keys_are_distinct_and_fixed(spark):
    keys = spark.sql("SELECT * FROM VALUES (-1, 1), (0, 1), (1, 1), (1, 2), (1, NULL) AS t(id, version)")
    found = [row[0] for row in keys.select(gold.customer_key(F.col("id"), F.col("version"))).collect()]
    assert found == [-(1 << 32) + 1, 1, (1 << 32) + 1, (1 << 32) + 2, gold.UNKNOWN_CUSTOMER]
    products = spark.sql("SELECT * FROM VALUES (-2147483648), (5), (NULL) AS t(id)")
    assert [row[0] for row in products.select(gold.product_key(F.col("id"))).collect()] == [-(1 << 31), 5, gold.UNKNOWN_PRODUCT]
