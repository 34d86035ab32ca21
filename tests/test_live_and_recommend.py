"""The live daily summary under corrections and late files, and recommendation lists."""

from __future__ import annotations

import os
import uuid
from datetime import date

from strata.contracts import ContractSet
from strata.plans.recommend import recommend_products
from strata.streaming import live

SALES = ContractSet.from_dict({"silver_vendas": {"columns": [
    {"name": "id", "type": "INTEGER", "mode": "REQUIRED"}, {"name": "cliente_id", "type": "INTEGER", "mode": "REQUIRED"},
    {"name": "data_venda", "type": "DATE", "mode": "REQUIRED"}, {"name": "valor_total", "type": "FLOAT"},
    {"name": "quantidade", "type": "INTEGER"},
]}}).get("silver", "vendas")


def _land(folder: str, name: str, at: int, *rows: str) -> None:
    path = os.path.join(folder, name)
    with open(path, "w") as file:
        file.write("\n".join(["id,cliente_id,data_venda,valor_total,quantidade", *rows]) + "\n")
    os.utime(path, (at, at))


def test_daily_summary_follows_corrections_and_late_files(spark, tmp_dir):
    raw, lake = f"{tmp_dir}/raw", f"{tmp_dir}/lake"
    os.makedirs(raw)
    table = f"silver.live_{uuid.uuid4().hex}"

    def totals():
        live.follow_sales(spark, raw, lake, table, f"{tmp_dir}/checkpoint", SALES, SALES.column_names, 1)
        rows = live.read_daily_summary(spark, lake).orderBy("sale_date").collect()
        return [(str(row["sale_date"]), row["sales"], row["revenue"], row["units"], row["customers"], row["avg_ticket"]) for row in rows]

    day = 86_400
    _land(raw, "empty.csv", 1000 * day)
    assert totals() == []
    _land(raw, "a.csv", 1010 * day, "1,7,2025-01-01,10,1", "1,7,2025-01-01,10,1", "2,7,2025-01-02,5,2", "x,7,2025-01-02,5,2")
    assert totals() == [("2025-01-01", 1, 10.0, 1, 1, 10.0), ("2025-01-02", 1, 5.0, 2, 1, 5.0)]
    # A correction moves sale 1 to the next day; no sale is left on the first.
    _land(raw, "b.csv", 1020 * day, "1,7,2025-01-02,NaN,3")
    corrected = [("2025-01-02", 2, 5.0, 5, 1, 5.0)]
    assert totals() == corrected
    # An older version that comes late, and a restart with nothing new, change nothing.
    _land(raw, "c.csv", 1005 * day, "1,8,2024-12-31,99,9")
    assert totals() == corrected
    assert totals() == corrected
    assert spark.read.parquet(f"{lake}/bronze").count() == 6
    assert spark.read.parquet(f"{lake}/silver").count() == 5


def test_recommendations_skip_what_a_customer_bought(spark):
    day, later = date(2026, 5, 31), date(2026, 6, 1)
    rows = [(2, 10, day), (3, 10, day), (4, 10, day), (2, 11, day), (3, 11, day), (2, 12, day), (2, 12, day), (4, 9, day),
            (1, 13, day), (5, 14, later), (5, None, day)]
    sales = spark.createDataFrame(rows, "cliente_id int, produto_id int, data_venda date")
    people = spark.createDataFrame([(i,) for i in range(1, 6)], "id int")
    found = {}
    for row in recommend_products(sales, people, k=3).orderBy("cliente_id", "rank").collect():
        found.setdefault(row["cliente_id"], []).append((row["rank"], row["produto_id"], row["score"]))
    assert found == {
        2: [(1, 9, 1.0)], 3: [(1, 9, 1.0), (2, 12, 1.0)], 4: [(1, 11, 2.0), (2, 12, 1.0)],
        5: [(1, 10, 3.0), (2, 11, 2.0), (3, 9, 1.0)],
    }
    assert recommend_products(sales.limit(0), people).count() == 0
