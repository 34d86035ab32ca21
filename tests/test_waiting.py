"""Sales joined with customers that land later: the same result however far one stream runs ahead.

All sales and customers here are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from strata.contracts import ContractSet
from strata.streaming import streams, waiting

CONTRACTS = ContractSet.from_dict({
    "silver_vendas": {"columns": [
        {"name": "id", "type": "INTEGER", "mode": "REQUIRED"}, {"name": "cliente_id", "type": "INTEGER", "mode": "REQUIRED"},
        {"name": "data_venda", "type": "DATE"}, {"name": "valor_total", "type": "FLOAT"},
    ]},
    "silver_clientes": {"columns": [
        {"name": "id", "type": "INTEGER", "mode": "REQUIRED"}, {"name": "estado", "type": "STRING"}, {"name": "cidade", "type": "STRING"},
    ]},
})
SALES, CUSTOMERS = CONTRACTS.get("silver", "vendas"), CONTRACTS.get("silver", "clientes")
START = datetime(2025, 1, 1, tzinfo=timezone.utc)

# Day of landing, then the values of one row.
SOLD = [
    (5, "1", "10", "2025-01-05", "1"),  # customer known, in a first version
    (20, "2", "10", "2025-01-19", "2"),  # customer known, moved to another city since
    (20, "1", "11", "2025-01-05", "9"),  # a correction: sale 1 counts in its first version
    (20, "3", "11", "2025-01-20", None),  # customer lands exactly 30 days later
    (20, "4", "12", "2025-01-20", "4"),  # customer lands a day too late
    (20, "5", "13", "2025-01-20", "5"),  # customer never lands
    (70, "6", "14", "2025-03-11", "6"),  # customer lands with the sale, the last file of all
]
JOINED = [
    (1, "10", None), (10, "10", "Rio"), (10, "10", "Rio"), (50, "11", "Natal"), (51, "12", "Belém"), (52, "10", "Recife"), (70, "14", "Manaus"),
]
EXPECTED = {
    (1, 10, 5, "known", 5, None), (2, 10, 20, "known", 20, "Rio"), (3, 11, 20, "late", 50, "Natal"),
    (4, 12, 20, "unmatched", 50, None), (5, 13, 20, "unmatched", 50, None), (6, 14, 70, "known", 70, "Manaus"),
}


def _land(folder: str, columns: list[str], rows: list[tuple]) -> None:
    """One file for each landing day, dated by it."""
    os.makedirs(folder, exist_ok=True)
    for day in {row[0] for row in rows}:
        at, here = START + timedelta(days=day), [row[1:] for row in rows if row[0] == day]
        data = {name: pa.array([row[i] for row in here], pa.string()) for i, name in enumerate(columns)}
        data["_source_file"] = pa.array([f"{day}.csv"] * len(here))
        data["_landed_at"] = pa.array([at] * len(here), pa.timestamp("us", "UTC"))
        pq.write_table(pa.table(data), f"{folder}/{day}.parquet")
        os.utime(f"{folder}/{day}.parquet", (at.timestamp(), at.timestamp()))


class _Streams:
    def __init__(self, spark, root: str):
        self.spark, self.root = spark, root
        for name in ("sales", "customers"):
            os.makedirs(f"{root}/{name}")

    def land(self, sold: list[tuple], joined: list[tuple]) -> None:
        _land(f"{self.root}/sales", ["id", "cliente_id", "data_venda", "valor_total"], sold)
        _land(f"{self.root}/customers", ["id", "cidade", "estado"], [(*row, "XX") for row in joined])

    def run(self, files: int = 100) -> None:
        text = lambda columns: f"{', '.join(f'{c} string' for c in columns)}, _source_file string, _landed_at timestamp"
        read = lambda name, contract: streams.silver_lineage_stream(
            self.spark, f"{self.root}/{name}", text(contract.column_names), contract, files
        )
        waiting.release_sales(read("sales", SALES), read("customers", CUSTOMERS), f"{self.root}/lake", f"{self.root}/cp", SALES, CUSTOMERS)

    def rows(self, table) -> list[tuple]:
        day = lambda at: (at.astimezone(timezone.utc) - START).days
        return [(r.id, r.cliente_id, day(r.landed_at), r.outcome, day(r.released_at), r.customer_cidade) for r in table.collect()]

    def released(self) -> list[int]:
        return sorted(row[0] for row in self.rows(waiting.released_sales(self.spark, f"{self.root}/lake")))

    def settled(self) -> list[tuple]:
        return self.rows(waiting.settled_sales(self.spark, f"{self.root}/lake", CUSTOMERS))


def test_sales_first_then_customers(spark, tmp_dir):
    both = _Streams(spark, tmp_dir)
    both.land(SOLD, [])
    both.run()
    assert both.released() == [] and len(both.settled()) == 6
    both.land([], JOINED[:4])
    both.run()
    # Customers have landed up to day 50: whoever lands on that day could still change what it brings.
    assert both.released() == [1, 2]
    both.land([], JOINED)
    both.run()
    assert both.released() == [1, 2, 3, 4, 5]
    assert sorted(both.settled()) == sorted(EXPECTED, key=lambda row: row[0])


def test_customers_first_then_sales_a_file_at_a_time(spark, tmp_dir):
    both = _Streams(spark, tmp_dir)
    both.land([], JOINED)
    both.run()
    assert both.settled() == []
    both.land(SOLD, [])
    both.run(files=1)
    assert both.released() == [1, 2, 3, 4, 5]
    assert sorted(both.settled()) == sorted(EXPECTED, key=lambda row: row[0])


def test_a_stop_inside_a_micro_batch_neither_loses_nor_repeats_a_sale(spark, tmp_dir, monkeypatch):
    both = _Streams(spark, tmp_dir)
    both.land(SOLD[:1], JOINED[:1])
    both.run()
    both.land(SOLD, JOINED)
    write = waiting.write_batch_rows

    def stops_after_release(rows, folder, batch_id):
        stored = write(rows, folder, batch_id)
        if folder.endswith("/released"):
            raise InterruptedError("stopped inside a micro-batch")
        return stored

    monkeypatch.setattr(waiting, "write_batch_rows", stops_after_release)
    with pytest.raises(StreamingQueryException, match="stopped inside a micro-batch"):
        both.run()
    monkeypatch.undo()
    both.run()
    assert both.released() == [1, 2, 3, 4, 5]
    assert sorted(both.settled()) == sorted(EXPECTED, key=lambda row: row[0])
