"""Many small files are read together: the number of micro-batches follows the data, not the files."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from strata.sources.landing import list_csv_files, read_csv_folder
from strata.streaming import live, streams
from tests.test_live_and_recommend import SALES

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
COLUMNS = SALES.column_names
SCHEMA = f"{', '.join(f'{name} string' for name in COLUMNS)}, _source_file string, _landed_at timestamp"


def _sale(i: int) -> list[str]:
    """A sale made up for the tests."""
    return [str(i), "7", "2026-01-01", "2.5", "1"]


def _land_csv(folder: str, n: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i in range(n):
        with open(f"{folder}/{i}.csv", "w") as file:
            file.write(f"{','.join(COLUMNS)}\n{','.join(_sale(i))}\n")
        os.utime(f"{folder}/{i}.csv", (START.timestamp() + i // 2,) * 2)


def _land_rows(folder: str, n: int) -> None:
    os.makedirs(folder)
    for i in range(n):
        values = dict(zip(COLUMNS, _sale(i))) | {"_source_file": f"{i}.csv", "_landed_at": START + timedelta(seconds=i)}
        pq.write_table(pa.Table.from_pylist([values]), f"{folder}/{i}.parquet")


def _batches(spark, folder: str) -> int:
    return spark.read.parquet(folder).select("_batch").distinct().count()


def test_live_summary_takes_small_files_together(spark, tmp_dir):
    _land_csv(f"{tmp_dir}/raw", 260)
    live.follow_sales(spark, f"{tmp_dir}/raw", f"{tmp_dir}/lake", f"silver.live_{uuid.uuid4().hex}", f"{tmp_dir}/cp", SALES, COLUMNS)
    assert [(row.sales, row.revenue) for row in live.read_daily_summary(spark, f"{tmp_dir}/lake").collect()] == [(260, 650.0)]
    assert _batches(spark, f"{tmp_dir}/lake/bronze") == 1


def test_raw_stream_takes_small_files_together(spark, tmp_dir):
    _land_csv(f"{tmp_dir}/raw", 70)
    streams.raw_files_to_bronze(spark, f"{tmp_dir}/raw", f"{tmp_dir}/bronze", f"{tmp_dir}/cp", COLUMNS)
    assert streams.read_streamed_bronze(spark, f"{tmp_dir}/bronze").count() == 70
    assert _batches(spark, f"{tmp_dir}/bronze") == 1


def test_daily_totals_and_first_versions_take_small_files_together(spark, tmp_dir):
    _land_rows(f"{tmp_dir}/rows", 70)
    stream = lambda: streams.silver_lineage_stream(spark, f"{tmp_dir}/rows", SCHEMA, SALES)
    streams.write_updates(streams.daily_revenue_stream(stream()), f"{tmp_dir}/daily", f"{tmp_dir}/cp_daily")
    assert [(row.sales, row.revenue) for row in streams.latest_totals(spark, f"{tmp_dir}/daily").collect()] == [(70, 175.0)]
    streams.dedup_first_landed(stream(), SALES, f"{tmp_dir}/first", f"{tmp_dir}/cp_first")
    assert streams.read_emitted(spark, f"{tmp_dir}/first").count() == 70
    assert _batches(spark, f"{tmp_dir}/daily") == _batches(spark, f"{tmp_dir}/first") == 1


def test_a_stream_looks_up_many_files_with_few_tasks(spark, tmp_dir):
    _land_rows(f"{tmp_dir}/rows", 2 * streams.LOOKUP_TASKS)
    stream = streams.silver_lineage_stream(spark, f"{tmp_dir}/rows", SCHEMA, SALES)
    query = streams.write_updates(streams.daily_revenue_stream(stream), f"{tmp_dir}/daily", f"{tmp_dir}/cp")
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < max(tracker.getStageInfo(stage).numTasks for stage in stages) <= streams.LOOKUP_TASKS


def test_a_folder_is_read_without_its_subfolders(spark, tmp_dir):
    raw = f"{tmp_dir}/raw files/vendas"
    _land_csv(raw, 3)
    _land_csv(f"{raw}/ano=2025", 1)
    _land_csv(f"{raw}/vendas", 1)
    assert list_csv_files(spark, f"{raw}/").count() == 3
    rows = read_csv_folder(spark, raw, COLUMNS)
    assert sorted(row.id for row in rows.collect()) == ["0", "1", "2"]
