"""Alerts for missing daily files: one per gap, as soon as its first day is over."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from strata.streaming import deliveries, streams


def _at(day: int, hour: int = 6, minute: int = 0) -> datetime:
    return datetime(2026, 1, day, hour, minute, tzinfo=timezone.utc)


def _land(folder: str, name: str, rows: list[tuple]) -> None:
    """Add one file with landed objects (entity, base name, time) to the log."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "path": pa.array([None if file is None else f"raw/{entity}/{file}" for entity, file, _ in rows], pa.string()),
        "entity": pa.array([entity for entity, _, _ in rows], pa.string()),
        "landed_at": pa.array([at for _, _, at in rows], pa.timestamp("us", "UTC")),
    })
    pq.write_table(table, f"{folder}/{name}.parquet")
    newest = max(at for _, _, at in rows if at).timestamp()
    os.utime(f"{folder}/{name}.parquet", (newest, newest))


def _alerts(spark, work: str) -> list[tuple]:
    log = streams.landed_row_files(spark, f"{work}/log", "path string, entity string, landed_at timestamp", 1)
    deliveries.alert_missing_deliveries(log, f"{work}/alerts", f"{work}/checkpoint")
    stored = deliveries.read_alerts(spark, f"{work}/alerts")
    rows = stored.selectExpr("entity", "missing_day", "unix_seconds(last_landed_at)").collect()
    return sorted((entity, day, datetime.fromtimestamp(at, timezone.utc)) for entity, day, at in rows)


def test_each_gap_is_reported_once_when_its_first_day_is_over(spark, tmp_dir):
    log = f"{tmp_dir}/log"
    _land(log, "1", [("a", "1.csv", _at(1)), ("b", "1.csv", _at(1)), ("b", "1b.csv", _at(1, 9))])
    _land(log, "2", [("a", "2.csv", _at(2)), ("b", "_2.csv", _at(2)), (None, None, _at(2)), ("a", "x.csv", None)])
    assert _alerts(spark, tmp_dir) == []  # the second day is not over yet

    # An object that is not read ends the second day, at the first instant of the third.
    _land(log, "3", [("b", "note.txt", _at(3, 0))])
    silent = [("b", date(2026, 1, 2), _at(1, 9))]
    assert _alerts(spark, tmp_dir) == silent
    assert _alerts(spark, tmp_dir) == silent  # nothing new: nothing repeated

    # The gap of b goes on without another alert; a delivers late on the third day.
    _land(log, "4", [("a", "3.csv", _at(3, 23, 59))])
    _land(log, "5", [("a", "4.csv", _at(4)), ("b", "note2.txt", _at(5))])
    assert _alerts(spark, tmp_dir) == silent

    # b delivers again and falls silent again; a has a gap between two files of one batch.
    _land(log, "6", [("b", "6.csv", _at(6)), ("a", "5.csv", _at(5, 8)), ("a", "9.csv", _at(9))])
    assert _alerts(spark, tmp_dir) == sorted([*silent, ("a", date(2026, 1, 6), _at(5, 8)), ("b", date(2026, 1, 7), _at(6))])
