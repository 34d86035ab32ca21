"""Reading a landing folder: which files are read and how columns bind.

The deliveries below are made up for the tests.
"""

from __future__ import annotations

import os

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from strata.plans.ingest import bronze_frame
from strata.sources import landing
from strata.sources.landing import file_headers, parse_header, read_csv_folder, skip_reason
from strata.streaming import streams


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_only_top_level_lower_case_csv_files_are_read(spark, tmp_dir):
    raw = os.path.join(tmp_dir, "raw", "vendas")
    _write(f"{raw}/a.csv", "id,x\n1,a\n")
    _write(f"{raw}/B.CSV", "id,x\n2,b\n")
    _write(f"{raw}/_tmp.csv", "id,x\n3,c\n")
    _write(f"{raw}/.hidden.csv", "id,x\n4,d\n")
    _write(f"{raw}/notes.txt", "hello\n")
    _write(f"{raw}/arquivo/old.csv", "id,x\n5,e\n")
    _write(f"{raw}/empty.csv", "id,x\n")
    df = read_csv_folder(spark, raw)
    assert sorted(r["id"] for r in df.collect()) == ["1"]


def test_columns_bind_by_header_name(spark, tmp_dir):
    raw = os.path.join(tmp_dir, "raw", "vendas")
    _write(f"{raw}/a.csv", "id,valor,metodo\n1,10.5,pix\n")
    _write(f"{raw}/b.csv", "metodo,id,valor\nboleto,2,20\n")
    _write(f"{raw}/c.csv", "id,valor\n3,30\n")
    df = read_csv_folder(spark, raw, ["id", "valor", "metodo"])
    got = sorted(tuple(r) for r in df.select("id", "valor", "metodo").collect())
    assert got == [("1", "10.5", "pix"), ("2", "20", "boleto"), ("3", "30", None)]


def test_values_stay_untrimmed_and_lineage_is_recorded(spark, tmp_dir):
    raw = os.path.join(tmp_dir, "raw", "vendas")
    _write(f"{raw}/a.csv", 'id,m\n" 1 ",  pix\t\n1,pix\n1,pix\n')
    df = bronze_frame(spark, raw)
    rows = df.collect()
    assert sorted(r["m"] for r in rows) == ["  pix\t", "pix", "pix"]
    assert {r["_source_file"].rsplit("/", 1)[-1] for r in rows} == {"a.csv"}
    assert df.select("_bronze_ingested_at").distinct().count() == 1


def test_skip_reasons(spark):
    paths = ["raw/v/a.csv", "raw/v/arquivo/a.csv", "raw/v/_a.csv", "raw/v/.a.csv", "raw/v/A.CSV", "raw/v/n.txt"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [r[0] for r in df.select(skip_reason(F.col("path"))).collect()]
    assert got == [None, "subfolder", "hidden", "hidden", "extension", "extension"]


def test_parse_header_names_like_spark():
    assert parse_header("k,k,") == ["k0", "k1", "_c2"]
    assert parse_header('id,"a,b"') == ["id", "a,b"]
    assert parse_header(None) is None


# One file each: what spreadsheets and export scripts write before, between and after the lines.
ODD_FILES = {
    "plain": "id,nome,valor\n1,Ana,2.5\n2,,\n",
    "mark": "\ufeffid,nome,valor\n1,Ana,2.5\n2,Bo,3\n",
    "blank first": "\nid,nome,valor\n1,Ana,2.5\n",
    "blanks": "\r\n  \r\n\nid,nome,valor\r\n\r\n1,Ana,2.5\r\n\n2,Bo,3\r\n\n",
    "mark and blank": "\ufeff\nid,nome,valor\n1,Ana,2.5\n",
    "header only": "\ufeffid,nome,valor\n",
    "short and long lines": "id,nome,valor\n1\n2,Bo,3,4,5\n",
    "no last line end": 'id,nome,valor\n"1","A,na",2.5',
    "repeated header": "id,nome,valor\nid,nome,valor\n1,Ana,2.5\n",
    "quoted header": '"id","nome","valor"\n1,Ana,2.5\n',
}


def _batch(spark, raw, work):
    return read_csv_folder(spark, raw)


def _streamed(spark, raw, work):
    streams.raw_files_to_bronze(spark, raw, f"{work}/bronze", f"{work}/checkpoint")
    return streams.read_streamed_bronze(spark, f"{work}/bronze")


@pytest.mark.parametrize("read", [_batch, _streamed])
def test_odd_files_give_the_rows_that_spark_reads(spark, tmp_dir, read):
    expected = []
    for name, text in ODD_FILES.items():
        _write(f"{tmp_dir}/raw/{name}.csv", text)
        expected += [tuple(row) for row in spark.read.csv(f"{tmp_dir}/raw/{name}.csv", header=True).select("id", "nome", "valor").collect()]
    # Another order of columns, also behind a byte-order mark.
    _write(f"{tmp_dir}/raw/turned.csv", "\ufeff\nvalor,id\n9,7\n")
    found = read(spark, f"{tmp_dir}/raw", tmp_dir).select("id", "nome", "valor").collect()
    key = lambda row: [value or "" for value in row]
    assert sorted(map(tuple, found), key=key) == sorted([*expected, ("7", None, "9")], key=key)


def test_other_separators_reach_the_header_too(spark, tmp_dir):
    _write(f"{tmp_dir}/raw/a.csv", "id;nome\n1;a,b\n")
    _write(f"{tmp_dir}/raw/b.csv", "nome;id\nc;2\n")
    assert {tuple(row)[:2] for row in read_csv_folder(spark, f"{tmp_dir}/raw", options={"sep": ";"}).collect()} == {("1", "a,b"), ("2", "c")}


def test_many_files_are_read_in_one_scan(spark, tmp_dir):
    for i in range(30):
        _write(f"{tmp_dir}/raw/{i}.csv", f"id,x\n{i},a\n" if i % 5 else f"x,id\na,{i}\n")
    df = read_csv_folder(spark, f"{tmp_dir}/raw")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan csv") == 1 and "SortMergeJoin" not in plan
    assert sorted(int(row.id) for row in df.collect()) == list(range(30))


@pytest.mark.parametrize("whole_bytes", [landing.WHOLE_BYTES, 0])
def test_headers_are_the_first_lines_that_are_not_blank(spark, tmp_dir, monkeypatch, whole_bytes):
    monkeypatch.setattr(landing, "WHOLE_BYTES", whole_bytes)
    raw = os.path.join(tmp_dir, "raw", "vendas")
    _write(f"{raw}/plain.csv", "id,x\n1,a\n")
    _write(f"{raw}/blank.csv", "\n  \r\n id,y\r\n1,a\r\n")
    _write(f"{raw}/marked.csv", "\ufeffid,z\n1,a\n")
    _write(f"{raw}/only_blank.csv", " \n\n")
    got = {row["path"].rsplit("/", 1)[-1]: row["header"] for row in file_headers(spark, raw).collect()}
    assert got == {"plain.csv": "id,x", "blank.csv": " id,y", "marked.csv": "id,z"}


def test_headers_are_searched_once(spark, tmp_dir):
    raw = os.path.join(tmp_dir, "raw", "vendas")
    _write(f"{raw}/a.csv", "id,x\n1,a\n")
    headers = file_headers(spark, raw)
    _write(f"{raw}/a.csv", "changed,x\n1,a\n")
    assert [row["header"] for row in headers.collect()] == ["id,x"]
