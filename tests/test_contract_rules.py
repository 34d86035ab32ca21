"""The silver contract on hand-written deliveries: casts, filter, trim, stamp.

All rows below are made up for the tests; some are deliberately malformed.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata.contracts import ContractSet
from strata.functions.casts import cast_to
from strata.operators.contract import apply_contract
from strata.plans.ingest import raw_to_bronze, read_bronze

CONTRACTS = ContractSet.from_dict({
    "silver_vendas": {"dataset": "silver", "partition_field": "data_venda", "cluster_fields": ["id", "cliente_id"],
        "columns": [
            {"name": "id", "type": "INTEGER", "mode": "REQUIRED"},
            {"name": "cliente_id", "type": "INTEGER", "mode": "REQUIRED"},
            {"name": "produto_id", "type": "INTEGER", "mode": "NULLABLE"},
            {"name": "data_venda", "type": "DATE", "mode": "REQUIRED"},
            {"name": "valor_total", "type": "FLOAT", "mode": "NULLABLE"},
            {"name": "quantidade", "type": "INTEGER", "mode": "NULLABLE"},
            {"name": "metodo_pagto", "type": "STRING", "mode": "NULLABLE"}]},
    "silver_clientes": {"dataset": "silver", "columns": [
            {"name": "id", "type": "INTEGER", "mode": "REQUIRED"},
            {"name": "nome", "type": "STRING"}, {"name": "email", "type": "STRING"},
            {"name": "telefone", "type": "STRING"}, {"name": "cidade", "type": "STRING"},
            {"name": "estado", "type": "STRING"}, {"name": "data_cadastro", "type": "DATE", "mode": "REQUIRED"},
            {"name": "status", "type": "STRING"}]},
    "silver_readings": {"dataset": "silver", "columns": [
            {"name": "code", "type": "STRING", "mode": "REQUIRED"},
            {"name": "score", "type": "FLOAT", "mode": "REQUIRED"},
            {"name": "seen_at", "type": "TIMESTAMP"}, {"name": "active", "type": "BOOLEAN"},
            {"name": "amount", "type": "NUMERIC"}]},
})

VENDAS_CSV = '''id,cliente_id,produto_id,data_venda,valor_total,quantidade,metodo_pagto,extra
1,10,100,2026-01-05,19.5,2,pix,a
1,10,100,2026-01-05,19.5,2,pix,a
" 2 ",11,,2026-1-6,250.25,1,"  boleto ",b
3,12,n/a,2026-01-07 10:30:00,"19,90",two,"   ",c
4.0,13,101,2026-01-08,1e3,3.9,,d
5,14,102,2026-01-09
,15,103,2026-01-10,5,1,pix,e
7,abc,104,2026-01-11,5,1,pix,f
8,16,105,12/01/2026,5,1,pix,g
9,17,106,2026-02-30,5,1,pix,h
2147483648,18,107,2026-01-13,5,1,pix,i
'''

VENDAS_SILVER = [
    (1, 10, 100, dt.date(2026, 1, 5), 19.5, 2, "pix"),
    (1, 10, 100, dt.date(2026, 1, 5), 19.5, 2, "pix"),
    (2, 11, None, dt.date(2026, 1, 6), 250.25, 1, "boleto"),
    (3, 12, None, dt.date(2026, 1, 7), None, None, ""),
    (4, 13, 101, dt.date(2026, 1, 8), 1000.0, 3, None),
    (5, 14, 102, dt.date(2026, 1, 9), None, None, None),
]

CLIENTES_CSV = '''status,id,nome,email,telefone,cidade,estado,data_cadastro
ativo,10," Cliente  Um ",um@example.com,0011,São Paulo," SP",2025-12-01
INATIVO,11,"Dois, Cliente",not-an-email,,Maceió,al,2025-12
,12,,,,,,2025-12-03
ativo,13,Cliente Quatro,quatro@example.com,0044,Natal,RN,
ativo,x,Cliente Cinco,cinco@example.com,0055,Belém,PA,2025-12-05
'''

CLIENTES_SILVER = [
    (10, "Cliente  Um", "um@example.com", "0011", "São Paulo", "SP", dt.date(2025, 12, 1), "ativo"),
    (11, "Dois, Cliente", "not-an-email", None, "Maceió", "al", dt.date(2025, 12, 1), "INATIVO"),
    (12, None, None, None, None, None, dt.date(2025, 12, 3), None),
]

READINGS_CSV = '''code,score,seen_at,active,amount
a,1.5,2026-01-05T10:00:00-03:00,yes," 12.50 "
"   ",2,2026-01-05 25:00:00,sim,abc
b,NaN,2026-01-05,true,1
,3,2026-01-05,false,2
'''


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_do_not_depend_on_ansi_mode(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame(
            [(" 42 ", "19.90", "2026-1-5"), ("-3.9", "1e3", "2026"), ("abc", "19,90", "2026/01/05"),
             ("2147483648", "R$ 5", "2026-02-30"), ("3.0", "NaN", "2026-01")],
            "i string, f string, d string",
        )
        got = [tuple(r) for r in df.select(cast_to(F.col("i"), "INTEGER"), cast_to(F.col("f"), "FLOAT"),
                                           cast_to(F.col("d"), "DATE")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got[0] == (42, pytest.approx(19.9), dt.date(2026, 1, 5))
    assert got[1] == (-3, 1000.0, dt.date(2026, 1, 1))
    assert got[2] == (None, None, None)
    assert got[3] == (None, None, None)
    assert got[4][0] == 3 and got[4][1] != got[4][1] and got[4][2] == dt.date(2026, 1, 1)


def test_trim_removes_spaces_not_tabs(spark):
    df = spark.createDataFrame([("a", "1", "2026-01-01", "\tpix  ")], "id string, cliente_id string, data_venda string, metodo_pagto string")
    c = ContractSet.from_dict({"silver_x": {"columns": [
        {"name": "id", "type": "STRING", "mode": "REQUIRED"}, {"name": "metodo_pagto", "type": "STRING"}]}}).get("silver", "x")
    assert apply_contract(df, c, stamp=False).first()["metodo_pagto"] == "\tpix"


def test_required_filter_drops_nan(spark):
    df = spark.createDataFrame([("NaN",), ("1.5",), (None,)], "score string")
    c = ContractSet.from_dict({"silver_x": {"columns": [{"name": "score", "type": "FLOAT", "mode": "REQUIRED"}]}}).get("silver", "x")
    assert [r[0] for r in apply_contract(df, c, stamp=False).collect()] == [1.5]


def test_missing_contract_and_column_are_errors(spark, tmp_dir):
    with pytest.raises(ValueError):
        CONTRACTS.get("silver", "nothing")
    with pytest.raises(FileNotFoundError):
        ContractSet.from_json(os.path.join(tmp_dir, "absent.json"))
    df = spark.createDataFrame([("1",)], "id string")
    with pytest.raises(AnalysisException):
        apply_contract(df, CONTRACTS.get("silver", "vendas")).collect()


def test_rerun_replaces_output(spark, tmp_dir):
    raw = os.path.join(tmp_dir, "raw", "vendas")
    _write(raw, "a.csv", VENDAS_CSV)
    _write(raw, "b.csv", "id,cliente_id,data_venda\n99,1,2026-01-01\n")
    bronze = os.path.join(tmp_dir, "bronze")
    raw_to_bronze(spark, raw, bronze)
    assert read_bronze(spark, bronze).count() == 12
    os.remove(os.path.join(raw, "b.csv"))
    raw_to_bronze(spark, raw, bronze)
    assert read_bronze(spark, bronze).count() == 11
