"""Name matching, survival, format repair, inferred contracts and drift against plain Python."""

from __future__ import annotations

import json
import math
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from strata.contracts import ContractSet
from strata.operators.contract import apply_contract
from strata.plans import current, customers, drift, infer, jobs, quality, repair
from strata.plans.context import silver_contract, silver_with_lineage
from strata.sources.tables import ENTITY_COLUMNS, LandedTables
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_similar_names_equal_all_pairs(spark, scale):
    folder = data_dir(scale)
    people = {row.id: row.person_id for row in jobs.customer_entity_resolution_job(spark, folder).collect()}
    cities = defaultdict(list)
    for row in jobs.customer_standardize_job(spark, folder).collect():
        if row.id != 1 and row.nome_std and row.cidade_std:
            bare = "".join(c for c in unicodedata.normalize("NFD", row.nome_std.lower()) if not unicodedata.combining(c))
            cities[row.cidade_std].append((row.id, {f" {bare} "[i:i + 3] for i in range(len(bare))}))
    expected = {}
    for members in cities.values():
        for (a, one), (b, two) in combinations(sorted(members, key=lambda member: member[0]), 2):
            if 2 * len(one & two) >= len(one | two):
                expected[a, b] = (len(one & two) / len(one | two), people[a] == people[b])
    rows = jobs.customer_fuzzy_match_job(spark, folder).collect()
    assert len(rows) == len(expected) > 0
    for row in rows:
        similarity, same = expected[row.id_a, row.id_b]
        assert math.isclose(row.similarity, similarity) and row.same_person == same


def test_long_texts_are_counted_by_a_short_key(spark):
    note = "entrega " * 1000  # texts made up for the test, alike up to their last characters
    rows = [(f"{note}{i % 3}", str(i)) for i in range(7)] + [(None, "7"), ("", "7")]
    bronze = spark.createDataFrame(rows, "note string, id string")
    assert bronze.agg(F.max(F.length(quality.value_key(F.col("note"))))).first()[0] <= quality.SHORT_BYTES
    found = {row.column_name: row for row in quality.column_profile_approx(bronze, "vendas", ["note", "id"]).collect()}
    assert (found["note"].top_value, found["note"].top_count, found["note"].nulls, found["note"].rows) == (f"{note}0", 3, 1, 9)
    assert (found["id"].top_value, found["id"].top_count, found["id"].nulls) == ("7", 2, 0)
    assert (round(found["note"].approx_distinct), round(found["id"].approx_distinct)) == (4, 8)


@pytest.mark.parametrize("scale", SCALES)
def test_survival_equals_counting_by_hand(spark, scale):
    folder = data_dir(scale)
    states = {row.id: row.estado_std for row in jobs.customer_standardize_job(spark, folder).collect()}
    days = defaultdict(list)
    for row in current.current_sales(spark, folder).collect():
        if row.cliente_id != 1:
            days[row.cliente_id].append(row.data_venda)
    lives = defaultdict(list)
    for customer, own in days.items():
        months = (max(own).year - min(own).year) * 12 + max(own).month - min(own).month
        lives[states.get(customer) or "unknown"].append((months, max(own) < date(2026, 4, 1)))
    expected = {}
    for state, own in lives.items():
        survival = 1.0
        for n in range(max(own)[0] + 1):
            at_risk, stopped = sum(months >= n for months, _ in own), sum(life == (n, True) for life in own)
            survival *= 1 - stopped / at_risk
            expected[state, n] = (at_risk, stopped, survival)
    rows = jobs.customer_survival_job(spark, folder).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert (row.at_risk, row.stopped) == expected[row.estado, row.months][:2]
        assert math.isclose(row.survival, expected[row.estado, row.months][2], abs_tol=1e-12)


AMOUNTS = {
    "-R$ 1.234,50": -1234.5, "R$ -1.234,50": -1234.5, "R$5": 5.0, " 19,90 ": 19.9, "1.234.567": 1234567.0, "1 234,5": 1234.5, "- 3,5": -3.5,
    "1.23,5": None, "12.34.567": None, "19,": None, ",5": None, "--5,0": None, "US$ 5,00": None, "R$": None, "": None, None: None, "5,0,0": None,
}
DATES = {"05/03/2025": date(2025, 3, 5), "5/3/2025 ": date(2025, 3, 5), "30/02/2025": None, "2025/03/05": None, "05/03/25": None, "0/1/2025": None, None: None}


def test_local_forms(spark):
    rows = spark.createDataFrame([(text,) for text in AMOUNTS], "text string").select("text", repair.local_float(F.col("text")).alias("value"))
    for row in rows.collect():
        assert row.value == (None if AMOUNTS[row.text] is None else pytest.approx(AMOUNTS[row.text])), row.text
    rows = spark.createDataFrame([(text,) for text in DATES], "text string").select("text", repair.local_date(F.col("text")).alias("value"))
    assert {row.text: row.value for row in rows.collect()} == DATES


@pytest.mark.parametrize("entity", ["vendas", "clientes"])
def test_repairs_only_fill_what_silver_lacks(spark, tmp_dir, entity):
    folder = data_dir("odd")
    contract, bronze = silver_contract(spark, folder, entity), LandedTables(spark, folder).landed_rows(entity)
    rows = repair.write_repaired(bronze, contract, f"{tmp_dir}/silver", f"{tmp_dir}/record")
    silver = apply_contract(bronze, contract, stamp=False)
    # Rows without a repair are silver's own; each repair fills a null, and only a repaired date brings a row back.
    untouched = rows.where("size(repaired) = 0").drop("repaired")
    assert untouched.exceptAll(silver).count() == 0
    names = [column.name for column in contract.columns if column.type in repair.LOCAL_FORMS]
    required = {column.name for column in contract.columns if column.required}
    blanked = rows.select(*[
        F.when(F.array_contains("repaired", name), None).otherwise(F.col(name)).alias(name) if name in names else F.col(name)
        for name in contract.column_names
    ])
    kept = blanked.na.drop(subset=[name for name in names if name in required] or [contract.column_names[0]])
    assert kept.exceptAll(silver).count() == 0 == silver.exceptAll(kept).count()
    record = spark.read.parquet(f"{tmp_dir}/record")
    assert record.count() == rows.agg(F.sum(F.size("repaired"))).first()[0] > 0
    assert record.where("source_file is null or old_text is null or new_value is null").count() == 0


def test_contracts_are_inferred_despite_dirt_and_can_be_used(spark, tmp_dir):
    texts = {
        "whole": ["1", " 2.0", "+3"] * 40, "mostly": ["7"] * 115 + ["x"] * 5, "share": ["1.5", "1e3", "NaN"] * 40, "day": ["2025-1-5", "2025-01-05 00:00:00"] * 60,
        "moment": ["2025-01-05 10:00:00", "2025-01-05"] * 60, "flag": ["Yes", "f", "0"] * 40, "note": ["x", None] * 60, "empty": [None] * 120,
        "seldom": [None] * 2 + ["9"] * 118,
    }
    rows = spark.createDataFrame(list(zip(*texts.values())), ", ".join(f"{name} string" for name in texts))
    found = {row.name: row for row in infer.propose_contracts(spark, {"shop": (rows, list(texts))}, f"{tmp_dir}/proposal").collect()}
    assert {name: (row.type, row.mode, row.misfits, row.nulls) for name, row in found.items()} == {
        "whole": ("INTEGER", "REQUIRED", 0, 0), "mostly": ("INTEGER", "REQUIRED", 5, 0), "share": ("FLOAT", "REQUIRED", 0, 0),
        "day": ("DATE", "REQUIRED", 0, 0), "moment": ("TIMESTAMP", "REQUIRED", 0, 0), "flag": ("BOOLEAN", "REQUIRED", 0, 0),
        "note": ("STRING", "NULLABLE", 0, 60), "empty": ("STRING", "NULLABLE", 0, 120), "seldom": ("INTEGER", "NULLABLE", 0, 2),
    }
    assert {row.partition_field for row in found.values()} == {"day"}
    document = json.loads(spark.read.text(f"{tmp_dir}/proposal", wholetext=True).first()[0])
    silver = apply_contract(rows, ContractSet.from_json(document).get("silver", "shop"), stamp=False)
    # A required column drops the rows that do not fit, and those with NaN.
    assert silver.count() == sum(i % 3 != 2 for i in range(115)) and dict(silver.dtypes)["moment"] == "timestamp"


def test_shipped_types_are_found_again(spark):
    """Both entities' own contracts, from their dirty rows."""
    folder = data_dir("sf0.01")
    found = {(row.entity, row.name): row for row in jobs.infer_contract_job(spark, folder).collect()}
    assert [name for _, name in found] == [name for columns in ENTITY_COLUMNS.values() for name in columns]
    for entity in ENTITY_COLUMNS:
        for column in silver_contract(spark, folder, entity).columns:
            assert found[entity, column.name].type == column.type, column.name


def exact_drift(rows: list, name: str, text: bool) -> dict:
    months = defaultdict(list)
    for row in rows:
        value = row[name]
        own = months[date(row["_landed_at"].year, row["_landed_at"].month, 1)]
        if value is not None and value == value:
            own.append(value.strip().lower() if text else value)
    out, order = {}, sorted(months)
    for before, now in zip(order, order[1:]):
        one, two = Counter(months[before]), Counter(months[now])
        n, m, a, b, distance = len(months[before]), len(months[now]), 0, 0, 0.0
        for value in sorted(one | two):
            a, b = (one[value], two[value]) if text else (a + one[value], b + two[value])
            distance = max(distance, abs(a / n - b / m)) if n and m else None
        out[now] = (n, m, distance if n and m else None)
    return out


def test_drift_is_near_the_exact_distance(spark):
    folder = data_dir("sf0.01")
    found = {(row.entity, row.column_name, row.month): row for row in jobs.landing_drift_job(spark, folder).collect()}
    expected = {}
    for entity, names in {"vendas": ("quantidade", "valor_total", "metodo_pagto"), "clientes": ("estado", "status")}.items():
        rows = silver_with_lineage(spark, folder, entity).collect()
        for name in names:
            expected |= {(entity, name, month): value for month, value in exact_drift(rows, name, name not in ("quantidade", "valor_total")).items()}
    assert found.keys() == expected.keys()
    for key, (n, m, distance) in expected.items():
        row = found[key]
        assert (row.values_before, row.values_now) == (n, m)
        assert row.distance == (None if distance is None else pytest.approx(distance, abs=0.01)), key


def test_a_planted_shift_is_found(spark):
    """Amounts double in the third month, and a payment method disappears in the fifth (there is no fourth)."""
    rows = [
        (datetime(2025, month, 3), float(i % 500) * (2 if month >= 3 else 1), None if month == 6 else "pix" if month == 5 or i % 2 else " PIX " if i % 4 else "boleto")
        for month in (1, 2, 3, 5, 6) for i in range(2000)
    ]
    silver = spark.createDataFrame(rows, "_landed_at timestamp, value double, method string")
    found = {(row.column_name, row.month.month): row for row in drift.landing_drift(silver, "shop", ["value"], ["method"]).collect()}
    assert {key for key, row in found.items() if row.drifted} == {("value", 3), ("method", 5)}
    assert found["method", 6].distance is None and found["method", 6].values_now == 0


def test_no_sales_no_curve(spark):
    folder = data_dir("sf0.001")
    assert customers.customer_survival(current.current_sales(spark, folder).limit(0), jobs.customer_standardize_job(spark, folder)).count() == 0
