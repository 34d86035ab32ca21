"""Masked customer deliveries: the masks hide values but keep what matching and validation see."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.functions import text
from strata.plans import customers, jobs, masking
from strata.plans.context import silver_with_lineage
from tests.conftest import data_dir

# Keys and people are made up for the tests.
KEY, OTHER_KEY = b"first key of the tests", b"other key of the tests"
PEOPLE = [
    ("1", "Ana  Souza", "ANA@exemplo.com ", "+55 (11) 98888-7777"),
    ("2", " ana souza", "ana@exemplo.com", "011988887777"),
    ("3", "José", "jose@exemplo", "1"),
    ("4", "José", "jose@exemplo.com.br", "01"),
    ("5", None, None, None),
    ("6", "", "  ", ""),
    ("7", "Rui, \"o\" \\", "a@b@c.d", "sem telefone"),
    ("8", "Ana Souza Lima", "ana+1@exemplo.com", "1133334444"),
]


def _people(spark):
    return spark.createDataFrame(PEOPLE, "id string, nome string, email string, telefone string")


def _seen(df):
    """What matching and validation see of each row, by id."""
    seen = df.select(
        "id", text.proper_name(F.col("nome")).alias("nome"), text.email_std(F.col("email")).alias("email"),
        text.phone_std(F.col("telefone")).alias("telefone"), text.email_ok(F.col("email")).alias("email_ok"),
        text.phone_ok(F.col("telefone")).alias("phone_ok"), text.phone_digits(F.col("telefone")).alias("digits"),
    )
    return {row["id"]: row.asDict() for row in seen.collect()}


def test_masked_rows_match_and_validate_as_before(spark):
    before, after = _seen(_people(spark)), _seen(masking.mask_customers(_people(spark), KEY))
    for a in before:
        assert (before[a]["email_ok"], before[a]["phone_ok"]) == (after[a]["email_ok"], after[a]["phone_ok"])
        assert not before[a]["digits"] or before[a]["digits"] != after[a]["digits"]
        for column in ("nome", "email", "telefone"):
            if before[a][column] in (None, ""):
                assert after[a][column] == before[a][column]
            else:
                assert after[a][column] != before[a][column]
            for b in before:
                assert (before[a][column] == before[b][column]) == (after[a][column] == after[b][column])


def test_masks_depend_on_the_key_alone(spark):
    masks = [sorted(masking.mask_customers(_people(spark), key).collect(), key=lambda row: row["id"]) for key in (KEY, KEY, OTHER_KEY)]
    assert masks[0] == masks[1]
    assert all(masks[0][0][column] != masks[2][0][column] for column in ("nome", "email", "telefone"))
    with pytest.raises(ValueError):
        masking.mask_customers(_people(spark), b"short")


def test_plans_do_not_show_the_key(spark, capsys):
    masking.mask_customers(_people(spark), KEY).explain("extended")
    assert KEY.decode() not in capsys.readouterr().out


@pytest.mark.parametrize("width", [2, 3])
def test_masked_numbers_are_all_different_and_none_is_kept(width):
    numbers = [f"{n:0{width}d}" for n in range(10**width)]
    masked = [masking.mask_digits(KEY, number) for number in numbers]
    assert sorted(masked) == numbers
    assert all(a != b for a, b in zip(numbers, masked))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_copy_has_the_same_silver_rows_and_people(spark, scale):
    original = silver_with_lineage(spark, data_dir(scale), "clientes")
    copy = jobs.masked_lake_copy_job(spark, data_dir(scale), KEY)
    kept = ["id", "cidade", "estado", "data_cadastro", "status"]
    assert copy.select(kept).exceptAll(original.select(kept)).isEmpty()
    assert original.select(kept).exceptAll(copy.select(kept)).isEmpty()
    ids = original.select("id").distinct()
    people = [{tuple(row) for row in customers.resolve_entities(rows, ids).collect()} for rows in (original, copy)]
    assert people[0] == people[1]
