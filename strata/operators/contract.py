"""Applying a data contract to landed text: project, cast, filter, trim.

The order matters and is fixed: cast, then drop rows missing a REQUIRED value
(null, or NaN for FLOAT), then trim spaces from text columns. So a bad value
drops its row in a REQUIRED column and becomes null in a nullable one, and a
REQUIRED text of only spaces survives as the empty string.

Catalyst folds the steps into one projection and one filter over the scan, with
no shuffle; ``.explain()`` shows a single whole-stage codegen span.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.contracts import Contract
from strata.functions.casts import cast_to, is_missing
from strata.operators.audit import processed_timestamp


def q(name: str) -> Column:
    """A top-level column by exact name (dots in names are not nested fields)."""
    return F.col(f"`{name}`")


def contract_project(df: DataFrame, contract: Contract, keep: Sequence[str] = ()) -> DataFrame:
    """Keep exactly the contract columns in contract order (plus ``keep``).

    A contract column absent from the input fails Spark's analysis.
    """
    return df.select(*[q(c) for c in contract.column_names], *[q(k) for k in keep])


def contract_cast(df: DataFrame, contract: Contract, keep: Sequence[str] = ()) -> DataFrame:
    """Select and cast every contract column to its contract type, names unchanged."""
    projected = contract_project(df, contract, keep)
    return projected.select(
        *[cast_to(q(c.name), c.type).alias(c.name) for c in contract.columns],
        *[q(k) for k in keep],
    )


def required_present(contract: Contract) -> Column:
    """True when every REQUIRED column is neither null nor NaN."""
    conds = [~is_missing(q(c.name), c.type) for c in contract.columns if c.required]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def required_filter(df: DataFrame, contract: Contract) -> DataFrame:
    """Drop rows in which a REQUIRED column is null or NaN (after casting)."""
    if not contract.required_columns:
        return df
    return df.where(required_present(contract))


def trim_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip leading and trailing spaces (not tabs) from text columns."""
    names = columns if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    ]
    if not names:
        return df
    return df.withColumns({n: F.trim(q(n)) for n in names})


def string_columns(contract: Contract) -> list[str]:
    """Contract columns stored as text (STRING and unknown types)."""
    return [c.name for c in contract.columns if isinstance(c.data_type, T.StringType)]


def apply_contract(
    df: DataFrame,
    contract: Contract,
    run_ts: datetime | None = None,
    keep: Sequence[str] = (),
    stamp: bool = True,
) -> DataFrame:
    """The silver transform: cast, drop incomplete rows, trim, stamp ``dw_processed_at``.

    ``keep`` names input columns carried through unchanged after the contract
    columns (for lineage such as the source file); they are not trimmed.
    """
    typed = contract_cast(df, contract, keep)
    kept = required_filter(typed, contract)
    trimmed = trim_strings(kept, string_columns(contract))
    if not stamp:
        return trimmed
    out = processed_timestamp(trimmed, run_ts)
    return out.select(*contract.column_names, "dw_processed_at", *keep)


def typed_columns(df: DataFrame, contract: Contract, keep: Sequence[str] = ()) -> DataFrame:
    """Cast every contract column and keep every row (nothing dropped or trimmed)."""
    return contract_cast(df, contract, keep)


def cast_violations(df: DataFrame, contract: Contract) -> DataFrame:
    """One row with, per contract column, the count of values that fail to cast and one example.

    A failure is raw text that is not null while its cast is null. Text accepted
    by dropping a fraction, and NaN, are not failures.
    """
    aggs = []
    for c in contract.columns:
        raw = q(c.name)
        bad = raw.isNotNull() & cast_to(raw, c.type).isNull()
        aggs.append(F.count_if(bad).alias(f"{c.name}__n"))
        aggs.append(F.max(F.when(bad, raw)).alias(f"{c.name}__example"))
    return df.agg(*aggs)


class ContractViolation(ValueError):
    """Raised when strict casting finds a value that cannot be cast."""


def assert_castable(df: DataFrame, contract: Contract) -> None:
    """Fail, naming a column and an offending value, if any value cannot be cast."""
    row = cast_violations(df, contract).first()
    problems = []
    for c in contract.columns:
        n = row[f"{c.name}__n"]
        if n:
            problems.append(f"{c.name} ({n} values, e.g. {row[f'{c.name}__example']!r})")
    if problems:
        raise ContractViolation(
            f"{contract.key}: values that cannot be cast to their contract type: " + "; ".join(problems)
        )


def rejection_reasons(contract: Contract) -> Column:
    """Why silver drops a row: one '<column>:<kind>' per failing REQUIRED column.

    kind is 'missing' when the raw text is null, 'nan' when it casts to NaN and
    'invalid' when it does not cast. The input holds the raw text columns.
    """
    items = []
    for c in contract.columns:
        if not c.required:
            continue
        raw = q(c.name)
        value = cast_to(raw, c.type)
        kind = F.when(raw.isNull(), F.lit("missing"))
        if c.type == "FLOAT":
            kind = kind.when(F.isnan(value), F.lit("nan"))
        kind = kind.when(value.isNull(), F.lit("invalid"))
        items.append(F.concat(F.lit(f"{c.name}:"), kind))
    if not items:
        return F.array().cast("array<string>")
    return F.filter(F.array(*items), lambda x: x.isNotNull())
