"""A data contract proposed from raw text: types, required columns and the field to partition by.

Each column is judged by one pass of counts over all rows, so dirty values neither decide its
type nor hide. The proposal is written as the JSON document that the silver build reads.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.casts import cast_date, cast_float, cast_integer, strip_ws

BOOLEAN_TEXTS = ("true", "t", "yes", "y", "1", "false", "f", "no", "n", "0")
WHOLE_TEXT = r"^[^.]*(\.0*)?$"
MIDNIGHT_TEXT = r"^[^ T]+([ T]0?0:0?0(:0?0(\.0+)?)?( ?(Z|UTC|[+-].*))?)?$"
FITTING = 0.95  # share of the values that must fit a type
MISSING = 0.01  # share of rows that may lack a required value

PROPOSAL = (
    "entity string, position int, name string, type string, mode string, partition_field string, "
    "rows bigint, nulls bigint, misfits bigint"
)

# Types from the narrowest on, and whether a text fits them without losing anything.
FITS = {
    "INTEGER": lambda text: cast_integer(text).isNotNull() & strip_ws(text).rlike(WHOLE_TEXT),
    "FLOAT": lambda text: cast_float(text).isNotNull(),
    "DATE": lambda text: cast_date(text).isNotNull() & strip_ws(text).rlike(MIDNIGHT_TEXT),
    "TIMESTAMP": lambda text: cast_date(text).isNotNull(),
    "BOOLEAN": lambda text: F.lower(strip_ws(text)).isin(*BOOLEAN_TEXTS),
}


def _count(name: str, fits: Column | None = None) -> Column:
    return F.count_if(F.col(f"`{name}`").isNotNull() if fits is None else fits)


def infer_columns(rows: DataFrame, entity: str, columns: Sequence[str]) -> list[tuple]:
    """The proposal for an entity's text columns, one tuple each, in the order of ``PROPOSAL``."""
    counts = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        *[_count(name).alias(f"{i}") for i, name in enumerate(columns)],
        *[_count(name, fits(F.col(f"`{name}`"))).alias(f"{i} {kind}") for i, name in enumerate(columns) for kind, fits in FITS.items()],
    ).first()
    found = []
    for i, name in enumerate(columns):
        present = counts[f"{i}"]
        kind = next((kind for kind in FITS if present and counts[f"{i} {kind}"] >= FITTING * present), "STRING")
        nulls = counts["rows"] - present
        mode = "REQUIRED" if nulls <= MISSING * counts["rows"] else "NULLABLE"
        found.append((name, kind, mode, nulls, 0 if kind == "STRING" else present - counts[f"{i} {kind}"]))
    partition = next((name for name, kind, mode, *_ in found if mode == "REQUIRED" and kind in ("DATE", "TIMESTAMP")), None)
    return [(entity, i, name, kind, mode, partition, counts["rows"], nulls, misfits) for i, (name, kind, mode, nulls, misfits) in enumerate(found, 1)]


def contract_document(proposal: list[tuple], layer: str = "silver") -> dict:
    """The proposal of one or more entities as a contract document."""
    document: dict = {}
    for entity, _, name, kind, mode, partition, *_ in proposal:
        contract = document.setdefault(f"{layer}_{entity}", {
            "dataset": layer, "partition_field": partition, "cluster_fields": [], "columns": [],
        })
        contract["columns"].append({"name": name, "type": kind, "mode": mode})
    return document


def propose_contracts(spark: SparkSession, entities: dict[str, tuple[DataFrame, Sequence[str]]], path: str) -> DataFrame:
    """Propose a contract for each entity's rows and columns, write the document below ``path`` and return the proposal."""
    proposal = [row for entity, (rows, columns) in entities.items() for row in infer_columns(rows, entity, columns)]
    document = json.dumps(contract_document(proposal), ensure_ascii=False, indent=2)
    spark.createDataFrame([(document,)], "value string").coalesce(1).write.text(path)
    return spark.createDataFrame(proposal, PROPOSAL)
