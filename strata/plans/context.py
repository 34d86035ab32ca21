"""Shared inputs of the jobs: landed tables, contracts, and derived layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.contracts import Contract, ContractSet
from strata.operators.contract import apply_contract
from strata.sources.landing import base_name
from strata.sources.tables import LandedTables

LINEAGE = ("_source_file", "_landed_at")


def contracts(spark: SparkSession, root: str) -> ContractSet:
    """Contracts from ``<root>/contract_fields.parquet``, as they are now."""
    return LandedTables(spark, root).contracts()


def silver_contract(spark: SparkSession, root: str, entity: str) -> Contract:
    """The entity's silver contract from the landed contract table."""
    return contracts(spark, root).get("silver", entity)


def silver_with_lineage(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Silver rows of an entity with the path and landing time of their file.

    Columns: the contract columns, ``_source_file``, ``_landed_at``. No processing
    stamp, so the frame is reproducible.
    """
    tables = LandedTables(spark, root)
    return apply_contract(
        tables.landed_rows(entity), silver_contract(spark, root, entity), keep=LINEAGE, stamp=False
    )