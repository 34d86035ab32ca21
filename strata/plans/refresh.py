"""End-to-end refresh of a list of entities: raw -> bronze -> tables -> silver -> tables.

Per entity, in order: check that the raw files have every contract column (if
not, the entity's tables stay as they are), ingest the raw folder into bronze, publish ``bronze.<entity>``,
build silver from the finished bronze folder, and load the contract-declared
silver table. Every step replaces its output, so a rerun after a stop or a
failure rebuilds each table from the raw files with no stale rows. Entities do
not depend on each other: they run side by side, and a failing entity is reported
while the others go on.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.contracts import Contract, ContractSet
from strata.plans.ingest import raw_to_bronze, read_bronze
from strata.plans.publish import publish_into_contract_table, publish_replace, whole_table_overwrites, with_day
from strata.plans.quality import PreflightFailed
from strata.plans.refine import bronze_to_silver
from strata.sources.landing import file_headers, parse_header
from strata.workspace import run_timestamp

log = logging.getLogger(__name__)

MOST_AT_ONCE = 8  # entities refreshed side by side
RESULT_SCHEMA = "entity string, layer string, table_name string, row_count bigint, status string"


def missing_columns(headers: DataFrame, contract: Contract) -> list[str]:
    """Contract columns that no file of a raw folder has in its header (``headers``: the folder's ``file_headers``)."""
    # One row per distinct header line, of which an entity has a few.
    lines = headers.select("header").distinct().collect()
    present = {name for line in lines for name in parse_header(line["header"]) or []}
    return [name for name in contract.column_names if name not in present]


def refresh_tables(
    spark: SparkSession,
    lake_root: str,
    contracts: ContractSet,
    entities: Sequence[str] | None = None,
    env: str = "dev",
    columns: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Refresh entities under ``lake_root`` (``raw/``, ``bronze/``, ``silver/`` folders).

    ``entities`` defaults to every entity named by the contracts; an empty list
    does nothing and a blank name is an error. Returns one row per entity and
    layer with the published table, its row count and 'ok' or 'failed'.
    """
    names = contracts.entities() if entities is None else list(entities)
    if any(not (n or "").strip() for n in names):
        raise ValueError("entity names must not be blank")
    if not names:
        return spark.createDataFrame([], RESULT_SCHEMA)
    refresh = lambda entity: refresh_entity(spark, lake_root, contracts, entity, env, (columns or {}).get(entity))
    # Threads only submit jobs; Spark runs the entities' stages side by side.
    with whole_table_overwrites(spark), ThreadPoolExecutor(min(len(names), MOST_AT_ONCE)) as pool:
        rows = [row for result in pool.map(inheritable_thread_target(spark)(refresh), names) for row in result]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def refresh_entity(
    spark: SparkSession, lake_root: str, contracts: ContractSet, entity: str, env: str = "dev",
    columns: Sequence[str] | None = None,
) -> list[tuple]:
    """Refresh one entity; its two result rows. Failures are logged, not raised."""
    run_ts = run_timestamp()
    bronze_dir, silver_dir = f"{lake_root}/bronze/{entity}", f"{lake_root}/silver/{entity}"
    bronze_table, silver_table = f"bronze.{entity}", None
    try:
        contract = contracts.get("silver", entity)
        silver_table = f"{contract.dataset}.{contract.table}"
        headers = file_headers(spark, f"{lake_root}/raw/{entity}")
        missing = missing_columns(headers, contract)
        if missing:
            raise PreflightFailed(f"{contract.key}: no raw file has the contract columns {missing}")
        raw_to_bronze(spark, f"{lake_root}/raw/{entity}", bronze_dir, columns, run_ts, headers=headers)
        published = publish_replace(spark, read_bronze(spark, bronze_dir), bronze_table)
        bronze = (entity, "bronze", bronze_table, published.count(), "ok")
    except Exception:
        log.exception("bronze refresh failed for %s", entity)
        return [(entity, "bronze", bronze_table, None, "failed"), (entity, "silver", silver_table, None, "failed")]
    try:
        bronze_to_silver(spark, bronze_dir, silver_dir, contract, run_ts)
        loaded = publish_into_contract_table(spark, spark.read.parquet(silver_dir), contract, env)
        return [bronze, (entity, "silver", silver_table, loaded.count(), "ok")]
    except Exception:
        log.exception("silver refresh failed for %s", entity)
        return [bronze, (entity, "silver", silver_table, None, "failed")]


def table_days(spark: SparkSession, contracts: ContractSet, refreshed: DataFrame) -> DataFrame:
    """What the silver tables hold after a refresh: one row per entity and day partition.

    ``timed_rows`` counts rows whose partition field has a time of day other than
    midnight UTC; ``status`` is 'replaced', or 'refused' where the refresh left the
    table as it was.
    """
    found = None
    for row in refreshed.where("layer = 'silver' and table_name is not null").collect():
        # The old table of a refused entity still has its earlier contract's columns.
        table = spark.table(row["table_name"])
        field = contracts.get("silver", row["entity"]).partition_field
        timed = F.lit(False)
        if isinstance(table.schema[field].dataType, T.TimestampType):
            timed = F.pmod(F.unix_micros(field), F.lit(86_400_000_000)) != 0
        days, day = with_day(table, field)
        counted = days.groupBy(F.col(day).alias("day")).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_if(timed).alias("timed_rows")
        ).select(
            F.lit(row["entity"]).alias("entity"), "day", "row_count", "timed_rows",
            F.lit("replaced" if row["status"] == "ok" else "refused").alias("status"),
        )
        found = counted if found is None else found.unionAll(counted)
    return found
