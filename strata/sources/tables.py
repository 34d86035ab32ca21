"""Landed data kept as tables: one Parquet table per name under a root folder.

``raw_<entity>`` holds the rows of each landed CSV file as text, with the file's
path (``source_file``) and landing time (``landed_at``); ``landed_files`` lists
every object of the raw folders with its first line; ``contract_fields`` holds
the contracts, one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.contracts import ContractSet
from strata.sources.landing import is_read

# Text columns of each entity as they land, in landing order.
ENTITY_COLUMNS: dict[str, tuple[str, ...]] = {
    "vendas": (
        "id", "cliente_id", "produto_id", "data_venda", "valor_total", "quantidade",
        "metodo_pagto", "canal", "loja", "cod_autorizacao", "observacao",
    ),
    "clientes": (
        "id", "nome", "email", "telefone", "cidade", "estado", "data_cadastro", "status",
    ),
}


class LandedTables:
    """Reader for the landed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def raw(self, entity: str) -> DataFrame:
        return self.table(f"raw_{entity}")

    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    def contract_fields(self) -> DataFrame:
        return self.table("contract_fields")

    def contracts(self) -> ContractSet:
        return ContractSet.from_fields(self.contract_fields())

    def landed_rows(self, entity: str) -> DataFrame:
        """Rows of the files the bronze scan reads, in bronze shape plus landing time.

        Columns: the entity's text columns, ``_source_file`` (the file path) and
        ``_landed_at``; objects the scan skips contribute nothing.
        """
        cols = ENTITY_COLUMNS[entity]
        raw = self.raw(entity).where(is_read(F.col("source_file")))
        return raw.select(
            *[F.col(c) for c in cols],
            F.col("source_file").alias("_source_file"),
            F.col("landed_at").alias("_landed_at"),
        )
