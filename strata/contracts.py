"""Data contracts: which columns a layer keeps, their types, and the table layout.

A contract is keyed ``<layer>_<entity>`` (for example ``silver_vendas``) and lists
columns in order with a type and a mode. Only the six upper-case type names below
have a Spark type of their own; every other name, lower-case variants included,
falls back to text. Only the exact mode ``REQUIRED`` makes a column mandatory.

Contracts are small configuration, so they are loaded onto the driver once: from
a JSON document (a path or an already parsed dict) or from a ``contract_fields``
table with one row per contract column.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Contract type name -> Spark type. Names are matched exactly (case-sensitive).
SPARK_TYPES: dict[str, T.DataType] = {
    "INTEGER": T.IntegerType(),
    "STRING": T.StringType(),
    "FLOAT": T.FloatType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
}

# Audit columns each layer adds after the contract columns.
AUDIT_COLUMNS: dict[str, tuple[tuple[str, T.DataType], ...]] = {
    "bronze": (("_source_file", T.StringType()), ("_bronze_ingested_at", T.TimestampType())),
    "silver": (("dw_processed_at", T.TimestampType()),),
}


def spark_type(contract_type: str | None) -> T.DataType:
    """Spark type of a contract type name; unknown names become strings."""
    return SPARK_TYPES.get(contract_type or "", T.StringType())


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    mode: str | None = None

    @property
    def required(self) -> bool:
        return self.mode == "REQUIRED"

    @property
    def data_type(self) -> T.DataType:
        return spark_type(self.type)


@dataclass(frozen=True)
class Contract:
    key: str
    dataset: str
    columns: tuple[ColumnSpec, ...]
    partition_field: str | None = None
    cluster_fields: tuple[str, ...] = ()
    table_name: str | None = None
    description: str | None = None
    entity: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def layer(self) -> str:
        return self.dataset

    @property
    def table(self) -> str:
        """Catalog table name within the dataset namespace."""
        return self.table_name or self.key

    @property
    def qualified_table(self) -> str:
        return f"`{self.dataset}`.`{self.table}`"

    @property
    def comment(self) -> str:
        return self.description or f"{self.dataset} layer table {self.table}"

    def schema(self, with_audit: bool = False) -> T.StructType:
        fields = [T.StructField(c.name, c.data_type, True) for c in self.columns]
        if with_audit:
            fields += [T.StructField(n, t, True) for n, t in AUDIT_COLUMNS.get(self.dataset, ())]
        return T.StructType(fields)

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


@dataclass(frozen=True)
class ContractSet:
    contracts: dict[str, Contract] = field(default_factory=dict)

    def __getitem__(self, key: str) -> Contract:
        return self.contracts[key]

    def __iter__(self):
        return iter(self.contracts.values())

    def __len__(self) -> int:
        return len(self.contracts)

    def get(self, layer: str, entity: str) -> Contract:
        """The contract ``<layer>_<entity>``; a missing or empty one is a ValueError."""
        key = f"{layer}_{entity}"
        contract = self.contracts.get(key)
        if contract is None or not contract.columns:
            raise ValueError(f"no columns are declared for {key!r}: add this key to the contracts")
        return contract

    def entities(self) -> list[str]:
        """Entity names, from the contract keys with their layer prefix removed."""
        seen: dict[str, None] = {}
        for c in self.contracts.values():
            seen.setdefault(c.entity or c.key.split("_", 1)[-1], None)
        return list(seen)

    def datasets(self) -> list[str]:
        return sorted({c.dataset for c in self.contracts.values()})

    @staticmethod
    def from_dict(doc: dict) -> "ContractSet":
        out: dict[str, Contract] = {}
        for key, cfg in doc.items():
            cfg = cfg or {}
            cols = tuple(ColumnSpec(c["name"], c["type"], c.get("mode")) for c in cfg.get("columns", []))
            dataset = cfg.get("dataset") or key.split("_", 1)[0]
            out[key] = Contract(
                key=key,
                dataset=dataset,
                columns=cols,
                partition_field=cfg.get("partition_field"),
                cluster_fields=tuple(cfg.get("cluster_fields") or ()),
                table_name=cfg.get("table_name"),
                description=cfg.get("description"),
                entity=cfg.get("entity") or (key.split("_", 1)[1] if "_" in key else key),
            )
        return ContractSet(out)

    @staticmethod
    def from_json(path_or_doc: str | os.PathLike | dict) -> "ContractSet":
        """Load from a JSON file path or an already parsed dict."""
        if isinstance(path_or_doc, dict):
            return ContractSet.from_dict(path_or_doc)
        if not os.path.exists(path_or_doc):
            raise FileNotFoundError(f"contract file not found: {path_or_doc}")
        with open(path_or_doc, encoding="utf-8") as fh:
            return ContractSet.from_dict(json.load(fh))

    @staticmethod
    def from_fields(fields_df: DataFrame) -> "ContractSet":
        """Load from a table with one row per contract column.

        Expected columns: contract_key, dataset, entity, partition_field,
        cluster_fields, position, name, type, mode. Copies of a
        (contract_key, position) row collapse to one. The table is configuration
        (a few rows per contract), so it is collected to the driver.
        """
        rows = fields_df.select(
            "contract_key", "dataset", "entity", "partition_field", "cluster_fields",
            "position", "name", "type", "mode",
        ).distinct().collect()
        by_key: dict[str, dict] = {}
        for r in rows:
            cfg = by_key.setdefault(r["contract_key"], {"rows": [], "cols": {}})
            cfg["rows"].append(r)
            cfg["cols"].setdefault(r["position"], {"name": r["name"], "type": r["type"], "mode": r["mode"]})

        def first_set(values):
            # Contract-level attributes repeat on every column row; a row missing
            # one does not unset it for the whole contract.
            present = sorted({v for v in values if v is not None})
            return present[-1] if present else None

        doc = {}
        for key in sorted(by_key):
            cfg = by_key[key]
            in_order = sorted(cfg["rows"], key=lambda r: (r["position"], r["partition_field"] or ""))
            clusters = sorted((tuple(r["cluster_fields"] or ()) for r in cfg["rows"]), key=len)
            doc[key] = {
                "dataset": first_set(r["dataset"] for r in cfg["rows"]),
                "entity": first_set(r["entity"] for r in cfg["rows"]),
                "partition_field": next((r["partition_field"] for r in in_order if r["partition_field"] is not None), None),
                "cluster_fields": list(clusters[-1]) if clusters else [],
                "columns": [cfg["cols"][p] for p in sorted(cfg["cols"])],
            }
        return ContractSet.from_dict(doc)
