"""strata: a Spark-native bronze/silver lake driven by JSON data contracts.

Raw CSV deliveries are read as text into a bronze Parquet layer that records each
row's source file and load time; a data contract then selects, casts, filters and
trims them into a typed silver layer, published as day-partitioned catalog tables.
Reports, quality checks, history tables and streaming variants build on the same
DataFrame operators.
"""

from strata.contracts import ColumnSpec, Contract, ContractSet

__all__ = ["ColumnSpec", "Contract", "ContractSet"]
