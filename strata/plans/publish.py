"""Publishing layers as catalog tables, declared from the contracts.

Each contract becomes ``<dataset>.<table>`` in the session catalog: typed
columns in contract order followed by the layer's audit columns, partitioned by
the day of ``partition_field`` (for a TIMESTAMP field, a column of its own that
holds the UTC day), with the cluster order, a comment and the
``env``/``layer`` labels as table properties. REQUIRED columns carry the column
comment ``REQUIRED`` (Parquet tables do not enforce NOT NULL, so loads are guarded
by ``required_guard`` instead).

Loads replace whole tables. Day-partitioned loads are repartitioned by day and
sorted by day and cluster keys, so each day is written as one sorted file and a
filter on a cluster key can skip row groups by their min/max statistics.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.contracts import AUDIT_COLUMNS, Contract, ContractSet
from strata.operators.contract import q
from strata.workspace import checkpoint_root

REQUIRED_COMMENT = "REQUIRED"


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def warehouse_root(spark: SparkSession) -> str:
    """Folder for namespaces created here, under the shared checkpoint root.

    With Spark's in-memory catalog the table definitions live only as long as the
    application, so each application gets its own folder; with a persistent
    catalog the folder is stable.
    """
    base = f"{checkpoint_root(spark)}/warehouse"
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory":
        return f"{base}/{spark.sparkContext.applicationId}"
    return base


def ensure_namespace(spark: SparkSession, dataset: str, env: str = "dev") -> None:
    """Create the namespace with a comment and env/layer labels when absent."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{dataset}` COMMENT {_sql_str(f'{dataset} layer')} "
        f"LOCATION {_sql_str(f'{warehouse_root(spark)}/{dataset}.db')} "
        f"WITH DBPROPERTIES ('env'={_sql_str(env)}, 'layer'={_sql_str(dataset)})"
    )


def day_column(data_type: T.DataType, field: str) -> str:
    """The column that day partitions go by: a DATE field itself, or the day of a TIMESTAMP field."""
    return f"{field}_day" if isinstance(data_type, T.TimestampType) else field


def with_day(df: DataFrame, field: str) -> tuple[DataFrame, str]:
    """``df`` with the column that its day partitions go by, and that column's name."""
    day = day_column(df.schema[field].dataType, field)
    if day == field:
        return df, day
    days = F.floor(F.unix_seconds(q(field)) / 86400).cast("int")
    return df.withColumn(day, F.date_from_unix_date(days)), day


def partition_column(contract: Contract) -> str | None:
    """The partition column of a contract's table, if it has one."""
    field = contract.partition_field
    return day_column(contract.column(field).data_type, field) if field else None


def _table_columns(contract: Contract) -> dict[str, T.DataType]:
    """Every column of a contract's table, in order."""
    columns = {c.name: c.data_type for c in contract.columns} | dict(AUDIT_COLUMNS.get(contract.dataset, ()))
    day = partition_column(contract)
    return columns if day is None or day in columns else columns | {day: T.DateType()}


def _labels(contract: Contract, env: str) -> str:
    props = {"env": env, "layer": contract.dataset, "cluster_fields": ",".join(contract.cluster_fields)}
    return "(" + ", ".join(f"{_sql_str(k)}={_sql_str(v)}" for k, v in props.items()) + ")"


def table_ddl(contract: Contract, env: str = "dev") -> str:
    """CREATE TABLE statement for a contract: typed columns, audit columns, partitioning, comment, labels."""
    required = set(contract.required_columns)
    cols = [
        f"`{name}` {dtype.simpleString()}" + (f" COMMENT {_sql_str(REQUIRED_COMMENT)}" if name in required else "")
        for name, dtype in _table_columns(contract).items()
    ]
    parts = [f"CREATE TABLE IF NOT EXISTS {contract.qualified_table} ({', '.join(cols)}) USING parquet"]
    if contract.partition_field:
        parts.append(f"PARTITIONED BY (`{partition_column(contract)}`)")
    parts.append(f"COMMENT {_sql_str(contract.comment)}")
    parts.append(f"TBLPROPERTIES {_labels(contract, env)}")
    return " ".join(parts)


def create_contract_table(spark: SparkSession, contract: Contract, env: str = "dev") -> str:
    """Create the contract's namespace and table when absent; returns its name."""
    ensure_namespace(spark, contract.dataset, env)
    spark.sql(table_ddl(contract, env))
    return f"{contract.dataset}.{contract.table}"


def contract_tables(spark: SparkSession, contracts: ContractSet, env: str = "dev") -> DataFrame:
    """Create every contract's namespace and table (idempotently) and describe them.

    Returns one row per table column, read from the catalog: dataset, table_name,
    column_name, position, data_type, required, partition_field, cluster_position.
    """
    for ds in contracts.datasets():
        ensure_namespace(spark, ds, env)
    rows = []
    for contract in contracts:
        create_contract_table(spark, contract, env)
        order = {name: i for i, name in enumerate(_table_columns(contract), 1)}
        # Table metadata from the catalog: a handful of rows per table.
        for col in spark.catalog.listColumns(f"`{contract.dataset}`.`{contract.table}`"):
            cluster = contract.cluster_fields.index(col.name) + 1 if col.name in contract.cluster_fields else None
            rows.append((
                contract.dataset, contract.table, col.name, order.get(col.name), col.dataType,
                col.description == REQUIRED_COMMENT, contract.partition_field, cluster,
            ))
    schema = (
        "dataset string, table_name string, column_name string, position int, data_type string, "
        "required boolean, partition_field string, cluster_position int"
    )
    return spark.createDataFrame(rows, schema)


def clustered(df: DataFrame, day: str | None, cluster_fields: Sequence[str], by_range: bool = False) -> DataFrame:
    """Lay rows out for a day-partitioned write: one task per day, sorted by day and cluster keys.

    ``by_range`` splits very large days across tasks by cluster-key ranges
    (several sorted, non-overlapping files per day) instead of one file per day.
    """
    keys = [q(c) for c in cluster_fields]
    if day is None:
        return df.sortWithinPartitions(*keys) if keys else df
    if by_range:
        return df.repartitionByRange(q(day), *keys).sortWithinPartitions(q(day), *keys)
    return df.repartition(q(day)).sortWithinPartitions(q(day), *keys)


def write_day_partitioned(
    df: DataFrame, path: str, day: str, cluster_fields: Sequence[str] = (), by_range: bool = False
) -> None:
    """Replace ``path`` with one folder per day of the field ``day`` (all earlier days removed)."""
    df, day = with_day(df, day)
    (
        clustered(df, day, cluster_fields, by_range)
        .write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy(day).parquet(path)
    )


def replace_days(df: DataFrame, path: str, day: str, cluster_fields: Sequence[str] = ()) -> None:
    """Overwrite only the day folders present in ``df``; other days keep their files."""
    df, day = with_day(df, day)
    (
        clustered(df, day, cluster_fields, by_range=True)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(day).parquet(path)
    )


def publish_replace(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Replace a catalog table with ``df``'s rows and columns (namespace created if absent)."""
    ns = table.split(".", 1)[0].strip("`")
    ensure_namespace(spark, ns)
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
    return spark.table(table)


@contextmanager
def whole_table_overwrites(spark: SparkSession) -> Iterator[None]:
    """Within it, an overwrite replaces every partition of its table, whatever the session's mode."""
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "static")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _rebuild_contract_table(spark: SparkSession, laid_out: DataFrame, contract: Contract, env: str) -> None:
    """Replace a table whose columns are no longer those of its contract, rows and definition."""
    required = set(contract.required_columns)
    commented = laid_out.select(*[
        q(c).alias(c, metadata={"comment": REQUIRED_COMMENT} if c in required else {}) for c in laid_out.columns
    ])
    writer = commented.write.mode("overwrite").format("parquet")
    if contract.partition_field:
        writer = writer.partitionBy(partition_column(contract))
    writer.saveAsTable(contract.qualified_table)
    spark.sql(f"ALTER TABLE {contract.qualified_table} SET TBLPROPERTIES {_labels(contract, env)}")
    spark.sql(f"COMMENT ON TABLE {contract.qualified_table} IS {_sql_str(contract.comment)}")


def publish_into_contract_table(spark: SparkSession, df: DataFrame, contract: Contract, env: str = "dev") -> DataFrame:
    """Load rows into the contract-declared table, replacing every partition.

    Columns are matched by name and put in table order (the partition column is
    stored last); the table keeps its partitioning, properties and comment. A table
    made under an earlier contract with other columns is rebuilt.
    """
    name = create_contract_table(spark, contract, env)
    day = None
    if contract.partition_field:
        df, day = with_day(df, contract.partition_field)
    declared = {f.name: f.dataType for f in spark.table(name).schema.fields}
    same = declared == _table_columns(contract)
    laid_out = clustered(
        df.select(*[q(c) for c in (declared if same else _table_columns(contract))]), day, contract.cluster_fields, by_range=True
    )
    if same:
        with whole_table_overwrites(spark):
            laid_out.write.insertInto(name, overwrite=True)
    else:
        _rebuild_contract_table(spark, laid_out, contract, env)
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*contract.column_names, *[n for n, _ in AUDIT_COLUMNS.get(contract.dataset, ())])


def required_null_counts(df: DataFrame, contract: Contract) -> DataFrame:
    """Per REQUIRED column: rows whose value is null or NaN, and whether a load may proceed."""
    req = [c for c in contract.columns if c.required]
    if not req:
        return df.sparkSession.createDataFrame([], "column_name string, null_count bigint, load_allowed boolean")
    aggs = []
    for i, c in enumerate(req):
        col = q(c.name)
        bad = col.isNull() | F.isnan(col) if isinstance(c.data_type, (T.FloatType, T.DoubleType)) else col.isNull()
        aggs.append(F.struct(F.lit(c.name).alias("column_name"), F.count_if(bad).alias("null_count")))
    one = df.agg(F.array(*aggs).alias("_a"))
    counts = one.select(F.inline("_a"))
    # One row per REQUIRED column: a tiny frame, so an unpartitioned window is fine.
    allowed = F.max("null_count").over(Window.partitionBy()) == 0
    return counts.withColumn("load_allowed", allowed)


class LoadRefused(ValueError):
    """A REQUIRED column holds nulls; the target table was left unchanged."""


def guarded_load(spark: SparkSession, df: DataFrame, contract: Contract, env: str = "dev") -> DataFrame:
    """Count nulls in REQUIRED columns first; load only when every count is zero.

    The check is its own action before the write, so a refused load never
    touches the target table. Returns the per-column counts.
    """
    report = required_null_counts(df, contract).collect()
    if any(not r["load_allowed"] for r in report):
        raise LoadRefused(
            f"{contract.key}: nulls in REQUIRED columns "
            + ", ".join(f"{r['column_name']}={r['null_count']}" for r in report if r["null_count"])
        )
    publish_into_contract_table(spark, df, contract, env)
    return spark.createDataFrame(report, "column_name string, null_count bigint, load_allowed boolean")
