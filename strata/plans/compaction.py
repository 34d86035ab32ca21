"""Small-file compaction of a day-partitioned catalog table.

The rows of each day that has more files than ``ceil(rows / target_rows)`` are
rewritten into a new folder, spread over at most that many files by a row hash,
and the day's partition is then pointed at its new folder. A partition location
change is a single catalog operation, so a reader of a day sees either its old
files or its new files, never both. Days already compact are left alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.contracts import Contract
from strata.operators.contract import q
from strata.plans.publish import create_contract_table, partition_column


def fragmented_table(
    spark: SparkSession, df: DataFrame, contract: Contract, files_per_day: int = 4, name: str | None = None
) -> str:
    """Load rows into a copy of the contract table written as several files per day."""
    table = name or f"{contract.table}_uncompacted"
    target = Contract(
        key=table, dataset=contract.dataset, columns=contract.columns,
        partition_field=contract.partition_field, cluster_fields=contract.cluster_fields,
        table_name=table, entity=contract.entity,
    )
    qualified = create_contract_table(spark, target)
    cols = [f.name for f in spark.table(qualified).schema.fields]
    # A task sorts all its rows by day, so groups of days have their own tasks, one for each file of a day.
    groups = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // files_per_day)
    group = F.pmod(F.xxhash64(q(partition_column(target))), F.lit(groups))
    part = F.pmod(F.xxhash64(*[q(c) for c in cols]), F.lit(files_per_day))
    spread = df.select(*[q(c) for c in cols]).repartitionById(groups * files_per_day, (group * files_per_day + part).cast("int"))
    spread.write.insertInto(qualified, overwrite=True)
    return qualified


def compact_table(spark: SparkSession, table: str, day: str, target_rows: int = 1_000_000) -> list:
    """Rewrite the over-fragmented days of ``table``; returns the days rewritten."""
    rows = spark.table(table)
    stats = rows.groupBy(q(day)).agg(
        F.count(F.lit(1)).alias("_rows"), F.countDistinct(F.col("_metadata.file_path")).alias("_files")
    ).withColumn("_allowed", F.ceil(F.col("_rows") / F.lit(target_rows)))
    todo = stats.where(F.col("_files") > F.col("_allowed")).select(q(day), "_allowed")
    # One row per day to rewrite: bounded by the calendar.
    days = [r[day] for r in todo.select(q(day)).collect()]
    if not days:
        return []
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    new_root = f"{location.rstrip('/')}/_compacted_{uuid.uuid4().hex[:12]}"
    payload = [c for c in rows.columns]
    salt = F.pmod(F.xxhash64(*[q(c) for c in payload]), F.col("_allowed"))
    rewritten = (
        rows.join(todo, day, "left_semi").join(todo, day)
        .withColumn("_salt", salt)
        .repartition(q(day), F.col("_salt"))
        .select(*[q(c) for c in payload])
    )
    rewritten.write.mode("overwrite").partitionBy(day).parquet(new_root)
    for d in days:
        spark.sql(
            f"ALTER TABLE {table} PARTITION (`{day}` = DATE '{d.isoformat()}') "
            f"SET LOCATION '{new_root}/{day}={d.isoformat()}'"
        )
    spark.catalog.refreshTable(table)
    return days
