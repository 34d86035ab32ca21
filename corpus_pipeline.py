"""A training corpus from raw documents, in stages that each read what the one before kept.

Stages that filter return their input's columns, whatever those are called. Null and
empty texts are judged as empty documents. Every row is judged by itself, also where ids
are missing or repeated: of exact copies one stays, whatever their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, decontaminate, quality_rules, queries, simhash
from strata.llm.quality_model import THRESHOLD
from strata.workspace import scratch_dir


def with_row_key(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key for each row, and that column's name. Written once, so that every read sees the same keys."""
    taken = {name.lower() for name in docs.columns}
    key = next(name for name in map("row_key_{}".format, range(len(taken) + 1)) if name not in taken)
    path = scratch_dir(spark, "keyed-rows")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), key


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return docs.where(queries.quality_of(docs, queries.table(spark, sf_dir, "labels")) >= THRESHOLD)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the base rule or their group's limits."""
    rows, key = with_row_key(spark, docs)
    kept = quality_rules.judge_documents(rows, id_column=key).where("kept").select(key)
    return rows.join(kept, key, "left_semi").drop(key)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep one row: that with the smallest id, or any if none has an id."""
    rows, key = with_row_key(spark, docs)
    groups = simhash.near_duplicates(rows, id_column=key, shingle=3, distance=2).select(key, "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)
    first = rows.select("doc_id", key).join(groups, key).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(f"first.{key}"), key, "left_semi").drop(key)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    items = queries.benchmark_items(queries.table(spark, sf_dir, "benchmark"))
    rows, key = with_row_key(spark, docs)
    return rows.join(decontaminate.find_contaminated(rows, items, id_column=key), key, "left_anti").drop(key)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return bpe.encode_documents(docs, queries.tokenizer_file(queries.RANK_FILE))


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
