"""Corpus jobs over stored tables: each reads ``<folder>/<table>.parquet`` and applies one operator to all of it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    bpe, decontaminate, filter_audit, language, licenses, manifest, quality_rules, repeats, simhash,
    token_store,
)
from strata.llm.native import lower_ascii
from strata.llm.url_reputation import UrlRule, judge_pages, thin_page
from strata.workspace import scratch_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

URL_RULES = [
    UrlRule("allow", "com/"),
    UrlRule("block", "example.com/en/"),
    UrlRule("allow", "www.example.com/en/"),
    UrlRule("block", "net/es/"),
    UrlRule("block", "net/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def fold(folds: int) -> Column:
    """The part of the documents that a row belongs to, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    encoded = bpe.encode_documents(table(spark, folder, "documents"), tokenizer_file(RANK_FILE), with_decoded=True)
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    model = language.fit_languages(docs.where(fold(4) != 2))
    return language.detect_languages(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "spans")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of every document: three-word shingles, two bits apart at most."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, distance=2)


def scan_corpus_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document, with the places of the phrases."""
    base = F.filter("places", lambda place: place["base"])
    labels = lambda places: F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ","), F.lit(""))
    return licenses.scan_licenses(table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.coalesce(F.size(base), F.lit(0)).cast("bigint").alias("n_base"),
        F.array_min(F.transform(base, lambda x: x["start"])).cast("bigint").alias("first_word"),
        F.array_max(F.transform(base, lambda x: x["start"])).cast("bigint").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda x: x["score"])), F.lit(0.0)).alias("score"),
    )


def store_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a store and report on what it holds."""
    path = scratch_dir(spark, "token-store")
    token_store.write_token_store(table(spark, folder, "documents"), tokenizer_file(TOKENIZER_FILE).decode(), path, END_ID)
    return token_store.read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def judge_corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document, the base rule and the verdict by its language's and source's limits."""
    return quality_rules.judge_documents(table(spark, folder, "documents")).drop("lang", "source")


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page; hosts answer for pages of too little text."""
    return judge_pages(table(spark, folder, "pages"), URL_RULES, thin_page(F.col("html")))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Test items to be verified by their whole text: the table doesn't say which part is an answer."""
    return benchmark.select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item, the place and the overlaps."""
    return decontaminate.find_contaminated(table(spark, folder, "documents"), benchmark_items(table(spark, folder, "benchmark")))


def audit_corpus_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from every source, at every step of all their orders."""
    counts = filter_audit.failure_counts(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return filter_audit.audit_orders(counts)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def verify_corpus_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the manifest of all; of a third of them the text was changed afterwards."""
    docs = table(spark, folder, "documents")
    leaf = lambda text: manifest.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    changed = F.when(fold(3) == 0, leaf(lower_ascii(F.col("text"))))
    path = scratch_dir(spark, "manifest")
    # Written first, so that the texts are read once.
    docs.select("doc_id", manifest.part_key(F.col("lang")).alias("part"), leaf(F.col("text")).alias("digest"),
                changed.alias("changed")).write.parquet(f"{path}/rows")
    manifest.write_manifest(spark.read.parquet(f"{path}/rows"), path, ["doc_id"])
    proven = manifest.prove(spark, path).withColumn(
        "folded_root", manifest.fold(F.coalesce("changed", "digest"), F.col("path"))
    )
    return proven.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
