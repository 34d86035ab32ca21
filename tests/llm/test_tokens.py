"""Token ids, stores and digests against the reference libraries."""

from __future__ import annotations

import base64
import os
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import bpe, queries, token_store
from strata.llm.token_store import EliasFano
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, documents


@lru_cache
def _reference(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


@lru_cache
def _tokenizer(source: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(source)
    tokenizer.encode_special_tokens = True
    return tokenizer


def some_texts(spark) -> list:
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    return ODD_TEXTS + [row.text for row in docs.select("text").collect()]


def test_ids_equal_the_reference_encoder_and_decode_back(spark):
    ranks = queries.tokenizer_file(queries.RANK_FILE)
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    texts = some_texts(spark)
    encoded = bpe.encode_documents(documents(spark, texts, repeat=2), ranks)
    decoded = {row.doc_id: bytes(row.decoded) for row in bpe.decode_documents(encoded, ranks).collect()}
    rows = encoded.collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert decoded[row.doc_id] == text.encode()


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(" \n\t'.,!s1téßñ×÷à\u00a0\u2028\u3000\x1c\x85漢語\U0001f600<|>e", max_size=40), max_size=4))
def test_pieces_never_change_the_ids(texts):
    """Cuts at spaces, line ends and marks are where both tokenizers begin a new pre-token anyway."""
    ranks, source = queries.tokenizer_file(queries.RANK_FILE), queries.tokenizer_file(queries.TOKENIZER_FILE).decode()
    whole = _reference(ranks)
    read = lambda packed, kind: [np.frombuffer(each, kind).tolist() for each in packed.to_pylist()]
    column = pa.array(texts, pa.string())
    assert read(bpe._coder(ranks, bpe.SPLIT_PATTERN).encode(column), "<u4") == [whole.encode_ordinary(text) for text in texts]
    assert read(token_store._encoder(source, 2).encode(column), "<u2") == [_tokenizer(source).encode(text, add_special_tokens=False).ids for text in texts]


def test_store_returns_ids_and_starts_in_id_order(spark, tmp_dir):
    source = queries.tokenizer_file(queries.TOKENIZER_FILE).decode()
    reference = Tokenizer.from_str(source)
    reference.encode_special_tokens = True
    texts = some_texts(spark)
    path = os.path.join(tmp_dir, uuid.uuid4().hex)
    docs = documents(spark, texts).withColumn("doc_id", F.col("doc_id") * 7 - 20)
    nameless = documents(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("bigint"))
    token_store.write_token_store(docs.unionAll(nameless), source, path, end_id=2, shard_rows=50, block_tokens=3000)
    rows = token_store.read_token_store(spark, path).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, *[7 * i - 20 for i in range(len(texts))]]
    at = 0
    for row, text in zip(rows, ["no id", *texts]):
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == reference.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens) == (at, len(ids))
        at += len(ids)


def test_empty_table_gives_an_empty_store(spark, tmp_dir):
    path = os.path.join(tmp_dir, uuid.uuid4().hex)
    source = queries.tokenizer_file(queries.TOKENIZER_FILE).decode()
    token_store.write_token_store(documents(spark, []), source, path, end_id=2)
    assert token_store.read_token_store(spark, path).count() == 0


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], list(range(0, 9000, 7)), [1, 10**6, 10**6, 10**12]])
def test_rising_sequences_come_back_whole_and_one_by_one(values):
    packed = EliasFano.of(np.array(values, np.int64))
    assert packed.values().tolist() == values
    assert [packed.select(i) for i in range(len(values))] == values
