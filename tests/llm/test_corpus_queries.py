"""The corpus jobs' digests, checksums, counts and labels against plain Python and the public tokenizers."""

from __future__ import annotations

import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from strata.llm import queries
from tests.conftest import data_dir
from tests.llm.test_expressions import plain_measures
from tests.llm.test_simhash import plain_components, plain_fingerprint
from tests.llm.test_tokens import _reference, _tokenizer

FOLDER = data_dir("sf0.001")
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@pytest.fixture(scope="module")
def texts(spark) -> dict:
    return {row.doc_id: row.text or "" for row in spark.read.parquet(f"{FOLDER}/documents.parquet").collect()}


def _by_id(df) -> dict:
    rows = df.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_encoded_corpus(spark, texts):
    reference = _reference(queries.tokenizer_file(queries.RANK_FILE))
    found = _by_id(queries.encode_corpus(spark, FOLDER))
    assert found.keys() == texts.keys()
    for name, text in texts.items():
        ids = reference.encode_ordinary(text)
        assert tuple(found[name])[1:] == (len(ids), sha256(_packed(ids)).hexdigest(), sha256(text.encode()).hexdigest())


def test_stored_tokens(spark, texts):
    tokenizer = _tokenizer(queries.tokenizer_file(queries.TOKENIZER_FILE).decode())
    found, start = _by_id(queries.store_corpus_tokens(spark, FOLDER)), 0
    assert found.keys() == texts.keys()
    for name in sorted(texts):
        ids = [*tokenizer.encode(texts[name], add_special_tokens=False).ids, queries.END_ID]
        assert tuple(found[name])[1:] == (start, len(ids), crc32(_packed(ids)))
        start += len(ids)


def test_near_duplicate_groups(spark, texts):
    prints = {name: plain_fingerprint(text) for name, text in texts.items()}
    groups = plain_components(prints, 2)
    found = _by_id(queries.near_duplicate_groups(spark, FOLDER))
    assert {name: (row.fingerprint, row.component_id) for name, row in found.items()} == {
        name: (f"{prints[name]:016x}", groups[name]) for name in texts
    }


def test_licence_labels(spark, texts):
    found = _by_id(queries.scan_corpus_licenses(spark, FOLDER))
    assert found.keys() == texts.keys()
    for name, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts, labels = [i for i, _ in places], {label for _, label in places}
        row = found[name]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted(labels)))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        all_labels = [label for label in row.labels.split(",") if label]
        assert all_labels == sorted(set(all_labels)) and labels <= set(all_labels) and 0 <= row.score <= 1


def test_quality_measures(spark, texts):
    found = _by_id(queries.judge_corpus_quality(spark, FOLDER))
    assert found.keys() == texts.keys()
    for name, text in texts.items():
        row = found[name]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_measures(text)


def test_page_rules(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]
    urls = {row.page_id: row.url for row in spark.read.parquet(f"{FOLDER}/pages.parquet").collect()}
    rows = queries.judge_page_urls(spark, FOLDER).collect()
    assert {row.page_id for row in rows} == urls.keys()
    for row in rows:
        after = (urls[row.page_id] or "").partition("://")[2]
        host = re.match(r"[^/?#]*", after)[0]
        path = re.match(r"[^?#]*", after[len(host):])[0]
        host = re.sub("[A-Z]", lambda x: x[0].lower(), host)
        fitting = [(len(name + start), name + start, verdict) for verdict, name, start in rules
                   if (host == name or host.endswith(f".{name}")) and path.startswith(start)]
        _, rule, verdict = max(fitting, default=(0, None, row.verdict))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)
        assert row.verdict in ("allow", "block")
