"""SimHash fingerprints and groups against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
from xxhash import xxh64_intdigest

from strata.llm.simhash import fingerprint_links, near_duplicates
from strata.operators.components import connected_components
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, documents


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(fingerprints: dict[int, int], distance: int) -> dict[int, int]:
    values = np.array(list(fingerprints.values()), np.uint64)
    names = np.array(list(fingerprints))
    smallest = names.copy()
    near = np.bitwise_count(values[:, None] ^ values[None]) <= distance
    while True:
        lower = np.array([smallest[row].min() for row in near])
        if (lower == smallest).all():
            return dict(zip(names.tolist(), smallest.tolist()))
        smallest = lower


def test_groups_equal_those_of_all_pairs(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    texts = ODD_TEXTS + [row.text for row in docs.collect()] * 2
    rows = near_duplicates(documents(spark, texts)).collect()
    expected = {i: plain_fingerprint(text) for i, text in enumerate(texts)}
    assert {row.doc_id: int(row.fingerprint, 16) for row in rows} == expected
    assert {row.doc_id: row.component_id for row in rows} == plain_components(expected, 2)


def test_dense_fingerprints_lose_no_link(spark):
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 1 << 63, 12, dtype=np.uint64)
    flips = [np.uint64(1) << draw.integers(0, 64, 600).astype(np.uint64) for _ in range(3)]
    values = np.unique(np.concatenate([centres[draw.integers(0, 12, 600)] ^ flips[0] ^ flips[1] ^ flips[2], centres]))
    for distance in (0, 1, 2, 3):
        expected = plain_components(dict(enumerate(values.tolist())), distance)
        table = spark.createDataFrame([(int(v), i) for i, v in enumerate(values.view(np.int64))], "fingerprint bigint, node bigint")
        found = {row.node: row.component for row in connected_components(fingerprint_links(table, distance)).collect()}
        assert {i: found.get(i, i) for i in expected} == expected


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
