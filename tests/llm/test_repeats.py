"""Suffix sorting and the removal of repeated passages against plain Python."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm import queries, repeats
from strata.llm.suffixes import suffix_order
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, documents


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffixes_are_in_order(symbols):
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert suffix_order(np.array(symbols, np.int64)).tolist() == expected


def plain_rest(texts: list) -> list[tuple]:
    """Bytes, bytes removed, runs removed and the digest of the rest, by counting every 200-byte string."""
    raw = [(text or "").encode() for text in texts]
    seen = Counter(text[i:i + 200] for text in raw for i in range(len(text) - 199))
    out = []
    for text in raw:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])
        runs = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if text else 0
        out.append((len(text), int(gone.sum()), runs, sha256(kept).hexdigest()))
    return out


def found_rest(result) -> list[tuple]:
    rows = result.withColumn("digest", F.sha2("kept", 256)).drop("kept").collect()
    return sorted(((row[0] is None, row[0] or 0), *row[1:]) for row in rows)


def expected_rest(ids: list, texts: list) -> list[tuple]:
    return sorted(((i is None, i or 0), *row) for i, row in zip(ids, plain_rest(texts)))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_corpus_without_repeats(spark, scale):
    rows = queries.table(spark, data_dir(scale), "documents").select("doc_id", "text").collect()
    found = [tuple(row) for row in queries.remove_repeated_passages(spark, data_dir(scale)).collect()]
    assert sorted(((row[0] is None, row[0] or 0), *row[1:]) for row in found) == expected_rest(*zip(*rows))


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2])
def test_planted_passages_of_all_lengths(spark, crowd):
    """Passages just under, at and over the length, at text ends, overlapping, periodic, and in many surroundings."""
    draw = Random(7)
    noise = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    texts = ODD_TEXTS + ["ab" * 500, "ab" * 99 + "a", "é" * 150, "é" * 150 + "!"]
    for n in (198, 199, 200, 201, 260, 320, 700):
        passage = noise(n)
        texts += [noise(draw.randrange(150)) + passage + noise(draw.randrange(300)) for _ in range(3)] + [passage + noise(9)]
        texts += [noise(5) + passage[:n // 2] + "X" + passage[n // 2:] + noise(40), passage[3:] + passage[:-2]]
    line = noise(190)
    texts += [noise(120) + line + noise(120) for _ in range(12)]
    docs = documents(spark, texts)
    nameless = documents(spark, [texts[-1][5:], noise(400)]).withColumn("doc_id", F.lit(None).cast("bigint"))
    shared = documents(spark, [noise(300), texts[-2]]).withColumn("doc_id", F.lit(3).cast("bigint"))
    docs = docs.unionAll(nameless).unionAll(shared).withColumns({"name": F.lit("own"), "mark": F.lit("own"), "spans": F.lit(1)})
    rows = docs.select("doc_id", "text").collect()
    assert found_rest(repeats.remove_repeats(docs, crowd=crowd)) == expected_rest(*zip(*rows))


def test_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
