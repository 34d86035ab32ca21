"""Every pipeline stage on odd rows: nulls, empty and long texts, repeated rows, clashing column names, no rows."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = """river village people mend boats winter baker keeps warm bread for travellers on the road quiet under old
trees while children carry small lanterns home and someone sings about distant hills""".split()


def _prose(seed: int, sentences: int = 14) -> str:
    draw = Random(seed)
    return " ".join(" ".join(draw.choices(WORDS, k=9)).capitalize() + "." for _ in range(sentences))


CLEAN, OTHER = _prose(1), _prose(2)
ITEM = "Which of the seven old bridges near the harbour was built first by the guild? The narrow copper bridge beside the mill."
SHOUTED = "BUY $$$ NOW!!! ### BUY $$$ NOW!!! ### " * 20
EXTRA = ("score", "kept_id", "kept", "counts", "fingerprint", "component_id", "node", "item_id", "features", "n_words", "most_symbol_share")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark items made up for these tests."""
    path = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, int(i % 2 == 0), 0) for i in range(100, 160)] + [(None, 1, None), (1, None, None), (100, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, ITEM), (2, None), (3, ""), (None, "word")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, CLEAN, "en", "web"), (1, CLEAN, "en", "web"), (2, CLEAN, None, None), (3, OTHER, "en", "web"), (4, None, "en", None),
        (5, "", None, "web"), (6, " \n\t", "en", "web"), (7, f"{OTHER} {ITEM} {CLEAN}", "en", "web"), (None, OTHER + " Anew.", "en", "web"),
        (8, " ".join(f"{CLEAN} chapter{i}" for i in range(800)), "en", "book"),
    ]
    rows += [(i, f"{OTHER} page{i} {CLEAN}" if i % 2 == 0 else SHOUTED, "en", "web") for i in range(100, 160)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.withColumns({name: F.lit("own") for name in EXTRA})


def _ids(kept) -> list:
    return [row["doc_id"] for row in kept.collect()]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filters_keep_columns_and_take_empty_tables(spark, docs, folder, name, stage):
    kept = stage(spark, docs, folder)
    assert sorted(kept.columns) == sorted(docs.columns)
    assert kept.where(" or ".join(f"{name} <> 'own'" for name in EXTRA)).count() == 0
    assert kept.exceptAll(docs.select(kept.columns)).count() == 0
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_what_each_filter_drops(spark, docs, folder):
    good = _ids(corpus_pipeline.keep_good(spark, docs, folder))
    assert {i for i in good if i and i >= 100} == set(range(100, 160, 2)) and good.count(1) == 2 and 3 in good
    ruled = _ids(corpus_pipeline.keep_by_rules(spark, docs, folder))
    assert {4, 5, 6}.isdisjoint(ruled) and ruled.count(1) == 2 and {2, 3, None} <= set(ruled)
    single = _ids(corpus_pipeline.keep_one_of_each_group(spark, docs, folder))
    assert single.count(1) == 1 and 2 not in single and 3 in single and len({4, 5, 6} & set(single)) == 1
    clean = _ids(corpus_pipeline.drop_contaminated(spark, docs, folder))
    assert len(clean) == docs.count() - 1 and 7 not in clean


def test_rows_with_missing_or_shared_ids_are_judged_one_by_one(spark, folder):
    leaked = f"{OTHER} {ITEM} {CLEAN}"
    texts = [(None, CLEAN), (None, CLEAN), (None, SHOUTED), (None, leaked), (1, OTHER), (1, OTHER), (1, SHOUTED), (1, leaked)]
    docs = spark.createDataFrame([(i, text, "en", "web") for i, text in texts], "doc_id long, text string, lang string, source string")
    left = lambda stage: sorted(((row.doc_id or 0, row.text) for row in stage(spark, docs, folder).collect()))
    ids = [(i or 0, text) for i, text in texts]
    assert left(corpus_pipeline.keep_by_rules) == sorted(row for row in ids if row[1] != SHOUTED)
    assert left(corpus_pipeline.keep_one_of_each_group) == sorted([(0, CLEAN), (1, OTHER), (1, SHOUTED), (1, leaked)])
    assert left(corpus_pipeline.drop_contaminated) == sorted(row for row in ids if row[1] != leaked)


def test_encoding_takes_every_row(spark, docs, folder):
    encoded = corpus_pipeline.encode(spark, docs, folder)
    assert encoded.count() == docs.count()
    assert {row[0] for row in encoded.where("octet_length(token_ids) = 0").select("doc_id").collect()} == {4, 5}
    assert corpus_pipeline.encode(spark, docs.limit(0), folder).count() == 0
