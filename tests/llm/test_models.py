"""Learned operators on rows they have not seen, and the benchmark search against plain containment."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from strata.llm import decontaminate, language, queries
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, documents


def test_languages_of_unseen_documents(spark):
    found = queries.predict_languages(spark, data_dir("sf0.1"))
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.99


def test_mixed_text_gets_a_span_for_each_language(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    model = language.fit_languages(docs)
    part = {lang: docs.where((F.col("lang") == lang) & (F.col("n_chars") > 600)).first().text[:500] for lang in ("en", "de")}
    texts = ODD_TEXTS + [part["en"] + " " + part["de"]]
    rows = {row.doc_id: row for row in language.detect_languages(documents(spark, texts, repeat=2), model).collect()}
    assert [span.lang for span in rows[len(texts) - 1].spans] == ["en", "de"]
    assert rows[0].lang_pred == rows[18].lang_pred == language.UNKNOWN and rows[0].spans == [] and rows[0].score == 0
    assert language.detect_languages(documents(spark, []), language.fit_languages(documents(spark, []))).count() == 0


def test_scores_do_not_depend_on_the_other_rows(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    model = language.fit_languages(docs)
    found = lambda rows: sorted(language.detect_languages(rows, model).collect(), key=lambda row: row.doc_id)
    assert found(docs.repartition(1, "doc_id")) == found(docs.repartition(7)) == found(docs.orderBy("lang", "text"))


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(0, "½ ²"), (1, "①"), (2, "1 2_3"), (3, "Ⅷ ½a")], "doc_id long, text string")
    model = language.LanguageModel(("en",), np.zeros((language.BUCKETS + 1, 1)), np.ones((len(language.SCRIPTS), 1), bool))
    assert [row.lang_pred for row in language.detect_languages(docs, model).orderBy("doc_id").collect()] == ["und"] * 3 + ["en"]


def test_word_labels_equal_the_best_of_all_sequences():
    draw = np.random.default_rng(1)
    sizes = np.array([0, 5, 1, 6])
    scores = draw.normal(size=(12, 2)).astype(np.float32)
    labels = language.label_words(scores, sizes, switch=0.7)
    for end, size in zip(np.cumsum(sizes), sizes):
        own, rows = labels[end - size:end], scores[end - size:end]
        value = lambda path: rows[np.arange(size), path].sum() - 0.7 * (np.diff(path) != 0).sum()
        paths = [np.array([code >> i & 1 for i in range(size)], int) for code in range(1 << size)]
        assert np.isclose(value(own.astype(int)), max(map(value, paths)))


def test_documents_that_hold_an_item_are_found(spark):
    folder = data_dir("sf0.1")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    plain = lambda text: f" {b' '.join(decontaminate.words_of(text)).decode()} "
    wanted = [(row.item_id, plain(row.text)) for row in items.collect()]
    expected = {(row.doc_id, item) for row in docs.collect() for text in [plain(row.text)] for item, words in wanted if words in text}
    found = {(r.doc_id, r.item_id) for r in queries.contaminated_documents(spark, folder).collect()}
    assert found == expected


def test_items_copied_without_their_last_sentence_are_found(spark):
    # The item is made up for the test.
    copied = "A ferry leaves Brume every forty minutes and needs a quarter of an hour to cross. How many ferries keep the line going?"
    items = queries.benchmark_items(spark.createDataFrame([(1, f"{copied} Exactly one.")], "item_id bigint, text string"))
    docs = documents(spark, [f"Seen today: {copied} Nobody knew.", "A ferry leaves every morning. How many people cross?"])
    assert [row.doc_id for row in decontaminate.find_contaminated(docs, items).collect()] == [0]


def test_odd_texts_and_items(spark):
    # The question and its answer are made up for the test.
    items = spark.createDataFrame(
        [(1, "What is the tallest hill of Brume?", "Old Tor"), (1, None, None), (2, "", None), (None, "alone", None)],
        "item_id bigint, question string, answer string",
    )
    texts = ODD_TEXTS + ["so: what is the TALLEST hill of Brume -- old tor!", "What is the tallest hill of Brume?", "alone"]
    found = decontaminate.find_contaminated(documents(spark, texts), items).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(len(ODD_TEXTS), 1), (len(ODD_TEXTS) + 2, None)}
    assert decontaminate.find_contaminated(documents(spark, texts), items.limit(0)).count() == 0
    assert decontaminate.find_contaminated(documents(spark, []), items).count() == 0


def test_matches_depend_on_neither_parts_nor_other_items(spark, monkeypatch):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = queries.benchmark_items(spark.read.parquet(f"{folder}/benchmark.parquet"))
    found = lambda items: sorted(tuple(row)[:3] + (round(row.score, 9),) for row in decontaminate.find_contaminated(docs, items).collect())
    whole = found(items)
    monkeypatch.setattr(decontaminate, "INDEX_CHARACTERS", 5000)
    assert whole and found(items) == whole
    # A very long item (made up for the test) doesn't change where the others are found.
    long = spark.createDataFrame([(-1, " ".join(f"w{i}x" for i in range(5000)), None)], items.schema)
    assert [row[:3] for row in found(items.unionAll(long))] == [row[:3] for row in whole]
