"""Licence scan, chat format, quality rules and URL filter against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from strata.llm import chat, licenses, quality_rules
from strata.llm.url_reputation import UrlRule, host_reputation, host_suffix, judge_pages, thin_page
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, documents


def texts_of(spark) -> list:
    return ODD_TEXTS + [row.text for row in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").collect()]


def test_phrases_are_counted_at_all_places(spark):
    texts = texts_of(spark) + ["mit license " * 50]
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for row in licenses.scan_licenses(documents(spark, texts)).collect():
        lowered = re.sub("[A-Z]", lambda x: x[0].lower(), texts[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        expected = sorted(
            (i, label) for phrase, label in phrases.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split()
        )
        assert row.n_words == len(words)
        assert sorted((place.start, place.label) for place in row.places or [] if place.base) == expected


def test_notices_are_found_by_their_rare_words(spark):
    texts = ["Licensed under CC BY-NC 4.0", "GNU Affero General Public License", "public general license of mit"]
    found = {row.doc_id: {place.label for place in row.places or []} for row in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert found == {0: {"cc-by-nc"}, 1: {"agpl", "gpl"}, 2: set()}


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns: control strings, repeated roles, null values and a repeated row.
    rows = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nhi"), (1, 1, "assistant", "a<!|<!!|b\\<"), (1, 2, "assistant", None),
        (1, 3, "assistant", "<|turn|>"), (2, 0, None, "x"), (2, 0, None, "x"), (2, 1, "ro\nle<|", ""), (None, None, "assistant", "é<"),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("turns", F.lit(1))
    read = chat.format_conversations(turns).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.trained_text(F.col("segments")).alias("trained")
    )
    found = {row.conv_id: row for row in read.collect()}
    for name in (1, 2, None):
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == name]
        assert [tuple(turn) for turn in found[name].turns] == own
        assert found[name].trained == "".join(text for role, text in own if role == "assistant")
    assert found[1].formatted.count("<|im_start|>") == 2


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_text_measures_equal_plain_counts(spark):
    texts = texts_of(spark) + ["a b c a b c a b c d", "a a a a", "a b c x a b c"]
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for row in quality_rules.judge_documents(documents(spark, texts)).collect():
        measures = plain_measures(texts[row.doc_id])
        assert tuple(row[name] for name in names) == measures, row.doc_id
        assert row.base_failed == (measures[0] < 50 or 100 * measures[4] > 50 * measures[0])
        assert not (row.base_failed and row.kept)


def test_rules_keep_labelled_good_documents_and_drop_symbol_noise(spark):
    folder = data_dir("sf0.1")
    judged = quality_rules.judge_documents(spark.read.parquet(f"{folder}/documents.parquet")).where("not base_failed")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rates = {row.quality: row for row in judged.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[1].kept > 0.99 and rates[0].kept < 0.7


def test_a_large_bad_source_does_not_raise_its_own_limits(spark):
    # Made-up texts: distinct words, in bad ones with a symbol after every second word or all words run together.
    plain = lambda i: [f"w{i}x{k}" for k in range(60)]
    noisy = lambda i: " # ".join(" ".join(plain(i)[k:k + 2]) for k in range(0, 60, 2))
    long = lambda i: " ".join(word * 3 for word in plain(i))
    rows = [("en", f"s{i % 3}", " ".join(plain(i)), True) for i in range(1000, 1660)]
    rows += [("en", "hot", noisy(i) if i % 3 else " ".join(plain(i)), i % 3 == 0) for i in range(2000, 4000)]
    rows += [("en", "s0", long(i), False) for i in range(4000, 4010)] + [("xx", "s0", long(i), True) for i in range(5000, 5300)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id bigint, lang string, source string, text string, good boolean")
    kept = {row.doc_id for row in quality_rules.judge_documents(table).where("kept").collect()}
    assert kept == {i for i, row in enumerate(rows) if row[3]}


def test_small_groups_are_judged_too(spark):
    # Made-up texts; every source is small, and one text of each is half symbols.
    text = lambda i, gap: gap.join(f"w{i}x{k}" for k in range(60))
    rows = [(i, "en", f"s{i % 4}", text(i, " # " if i < 4 else " ")) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, source string, text string")
    assert {row.doc_id for row in quality_rules.judge_documents(table).where("not kept").collect()} == {0, 1, 2, 3}


def test_longest_rule_wins_and_hosts_answer_for_the_rest(spark):
    rules = [UrlRule("allow", "com/"), UrlRule("block", "example.com/en/"), UrlRule("allow", "www.example.com/en/"), UrlRule("block", "mixed.net/x")]
    pages = {
        None: ("", "", None, "allow"), "no address": ("", "", None, "allow"),
        "http://WWW.Example.com/en/1?q=/#x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "x://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://example.com": ("example.com", "", None, "allow"), "x://example.com#/en/": ("example.com", "", None, "allow"),
        "http://bad.net/y": ("bad.net", "/y", None, "block"), "http://new.org/": ("new.org", "/", None, "allow"),
        # A rule against one path says nothing about the others.
        "http://mixed.net/y": ("mixed.net", "/y", None, "allow"), "http://mixed.net/x/1": ("mixed.net", "/x/1", "mixed.net/x", "block"),
    }
    rows = [(i, url, None) for i, url in enumerate(pages)] + [(100 + i, f"http://bad.net/{i}", True) for i in range(60)]
    rows += [(200 + i, f"http://good{i}.com/", False) for i in range(200)] + [(500 + i, f"http://mixed.net/x{i}", False) for i in range(60)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, outcome boolean").withColumn("host", F.lit("clash"))
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in judge_pages(table, rules, F.col("outcome")).collect()}
    assert len(found) == len(rows)
    for i, url in enumerate(pages):
        assert found[i] == pages[url], url


def plain_reputation(pages: list[tuple[str, bool | None]]) -> dict[str, tuple[float, float]]:
    """Share of bad pages and its lower bound by host: beta-binomial priors from suffix to domain to host."""
    levels = [lambda host: host.rsplit(".", 1)[-1], lambda host: ".".join(host.split(".")[-2:]), lambda host: host]
    known = [(host, bad) for host, bad in pages if bad is not None]
    above = {host: sum(bad for _, bad in known) / len(known) for host, _ in pages}
    for level in levels:
        counts = {level(host): [0, 0] for host, _ in pages}
        for host, bad in known:
            counts[level(host)][0] += 1
            counts[level(host)][1] += bad
        rates = [bad / n for n, bad in counts.values() if n > 1]
        mean = sum(rates) / len(rates)
        variance = sum((rate - mean) ** 2 for rate in rates) / len(rates)
        strength = min(max(mean * (1 - mean) / variance - 1 if variance else 1000.0, 1.0), 1000.0)
        posterior = {host: (counts[level(host)][1] + strength * above[host], counts[level(host)][0] + strength) for host in above}
        above = {host: alpha / weight for host, (alpha, weight) in posterior.items()}
    deviation = {host: math.sqrt(above[host] * (1 - above[host]) / (weight + 1)) for host, (_, weight) in posterior.items()}
    return {host: (above[host], max(above[host] - 1.64 * deviation[host], 0.0)) for host in above}


def test_reputation_equals_plain_posteriors(spark):
    draw = Random(3)
    hosts = [f"{a}.site{b}.{c}" for a in ("www", "m") for b in range(6) for c in ("com", "net", "org")]
    pages = [(host, draw.choice([True, False, False, None]) if "net" in host else draw.choice([False] * 9 + [None, True])) for host in hosts for _ in range(draw.randrange(1, 30))]
    expected = plain_reputation(pages)
    rows = host_reputation(spark.createDataFrame(pages, "host string, bad boolean")).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert (row.bad_share, row.bad_at_least) == pytest.approx(expected[row.host])


def test_suffixes_and_thin_pages(spark):
    rows = spark.createDataFrame([("a.b.co.uk",), ("co.uk",), ("x.com",), ("uk",)], "host string")
    assert [row[0] for row in rows.select(host_suffix(F.col("host"), ["co.uk"])).collect()] == ["co.uk", "uk", "com", "uk"]
    long = " ".join(f"word{i}" for i in range(60))
    pages = {None: None, "": True, f"<p>{long}</p>": False, f"<script>{long}</script><p>short</p>": True, f"<!-- {long} -->": True, "<b>same old words</b> " * 30: True}
    found = spark.createDataFrame([(html,) for html in pages], "html string").select("html", thin_page(F.col("html")).alias("thin")).collect()
    assert {row.html: row.thin for row in found} == pages


def test_texts_with_very_many_licence_phrases(spark):
    """100,000 phrases in one text take seconds."""
    row = licenses.scan_licenses(documents(spark, ["mit license, " * 100_000])).select(F.size("places").alias("n"), "n_words").first()
    assert tuple(row) == (100_000, 200_000)


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert licenses.scan_licenses(docs).count() == quality_rules.judge_documents(docs).count() == 0
    assert judge_pages(spark.createDataFrame([], "page_id bigint, url string"), []).count() == 0
    assert chat.format_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0
