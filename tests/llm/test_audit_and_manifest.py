"""The filter audit and the dataset manifest against plain Python."""

from __future__ import annotations

import os
import re
import uuid
from collections import defaultdict
from hashlib import sha256
from itertools import permutations
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from strata.llm import filter_audit, manifest, queries
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, documents


def failures(rows: list) -> list[set]:
    """The filters that each row (doc_id, text) fails."""
    first, out = {}, []
    for doc_id, text in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append({name for name, fails in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": doc_id is not None and doc_id > first[text],
        }.items() if fails})
    return out


def plain_audit(rows: list, labels: dict) -> dict:
    """``rows`` are (doc_id, text, source); every order is simply tried."""
    out, removed_by = {}, defaultdict(int)
    failed = failures([row[:2] for row in rows])
    for part in {source or "" for _, _, source in rows}:
        own = [(fails, labels.get(doc_id, (0, 0))) for fails, (doc_id, _, source) in zip(failed, rows) if (source or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[0]]
                left = [row for row in left if name not in row[0]]
                removed_by[part, name] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(name in fails for fails, _ in own) - len(gone), sum(fails == {name} for fails, _ in own),
                    sum(label[0] == 1 for _, label in gone), sum(label[1] == 1 for _, label in gone),
                ]
    return {(part, order, step): (*row, removed_by[part, order[step - 1]]) for (part, order, step), row in out.items()}


def found_audit(result) -> dict:
    rows = [tuple(row) for row in result.collect()]
    assert len({row[:3] for row in rows}) == len(rows)
    return {row[:3]: row[3:] for row in rows}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audit_equals_trying_every_order(spark, scale):
    docs = queries.table(spark, data_dir(scale), "documents").select("doc_id", "text", "source").collect()
    labels = {row.doc_id: (row.quality, row.toxic) for row in queries.table(spark, data_dir(scale), "labels").collect()}
    assert found_audit(queries.audit_corpus_filters(spark, data_dir(scale))) == plain_audit([tuple(row) for row in docs], labels)


def test_audit_of_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS + ODD_TEXTS[:9], repeat=2)
    nameless = documents(spark, ["word"]).withColumn("doc_id", F.lit(None).cast("bigint"))
    docs = docs.unionAll(nameless).unionAll(nameless)
    labels = spark.createDataFrame([(0, 1, 1), (0, 1, None), (None, 1, 1), (3, None, 1)], "doc_id long, quality int, toxic int")
    expected = plain_audit([(row.doc_id, row.text, row.source) for row in docs.collect()], {0: (1, 1), 3: (None, 1)})
    assert found_audit(filter_audit.audit_orders(filter_audit.failure_counts(docs, labels))) == expected
    assert filter_audit.audit_orders(filter_audit.failure_counts(docs.limit(0), labels)).count() == 0


def hexed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The digest above all leaves, and for each leaf what stands before and after it, level by level."""
    nodes, paths, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for path, i in zip(paths, at):
            run = runs[i // 8]
            path.append(("".join(run[:i % 8]), "".join(run[i % 8 + 1:])))
        nodes, at = [hexed("".join(run)) for run in runs], [i // 8 for i in at]
    return nodes[0], paths


def plain_proofs(rows: list) -> dict:
    """``rows`` are documents; returns leaf, subroot, root, proof, folded root and verdict by id."""

    def leaf(row, text):
        values = (row.doc_id, row.source, row.lang, row.n_chars, text)
        return hexed("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values))

    parts = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.doc_id):
        parts[row.lang].append(row)
    names = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {name: plain_tree([leaf(row, row.text) for row in parts[name]]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    out = {}
    for name, upper in zip(names, above):
        for row, path in zip(parts[name], trees[name][1]):
            text = row.text
            if text is not None and crc32(str(row.doc_id).encode()) % 3 == 0:
                text = re.sub("[A-Z]", lambda x: x[0].lower(), text)
            at = leaf(row, text)
            for before, after in path + upper:
                at = hexed(before + at + after)
            proof = hexed("".join(before + after for before, after in path + upper))
            out[row.doc_id] = (leaf(row, row.text), trees[name][0], root, proof, at, at == root)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_proofs_equal_plain_trees(spark, scale):
    folder = data_dir(scale)
    rows = queries.table(spark, folder, "documents").collect()
    found = {row.doc_id: tuple(row)[1:] for row in queries.verify_corpus_manifest(spark, folder).collect()}
    assert found == plain_proofs(rows)


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "a": 1, "": 9}, {"a": 65, "b": 8, None: 2}, {f"p{i}": 1 + i % 3 for i in range(20)}])
def test_manifests_of_all_shapes(spark, tmp_dir, sizes):
    rows = [(part, i, hexed(f"{part} {i}")) for part, size in sizes.items() for i in range(size)]
    leaves = spark.createDataFrame(rows, "part string, at int, digest string").withColumn("part", manifest.part_key(F.col("part")))
    path = os.path.join(tmp_dir, uuid.uuid4().hex)
    manifest.write_manifest(leaves, path, ["at"])
    proven = manifest.prove(spark, path).withColumn("folded", manifest.fold(F.col("digest"), F.col("path"))).collect()
    names = sorted(sizes, key=lambda part: (part is not None, part or ""))
    trees = {name: plain_tree([hexed(f"{name} {i}") for i in range(sizes[name])]) for name in names}
    root = plain_tree([trees[name][0] for name in names])[0]
    assert len(proven) == len(rows) and {row.folded for row in proven} == {row.root for row in proven} == {root}
    one = manifest.prove(spark, path, leaves.limit(1).select("part", F.lit(0).alias("rank"))).collect()
    assert len(one) == 1 and one[0].path == next(row.path for row in proven if row.part == one[0].part and row["rank"] == 0)


def test_repeated_rows_and_no_rows_have_manifests(spark, tmp_dir):
    leaves = spark.createDataFrame([("=a", None, "x"), ("=a", 1, "y"), ("=a", 1, "y")], "part string, at int, digest string")
    for name, rows in (("all", leaves), ("none", leaves.limit(0))):
        path = os.path.join(tmp_dir, name)
        manifest.write_manifest(rows, path, ["at"])
        proven = manifest.prove(spark, path)
        assert proven.where(manifest.fold(F.col("digest"), F.col("path")) != F.col("root")).count() == 0
        assert proven.count() == rows.count()
