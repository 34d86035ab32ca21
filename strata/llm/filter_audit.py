"""Interaction audit of document filters: what each filter removes, in every order they could run.

Every document fails or passes each filter, whatever ran before. Counting documents by
that pattern gives one small tensor for each part of the corpus, with one axis of length two
per filter. All figures of all orders are contractions of that tensor: along each axis
they take those that pass, those that fail, or both. The texts are read once, and
trying all orders costs nothing more.

A null text is an empty one. A null source belongs to the part named by the empty
string. Rows without an id are never repeats of others; rows that share the smallest
id of their text are none either. An empty table has no part and gives no row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_pieces
from strata.workspace import materialize

# The filters, each named by a letter: too few words, too few different words, too many
# capitals, a symbol of markup or code, and a text that a smaller id has already.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = b"#$%&*|"

PASS, FAIL, BOTH = (1, 0), (0, 1), (1, 1)
MEASURES = ("documents", "good", "toxic")
RESULT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def _judge(texts: pa.Array) -> tuple[list[int], list[bytes]]:
    """For each text, the filters that it fails by itself (one bit each) and a digest."""
    failed, digests = [], []
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_pylist()
    for text, length in zip(texts.cast(pa.binary()).to_pylist(), lengths):
        text = text or b""
        words = text.split()  # bytes split at space and \x09 to \x0D only
        capitals = len(text) - len(text.translate(None, ascii_uppercase.encode()))
        failed.append(
            (len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITAL_PERCENT * length) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3
        )
        digests.append(blake2b(text, digest_size=16).digest())
    return failed, digests


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part`` and ``failed`` (one bit for each filter): how many documents, good and toxic ones."""

    def make():
        def piece(batch: pa.RecordBatch) -> pa.RecordBatch:
            failed, digests = _judge(batch.column("text"))
            return pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "part": pc.fill_null(batch.column("source"), ""),
                "failed": pa.array(failed, pa.int32()), "digest": pa.array(digests, pa.binary()),
            })

        return piece

    judged = map_pieces(
        docs.select(F.col("doc_id").cast("bigint"), "text", F.col("source").cast("string")), make,
        "doc_id bigint, part string, failed int, digest binary",
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    cell = ("part", "failed", "good", "toxic")
    flagged = judged.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    counted = materialize(flagged.groupBy("digest", "doc_id", *cell).agg(F.count(F.lit(1)).alias("n")))

    # Of each text, the rows with its smallest id pass the last filter. Copies are reduced before the shuffle.
    named = counted.where("doc_id is not null").groupBy("digest", "doc_id").agg(F.collect_list(F.struct(*cell, "n")).alias("cells"))
    first = named.groupBy("digest").agg(F.min_by("cells", "doc_id").alias("cells")).select(F.inline("cells"))
    originals = first.unionByName(counted.where("doc_id is null").select(*cell, "n"))
    repeat = 1 << FILTERS.index("E")
    moved = counted.select("part", (F.col("failed") + repeat).alias("failed"), "good", "toxic", "n").unionByName(
        originals.select("part", (F.col("failed") + repeat).alias("failed"), "good", "toxic", (-F.col("n")).alias("n"))
    ).unionByName(originals)
    return moved.groupBy("part", "failed").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
    )


def contract(counts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Counts under each selection: ``counts`` is measures x 2 x 2 ..., ``chosen`` selections x filters x 2."""
    axes = "abcdefgh"[:chosen.shape[1]]
    return np.einsum(f"m{axes},{','.join('z' + axis for axis in axes)}->mz", counts, *chosen.transpose(1, 0, 2))


def _selections(filters: str) -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """Every step of every order, and what each figure takes along the filters' axes there."""
    steps, chosen = [], {name: [] for name in ("kept", "removed", "failing", "alone")}
    for order in permutations(filters):
        for at, own in enumerate(order):
            before = order[:at]
            steps.append(("".join(order), at + 1))
            chosen["kept"].append([PASS if name in before or name == own else BOTH for name in filters])
            chosen["removed"].append([FAIL if name == own else PASS if name in before else BOTH for name in filters])
            chosen["failing"].append([FAIL if name == own else BOTH for name in filters])
            chosen["alone"].append([FAIL if name == own else PASS for name in filters])
    return steps, {name: np.array(rows, np.int64) for name, rows in chosen.items()}


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """For each part, order of the filters and step: what is kept, removed there, and lost of labelled documents.

    ``counts`` has ``part``, ``failed`` (bit i for the i-th filter) and the counts of ``failure_counts``.
    ``redundant`` documents fail the step's filter but were removed before; ``unique_fails``
    fail no other; ``shapley`` is what the filter removes in all orders together.
    """
    steps, chosen = _selections(filters)
    orders, numbers = zip(*steps)
    own = np.array([order[at - 1] for order, at in steps])

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        # One row for each pattern of failures at most. Bit 0 is the first axis.
        flat = np.zeros((len(MEASURES), 1 << len(filters)), np.int64)
        flat[:, rows["failed"]] = rows[list(MEASURES)].to_numpy(np.int64).T
        tensor = flat.reshape(-1, *[2] * len(filters)).transpose(0, *range(len(filters), 0, -1))
        kept, removed, failing, alone = (contract(tensor, chosen[name]) for name in ("kept", "removed", "failing", "alone"))
        total = {name: removed[0][own == name].sum() for name in filters}
        return pd.DataFrame({
            "part": rows["part"].iloc[0], "filter_order": orders, "step": numbers, "kept": kept[0], "removed": removed[0],
            "redundant": failing[0] - removed[0], "unique_fails": alone[0], "good_lost": removed[1], "toxic_lost": removed[2],
            "shapley": [total[name] for name in own],
        })

    return counts.groupBy("part").applyInPandas(audit, RESULT)
