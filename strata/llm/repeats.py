"""Removal of repeated passages: every byte that lies in a 200-byte string found elsewhere too.

Sorting all suffixes of a corpus would take many times its size, so first only what may
repeat is picked out. Each 200-byte window names one place in its first half, by the least
hash there; equal windows name the same place of their texts. Places whose next 100 bytes
occur once are done with. Where all the surroundings of a place, as far as its windows
reach, occur again as they are, so do its windows. The surroundings that are left, each
distinct one once, are brought together by their common part, their suffixes are sorted by
a difference cover (``suffixes``), and neighbours are compared over 200 bytes.

A place with very many different surroundings (a common line) is not gathered in one task:
its windows are counted one by one instead.

Texts are read as UTF-8 and matches never cross documents. A null text is empty and nothing is
removed from it. Repeated rows are copies of each other, with or without an id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import map_pieces
from strata.llm.suffixes import suffix_order
from strata.workspace import scratch_dir

LENGTH = 200
HALF = LENGTH // 2
# Windows looked at together; more of them only take more memory.
WINDOWS_AT_ONCE = 1 << 20
# Surroundings of one place that one task compares, and bytes that it sorts together.
CROWD = 4096
SORTED_BYTES = 1 << 20

_ODD, _OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a ^ (a >> np.uint64(31))) * _ODD
    mixed += b * _OTHER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def find_places(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows that name the same place: first and last start, hash at the place, hash of all they cover.

    ``starts`` tells for each window of ``data`` whether it lies within one text, and with
    what number; windows of different texts are never in one run. -1 leaves a window out.
    """
    hashes = (data.astype(np.uint64) + np.uint64(1)) * _ODD
    for span in (1, 2, 4, 8, 16, 32):  # of 64 bytes from each place, in the end
        hashes = _mix(hashes[:-span], hashes[span:])
    marked = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    place = (_least(marked, HALF + 1)[:len(starts)] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (starts[1:] != starts[:-1])]))
    last = np.append(first[1:], len(starts)) - 1
    inside = starts[first] >= 0
    first, last = first[inside], last[inside]
    at = place[first]
    core = _mix(hashes[at], hashes[at + HALF - 64])
    around = _mix(_mix(hashes[first], hashes[first + 64]), _mix(hashes[first + 128], hashes[last + LENGTH - 128]))
    return first, last, core, _mix(around, hashes[last + LENGTH - 64] + (last - first).astype(np.uint64))


def _places(docs: DataFrame) -> DataFrame:
    """The places of all texts: ``core``, ``around``, the row's ``name`` and ``mark``, ``first`` start and ``more`` starts."""

    def make():
        def piece(batch: pa.RecordBatch) -> pa.RecordBatch | None:
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            sizes = np.array([len(text) for text in texts])
            data = np.frombuffer(b"".join(texts), np.uint8)
            if len(data) < LENGTH:
                return None
            begins = np.cumsum(sizes) - sizes
            of = np.repeat(np.arange(len(texts)), sizes)[:len(data) - LENGTH + 1]
            of = np.where(np.arange(len(of)) + LENGTH <= (begins + sizes)[of], of, -1)
            found = []
            for low in range(0, len(of), WINDOWS_AT_ONCE):
                part = of[low:low + WINDOWS_AT_ONCE]
                first, last, core, around = find_places(data[low:low + len(part) + LENGTH - 1], part)
                found.append((first + low, last - first, core.view(np.int64), around.view(np.int64)))
            first, more, core, around = map(np.concatenate, zip(*found))
            row = pa.array(of[first])
            return pa.RecordBatch.from_pydict({
                "core": core, "around": around, "name": batch.column("name").take(row), "mark": batch.column("mark").take(row),
                "first": pa.array(first - begins[of[first]], pa.int32()), "more": pa.array(more, pa.int32()),
            })

        return piece

    return map_pieces(docs, make, "core bigint, around bigint, name bigint, mark int, first int, more int")


def _surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` with the bytes that their windows cover."""
    asked = places.groupBy("name", "mark").agg(F.collect_list(F.struct("core", "first", "more", "crowd")).alias("places"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for i, (name, mark, own) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("name", "mark", "places")])):
                text = texts[i].as_py()
                yield pa.RecordBatch.from_pylist([
                    {"name": name, "mark": mark, **place, "text": text[place["first"]:place["first"] + place["more"] + LENGTH]}
                    for place in own
                ], schema)

    schema = pa.schema([("name", pa.int64()), ("mark", pa.int32()), ("core", pa.int64()), ("first", pa.int32()),
                        ("more", pa.int32()), ("crowd", pa.int64()), ("text", pa.binary())])
    return docs.join(asked, ["name", "mark"]).select("name", "mark", "places", "text").mapInArrow(
        cut, "name bigint, mark int, core bigint, first int, more int, crowd bigint, text binary"
    )


def repeated_starts(texts: list[bytes], more: list[int]) -> list[np.ndarray]:
    """For each text, which of its first ``more`` + 1 windows occur again among all those windows."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.cumsum([0] + [len(text) for text in texts])[:-1]
    asked = np.zeros(len(data), bool)
    for begin, n in zip(begins, more):
        asked[begin:begin + n + 1] = True
    order = suffix_order(data.astype(np.int64) + 1)
    order = order[asked[order]]
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    same = np.arange(len(order) - 1)
    for at in range(0, LENGTH, 8):
        same = same[words[order[same] + at] == words[order[same + 1] + at]]
    again = np.zeros(len(data), bool)
    again[order[same]] = again[order[same + 1]] = True
    return [again[begin:begin + n + 1] for begin, n in zip(begins, more)]


def _runs(starts: np.ndarray) -> list[tuple[int, int]]:
    """First and last of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], starts, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of surroundings that arrive by ``core``; whole groups are sorted together."""
    rows = (row for batch in batches for row in batch.to_pylist())
    waiting, size = [], 0

    def found() -> pa.RecordBatch:
        again = repeated_starts([row["text"] for row in waiting], [row["more"] for row in waiting])
        out = [
            (row["name"], row["mark"], row["first"] + a, row["first"] + b + LENGTH)
            for row, starts in zip(waiting, again) for a, b in _runs(starts)
        ]
        types = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
        columns = list(zip(*out)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["name", "mark", "start", "end"])

    for _, group in groupby(rows, lambda row: row["core"]):
        group = list(group)
        more = sum(len(row["text"]) for row in group)
        if waiting and size + more > SORTED_BYTES:
            yield found()
            waiting, size = [], 0
        waiting += group
        size += more
    if waiting:
        yield found()


def _count_windows(crowded: DataFrame) -> DataFrame:
    """The same spans as ``_compare`` gives, window by window, from counts over all tasks."""

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = row["more"] + 1
                yield pa.RecordBatch.from_pydict({
                    "name": pa.array([row["name"]] * n, pa.int64()), "mark": pa.array([row["mark"]] * n, pa.int32()),
                    "start": pa.array(range(row["first"], row["first"] + n), pa.int32()),
                    "window": pa.array([blake2b(row["text"][i:i + LENGTH], digest_size=16).digest() for i in range(n)], pa.binary()),
                })

    single = crowded.mapInArrow(windows, "name bigint, mark int, start int, window binary")
    often = single.groupBy("window").count().where("count > 1").select("window")
    return single.join(often, "window").select("name", "mark", "start", (F.col("start") + LENGTH).alias("end"))


def find_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Spans (``start``, ``end`` in bytes) of repeated strings, by the ``name`` and ``mark`` of ``docs``; they may overlap.

    ``docs`` has a ``name`` and a ``mark`` that tell different texts apart, and ``text``.
    """
    spark = docs.sparkSession
    same_core = Window.partitionBy("core")
    in_order = same_core.orderBy("around", "name", "mark", "first")
    again = F.coalesce(F.lag("around").over(in_order) == F.col("around"), F.lit(False))
    before = F.coalesce(F.lead("around").over(in_order) == F.col("around"), F.lit(False))
    seen = _places(docs).select("*", again.alias("again"), (again | before).alias("whole"))
    counted = seen.withColumn("crowd", F.sum((~F.col("again")).cast("bigint")).over(same_core))
    path = scratch_dir(spark, "repeated-places")
    # Of each distinct surroundings one is compared with the others of its place.
    counted.withColumn("differs", ~F.col("again") & (F.col("crowd") > 1)).where("whole or differs").select(
        "name", "mark", "first", "more", "whole", "differs", F.when(F.col("differs"), F.col("core")).alias("core"),
        F.when(F.col("differs"), F.col("crowd")).alias("crowd"),
    ).write.parquet(path)
    places = spark.read.parquet(path)
    whole = places.where("whole").select("name", "mark", F.col("first").alias("start"), (F.col("first") + F.col("more") + LENGTH).alias("end"))

    texts = scratch_dir(spark, "surroundings")
    _surroundings(docs, places.where("differs")).write.parquet(texts)
    cut = spark.read.parquet(texts)
    near = cut.where(F.col("crowd") <= crowd).repartition("core").sortWithinPartitions("core")
    compared = near.mapInArrow(_compare, "name bigint, mark int, start int, end int")
    return whole.unionByName(compared).unionByName(_count_windows(cut.where(F.col("crowd") > crowd)))


def _keep_rest(text: bytes, spans: list[dict]) -> tuple[int, int, bytes]:
    """Bytes removed, runs removed, and what is left of a text."""
    removed = runs = end = 0
    left = []
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] > end or not runs:
            left.append(text[end:span["start"]])
            runs += 1
            end = span["start"]
        removed += max(0, span["end"] - end)
        end = max(end, span["end"])
    return removed, runs, b"".join([*left, text[end:]])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", crowd: int = CROWD) -> DataFrame:
    """``id_column``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes that are left) of every row."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    named = docs.select(
        F.col(id_column).alias("id"), text.alias("text"),
        # Rows that share an id are told apart by their text.
        F.coalesce(F.col(id_column).cast("bigint"), F.xxhash64(text)).alias("name"), F.hash(text).alias("mark"),
    )
    spans = find_repeats(named.select("name", "mark", "text"), crowd).distinct().groupBy("name", "mark").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )

    def make():
        def piece(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            removed, runs, kept = zip(*[_keep_rest(text, own or []) for text, own in zip(texts, batch.column("spans").to_pylist())])
            return pa.RecordBatch.from_pydict({
                id_column: batch.column("id"), "n_bytes": pa.array(map(len, texts), pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary()),
            })

        return piece

    kind = docs.schema[id_column].dataType.simpleString()
    return map_pieces(
        named.join(spans, ["name", "mark"], "left").select("id", "text", "spans"), make,
        f"`{id_column}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", rows=1024,
    )
