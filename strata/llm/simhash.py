"""Near-duplicate groups by SimHash: a 64-bit fingerprint per text, linked at a small bit distance.

A text's fingerprint sets each bit that is set in over half of the hashes of its
word shingles. Fingerprints that differ in few bits are found by a self-join of
binary tries: pairs of nodes are walked down together, their differing bits add
up, and a pair is given up as soon as it has more than allowed. The tries are cut
into many small ones first: of the blocks that the 64 bits fall into, a pair within
the distance must agree in enough blocks to name a small trie that holds both.

A null or blank text has no shingle and the fingerprint zero, which links like any
other. Rows without an id get a fingerprint and the component of their fingerprint's
group. Equal fingerprints are joined once, however many texts share them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.batches import map_pieces
from strata.operators.components import connected_components
from strata.workspace import scratch_dir

SEED = 42
LOW_BYTES = np.uint64(0x0101010101010101)
# Pairs of nodes walked at once; more wait their turn.
FRONTIER = 1 << 20


def _majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per text, the bits set in over half of its hashes; texts follow each other in ``hashes``."""
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
    # Byte-wide counters overflow after 255 hashes, so long texts are counted in runs.
    runs = np.concatenate([np.arange(start, start + size, 255) for start, size in zip(starts, sizes[full])])
    first_run = np.searchsorted(runs, starts)
    for shift in range(8):
        counters = np.add.reduceat(hashes >> np.uint64(shift) & LOW_BYTES, runs)
        counts = np.add.reduceat(counters.view(np.uint8).reshape(-1, 8).astype(np.int64), first_run, axis=0)
        bits = (2 * counts > sizes[full, None]).astype(np.uint64)
        out[full] |= (bits << (np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(shift))).sum(1, dtype=np.uint64)
    return out


def fingerprints_of(texts: list[str | None], shingle: int = 3) -> np.ndarray:
    """SimHash of each text: A-Z lower-cased, words between ASCII white space, shingles with repeats."""
    hashes, sizes = [], []
    for text in texts:
        words = (text or "").encode().lower().split()
        joined = b" ".join(words)
        ends = list(accumulate(words, lambda at, word: at + 1 + len(word), initial=-1))
        last = max(len(words) - shingle, 0) + 1 if words else 0
        hashes += [
            xxh64_intdigest(joined[a + 1:b], SEED) for a, b in zip(ends[:last], ends[min(shingle, len(words)):])
        ]
        sizes.append(last)
    return _majority(np.array(hashes, np.uint64), np.array(sizes, np.int64))


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle: int = 3) -> DataFrame:
    """``id_column`` and ``fingerprint`` (a signed 64-bit number) of every row's whole text."""

    def make():
        def piece(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = fingerprints_of(batch.column(text_column).to_pylist(), shingle)
            return pa.RecordBatch.from_pydict({id_column: batch.column(id_column), "fingerprint": found.view(np.int64)})

        return piece

    kind = docs.schema[id_column].dataType.simpleString()
    return map_pieces(docs.select(id_column, text_column), make, f"`{id_column}` {kind}, fingerprint bigint", rows=1024)


def _blocks(distance: int) -> tuple[list[tuple[int, int]], int]:
    """Blocks of the 64 bits as (shift, width), and how many of them a close pair surely shares."""
    count = 2 * distance if distance > 1 else distance + 1
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])], count - distance


def near_pairs(bits: np.ndarray, groups: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of distinct values within ``distance`` bits in the same group; rows are sorted by group and value.

    A node of a group's trie is a run of rows with the same leading bits. Each
    step goes one bit down in both nodes of every pair.
    """
    edges = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]]))
    low, high = edges[:-1], edges[1:]
    many = high - low > 1
    low, high = low[many], high[many]
    waiting = [(63, np.stack([low, high, low, high]), np.zeros(len(low), np.int8))]
    ones: dict[int, np.ndarray] = {}
    while waiting:
        bit, nodes, errors = waiting.pop()
        if len(errors) > FRONTIER:
            half = len(errors) // 2
            waiting += [(bit, nodes[:, half:], errors[half:]), (bit, nodes[:, :half], errors[:half])]
            continue
        if bit < 0 or not len(errors):
            yield nodes[0], nodes[2]
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum(bits >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
        a, b, c, d = nodes
        middle, other = b - (ones[bit][b] - ones[bit][a]), d - (ones[bit][d] - ones[bit][c])
        same = a == c
        children = [
            (np.stack([a, middle, c, other]), errors, None),
            (np.stack([middle, b, other, d]), errors, None),
            (np.stack([a, middle, other, d]), errors + 1, None),
            (np.stack([middle, b, c, other])[:, ~same], (errors + 1)[~same], None),
        ]
        nodes = np.concatenate([child[0] for child in children], axis=1)
        errors = np.concatenate([child[1] for child in children])
        alive = (
            (errors <= distance) & (nodes[1] > nodes[0]) & (nodes[3] > nodes[2])
            & ((nodes[0] != nodes[2]) | (nodes[1] - nodes[0] > 1))
        )
        waiting.append((bit - 1, nodes[:, alive], errors[alive]))


def _spanning_links(bits: np.ndarray, groups: np.ndarray, distance: int) -> np.ndarray:
    """For each row, a row that stands for all it is linked with in its group, itself included."""
    root = np.arange(len(bits))
    for a, b in near_pairs(bits, groups, distance):
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, flat := root[root]):
                root = flat
    return root


def fingerprint_links(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``node``s whose distinct fingerprints are within ``distance`` bits.

    ``fingerprints`` has one row per distinct ``fingerprint``, with its ``node``. Of the
    pairs in one trie only a spanning set comes out, so a dense group gives no more
    links than it has members.
    """
    blocks, shared = _blocks(distance)
    keys = []
    for number, chosen in enumerate(combinations(blocks, shared)):
        kept = sum(((1 << width) - 1) << shift for shift, width in chosen)
        keep = F.lit(kept - (1 << 64) if kept >> 63 else kept)
        keys.append(F.struct(F.lit(number).alias("blocks"), F.col("fingerprint").bitwiseAND(keep).alias("part")))
    tries = fingerprints.select("fingerprint", "node", F.inline(F.array(*keys)))
    dealt = tries.repartition("blocks", "part").sortWithinPartitions(
        "blocks", "part", F.col("fingerprint").bitwiseXOR(F.lit(-1 << 63))
    )

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            table = pa.Table.from_batches([x for x in (rest, batch) if x is not None]) if batch or rest else None
            if table is None:
                return
            table = table.combine_chunks()
            number, part = table["blocks"].to_numpy(), table["part"].to_numpy()
            new = np.concatenate([[True], (number[1:] != number[:-1]) | (part[1:] != part[:-1])])
            # The last group may go on in the next batch.
            whole = table.num_rows if batch is None else int(np.flatnonzero(new)[-1])
            rest = table.slice(whole).to_batches()[0] if whole < table.num_rows else None
            if whole:
                bits = table["fingerprint"].to_numpy()[:whole].view(np.uint64)
                root = _spanning_links(bits, np.cumsum(new[:whole]), distance)
                linked = np.flatnonzero(root != np.arange(whole))
                node = table["node"].to_numpy()
                yield pa.RecordBatch.from_pydict({"a": node[linked], "b": node[root[linked]]})

    return dealt.mapInArrow(links, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """``id_column``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    ``component_id`` is the smallest id that the row's fingerprint reaches over links
    of at most ``distance`` differing bits, itself included.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "fingerprints")
    fingerprint_documents(docs, id_column, text_column, shingle).write.parquet(path)
    marked = spark.read.parquet(path)
    distinct = marked.groupBy("fingerprint").agg(F.min(id_column).cast("bigint").alias("node"))
    found = connected_components(fingerprint_links(distinct.where("node is not null"), distance))
    groups = distinct.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "fingerprint").select(
        id_column, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
