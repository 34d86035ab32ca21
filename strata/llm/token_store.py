"""Token-id files: concatenated ids with document boundaries in near-minimal space.

A store is a folder of Parquet files. Each row of ``blocks`` holds whole documents in
ascending id order: one array with all their token ids (16 bits each where the
vocabulary allows, else 32), and two Elias-Fano sequences, the documents' ids and
the positions where they end in the array. Elias-Fano keeps a rising sequence of
n values below u in about 2 + log2(u/n) bits each and still finds any value by
itself, so no table of 64-bit offsets is needed; ``starts`` counts the ids before
each block. Spark commits the files, so a lost task leaves none behind, and any file
system that Spark knows will do.

A null text is an empty document: only its end id is stored. Rows without a
document id come first and read back without one. Repeated rows stay repeated.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.batches import map_pieces
from strata.llm.subwords import SubwordEncoder

SAMPLE = 256  # every so many values, the position of one high part is kept


class EliasFano:
    """A rising sequence of whole numbers from 0, as packed low bits and unary high parts."""

    def __init__(self, size: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.size, self.low_bits, self.low, self.high, self.samples = size, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        top = int(values[-1]) + 1 if n else 1
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little")
        return cls(n, low_bits, low.tobytes(), high.tobytes(), ones[::SAMPLE].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """The i-th value, read from its own low bits and the stretch of high parts that holds it."""
        at = struct.unpack_from("<I", self.samples, 4 * (i // SAMPLE))[0]
        left = i % SAMPLE
        byte = at >> 3
        word = self.high[byte] >> (at & 7) << (at & 7)
        while (ones := word.bit_count()) <= left:
            left -= ones
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        one = 8 * byte + (word & -word).bit_length() - 1
        first = i * self.low_bits
        last = first + self.low_bits
        low = int.from_bytes(self.low[first >> 3:(last + 7) >> 3], "little") >> (first & 7) & ((1 << self.low_bits) - 1)
        return (one - i) << self.low_bits | low

    def values(self) -> np.ndarray:
        """The whole sequence at once."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:self.size]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[:self.size * self.low_bits]
        weights = np.int64(1) << np.arange(self.low_bits, dtype=np.int64)
        return (ones - np.arange(self.size) << self.low_bits) + bits.reshape(self.size, self.low_bits) @ weights


_PARTS = "struct<size:int,low_bits:int,low:binary,high:binary,samples:binary>"
BLOCK_SCHEMA = (
    "shard int, block int, n_tokens bigint, width int, unnamed int, first_id bigint, "
    f"ids {_PARTS}, ends {_PARTS}, tokens binary"
)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str, width: int) -> SubwordEncoder:
    """Encodes with a byte-level tokenizer file; special tokens in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    if type(tokenizer.pre_tokenizer).__name__ != "ByteLevel" or tokenizer.normalizer is not None:
        raise ValueError("the token store needs a byte-level tokenizer without a normalizer")
    tokenizer.encode_special_tokens = True
    # A byte-level token has one character for each of its bytes.
    size = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, number in tokenizer.get_vocab().items():
        size[number] = len(token)

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        """All pieces in one call; the bytes that the tokens stand for tell where each piece ends."""
        ids = np.array(tokenizer.encode_batch_fast([pieces], is_pretokenized=True, add_special_tokens=False)[0].ids, f"<u{width}")
        ends = np.cumsum(np.fromiter(map(len, map(str.encode, pieces)), np.int64, len(pieces)))
        at = (width * (np.searchsorted(np.cumsum(size[ids]), ends) + 1)).tolist()
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *at], at)]

    return SubwordEncoder(encode_pieces)


def _blocks(batches: Iterable[pa.RecordBatch], width: int, block_tokens: int) -> Iterator[pa.RecordBatch]:
    """Pack rows that arrive by shard and id into blocks of at most ``block_tokens`` (longer documents stand alone)."""
    shard, number, size, names, texts = None, 0, 0, [], []

    def packed() -> pa.RecordBatch:
        known = np.array([name for name in names if name is not None], np.int64)
        first = int(known[0]) if len(known) else 0
        ends = np.cumsum([len(text) // width for text in texts])
        parts = {key: [vars(EliasFano.of(values))] for key, values in (("ids", known - first), ("ends", ends))}
        row = {
            "shard": pa.array([shard], pa.int32()), "block": pa.array([number], pa.int32()),
            "n_tokens": pa.array([int(ends[-1])], pa.int64()), "width": pa.array([width], pa.int32()),
            "unnamed": pa.array([len(names) - len(known)], pa.int32()), "first_id": pa.array([first], pa.int64()),
        }
        kind = pa.struct([("size", pa.int32()), ("low_bits", pa.int32()), ("low", pa.binary()),
                          ("high", pa.binary()), ("samples", pa.binary())])
        row |= {key: pa.array(value, kind) for key, value in parts.items()}
        return pa.RecordBatch.from_pydict(row | {"tokens": pa.array([b"".join(texts)], pa.binary())})

    for batch in batches:
        for of, name, tokens in zip(*[batch.column(c).to_pylist() for c in ("shard", "id", "tokens")]):
            if names and (of != shard or size + len(tokens) > block_tokens * width):
                yield packed()
                number, size, names, texts = number + 1 if of == shard else 0, 0, [], []
            shard = of
            size += len(tokens)
            names.append(name)
            texts.append(tokens)
    if names:
        yield packed()


def write_token_store(docs: DataFrame, tokenizer_json: str, path: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text", shard_rows: int = 4096, most_shards: int = 4096,
                      block_tokens: int = 1 << 18) -> None:
    """Encode every whole text, append ``end_id`` to each, and write a store of all documents in id order.

    Documents are dealt into shards of about ``shard_rows`` by ranges of their ids; a
    corpus that would need over ``most_shards`` gets that many larger ones.
    """
    width = 2 if max(end_id, Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1) < 1 << 16 else 4
    end = end_id.to_bytes(width, "little")
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    shards = min(most_shards, max(1, -(-rows.count() // shard_rows)))
    cuts = rows.agg(F.percentile_approx("id", [i / shards for i in range(1, shards)] or [0.5], 100 * shards)).first()[0]
    bounds = np.unique(np.array(cuts or [], np.int64))

    def encode():
        encoder = _encoder(tokenizer_json, width)

        def piece(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = [each + end for each in encoder.encode(batch.column("text")).to_pylist()]
            names = batch.column("id")
            at = np.where(names.is_null(), 0, np.searchsorted(bounds, names.fill_null(0), "right"))
            return pa.RecordBatch.from_pydict(
                {"shard": pa.array(at, pa.int32()), "id": names, "tokens": pa.array(ids, pa.binary())}
            )

        return piece

    encoded = map_pieces(rows, encode, "shard int, id bigint, tokens binary", rows=1024)
    ordered = encoded.repartition("shard").sortWithinPartitions("shard", "id")
    blocks = ordered.mapInArrow(lambda batches: _blocks(batches, width, block_tokens), BLOCK_SCHEMA)
    # Small row groups let a reader's tasks hold few blocks at once.
    blocks.write.option("parquet.block.size", 16 << 20).parquet(f"{path}/blocks")
    # One small row for each block: about 260,000 ids.
    before = Window.orderBy("shard", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = docs.sparkSession.read.parquet(f"{path}/blocks").select(
        "shard", "block", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("block_start")
    )
    starts.write.parquet(f"{path}/starts")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit ids, the end id included.
    """
    blocks, starts = (spark.read.parquet(f"{path}/{name}") for name in ("blocks", "starts"))

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ends = EliasFano(**row["ends"]).values()
                begins = np.concatenate([[0], ends[:-1]])
                names = [None] * row["unnamed"] + (EliasFano(**row["ids"]).values() + row["first_id"]).tolist()
                tokens = np.frombuffer(row["tokens"], f"<u{row['width']}").astype("<u4").tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(names, pa.int64()),
                    "start": pa.array(begins + row["block_start"], pa.int64()),
                    "n_tokens": pa.array(ends - begins, pa.int64()),
                    "token_ids": pa.array([tokens[4 * a:4 * b] for a, b in zip(begins, ends)], pa.binary()),
                })

    return blocks.join(starts, ["shard", "block"]).drop("n_tokens").mapInArrow(
        unpack, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )
