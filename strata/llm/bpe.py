"""Byte-level BPE: whole texts to token ids and back, by a public rank file.

A rank file lists every token's bytes with its rank. The vocabulary is written
straight into a sentencepiece BPE model: each byte becomes one printable
character, a piece's score is its negative rank, and normalisation is off, so the
library merges exactly the pairs that the ranks order. Text is cut into
pre-tokens first and each pre-token is encoded alone; decoding maps pieces back
to their bytes.

A null text encodes like an empty one: no ids. Nothing else of a row is read, so
nulls and extra columns elsewhere have no effect; ``id_column`` is carried as is.
"""

from __future__ import annotations

import base64
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from strata.llm.batches import map_pieces
from strata.llm.subwords import SubwordEncoder

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """One printable character per byte value: itself where it prints, else the next free code point."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in prints else next(spare)) for b in range(256)]


def read_ranks(data: bytes) -> list[bytes]:
    """Token bytes in rank order, from the lines ``base64 rank`` of a rank file."""
    pairs = [line.split() for line in data.splitlines() if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes are length-delimited, ints varints, floats 32-bit."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks; the unknown piece comes last."""
    table = dict(zip(range(256), byte_characters()))
    pieces = [
        _field(1, _field(1, token.decode("latin-1").translate(table).encode()) + _field(2, -float(rank)))
        for rank, token in enumerate(tokens)
    ]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens)))
    normalizer = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + unknown + trainer + normalizer


class ByteBpe:
    """Encodes texts to little-endian unsigned 32-bit ids, and ids back to bytes."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        tokens = read_ranks(rank_file)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self._to_characters = dict(zip(range(256), byte_characters()))
        to_byte = {ord(c): b for b, c in self._to_characters.items()}
        self._bytes = [
            self._model.id_to_piece(i).translate(to_byte).encode("latin-1") for i in range(len(tokens))
        ]
        self._whole = {token: rank for rank, token in enumerate(tokens)}
        self._split = regex.compile(pattern).findall
        self.encode = SubwordEncoder(self._encode_pieces).encode

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Each distinct pre-token of the pieces is encoded once."""
        cut = list(map(self._split, pieces))
        words = list(set().union(*cut))
        ids = dict(zip(words, self._encode_words(words)))
        return [ids[each[0]] if len(each) == 1 else b"".join([ids[word] for word in each]) for each in cut]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """A pre-token that is a token by itself keeps that id; the others are merged."""
        raw = [word.encode() for word in words]
        merged = [word for word in raw if word not in self._whole]
        spelled = [word.decode("latin-1").translate(self._to_characters) for word in merged]
        found = dict(zip(merged, self._model.encode(spelled, num_threads=1) if spelled else []))
        ids = [found.get(word) or [self._whole[word]] for word in raw]
        return [struct.pack(f"<{len(each)}I", *each) for each in ids]


@lru_cache(maxsize=2)
def _coder(rank_file: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(rank_file, pattern)


def encode_documents(docs: DataFrame, rank_file: bytes, id_column: str = "doc_id", text_column: str = "text",
                     pattern: str = SPLIT_PATTERN, with_decoded: bool = False) -> DataFrame:
    """``id_column`` and ``token_ids`` (little-endian unsigned 32-bit) of every row's whole text.

    ``with_decoded`` adds ``decoded``, the bytes that the ids decode to, in the same pass.
    Repeated rows give repeated results; an empty table gives an empty one.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, token_ids binary" + ", decoded binary" * with_decoded

    def make():
        coder = _coder(rank_file, pattern)

        def piece(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = coder.encode(batch.column(text_column))
            columns = {id_column: batch.column(id_column), "token_ids": ids}
            if with_decoded:
                columns["decoded"] = pa.array([coder.decode(each) for each in ids.to_pylist()], pa.binary())
            return pa.RecordBatch.from_pydict(columns)

        return piece

    return map_pieces(docs.select(id_column, text_column), make, schema, rows=1024)


def decode_documents(encoded: DataFrame, rank_file: bytes, id_column: str = "doc_id",
                     ids_column: str = "token_ids") -> DataFrame:
    """``id_column`` and ``decoded``, the bytes of each row's ids; null ids decode to nothing."""
    kind = encoded.schema[id_column].dataType.simpleString()

    def make():
        coder = _coder(rank_file, SPLIT_PATTERN)

        def piece(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [coder.decode(ids or b"") for ids in batch.column(ids_column).to_pylist()]
            return pa.RecordBatch.from_pydict({id_column: batch.column(id_column), "decoded": pa.array(texts, pa.binary())})

        return piece

    return map_pieces(encoded.select(id_column, ids_column), make, f"`{id_column}` {kind}, decoded binary", rows=1024)
