"""Subword encoding of many texts, remembering the pieces that texts share.

Where a single space or line end stands between two visible characters, or a mark
follows a letter or digit, a new pre-token of a byte-level tokenizer always starts, so a
text can be cut there without changing its ids. The pieces between such cuts repeat a
lot: of each batch every distinct piece is looked up once, and only pieces not met
before are tokenized.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces remembered by one worker; beyond them, the older half is forgotten.
REMEMBERED = 200_000
# New pieces encoded in one call.
AT_ONCE = 1 << 14


_WORD = np.array([chr(c).isascii() and chr(c).isalnum() for c in range(256)])
_MARK = np.array([0x20 < c < 0x7F and not chr(c).isalnum() for c in range(256)])


def cut_points(data: np.ndarray) -> np.ndarray:
    """True at single spaces and line ends between visible characters of UTF-8 bytes, and of ASCII marks after a word.

    Characters in the blocks that hold Unicode's other spaces don't count as visible.
    """
    first = ((data > 0x20) & (data < 0x7F)) | ((data >= 0xC3) & (data <= 0xE0)) | (data >= 0xE4)
    last = (data > 0x20) & (data < 0x7F)
    last[1:] |= ((data >= 0xC3) & (data <= 0xDF))[:-1]
    last[2:] |= ((data == 0xE0) | ((data >= 0xE4) & (data <= 0xEF)))[:-2]
    last[3:] |= (data >= 0xF0)[:-3]
    blank = (data == 0x20) | (data == 0x0A)
    word = _WORD[data]
    word[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # accented letters, not the signs among them
    cuts = np.zeros(len(data), bool)
    cuts[1:-1] = blank[1:-1] & last[:-2] & first[2:]
    cuts[1:] |= word[:-1] & _MARK[data[1:]]
    return cuts


class SubwordEncoder:
    """Turns texts into packed ids, given how to encode a list of distinct pieces."""

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]]):
        self._encode_pieces = encode_pieces
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of distinct pieces."""
        if len(self._known) > REMEMBERED // 2:
            self._known, self._older = {}, self._known
        known = self._known
        found = list(map(known.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        fresh = []
        for i in missing:
            ids = self._older.get(pieces[i])
            if ids is None:
                fresh.append(i)
            else:
                known[pieces[i]] = found[i] = ids
        for low in range(0, len(fresh), AT_ONCE):
            part = fresh[low:low + AT_ONCE]
            for i, ids in zip(part, self._encode_pieces([pieces[i].decode() for i in part])):
                known[pieces[i]] = found[i] = ids
        return found

    def encode(self, texts: pa.Array) -> pa.Array:
        """The packed ids of each whole text; a null text has none."""
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if bounds[0] == bounds[-1]:
            return pa.array([b""] * len(texts), pa.binary())
        data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        cuts = np.append(cut_points(data), True)
        cuts[bounds] = True
        edges = np.flatnonzero(cuts)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        ids = pa.array(self._ids(coded.dictionary.to_pylist()), pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset:ids.offset + len(ids) + 1]
        of_texts = ends[np.searchsorted(edges, bounds)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(of_texts), ids.buffers()[2]]).cast(pa.binary())
