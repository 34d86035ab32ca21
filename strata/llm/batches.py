"""Row-wise work on long texts in bounded pieces of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# One piece holds at most this many rows and about this much text (one row may exceed it alone).
PIECE_ROWS = 4096
PIECE_BYTES = 4 << 20


def pieces(batch: pa.RecordBatch, rows: int = PIECE_ROWS, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that no piece passes the row or byte bound, except single long rows."""
    step = max(1, min(rows, int(rows if batch.nbytes <= size else batch.num_rows * size / batch.nbytes)))
    for start in range(0, batch.num_rows, step):
        piece = batch.slice(start, step)
        if piece.num_rows > 1 and piece.nbytes > 4 * size:
            half = piece.num_rows // 2
            yield from pieces(piece.slice(0, half), half, size)
            yield from pieces(piece.slice(half), half, size)
        else:
            yield piece


def map_pieces(df: DataFrame, work: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | None]], schema: str,
               rows: int = PIECE_ROWS) -> DataFrame:
    """Apply ``work()`` (made once per task) to bounded pieces of each partition."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = work()
        for batch in batches:
            for piece in pieces(batch, rows):
                out = each(piece)
                if out is not None and out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)
