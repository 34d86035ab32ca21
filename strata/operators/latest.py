"""Latest-version selection: one row per key, chosen by an ordering.

Implemented as a grouped ``max``/``min`` (or ``max_by``/``min_by``) of structs, which Spark
aggregates partially on the map side before the shuffle: a key repeated across
many files (or one very hot key) is reduced to one candidate per map task, so no
task ever holds a whole key group. Struct comparison puts nulls lowest and NaN
highest, as the version rules require.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column | str],
    latest: bool = True,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Keep, per key, the row that is greatest (``latest``) or smallest by ``order``.

    ``order`` lists the comparison columns, most significant first. The output
    has the input's columns plus any ``extra_aggs``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload_cols = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)])
    place = {o: f"_o{i}" for i, o in enumerate(order) if isinstance(o, str)}
    if payload_cols and place.keys() >= set(payload_cols):
        # The comparison columns hold the whole row, so that it needs to be carried only once.
        pick = F.max(rank) if latest else F.min(rank)
    else:
        payload = F.struct(*[F.col(f"`{c}`") for c in payload_cols])
        pick, place = F.max_by(payload, rank) if latest else F.min_by(payload, rank), {c: c for c in payload_cols}
    grouped = df.groupBy(*keys).agg(pick.alias("_row"), *extra_aggs)
    extras = [c for c in grouped.columns if c not in keys and c != "_row"]
    return grouped.select(*keys, *[F.col("_row")[place[c]].alias(c) for c in payload_cols], *extras)
