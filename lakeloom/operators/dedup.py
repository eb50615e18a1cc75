"""Keep the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per ``keys`` value (NULL keys group together): the row with the greatest ``order``.

    Ties on ``order`` go to the row whose remaining columns, compared as text in
    table order, are greatest, with NULL lowest, so the survivor never depends on
    input order or partitioning.

    Written as ``max(struct(order, remaining…))`` per group rather than a
    ``row_number`` window: the aggregate is combined map-side before the
    shuffle, so repeated rows of a hot key (one key may hold a large share of a
    feed) are reduced in every task instead of all landing in one sort.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = F.struct(
        order.alias("__order"),
        *[F.col(c).cast("string").alias(f"__t{i}") for i, c in enumerate(rest)],
        *[F.col(c).alias(c) for c in rest],
    )
    best = df.groupBy(*keys).agg(F.max(ordered).alias("__best"))
    return best.select(
        *[(F.col(c) if c in keys else F.col(f"__best.{c}")).alias(c) for c in df.columns]
    )
