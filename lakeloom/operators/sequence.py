"""Previous-row lookups that stay balanced when one key holds most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` columns holding the previous row's values per ``keys`` in ``order``.

    ``order`` must be unique within a key. A plain ``lag`` window sends every
    row of a key to one task, which stalls when a single key holds a large
    share of the data. Here the window runs per ``(keys, bucket)`` (for example
    key and calendar year), and the first row of each bucket takes the last row
    of the key's previous non-empty bucket from a small per-bucket summary.
    """
    keys = list(keys)
    b = "__bucket"
    framed = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(order)
    inner = framed.select(
        "*",
        *[F.lag(v).over(w).alias(f"__in_{v}") for v in values],
        F.lag(F.col(order)).over(w).alias("__in_order"),
    )
    last = framed.groupBy(*keys, b).agg(
        F.max_by(F.struct(F.col(order).alias("o"), *[F.col(v).alias(v) for v in values]), F.col(order)).alias("__last")
    )
    wb = Window.partitionBy(*keys).orderBy(b)
    carried = last.select(*keys, b, F.lag("__last").over(wb).alias("__carry"))
    joined = inner.join(carried, [*keys, b], "left")
    first_in_bucket = F.col("__in_order").isNull()
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(first_in_bucket, F.col(f"__carry.{v}")).otherwise(F.col(f"__in_{v}")).alias(prefix + v)
            for v in values
        ],
    )
    return out
