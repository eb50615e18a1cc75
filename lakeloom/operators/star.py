"""Dimension members and surrogate-key lookups for star schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.fingerprint import farm_fingerprint


def members(df: DataFrame, value: Column | str, name: str, key: str) -> DataFrame:
    """Distinct non-NULL values of ``value`` as ``(key, name)`` with a fingerprint surrogate key.

    The distinct runs first (partial aggregation before the shuffle), so the
    key is hashed once per member rather than once per row.
    """
    v = F.col(value) if isinstance(value, str) else value
    distinct = df.select(v.alias(name)).where(F.col(name).isNotNull()).distinct()
    return distinct.select(farm_fingerprint(F.col(name)).alias(key), F.col(name))


def require_no_null(df: DataFrame, cols: list[str], what: str) -> None:
    """NOT NULL constraint check; Parquet tables do not enforce it themselves."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    if not df.where(cond).isEmpty():
        raise ValueError(f"{what}: NULL in NOT NULL column(s) {cols}")
