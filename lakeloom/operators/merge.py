"""Table merges on natural or composite keys, with the key checks that guard them.

All three merges are expressed as joins and unions so that Catalyst plans them;
the warehouse then writes the result as the table's next version.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """A merge source or table has a NULL or repeated key."""


def key_violations(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """(rows with a NULL key column, rows whose key occurs more than once), in one pass."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    row = per_key.agg(
        F.coalesce(F.sum(F.when(any_null, F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("repeats"),
    ).first()
    return int(row["nulls"]), int(row["repeats"])


def require_unique_keys(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Fail before anything is written when ``df`` has NULL or repeated ``keys``."""
    nulls, repeats = key_violations(df, keys)
    if nulls or repeats:
        raise KeyViolation(
            f"{what}: {nulls} rows with a NULL key and {repeats} rows with a repeated key on {list(keys)}"
        )


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert source rows whose key is absent from the target; never change existing rows."""
    new = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new)


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every source row, plus target rows whose key the source lacks; nothing is deleted."""
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return source.unionByName(kept.select(*source.columns))


def merge_changed(target: DataFrame, source: DataFrame, key: str, value: str) -> DataFrame:
    """Type-1 merge of one attribute: insert new members, update ``value`` where it changed.

    A matched member takes the source value only where ``target != source`` is
    true, so a NULL on either side never overwrites (SQL three-valued logic).
    The member keeps its existing surrogate key; no member is deleted.
    """
    t = target.alias("t")
    s = source.alias("s")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    in_t = F.col(f"t.{key}").isNotNull()
    changed = F.coalesce(F.col(f"t.{value}") != F.col(f"s.{value}"), F.lit(False))
    cols = []
    for c in target.columns:
        if c == value:
            expr = F.when(in_t & ~changed, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        else:
            expr = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        cols.append(expr.alias(c))
    return joined.select(*cols)
