"""Facts kept in one folder per calendar month, merged by rewriting only the months that change.

A refresh brings rows of a few recent months. With the whole history in one table every
refresh would rewrite it; here the cost follows the months that a refresh touches.
Column ``month`` holds the first day of a row's month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.merge import require_unique_keys
from lakeloom.session import materialize

MONTH = "month"


def write_months(df: DataFrame, path: str) -> None:
    """Write ``df`` below ``path`` by month, replacing the months that it holds and no others.

    Rows are dealt by month, so that a month has few files; Spark splits a very large one.
    """
    df.hint("rebalance", MONTH).write.partitionBy(MONTH).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def merge_months(path: str, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source`` by ``keys`` into the facts below ``path``; returns what happened in each month.

    ``source`` has the facts' columns and ``month``, which its keys determine. Source rows
    whose key is new are inserted, those that differ from the target's row replace it, and
    nothing is deleted. Only months with such rows are written; the files of the others stay.
    NULL or repeated source keys fail before anything is written. The new months are written
    aside first, so the merge never reads what it replaces; if it is stopped halfway,
    merging the same source again completes it. An empty source changes nothing.

    Returns ``month``, ``rows_before``, ``inserted``, ``updated``, ``unchanged``,
    ``rows_after`` and ``rewritten``, one row per month of the result.
    """
    require_unique_keys(source, keys, "source of the monthly merge")
    target = source.sparkSession.read.schema(source.schema).parquet(path)
    match = [MONTH, *keys]
    values = F.struct(*[c for c in source.columns if c not in match])
    old = target.select(*match, values.alias("__old"), F.lit(True).alias("__known"))
    compared = source.join(old, match, "left").withColumn("__new", F.col("__known").isNull())
    changed = materialize(
        compared.where(F.col("__new") | ~values.eqNullSafe(F.col("__old"))).select(*source.columns, "__new"), "changed-facts"
    )
    per_month = changed.groupBy(MONTH).agg(
        F.count_if("__new").alias("inserted"), F.count_if(~F.col("__new")).alias("updated")
    )
    before = target.groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows_before"))
    counts = before.join(per_month, MONTH, "full").select(
        MONTH, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_before", "inserted", "updated")]
    )
    report = materialize(
        counts.select(
            MONTH, "rows_before", "inserted", "updated",
            (F.col("rows_before") - F.col("updated")).alias("unchanged"),
            (F.col("rows_before") + F.col("inserted")).alias("rows_after"),
            (F.col("inserted") + F.col("updated") > 0).alias("rewritten"),
        ),
        "monthly-merge",
    )
    kept = target.join(changed.select(MONTH).distinct(), MONTH, "left_semi").join(changed.select(*match), match, "left_anti")
    write_months(materialize(changed.drop("__new").unionByName(kept), "changed-months"), path)
    return report
