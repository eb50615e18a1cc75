"""Landed row feeds: runs of a feed and the bronze load of the latest run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.text import instant


def run_summary(landed: DataFrame, batch_col: str = "_batch_id", ts_col: str = "_ingestion_timestamp") -> DataFrame:
    """One row per run: ``batch_id``, ``ingested_at`` (earliest instant), ``rows``, ``seq`` (1 = oldest).

    The aggregate has one row per run, so the ordering window over it is tiny.
    """
    from pyspark.sql import Window

    runs = landed.groupBy(F.col(batch_col).alias("batch_id")).agg(
        F.min(instant(ts_col)).alias("ingested_at"), F.count(F.lit(1)).alias("rows")
    )
    return runs.withColumn(
        "seq", F.row_number().over(Window.orderBy("ingested_at", "batch_id")).cast("bigint")
    )


def latest_run(landed: DataFrame, batch_col: str = "_batch_id", ts_col: str = "_ingestion_timestamp") -> DataFrame:
    """Rows of the newest run (greatest ingestion instant, then batch id)."""
    newest = landed.agg(
        F.max_by(F.col(batch_col), F.struct(instant(ts_col), F.col(batch_col))).alias("__b")
    )
    return landed.join(F.broadcast(newest), F.col(batch_col) == F.col("__b"), "left_semi")
