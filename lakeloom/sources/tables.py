"""Reading the landed input tables (one Parquet dataset per table below a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.session import configure


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame, with the session configured for the jobs."""
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
