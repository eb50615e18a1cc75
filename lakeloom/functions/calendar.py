"""Calendar attributes: the shared date dimension and surveillance (MMWR) weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.fingerprint import farm_fingerprint


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sunday_week(col: Column | str) -> Column:
    """Week of year with weeks starting on Sunday; days before the first Sunday are week 0."""
    d = _c(col)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint")


def mmwr_week_year(col: Column | str) -> tuple[Column, Column]:
    """Surveillance week and year of a date.

    Weeks run Sunday to Saturday and belong to the year of their Wednesday, so
    week 1 is the first week with at least four days in the year.
    """
    d = _c(col)
    wednesday = F.date_add(d, 4 - F.dayofweek(d))
    week = (F.floor((F.dayofyear(wednesday) - 1) / 7) + 1).cast("bigint")
    return week, F.year(wednesday).cast("bigint")


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (``full_date``)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("full_date")
    )


def calendar_rows(days: DataFrame) -> DataFrame:
    """The ``dim_date`` columns for a frame of ``full_date`` values."""
    d = F.col("full_date")
    return days.select(
        farm_fingerprint(d.cast("string")).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.month(d).cast("bigint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        sunday_week(d).alias("week_of_year"),
        F.dayofweek(d).cast("bigint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofyear(d).cast("bigint").alias("day_of_year"),
    )
