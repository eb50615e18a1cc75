"""Daily refresh of both facts where they are kept by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.text import instant
from lakeloom.operators.merge import require_unique_keys
from lakeloom.operators.monthly import MONTH, merge_months, write_months
from lakeloom.plans import respiratory as rx
from lakeloom.plans import vaccines as vx
from lakeloom.session import materialize, scratch_dir
from lakeloom.sources.pages import RUN, parse_once
from lakeloom.sources.tables import read_table

# Runs from this instant on are the refresh; earlier ones have built the facts.
REFRESH_START = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def by_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows with the first day of their month."""
    return fact.join(dim_date.select("date_key", F.trunc("full_date", "month").alias(MONTH)), "date_key")


def _vaccinations(spark: SparkSession, folder: str, dim_date: DataFrame) -> tuple[DataFrame, DataFrame]:
    landed = read_table(spark, folder, "vaccine_landings")
    population = read_table(spark, folder, "county_population")
    counties = materialize(vx.county_members(vx.silver(landed), population), "counties")
    time = instant("_ingestion_timestamp")
    return tuple(
        by_month(vx.fact_rows(vx.silver(landed.where(side)), dim_date, counties), dim_date)
        for side in (time < F.lit(REFRESH_START), time >= F.lit(REFRESH_START))
    )


def _respiratory(spark: SparkSession, folder: str, dim_date: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A run belongs to the side of its earliest fetch, so it is never split."""
    pages = parse_once(read_table(spark, folder, "respiratory_pages"), rx.FEED)
    started = pages.groupBy(*RUN).agg(F.min("fetched_at").alias("__started"))
    dims = {t: materialize(d, "members") for t, d in rx.dimension_rows(rx.silver(rx.bronze(pages))).items()}
    return tuple(
        by_month(rx.fact_rows(rx.silver(rx.bronze(pages.join(started.where(side), RUN, "left_semi"))), dim_date, dims), dim_date)
        for side in (F.col("__started") < F.lit(REFRESH_START), F.col("__started") >= F.lit(REFRESH_START))
    )


def incremental_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the newest runs of both health feeds to facts kept by month; tell what changed in each month."""
    root = scratch_dir(spark, "monthly-facts")
    days = vx.dim_date_rows(spark)
    reports = []
    for fact, sides, keys in (
        ("vaccinations", _vaccinations(spark, folder, days), vx.FACT_KEYS),
        ("respiratory", _respiratory(spark, folder, days), rx.FACT_KEYS),
    ):
        before, source = sides[0], materialize(sides[1], "refresh-source")
        require_unique_keys(before, keys, f"{fact} fact")
        write_months(before, f"{root}/{fact}")
        reports.append(merge_months(f"{root}/{fact}", source, keys).select(F.lit(fact).alias("fact"), "*"))
    return reports[0].unionByName(reports[1])
