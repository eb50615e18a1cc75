"""Jobs and reports over the weekly respiratory surveillance feed.

Each public function takes ``(spark, folder)``, reads the landed pages below
``folder`` and returns a DataFrame. Reports over weekly aggregates work on at
most one row per (season, region, week, virus), so their ordered windows stay
small whatever the number of landed runs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.calendar import mmwr_week_year
from lakeloom.functions.text import instant
from lakeloom.operators.merge import merge_upsert, require_unique_keys
from lakeloom.plans import respiratory as rx
from lakeloom.plans import vaccines as vx
from lakeloom.session import scratch_dir
from lakeloom.sources.pages import RUN
from lakeloom.sources.tables import read_table
from lakeloom.warehouse import Warehouse

SUBTOTAL = "All Ages"
SUBTOTAL_MEASURES = ["positives", "total_tests", "ed_visits", "adm", "deaths"]


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "respiratory_pages")


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return rx.silver(rx.bronze(_pages(spark, folder)))


def _per_virus(df: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """One row per input row and virus: ``keys``, ``virus`` and the virus's measures renamed.

    ``measures`` maps output name → silver column suffix (``adm`` → ``cov_adm`` …).
    """
    parts = [
        F.struct(F.lit(v).alias("virus"), *[F.col(f"{v}_{sfx}").alias(name) for name, sfx in measures.items()])
        for v in rx.VIRUSES
    ]
    return df.select(*keys, F.explode(F.array(*parts)).alias("__v")).select(*keys, "__v.*")


def respiratory_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze: every record of every run as text with lineage, after the paging check."""
    wh = Warehouse(spark, scratch_dir(spark, "respiratory-bronze"))
    out = wh.write("bronze.respiratory", rx.bronze(_pages(spark, folder)))
    if out.isEmpty():
        raise ValueError("respiratory extract holds no record")
    return out


def respiratory_silver(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, scratch_dir(spark, "respiratory-silver"))
    return wh.write("silver.respiratory", _silver(spark, folder))


def respiratory_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly job into a new warehouse; returns the fact."""
    wh = Warehouse(spark, scratch_dir(spark, "respiratory-refresh"))
    return rx.refresh(wh, _pages(spark, folder))


def _dimension(spark: SparkSession, folder: str, table: str) -> DataFrame:
    wh = Warehouse(spark, scratch_dir(spark, "respiratory-dimension"))
    return rx.merge_dimension(wh, table, _silver(spark, folder))


def dim_season_build(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "gold.dim_season")


def dim_region_build(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "gold.dim_region")


def dim_age_group_build(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "gold.dim_age_group")


UPSERT_CUTOFF = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def respiratory_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the fact of runs fetched from 2023 on into the fact of earlier runs.

    Dimensions come from all runs; a run belongs to the side of its earliest
    page fetch, so a run is never split.
    """
    pages = _pages(spark, folder)
    started = pages.groupBy(*RUN).agg(F.min("fetched_at").alias("__started"))
    dated = pages.join(started, RUN)
    cut = F.timestamp_seconds(F.lit(int(UPSERT_CUTOFF.timestamp())))
    all_silver = rx.silver(rx.bronze(pages))
    dd = vx.dim_date_rows(spark)
    dims = rx.dimension_rows(all_silver)

    def fact_of(p: DataFrame) -> DataFrame:
        return rx.fact_rows(rx.silver(rx.bronze(p.drop("__started"))), dd, dims)

    wh = Warehouse(spark, scratch_dir(spark, "respiratory-upsert"))
    before = fact_of(dated.where(F.col("__started") < cut))
    require_unique_keys(before, rx.FACT_KEYS, "respiratory fact target")
    target = wh.write("gold.fact_respiratory", before)
    source = fact_of(dated.where(F.col("__started") >= cut))
    require_unique_keys(source, rx.FACT_KEYS, "respiratory fact source")
    return wh.write("gold.fact_respiratory", merge_upsert(target, source, rx.FACT_KEYS))


def respiratory_weekly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Statewide totals per season, week and virus over age bands (subtotal rows left out)."""
    summary = weekly_summary(_silver(spark, folder))
    return Warehouse(spark, scratch_dir(spark, "respiratory-summary")).write("gold.respiratory_weekly_summary", summary)


def weekly_summary(silver_df: DataFrame) -> DataFrame:
    """The summary's rows from respiratory silver."""
    s = silver_df.where(
        F.col("season").isNotNull() & F.col("week_ending").isNotNull() & ~F.col("age_group").eqNullSafe(SUBTOTAL)
    )
    long = _per_virus(
        s,
        ["season", "week_ending"],
        {"positives": "positives", "tests": "total_tests", "admissions": "adm", "deaths": "deaths"},
    )
    agg = long.groupBy("season", "week_ending", "virus").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("positives", "tests", "admissions", "deaths")]
    )
    return agg.select(
        "season", "week_ending", "virus", "positives", "tests", "admissions", "deaths",
        F.when(F.col("tests") != 0, F.col("positives") / F.col("tests")).cast("double").alias("positivity"),
        F.when(F.col("admissions") != 0, F.col("deaths") / F.col("admissions")).cast("double").alias("severity"),
    )


def _weekly_admissions(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    s = _silver(spark, folder).where(
        reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]) & ~F.col("age_group").eqNullSafe(SUBTOTAL)
    )
    long = _per_virus(s, keys, {"adm": "adm"})
    return long.groupBy(*keys, "virus").agg(F.sum("adm").cast("bigint").alias("admissions"))


def respiratory_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions per region, week and virus against the region's previous reported week."""
    weekly = _weekly_admissions(spark, folder, ["rpho_region", "week_ending"])
    w = Window.partitionBy("rpho_region", "virus").orderBy("week_ending")
    prev = weekly.select(
        "*",
        F.lag("week_ending").over(w).alias("prev_week"),
        F.lag("admissions").over(w).alias("prev_admissions"),
    )
    change = F.col("admissions") - F.col("prev_admissions")
    return prev.select(
        "rpho_region", "week_ending", "virus", "admissions", "prev_week", "prev_admissions",
        change.alias("change"),
        F.when(F.col("prev_admissions") != 0, change / F.col("prev_admissions")).cast("double").alias("pct_change"),
    )


def respiratory_peak_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Per season, region and virus: the week with most admissions (earliest on ties)."""
    weekly = _weekly_admissions(spark, folder, ["season", "rpho_region", "week_ending"])
    agg = weekly.groupBy("season", "rpho_region", "virus").agg(
        F.min_by(F.struct("week_ending", "admissions"), F.struct(-F.col("admissions"), F.col("week_ending"))).alias("__p"),
        F.sum("admissions").cast("bigint").alias("season_admissions"),
    )
    return agg.select(
        "season", "rpho_region", "virus",
        F.col("__p.week_ending").alias("peak_week"),
        F.col("__p.admissions").alias("peak_admissions"),
        "season_admissions",
    )


def respiratory_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records that later runs revised: runs holding them, versions, first and last landing."""
    b = rx.bronze(_pages(spark, folder))
    keys = ["SEASON", "AGE_GRP", "RPHO_REGION", "WEEKENDING"]
    content = [c for c in rx.BRONZE_KEYS if c not in keys]
    # One row per (record, version, run) first, so a record repeated in many
    # runs is reduced map-side before its key is shuffled for the counts.
    per_run = b.groupBy(*keys, *content, "_batch_id").agg(
        F.min(instant("_ingestion_timestamp")).alias("__first"),
        F.max(instant("_ingestion_timestamp")).alias("__last"),
    )
    joined = per_run.groupBy(*keys).agg(
        F.count_distinct("_batch_id").alias("runs"),
        F.count_distinct(F.struct(*content)).alias("versions"),
        F.min("__first").alias("first_landed"),
        F.max("__last").alias("last_landed"),
    ).where(F.col("versions") > 1)
    return joined.select(
        F.col("SEASON").alias("season"),
        F.col("AGE_GRP").alias("age_group"),
        F.col("RPHO_REGION").alias("rpho_region"),
        F.col("WEEKENDING").alias("week_ending"),
        F.col("runs").cast("bigint"),
        F.col("versions").cast("bigint"),
        "first_landed",
        "last_landed",
    )


def respiratory_subtotal_check(spark: SparkSession, folder: str) -> DataFrame:
    """Cells whose 'All Ages' subtotal differs from the sum of their age bands, per measure."""
    cell = ["season", "rpho_region", "week_ending"]
    s = _silver(spark, folder).where(
        reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in cell + ["age_group"]])
    )
    measures = [f"{v}_{m}" for v in rx.VIRUSES for m in SUBTOTAL_MEASURES]
    is_sub = F.col("age_group") == SUBTOTAL
    agg = s.groupBy(*cell).agg(
        F.sum(is_sub.cast("int")).alias("__subs"),
        F.sum((~is_sub).cast("int")).alias("bands"),
        *[F.sum(F.when(is_sub, F.col(m))).alias(f"__s_{m}") for m in measures],
        *[F.sum(F.when(~is_sub, F.col(m))).alias(f"__b_{m}") for m in measures],
    )
    guarded = agg.where((F.col("__subs") >= 1) & (F.col("bands") >= 1)).withColumn(
        "bands",
        F.when(F.col("__subs") > 1, F.raise_error(F.lit("respiratory cell holds two 'All Ages' rows")).cast("bigint"))
        .otherwise(F.col("bands").cast("bigint")),
    )
    long = guarded.select(
        *cell,
        "bands",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(f"__s_{m}").alias("subtotal"), F.col(f"__b_{m}").alias("band_sum"))
                    for m in measures
                ]
            )
        ).alias("__m"),
    )
    return long.where(F.col("__m.subtotal") != F.col("__m.band_sum")).select(
        *cell,
        F.col("__m.measure").alias("measure"),
        F.col("__m.subtotal").cast("bigint").alias("subtotal"),
        F.col("__m.band_sum").cast("bigint").alias("band_sum"),
        "bands",
    )


def positivity_rate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose stated percent positive differs from 100 × positives / tests by more than 0.05."""
    keys = ["season", "age_group", "rpho_region", "week_ending"]
    long = _per_virus(
        _silver(spark, folder), keys, {"positives": "positives", "total_tests": "total_tests", "tp": "tp"}
    )
    recomputed = F.when(F.col("total_tests") == 0, F.lit(0.0)).otherwise(
        100.0 * F.col("positives") / F.col("total_tests")
    )
    return long.withColumn("recomputed", recomputed.cast("double")).where(
        F.abs(F.col("tp") - F.col("recomputed")) > 0.05
    ).select(*keys, "virus", "positives", "total_tests", "tp", "recomputed")


def mmwr_week_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose stated surveillance week or year disagrees with their week-ending date."""
    s = _silver(spark, folder).where(F.col("week_ending").isNotNull())
    week, year = mmwr_week_year("week_ending")
    checked = s.select("season", "age_group", "rpho_region", "week_ending", "mmwr_week", "mmwr_year",
                       week.alias("expected_week"), year.alias("expected_year"))
    bad = ~F.col("mmwr_week").eqNullSafe(F.col("expected_week")) | ~F.col("mmwr_year").eqNullSafe(F.col("expected_year"))
    return checked.where(bad)


def age_adjusted_rates(silver_df: DataFrame) -> DataFrame:
    """Admissions per 100,000 residents and week by season, region and virus, crude and age-adjusted.

    The adjusted rate averages the rates of a region's age groups, weighted by the population
    of these groups in all regions. Rows are first summed per age group, so the weights are
    joined to a few rows per region.
    """
    rows = silver_df.where(
        F.col("season").isNotNull() & F.col("rpho_region").isNotNull() & F.col("week_ending").isNotNull()
        & (F.col("age_group") != SUBTOTAL) & (F.col("population") > 0)
    )
    long = _per_virus(rows, ["season", "rpho_region", "age_group", "population"], {"adm": "adm"})
    groups = long.groupBy("season", "virus", "age_group", "rpho_region").agg(
        F.sum("adm").alias("adm"), F.sum("population").alias("residents")
    )
    everywhere = groups.groupBy("season", "virus", "age_group").agg(F.sum("residents").alias("weight"))
    rate = lambda adm, residents: 100_000 * adm.cast("double") / residents
    return groups.join(everywhere, ["season", "virus", "age_group"]).groupBy("season", "rpho_region", "virus").agg(
        F.sum("adm").cast("bigint").alias("admissions"),
        rate(F.sum("adm"), F.sum("residents")).alias("crude_rate"),
        (F.sum(F.col("weight") * rate(F.col("adm"), F.col("residents"))) / F.sum("weight")).alias("adjusted_rate"),
    )


def age_adjusted_admission_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Admission rates that compare regions as if all had the same age structure."""
    return age_adjusted_rates(_silver(spark, folder))
