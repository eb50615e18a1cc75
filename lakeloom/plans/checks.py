"""Checks around the public-health loads: page runs before loading, the warehouse after.

Every check is an aggregate over the landed pages or the written tables, so it
runs on the executors and returns a handful of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.text import (
    ISO_DATE,
    US_DATE,
    date_or_null,
    decimal_or_null,
    integer_or_null,
    local_timestamp_or_null,
    strip_unicode,
)
from lakeloom.plans import providers as pv
from lakeloom.plans import respiratory as rx
from lakeloom.plans import vaccines as vx
from lakeloom.session import scratch_dir
from lakeloom.sources.pages import key_drift, sequence_check
from lakeloom.sources.tables import read_table
from lakeloom.warehouse import Warehouse

PAGE_FEEDS = (rx.FEED, pv.FEED)

WAREHOUSE_TABLES = [
    "bronze.vaccines", "bronze.respiratory", "silver.vaccines", "silver.respiratory",
    "gold.dim_date", "gold.dim_county", "gold.dim_season", "gold.dim_region", "gold.dim_age_group",
    "gold.fact_vaccinations", "gold.fact_respiratory",
]
# Dimension: (surrogate key, natural key).
DIMENSION_KEYS = {
    "dim_date": ("date_key", "full_date"),
    "dim_county": ("county_key", "county_name"),
    "dim_season": ("season_key", "season_name"),
    "dim_region": ("region_key", "rpho_region"),
    "dim_age_group": ("age_group_key", "age_group_label"),
}
# Fact: {key column: dimension holding it}.
FACT_KEYS = {
    "fact_vaccinations": {"date_key": "dim_date", "county_key": "dim_county"},
    "fact_respiratory": {
        "date_key": "dim_date", "region_key": "dim_region", "age_group_key": "dim_age_group", "season_key": "dim_season",
    },
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def page_sequence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Paging completeness of every landed run of both page feeds."""
    return _union([sequence_check(read_table(spark, folder, f.source), f) for f in PAGE_FEEDS])


def page_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Record keys missing from some records of a run, or absent from its first record."""
    return _union([key_drift(read_table(spark, folder, f.source), f) for f in PAGE_FEEDS])


def refreshed_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """A new warehouse after the vaccination then the respiratory refresh over every landed row."""
    wh = Warehouse(spark, scratch_dir(spark, "post-load"))
    vx.refresh(wh, read_table(spark, folder, "vaccine_landings"), read_table(spark, folder, "county_population"))
    rx.refresh(wh, read_table(spark, folder, "respiratory_pages"))
    return wh


def row_counts(wh: Warehouse) -> DataFrame:
    return _union([
        wh.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in WAREHOUSE_TABLES
    ])


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every bronze, silver and gold table after both refresh jobs."""
    return row_counts(refreshed_warehouse(spark, folder))


def _duplicates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose (non-NULL) value of ``cols`` occurs more than once, as a one-row count."""
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    groups = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("violations"))


def _check(table: str, check: str, counted: DataFrame) -> DataFrame:
    return counted.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"), "violations")


def gold_checks(wh: Warehouse) -> DataFrame:
    """Null, duplicate and orphan key counts of every gold table (0 when clean)."""
    out = []
    for dim, (surrogate, natural) in DIMENSION_KEYS.items():
        d = wh.read(f"gold.{dim}")
        nulls = d.agg(F.count_if(F.col(surrogate).isNull() | F.col(natural).isNull()).cast("bigint").alias("violations"))
        out += [
            _check(dim, "null_key", nulls),
            _check(dim, "duplicate_surrogate", _duplicates(d, [surrogate])),
            _check(dim, "duplicate_natural", _duplicates(d, [natural])),
        ]
    for fact, keys in FACT_KEYS.items():
        f = wh.read(f"gold.{fact}")
        cols = list(keys)
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        flagged = f.select(*cols)
        for key, dim in keys.items():
            members = wh.read(f"gold.{dim}").select(F.col(key).alias(f"__{key}")).distinct().withColumn(f"__in_{key}", F.lit(True))
            flagged = flagged.join(members, F.col(key) == F.col(f"__{key}"), "left")
        orphan = reduce(lambda a, b: a | b, [F.col(f"__in_{k}").isNull() & F.col(k).isNotNull() for k in cols])
        out += [
            _check(fact, "null_key", f.agg(F.count_if(any_null).cast("bigint").alias("violations"))),
            _check(fact, "duplicate_key", _duplicates(f, cols)),
            _check(fact, "orphan_key", flagged.agg(F.count_if(orphan).cast("bigint").alias("violations"))),
        ]
    return _union(out)


def gold_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return gold_checks(refreshed_warehouse(spark, folder))


def _in_calendar(day: Column) -> Column:
    return day.between(F.lit(vx.CALENDAR_START), F.lit(vx.CALENDAR_END))


def join_loss(wh: Warehouse) -> DataFrame:
    """Silver rows that the fact joins drop, by the first reason that applies."""
    vs = wh.read("silver.vaccines")
    members = wh.read("gold.dim_county").select(F.col("county_name").alias("__member")).distinct()
    day = F.to_date("administered_date")
    vac = vs.join(members, F.col("county") == F.col("__member"), "left").select(
        F.lit("vaccines").alias("dataset"),
        F.when(F.col("administered_date").isNull(), "null_date")
        .when(~_in_calendar(day), "outside_calendar")
        .when(F.col("county").isNull(), "null_county")
        .when(F.col("__member").isNull(), "not_member")
        .alias("reason"),
    )
    rs = wh.read("silver.respiratory")
    resp = rs.select(
        F.lit("respiratory").alias("dataset"),
        F.when(F.col("week_ending").isNull(), "null_date")
        .when(~_in_calendar(F.col("week_ending")), "outside_calendar")
        .when(F.col("season").isNull(), "null_season")
        .when(F.col("rpho_region").isNull(), "null_region")
        .when(F.col("age_group").isNull(), "null_age_group")
        .alias("reason"),
    )
    lost = vac.unionByName(resp).where(F.col("reason").isNotNull())
    return lost.groupBy("dataset", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def fact_join_loss(spark: SparkSession, folder: str) -> DataFrame:
    return join_loss(refreshed_warehouse(spark, folder))


def lost_values(latest: DataFrame, dataset: str, parsed: dict[str, tuple[str, Column]]) -> DataFrame:
    """Landed texts of ``latest`` rows that their parser can't read, counted per column.

    ``parsed`` maps a silver column to its landed column and the parsed value, NULL where
    the text is unreadable. NULL and blank texts are no losses. Only losses are exploded.
    """
    lost = [
        F.when((strip_unicode(landed) != "") & value.isNull(), F.struct(F.lit(name).alias("column_name"), F.col(landed).alias("landed_value")))
        for name, (landed, value) in parsed.items()
    ]
    return latest.select(F.explode(F.array_compact(F.array(*lost))).alias("lost")).groupBy("lost").agg(
        F.count(F.lit(1)).cast("bigint").alias("silver_rows")
    ).select(F.lit(dataset).alias("dataset"), "lost.*", "silver_rows")


def silver_value_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Landed values behind a false 0 or NULL in the three silver tables."""
    vaccines = {c.lower(): (c, integer_or_null(c)) for c in vx.COUNT_COLUMNS}
    vaccines["administered_date"] = ("ADMINISTERED_DATE", local_timestamp_or_null("ADMINISTERED_DATE"))
    parsers = {"int": integer_or_null, "int?": integer_or_null, "double": decimal_or_null}
    respiratory = {
        rx.RENAMES.get(k, k.lower()): (k, parsers[rx.column_kind(k)](k)) for k in rx.BRONZE_KEYS if rx.column_kind(k) in parsers
    }  # an unreadable week-ending date stops that job instead
    dates = {
        "revocation_date": ("revocation_effective_date", date_or_null(strip_unicode("revocation_effective_date"), ISO_DATE, US_DATE)),
        "reenrollment_bar_end": ("reenrollment_bar_end", date_or_null("reenrollment_bar_end", ISO_DATE)),
    }
    return _union([
        lost_values(vx.latest_landed(read_table(spark, folder, "vaccine_landings")), "vaccines", vaccines),
        lost_values(rx.latest_landed(rx.bronze(read_table(spark, folder, "respiratory_pages"))), "respiratory", respiratory),
        lost_values(pv.latest_landed(pv.bronze(read_table(spark, folder, "provider_pages"))), "providers", dates),
    ])
