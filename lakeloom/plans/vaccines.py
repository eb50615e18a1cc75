"""County vaccinations: landed runs → bronze → silver → date/county star.

The silver table keeps the latest landed row per raw (county, date) text; the
gold star has a shared calendar dimension, a county dimension with population,
and a county-day fact upserted by surrogate keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lakeloom.functions.calendar import calendar_rows, date_spine
from lakeloom.functions.fingerprint import farm_fingerprint
from lakeloom.functions.text import (
    instant,
    integer_or_zero,
    local_timestamp_or_null,
    normalize_upper,
)
from lakeloom.operators.dedup import latest_per_key
from lakeloom.operators.merge import (
    merge_changed,
    merge_insert_only,
    merge_upsert,
    require_unique_keys,
)
from lakeloom.operators.star import require_no_null
from lakeloom.sources.landings import latest_run, run_summary
from lakeloom.warehouse import Warehouse

# Source count columns in table order (silver names are these, lower-cased).
COUNT_COLUMNS = [
    "TOTAL_DOSES",
    "CUMULATIVE_TOTAL_DOSES",
    "PARTIALLY_VACCINATED",
    "TOTAL_PARTIALLY_VACCINATED",
    "FULLY_VACCINATED",
    "CUMULATIVE_FULLY_VACCINATED",
    "AT_LEAST_ONE_DOSE",
    "CUMULATIVE_AT_LEAST_ONE_DOSE",
    "UP_TO_DATE_COUNT",
    "CUMULATIVE_UP_TO_DATE_COUNT",
]
# Bronze column order: the landed columns without the feed's row number `_id`.
BRONZE_COLUMNS = [
    "COUNTY",
    "ADMINISTERED_DATE",
    "TOTAL_DOSES",
    "CUMULATIVE_TOTAL_DOSES",
    "PARTIALLY_VACCINATED",
    "TOTAL_PARTIALLY_VACCINATED",
    "FULLY_VACCINATED",
    "CUMULATIVE_FULLY_VACCINATED",
    "AT_LEAST_ONE_DOSE",
    "CUMULATIVE_AT_LEAST_ONE_DOSE",
    "CALIFORNIA_FLAG",
    "UP_TO_DATE_COUNT",
    "CUMULATIVE_UP_TO_DATE_COUNT",
    "BOOSTER_DOSES",
    "_ingestion_timestamp",
    "_batch_id",
]
SILVER_COLUMNS = [
    "county",
    "administered_date",
    "total_doses",
    "cumulative_total_doses",
    "partially_vaccinated",
    "total_partially_vaccinated",
    "fully_vaccinated",
    "cumulative_fully_vaccinated",
    "at_least_one_dose",
    "cumulative_at_least_one_dose",
    "california_flag",
    "up_to_date_count",
    "cumulative_up_to_date_count",
    "_ingestion_timestamp",
    "_batch_id",
]
MEASURES = [c for c in SILVER_COLUMNS if c not in ("county", "administered_date", "_ingestion_timestamp", "_batch_id")]

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

DIM_DATE_SCHEMA = StructType(
    [
        StructField("date_key", LongType(), False),
        StructField("full_date", DateType(), False),
        StructField("year", LongType()),
        StructField("quarter", LongType()),
        StructField("month", LongType()),
        StructField("month_name", StringType()),
        StructField("week_of_year", LongType()),
        StructField("day_of_week", LongType()),
        StructField("day_name", StringType()),
        StructField("day_of_year", LongType()),
    ]
)
DIM_COUNTY_SCHEMA = StructType(
    [
        StructField("county_key", LongType(), False),
        StructField("county_name", StringType(), False),
        StructField("population", LongType()),
    ]
)
FACT_SCHEMA = StructType(
    [StructField("date_key", LongType(), False), StructField("county_key", LongType(), False)]
    + [
        StructField(c, BooleanType() if c == "california_flag" else LongType())
        for c in MEASURES
    ]
)
FACT_KEYS = ["date_key", "county_key"]


# ---------------------------------------------------------------- bronze


def bronze_rows(landed: DataFrame) -> DataFrame:
    """Landed rows as bronze: every value kept as text, the feed's ``_id`` dropped."""
    return landed.select(*[F.col(c).cast("string").alias(c) for c in BRONZE_COLUMNS])


def load_bronze(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Replace bronze with each landed run in run-time order; return the per-run load report.

    Each run replaces the table, so the table ends as the newest run; writing
    that run once is equivalent to writing every run in turn. A feed with no
    rows never replaces bronze. The report has one row per run with its
    loaded row count.
    """
    report = run_summary(landed)
    if landed.isEmpty():
        return report
    warehouse.write("bronze.vaccines", bronze_rows(latest_run(landed)))
    return report


# ---------------------------------------------------------------- silver


def latest_landed(bronze: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The landed row behind each silver row: the latest per raw (COUNTY, ADMINISTERED_DATE)."""
    return latest_per_key(bronze, [*by, "COUNTY", "ADMINISTERED_DATE"], instant("_ingestion_timestamp"))


def silver(bronze: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Latest row per raw (COUNTY, ADMINISTERED_DATE), typed.

    Counts: integer text, else 0. ``administered_date``: zone-less ISO text with
    a 'T' read as UTC, else NULL. ``california_flag``: false only for 'NOT IN
    CALIFORNIA' after trimming all Unicode blanks and upper-casing. Columns
    named in ``by`` (a run number, say) are kept and split the key further.
    """
    out = []
    for c in SILVER_COLUMNS:
        if c == "county":
            out.append(F.col("COUNTY").alias(c))
        elif c == "administered_date":
            out.append(local_timestamp_or_null("ADMINISTERED_DATE").alias(c))
        elif c == "california_flag":
            flag = F.coalesce(normalize_upper("CALIFORNIA_FLAG") == "NOT IN CALIFORNIA", F.lit(False))
            out.append((~flag).alias(c))
        elif c.startswith("_"):
            out.append(F.col(c))
        else:
            out.append(integer_or_zero(c.upper()).alias(c))
    return latest_landed(bronze, by).select(*by, *out)


# ---------------------------------------------------------------- gold


def dim_date_rows(spark: SparkSession) -> DataFrame:
    """The calendar 2020-01-01 … 2030-12-31 (4,018 days)."""
    return calendar_rows(date_spine(spark, CALENDAR_START, CALENDAR_END))


def county_members(silver_df: DataFrame, population: DataFrame) -> DataFrame:
    """Eligible counties with populations, as ``dim_county`` rows.

    Members are distinct ``county`` values of rows flagged in-state, not NULL
    and not ''. Population is looked up by upper-cased name (no trimming); no
    match or a NULL population gives 0. A member matching two lookup rows fails.
    """
    names = (
        silver_df.where(F.col("california_flag") & F.col("county").isNotNull() & (F.col("county") != ""))
        .select(F.col("county").alias("county_name"))
        .distinct()
    )
    lookup = population.select(
        F.upper("county").alias("__up"), F.col("population").alias("__pop")
    )
    joined = names.join(lookup, F.upper("county_name") == F.col("__up"), "left")
    per_member = joined.groupBy("county_name").agg(
        F.count("__up").alias("__matches"), F.first("__pop", ignorenulls=True).alias("__pop")
    )
    checked = per_member.select(
        "county_name",
        F.when(F.col("__matches") > 1, F.raise_error(F.concat(F.lit("two population rows match county "), F.col("county_name"))))
        .otherwise(F.coalesce(F.col("__pop"), F.lit(0)).cast("bigint"))
        .alias("population"),
    )
    return checked.select(
        farm_fingerprint(F.col("county_name")).alias("county_key"), "county_name", "population"
    )


def fact_rows(silver_df: DataFrame, dim_date: DataFrame, dim_county: DataFrame) -> DataFrame:
    """Silver rows with surrogate keys; rows with a NULL, out-of-calendar or non-member key drop out."""
    d = dim_date.select("date_key", F.col("full_date").alias("__day"))
    c = dim_county.select("county_key", F.col("county_name").alias("__county"))
    joined = (
        silver_df.join(d, F.to_date("administered_date") == F.col("__day"), "inner")
        .join(c, F.col("county") == F.col("__county"), "inner")
    )
    return joined.select("date_key", "county_key", *MEASURES)


@dataclass
class VaccineStar:
    silver: DataFrame
    dim_date: DataFrame
    dim_county: DataFrame
    fact: DataFrame


def build_star(spark: SparkSession, landed: DataFrame, population: DataFrame) -> VaccineStar:
    """Silver and the gold star as built into an empty warehouse, without writing anything."""
    s = silver(bronze_rows(landed))
    dd = dim_date_rows(spark)
    dc = county_members(s, population)
    return VaccineStar(s, dd, dc, fact_rows(s, dd, dc))


def merge_counties(warehouse: Warehouse, silver_df: DataFrame, population: DataFrame) -> DataFrame:
    """Insert new counties and update changed populations; a NULL on either side changes nothing."""
    target = warehouse.create_if_absent("gold.dim_county", DIM_COUNTY_SCHEMA)
    members = county_members(silver_df, population)
    return warehouse.write("gold.dim_county", merge_changed(target, members, "county_name", "population"))


def create_gold_tables(warehouse: Warehouse) -> None:
    warehouse.create_if_absent("gold.dim_date", DIM_DATE_SCHEMA)
    warehouse.create_if_absent("gold.dim_county", DIM_COUNTY_SCHEMA)
    warehouse.create_if_absent("gold.fact_vaccinations", FACT_SCHEMA)


def apply_silver(warehouse: Warehouse, silver_df: DataFrame, population: DataFrame, fail_on: str = "fact") -> DataFrame:
    """Merge one silver table into the gold star of ``warehouse``; returns the new fact.

    dim_date is insert-only, dim_county inserts members and updates changed
    populations, and the fact is upserted by (date_key, county_key). Source
    fact keys are checked before any gold write.
    """
    create_gold_tables(warehouse)
    spark = warehouse.spark
    new_dates = dim_date_rows(spark)
    new_counties = county_members(silver_df, population)
    dim_date_next = merge_insert_only(warehouse.read("gold.dim_date"), new_dates, ["full_date"])
    dim_county_next = merge_changed(warehouse.read("gold.dim_county"), new_counties, "county_name", "population")
    source = fact_rows(silver_df, dim_date_next, dim_county_next)
    require_unique_keys(source, FACT_KEYS, "vaccination fact source")
    dd = warehouse.write("gold.dim_date", dim_date_next)
    dc = warehouse.write("gold.dim_county", dim_county_next)
    require_no_null(dd, ["date_key", "full_date"], "gold.dim_date")
    require_no_null(dc, ["county_key", "county_name"], "gold.dim_county")
    source = fact_rows(silver_df, dd, dc)
    return warehouse.write("gold.fact_vaccinations", merge_upsert(warehouse.read("gold.fact_vaccinations"), source, FACT_KEYS))


def refresh(warehouse: Warehouse, landed: DataFrame, population: DataFrame) -> DataFrame:
    """Daily job: one extract → bronze → silver → dim_date, dim_county → fact upsert.

    An empty extract fails before anything is written. Row counts of every
    written table are in ``warehouse.row_counts``.
    """
    if landed.isEmpty():
        raise ValueError("empty vaccination extract; bronze left as it was")
    bronze = warehouse.write("bronze.vaccines", bronze_rows(landed))
    silver_df = warehouse.write("silver.vaccines", silver(bronze))
    return apply_silver(warehouse, silver_df, population)
