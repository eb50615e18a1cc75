"""Weekly respiratory surveillance: landed pages → bronze → silver → four-dimension star.

Grain of silver and of the fact: season × age group × regional office × week.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from lakeloom.functions.text import (
    US_DATE_LOOSE,
    date_or_null,
    decimal_or_zero,
    empty_if_null,
    instant,
    integer_or_null,
    integer_or_zero,
    strict_date,
    strip_unicode,
)
from lakeloom.operators.dedup import latest_per_key
from lakeloom.operators.merge import merge_insert_only, merge_upsert, require_unique_keys
from lakeloom.operators.star import members, require_no_null
from lakeloom.plans import vaccines as vx
from lakeloom.sources.pages import PageFeed, land_records, parse_once, require_complete
from lakeloom.warehouse import Warehouse

VIRUSES = ["cov", "flu", "rsv"]

# Record keys landed as bronze columns, in table order.
BRONZE_KEYS = [
    "SEASON", "AGE_GRP", "RPHO_REGION", "WEEKENDING", "MMWR_WEEK", "MMWR_YEAR",
    "COV_POSITIVES", "COV_TOTAL_TESTS", "COV_TP", "COV_TP_LEVEL", "COV_ED_VISITS", "COV_ADM",
    "COV_ADM_RATE", "COV_ADM_LEVEL", "COV_DEATHS", "COV_DEATHS_PER",
    "FLU_POSITIVES", "FLU_TOTAL_TESTS", "FLU_TP", "FLU_TP_LEVEL", "FLU_A_TESTS", "FLU_B_TESTS",
    "FLU_ED_VISITS", "FLU_ADM", "FLU_ADM_RATE", "FLU_ADM_LEVEL", "FLU_DEATHS", "FLU_DEATHS_PER",
    "RSV_POSITIVES", "RSV_TOTAL_TESTS", "RSV_TP", "RSV_TP_LEVEL", "RSV_ED_VISITS", "RSV_ADM",
    "RSV_ADM_RATE", "RSV_ADM_LEVEL", "RSV_DEATHS", "RSV_DEATHS_PER",
    "TOTAL_DEATHS", "POP", "SEASON_COV_PED_DEATHS", "SEASON_FLU_PED_DEATHS", "SEASON_RSV_PED_DEATHS",
]
FEED = PageFeed("respiratory_pages", 10_000, True, tuple(BRONZE_KEYS))

RENAMES = {"AGE_GRP": "age_group", "WEEKENDING": "week_ending", "POP": "population"}
TEXT_KEYS = {"SEASON", "AGE_GRP", "RPHO_REGION"}
NULLABLE_INTS = {"MMWR_WEEK", "MMWR_YEAR"}


def column_kind(key: str) -> str:
    if key in TEXT_KEYS:
        return "text"
    if key == "WEEKENDING":
        return "date"
    if key in NULLABLE_INTS:
        return "int?"
    if key.endswith("_LEVEL"):
        return "level"
    if key.endswith("_TP") or key.endswith("_ADM_RATE") or key.endswith("_DEATHS_PER"):
        return "double"
    return "int"


SILVER_COLUMNS = [RENAMES.get(k, k.lower()) for k in BRONZE_KEYS] + ["_ingestion_timestamp", "_batch_id"]
KEY_COLUMNS = ["season", "age_group", "rpho_region"]

# Fact measure order of the gold table.
FACT_MEASURES = [
    "cov_positives", "cov_total_tests", "cov_tp", "cov_tp_level",
    "flu_positives", "flu_total_tests", "flu_tp", "flu_tp_level",
    "rsv_positives", "rsv_total_tests", "rsv_tp", "rsv_tp_level",
    "cov_ed_visits", "flu_ed_visits", "rsv_ed_visits", "population",
    "cov_adm", "flu_adm", "rsv_adm", "cov_adm_rate", "flu_adm_rate", "rsv_adm_rate",
    "cov_adm_level", "flu_adm_level", "rsv_adm_level",
    "total_deaths", "cov_deaths", "flu_deaths", "rsv_deaths",
    "cov_deaths_per", "flu_deaths_per", "rsv_deaths_per",
    "season_cov_ped_deaths", "season_flu_ped_deaths", "season_rsv_ped_deaths",
    "flu_a_tests", "flu_b_tests",
]
FACT_KEYS = ["date_key", "region_key", "age_group_key", "season_key"]
_KIND_BY_SILVER = {RENAMES.get(k, k.lower()): column_kind(k) for k in BRONZE_KEYS}
FACT_SCHEMA = StructType(
    [StructField(k, LongType(), False) for k in FACT_KEYS]
    + [
        StructField(
            m,
            {"double": DoubleType(), "level": StringType()}.get(_KIND_BY_SILVER[m], LongType()),
        )
        for m in FACT_MEASURES
    ]
)
DIMENSIONS = {
    # gold table: (silver column, natural key column, surrogate key column)
    "gold.dim_season": ("season", "season_name", "season_key"),
    "gold.dim_region": ("rpho_region", "rpho_region", "region_key"),
    "gold.dim_age_group": ("age_group", "age_group_label", "age_group_key"),
}


def bronze(pages: DataFrame) -> DataFrame:
    """Every record of every run as text with lineage; incomplete runs and runs without records fail first."""
    pages = parse_once(pages, FEED)
    require_complete(pages, FEED, allow_empty=False)
    return land_records(pages, FEED)


def latest_landed(bronze_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The landed record behind each silver row: the latest per raw (SEASON, AGE_GRP, RPHO_REGION, WEEKENDING)."""
    return latest_per_key(
        bronze_df, [*by, "SEASON", "AGE_GRP", "RPHO_REGION", "WEEKENDING"], instant("_ingestion_timestamp")
    )


def silver(bronze_df: DataFrame, by: Sequence[str] = (), strict: bool = True) -> DataFrame:
    """Latest record per raw (SEASON, AGE_GRP, RPHO_REGION, WEEKENDING), typed.

    A malformed non-NULL week-ending date fails the job when silver is built;
    with ``strict=False`` it gives NULL and a true ``_malformed_date`` column
    instead. Columns named in ``by`` (a run number, say) are kept and split
    the key further.
    """
    out = []
    for key in BRONZE_KEYS:
        name = RENAMES.get(key, key.lower())
        kind = column_kind(key)
        if kind == "text":
            e = F.col(key)
        elif kind == "date":
            if strict:
                e = strict_date(strip_unicode(key), US_DATE_LOOSE, "WEEKENDING")
            else:
                e = date_or_null(strip_unicode(key), US_DATE_LOOSE)
        elif kind == "int?":
            e = integer_or_null(key)
        elif kind == "int":
            e = integer_or_zero(key)
        elif kind == "double":
            e = decimal_or_zero(key)
        else:
            e = empty_if_null(key)
        out.append(e.alias(name))
    extra = [] if strict else [
        (F.col("WEEKENDING").isNotNull() & date_or_null(strip_unicode("WEEKENDING"), US_DATE_LOOSE).isNull()).alias("_malformed_date")
    ]
    return latest_landed(bronze_df, by).select(*by, *out, "_ingestion_timestamp", "_batch_id", *extra)


def dimension_rows(silver_df: DataFrame) -> dict[str, DataFrame]:
    return {t: members(silver_df, col, name, key) for t, (col, name, key) in DIMENSIONS.items()}


def fact_rows(silver_df: DataFrame, dim_date: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Silver rows with their four surrogate keys (exact natural-key matches)."""
    out = silver_df.join(
        dim_date.select("date_key", F.col("full_date").alias("__d")), F.col("week_ending") == F.col("__d")
    )
    for table, (col, name, key) in DIMENSIONS.items():
        d = dims[table].select(key, F.col(name).alias(f"__{key}"))
        out = out.join(d, F.col(col) == F.col(f"__{key}"))
    return out.select(*FACT_KEYS, *FACT_MEASURES)


@dataclass
class RespiratoryStar:
    silver: DataFrame
    dim_date: DataFrame
    dims: dict[str, DataFrame]
    fact: DataFrame


def build_star(spark: SparkSession, pages: DataFrame) -> RespiratoryStar:
    """Silver and the star as built into an empty warehouse, without writing."""
    s = silver(bronze(pages))
    dd = vx.dim_date_rows(spark)
    dims = dimension_rows(s)
    return RespiratoryStar(s, dd, dims, fact_rows(s, dd, dims))


def create_dimension(warehouse: Warehouse, table: str) -> DataFrame:
    _, name, key = DIMENSIONS[table]
    return warehouse.create_if_absent(
        table, StructType([StructField(key, LongType(), False), StructField(name, StringType(), False)])
    )


def merge_dimension(warehouse: Warehouse, table: str, silver_df: DataFrame) -> DataFrame:
    """Insert the members of ``silver_df`` that the dimension lacks; the others stay as they are."""
    col, name, key = DIMENSIONS[table]
    target = create_dimension(warehouse, table)
    return warehouse.write(table, merge_insert_only(target, members(silver_df, col, name, key), [name]))


def create_gold_tables(warehouse: Warehouse) -> None:
    warehouse.create_if_absent("gold.dim_date", vx.DIM_DATE_SCHEMA)
    for table in DIMENSIONS:
        create_dimension(warehouse, table)
    warehouse.create_if_absent("gold.fact_respiratory", FACT_SCHEMA)


def apply_silver(warehouse: Warehouse, silver_df: DataFrame) -> DataFrame:
    """Insert-only merge of the four dimensions, then the fact upsert; returns the new fact."""
    create_gold_tables(warehouse)
    spark = warehouse.spark
    dd_next = merge_insert_only(warehouse.read("gold.dim_date"), vx.dim_date_rows(spark), ["full_date"])
    nxt = {
        t: merge_insert_only(warehouse.read(t), rows, [DIMENSIONS[t][1]])
        for t, rows in dimension_rows(silver_df).items()
    }
    require_unique_keys(fact_rows(silver_df, dd_next, nxt), FACT_KEYS, "respiratory fact source")
    dd = warehouse.write("gold.dim_date", dd_next)
    require_no_null(dd, ["date_key", "full_date"], "gold.dim_date")
    written = {}
    for t, df in nxt.items():
        written[t] = warehouse.write(t, df)
        require_no_null(written[t], [DIMENSIONS[t][1], DIMENSIONS[t][2]], t)
    source = fact_rows(silver_df, dd, written)
    return warehouse.write(
        "gold.fact_respiratory", merge_upsert(warehouse.read("gold.fact_respiratory"), source, FACT_KEYS)
    )


def refresh(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Weekly job: pages → bronze → silver → dimensions → fact upsert; returns the fact."""
    if pages.isEmpty():
        raise ValueError("empty respiratory extract; bronze left as it was")
    b = warehouse.write("bronze.respiratory", bronze(pages))
    s = warehouse.write("silver.respiratory", silver(b))
    return apply_silver(warehouse, s)
