"""Revoked provider enrollments: landed pages → bronze → silver → marts, and reviews over silver.

The feed answers with bare JSON arrays of at most 5,000 records per page. A
provider (npi) may hold several enrollments and be revoked more than once, and
one state holds a large share of the records, so every report aggregates with
map-side combining before its key is shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from lakeloom.functions.text import ISO_DATE, US_DATE, date_or_null, instant, strip_unicode
from lakeloom.operators.components import bipartite_components
from lakeloom.operators.dedup import latest_per_key
from lakeloom.session import materialize, scratch_dir
from lakeloom.sources.pages import RUN, PageFeed, land_records, parse_once, require_complete, run_records
from lakeloom.sources.tables import read_table
from lakeloom.warehouse import Warehouse

# Record keys of the feed, landed as bronze text columns in this order.
RECORD_KEYS = [
    "npi", "enrollment_id", "provider_type", "legal_name", "first_name", "last_name",
    "state", "revocation_effective_date", "revocation_reason", "reenrollment_bar_end",
]
FEED = PageFeed("provider_pages", 5_000, False, tuple(RECORD_KEYS))
SILVER_KEYS = ["npi", "enrollment_id", "revocation_effective_date"]

BY_STATE_SCHEMA = StructType(
    [
        StructField("state", StringType()),
        StructField("revocations", LongType()),
        StructField("providers", LongType()),
        StructField("first_revocation", DateType()),
        StructField("last_revocation", DateType()),
    ]
)
TRENDS_SCHEMA = StructType(
    [StructField("month", DateType()), StructField("revocations", LongType()), StructField("running_total", LongType())]
)

# Day on which re-enrollment bars are screened.
BAR_AS_OF = dt.date(2024, 6, 30)


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "provider_pages")


def bronze(pages: DataFrame) -> DataFrame:
    """Every record of every run that has records, as text with lineage (paging checked first)."""
    pages = parse_once(pages, FEED)
    require_complete(pages, FEED)
    return land_records(pages, FEED)


def latest_landed(bronze_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The landed record behind each silver row: the latest per raw npi, enrollment and revocation date."""
    return latest_per_key(bronze_df, [*by, *SILVER_KEYS], instant("_ingestion_timestamp"))


def silver(bronze_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Latest row per raw (npi, enrollment_id, revocation date text), with typed dates and state.

    ``by`` names columns, such as a run number, whose values are cleaned apart from each other; they are kept.
    """
    state = F.upper(strip_unicode("state"))
    return latest_landed(bronze_df, by).select(
        "npi", "enrollment_id", "provider_type", "legal_name", "first_name", "last_name",
        F.when(state != "", state).alias("state"),
        date_or_null(strip_unicode("revocation_effective_date"), ISO_DATE, US_DATE).alias("revocation_date"),
        "revocation_reason",
        date_or_null("reenrollment_bar_end", ISO_DATE).alias("reenrollment_bar_end"),
        "_ingestion_timestamp",
        "_batch_id",
        *by,
    )


def by_state(silver_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revocations, distinct providers and first/last revocation date per state."""
    return silver_df.where(F.col("state").isNotNull()).groupBy(*by, "state").agg(
        F.count(F.lit(1)).cast("bigint").alias("revocations"),
        F.count_distinct("npi").cast("bigint").alias("providers"),
        F.min("revocation_date").alias("first_revocation"),
        F.max("revocation_date").alias("last_revocation"),
    )


def trends(silver_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revocations per calendar month with the running total (one row per month present).

    The running total is a window over the monthly aggregate, which has at
    most one row per month, so the unpartitioned window stays tiny.
    """
    monthly = silver_df.where(F.col("revocation_date").isNotNull()).groupBy(
        *by, F.trunc("revocation_date", "month").alias("month")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("revocations"))
    w = Window.partitionBy(*by).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(*by, "month", "revocations", F.sum("revocations").over(w).cast("bigint").alias("running_total"))


def refresh(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Daily job: pages → bronze → silver → both marts; returns the by-state mart.

    An extract without records changes no table and returns the current mart.
    """
    pages = parse_once(pages, FEED)
    if not require_complete(pages, FEED):
        return warehouse.create_if_absent("gold.revoked_by_state", BY_STATE_SCHEMA)
    b = warehouse.write("bronze.providers", land_records(pages, FEED))
    s = warehouse.write("silver.providers", silver(b))
    warehouse.write("gold.revoked_trends", trends(s))
    return warehouse.write("gold.revoked_by_state", by_state(s))


def load_bronze(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Replace bronze with the records of ``pages``; without records it stays as it was, and no row is returned."""
    landed = bronze(pages)
    return landed if landed.isEmpty() else warehouse.write("bronze.providers", landed)


def provider_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, scratch_dir(spark, "provider-bronze"))
    return load_bronze(wh, _pages(spark, folder))


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return silver(bronze(_pages(spark, folder)))


def provider_silver(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, scratch_dir(spark, "provider-silver"))
    return wh.write("silver.providers", _silver(spark, folder))


def revoked_provider_refresh(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, scratch_dir(spark, "provider-refresh"))
    return refresh(wh, _pages(spark, folder))


def revoked_by_state(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, scratch_dir(spark, "revoked-by-state"))
    return wh.write("gold.revoked_by_state", by_state(_silver(spark, folder)))


def revoked_trends(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, scratch_dir(spark, "revoked-trends"))
    return wh.write("gold.revoked_trends", trends(_silver(spark, folder)))


def revocations_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Revocations and distinct providers per year and trimmed reason text (NULLs form groups)."""
    s = _silver(spark, folder)
    return s.groupBy(
        F.year("revocation_date").alias("year"), strip_unicode("revocation_reason").alias("reason")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("revocations"),
        F.count_distinct("npi").cast("bigint").alias("providers"),
    )


def provider_repeat_revocations(spark: SparkSession, folder: str) -> DataFrame:
    """Providers with two or more enrollments or two or more revocation dates."""
    s = _silver(spark, folder).where(F.col("npi").isNotNull())
    agg = s.groupBy("npi").agg(
        F.count_distinct("enrollment_id").cast("bigint").alias("enrollments"),
        F.count(F.lit(1)).cast("bigint").alias("revocations"),
        F.count_distinct("revocation_date").cast("bigint").alias("dates"),
        F.min("revocation_date").alias("first_revocation"),
        F.max("revocation_date").alias("last_revocation"),
    )
    return agg.where((F.col("enrollments") >= 2) | (F.col("dates") >= 2))


def enrollment_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment ids reported under two or more providers, with the providers listed.

    Rows are first reduced to distinct (enrollment, npi) pairs with their row
    counts, so the collected list per enrollment holds distinct providers only.
    """
    s = _silver(spark, folder).where(F.col("npi").isNotNull() & F.col("enrollment_id").isNotNull())
    pairs = s.groupBy("enrollment_id", "npi").agg(F.count(F.lit(1)).alias("__rows"))
    agg = pairs.groupBy("enrollment_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("providers"),
        F.sort_array(F.collect_list("npi")).alias("npis"),
        F.sum("__rows").cast("bigint").alias("rows"),
    )
    return agg.where(F.col("providers") >= 2)


def active_reenrollment_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Providers per state still barred from re-enrolling on the screening day."""
    as_of = F.lit(BAR_AS_OF)
    s = _silver(spark, folder).where(
        F.col("npi").isNotNull()
        & F.col("state").isNotNull()
        & F.col("reenrollment_bar_end").isNotNull()
        & (F.col("revocation_date").isNull() | (F.col("revocation_date") <= as_of))
        & (F.col("reenrollment_bar_end") > as_of)
    )
    return s.groupBy("state").agg(
        F.count_distinct("npi").cast("bigint").alias("barred_providers"),
        F.max("reenrollment_bar_end").alias("latest_bar_end"),
    )


def approx_distinct_providers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct providers per state (1% relative standard deviation).

    The sketch is a fixed-size buffer per state merged across tasks, so the
    estimate costs the same memory however many providers a state holds.
    """
    s = _silver(spark, folder).where(F.col("state").isNotNull() & F.col("npi").isNotNull())
    return s.groupBy("state").agg(F.approx_count_distinct("npi", rsd=0.01).cast("double").alias("approx_providers"))


def provider_entity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Providers grouped into entities by shared enrollment ids (connected components)."""
    s = _silver(spark, folder).where(F.col("npi").isNotNull() & F.col("enrollment_id").isNotNull())
    edges = s.select("npi", "enrollment_id").distinct()
    labels = bipartite_components(edges, "npi", "enrollment_id")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("group_npis"))
    enrollments = (
        edges.join(labels, "npi")
        .select("label", "enrollment_id")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).cast("bigint").alias("group_enrollments"))
    )
    return labels.join(sizes, "label").join(enrollments, "label").select(
        "npi", F.col("label").alias("group_id"), "group_npis", "group_enrollments"
    )


def provider_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Revocation triples added or removed between consecutive runs with records, per feed."""
    pages = parse_once(_pages(spark, folder), FEED)
    require_complete(pages, FEED)
    recs = run_records(pages, FEED).select(
        *RUN,
        *[F.try_element_at(F.transform_keys("record", lambda k, v: F.lower(k)), F.lit(c)).alias(c) for c in SILVER_KEYS],
    )
    triples = recs.distinct()
    started = pages.groupBy(*RUN).agg(F.min("fetched_at").alias("__t"))
    runs = triples.select(*RUN).distinct().join(started, RUN)
    w = Window.partitionBy("feed").orderBy("__t", "batch_id")
    order = runs.select(*RUN, F.lead("batch_id").over(w).alias("__next"), F.lag("batch_id").over(w).alias("__prev"))
    cur = triples.join(order.where(F.col("__prev").isNotNull()).select(*RUN), RUN)
    shifted = triples.join(order.where(F.col("__next").isNotNull()), RUN).select(
        "feed", F.col("__next").alias("batch_id"), *SILVER_KEYS
    )

    def same(a: DataFrame, b: DataFrame):
        return [a[c].eqNullSafe(b[c]) for c in RUN + SILVER_KEYS]

    added = cur.join(shifted, same(cur, shifted), "left_anti").select(
        "feed", "batch_id", F.lit("added").alias("change"), *SILVER_KEYS
    )
    removed = shifted.join(cur, same(shifted, cur), "left_anti").select(
        "feed", "batch_id", F.lit("removed").alias("change"), *SILVER_KEYS
    )
    return added.unionByName(removed)


def provider_names(silver_df: DataFrame) -> DataFrame:
    """Distinct ``(name, npi)``: the legal name, or first and last name, in capitals and with single blanks."""
    legal = F.when(strip_unicode("legal_name") != "", F.col("legal_name"))
    person = F.concat_ws(" ", F.coalesce("first_name", F.lit("")), F.coalesce("last_name", F.lit("")))
    name = F.upper(strip_unicode(F.regexp_replace(F.coalesce(legal, person), r"(?U)\s+", " ")))
    return silver_df.where(F.col("npi").isNotNull()).select(name.alias("name"), "npi").where(F.col("name") != "").distinct()


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of names at most one edit apart that two or more providers have, with those providers.

    Two such names are equal, or become so once each loses at most one character. Every name
    is therefore filed under itself and itself without each of its characters, and only
    names filed together are compared. A pair of a name with itself needs two providers.
    """
    by_name = materialize(names.groupBy("name").agg(F.sort_array(F.collect_set("npi")).alias("npis")), "provider-names")
    length = F.char_length("name")
    without_one = F.transform(
        F.sequence(F.lit(1), length), lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, length))
    )
    filed = by_name.select("name", F.explode(F.array_distinct(F.array_append(without_one, F.col("name")))).alias("form"))
    a, b = filed.alias("a"), filed.alias("b")
    near = (
        a.join(b, (F.col("a.form") == F.col("b.form")) & (F.col("a.name") < F.col("b.name")))
        .select(F.col("a.name").alias("name"), F.col("b.name").alias("similar_name"))
        .distinct()
        .withColumn("edits", F.levenshtein("name", "similar_name", 1))
        .where("edits = 1")
    )
    pairs = near.join(by_name, "name").join(
        by_name.select(F.col("name").alias("similar_name"), F.col("npis").alias("__other")), "similar_name"
    ).select("name", "similar_name", "edits", F.sort_array(F.array_union("npis", "__other")).alias("npis"))
    shared = by_name.select("name", F.col("name").alias("similar_name"), F.lit(0).alias("edits"), "npis")
    return pairs.unionByName(shared).where(F.size("npis") >= 2).select(
        "name", "similar_name", "edits", F.size("npis").cast("bigint").alias("providers"), "npis"
    )


def provider_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Revoked providers with the same or nearly the same name under different ids."""
    return similar_names(provider_names(_silver(spark, folder)))
