"""Reports over the vaccination feed and its gold star.

Each public function takes ``(spark, folder)``, reads the landed tables below
``folder`` and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.text import (
    instant,
    integer_or_zero,
    is_integer_text,
    local_timestamp_or_null,
    normalize_upper,
    strip_unicode,
)
from lakeloom.operators.merge import require_unique_keys
from lakeloom.operators.sequence import with_previous
from lakeloom.plans import vaccines as vx
from lakeloom.session import scratch_dir
from lakeloom.sources.tables import read_table
from lakeloom.warehouse import Warehouse


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "vaccine_landings"), read_table(spark, folder, "county_population")


def _star(spark: SparkSession, folder: str, check: bool = True) -> vx.VaccineStar:
    landed, population = _inputs(spark, folder)
    star = vx.build_star(spark, landed, population)
    if check:
        require_unique_keys(star.fact, vx.FACT_KEYS, "vaccination fact")
    return star


def _fact_with_dims(star: vx.VaccineStar) -> DataFrame:
    return star.fact.join(star.dim_date, "date_key").join(star.dim_county, "county_key")


def vaccine_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job on every landed row into a new warehouse; return the fact."""
    landed, population = _inputs(spark, folder)
    wh = Warehouse(spark, scratch_dir(spark, "vaccine-refresh"))
    return vx.refresh(wh, landed, population)


def vaccine_silver(spark: SparkSession, folder: str) -> DataFrame:
    landed, _ = _inputs(spark, folder)
    wh = Warehouse(spark, scratch_dir(spark, "vaccine-silver"))
    # Of equally late rows the greatest stays, compared from the feed's own row number on, which bronze lacks.
    return wh.write("silver.vaccines", vx.silver(landed))


def vaccine_bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze after loading every landed run in order (the newest run's rows)."""
    landed, _ = _inputs(spark, folder)
    wh = Warehouse(spark, scratch_dir(spark, "vaccine-bronze"))
    vx.load_bronze(wh, landed)
    return wh.read("bronze.vaccines")


def dim_county_merge(spark: SparkSession, folder: str) -> DataFrame:
    landed, population = _inputs(spark, folder)
    wh = Warehouse(spark, scratch_dir(spark, "vaccine-counties"))
    return vx.merge_counties(wh, vx.silver(vx.bronze_rows(landed)), population)


def monthly_county_doses(spark: SparkSession, folder: str) -> DataFrame:
    """Doses per county and calendar month, and doses per resident."""
    rows = _fact_with_dims(_star(spark, folder))
    agg = rows.groupBy("county_name", "year", "month").agg(
        F.sum("total_doses").alias("doses"),
        F.count(F.lit(1)).alias("days"),
        F.max("population").alias("population"),
    )
    per_resident = F.when(F.col("population") > 0, F.col("doses") / F.col("population"))
    return agg.select(
        "county_name",
        "year",
        "month",
        F.col("doses").cast("bigint").alias("doses"),
        F.col("days").cast("bigint").alias("days"),
        per_resident.cast("double").alias("doses_per_resident"),
    )


def vaccination_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Latest cumulative counts per county and per-capita coverage rates."""
    coverage = latest_coverage(_fact_with_dims(_star(spark, folder)))
    return Warehouse(spark, scratch_dir(spark, "vaccine-coverage")).write("gold.vaccination_coverage", coverage)


def latest_coverage(rows: DataFrame) -> DataFrame:
    """Latest cumulative counts per county and their rates, from fact rows with their dimensions."""
    cum = ["cumulative_total_doses", "cumulative_at_least_one_dose", "cumulative_fully_vaccinated", "cumulative_up_to_date_count"]
    latest = rows.groupBy("county_name").agg(
        F.max_by(F.struct("full_date", "population", *cum), F.col("full_date")).alias("l")
    )
    pop = F.col("l.population")

    def rate(c: str):
        return F.when(pop > 0, F.col(f"l.{c}") / pop).cast("double")

    return latest.select(
        "county_name",
        F.col("l.full_date").alias("latest_date"),
        pop.alias("population"),
        *[F.col(f"l.{c}").alias(c) for c in cum],
        rate("cumulative_at_least_one_dose").alias("at_least_one_dose_rate"),
        rate("cumulative_fully_vaccinated").alias("fully_vaccinated_rate"),
        rate("cumulative_up_to_date_count").alias("up_to_date_rate"),
        rate("cumulative_total_doses").alias("doses_per_capita"),
    )


def vaccination_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Statewide doses per day with trailing 7/14/30 calendar-day averages over days present."""
    star = _star(spark, folder)
    trends = daily_trends(star.fact.join(star.dim_date, "date_key"))
    return Warehouse(spark, scratch_dir(spark, "vaccine-trends")).write("gold.vaccination_trends", trends)


def daily_trends(dated: DataFrame) -> DataFrame:
    """Doses per day and their trailing averages, from fact rows with their ``full_date``.

    The per-day totals have at most one row per calendar day, so the ordered
    range window over them is small whatever the size of the fact.
    """
    daily = dated.groupBy("full_date").agg(
        F.sum("total_doses").cast("bigint").alias("total_doses")
    )
    day = F.unix_date("full_date")

    def avg(n: int):
        return F.avg("total_doses").over(Window.orderBy(day).rangeBetween(-(n - 1), 0))

    return daily.select(
        "full_date", "total_doses", avg(7).alias("avg_7d"), avg(14).alias("avg_14d"), avg(30).alias("avg_30d")
    )


def top_counties_by_doses(spark: SparkSession, folder: str) -> DataFrame:
    """The ten counties with most doses in each calendar month (ties by name)."""
    rows = _fact_with_dims(_star(spark, folder))
    monthly = rows.groupBy("year", "month", "county_name").agg(F.sum("total_doses").cast("bigint").alias("doses"))
    w = Window.partitionBy("year", "month").orderBy(F.col("doses").desc(), F.col("county_name").asc())
    ranked = monthly.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= 10).select("year", "month", "rank", "county_name", "doses")


def approx_dose_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p90/p99 of daily doses per county (values taken from the data)."""
    star = _star(spark, folder)
    rows = star.fact.join(star.dim_county, "county_key")
    q = F.percentile_approx("total_doses", [0.5, 0.9, 0.99], 10000)
    agg = rows.groupBy("county_name").agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
    return agg.select(
        "county_name",
        F.col("days").cast("bigint").alias("days"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def county_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """County spellings that differ only by case or surrounding blanks."""
    star = _star(spark, folder, check=False)
    spelled = (
        star.silver.where(F.col("county").isNotNull())
        .withColumn("canonical", normalize_upper("county"))
        .where(F.col("canonical") != "")
        .groupBy("county", "canonical")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    multi = spelled.groupBy("canonical").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= 2)
    members = star.dim_county.select(F.col("county_name").alias("county"), F.lit(True).alias("__m"))
    out = spelled.join(multi, "canonical").join(members, "county", "left")
    return out.select(
        "county", "canonical", F.col("rows").cast("bigint"), F.coalesce("__m", F.lit(False)).alias("in_dimension")
    )


def county_population_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """County members whose population is 0, with the reason and their fact rows."""
    landed, population = _inputs(spark, folder)
    star = vx.build_star(spark, landed, population)
    gaps = star.dim_county.where(F.col("population") == 0)
    lookup = population.select(F.upper("county").alias("__up"), F.col("population").alias("__pop"))
    reasons = gaps.join(lookup, F.upper("county_name") == F.col("__up"), "left").select(
        "county_key",
        "county_name",
        F.when(F.col("__up").isNull(), "no_match").when(F.col("__pop").isNull(), "null_population").otherwise("zero").alias("reason"),
    )
    counts = star.fact.groupBy("county_key").agg(F.count(F.lit(1)).alias("fact_rows"))
    return reasons.join(counts, "county_key", "left").select(
        "county_name", "reason", F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows")
    )


def cumulative_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """County-days whose running total differs from the previous day's total plus the day's doses."""
    landed, _ = _inputs(spark, folder)
    s = vx.silver(vx.bronze_rows(landed)).where(
        F.col("county").isNotNull() & F.col("administered_date").isNotNull()
    ).select("county", "administered_date", "total_doses", "cumulative_total_doses")
    require_unique_keys(s, ["county", "administered_date"], "county-day in vaccination silver")
    prev = with_previous(
        s, ["county"], "administered_date", ["cumulative_total_doses"], F.year("administered_date")
    )
    expected = F.col("prev_cumulative_total_doses") + F.col("total_doses")
    return prev.where(F.col("prev_cumulative_total_doses").isNotNull() & (F.col("cumulative_total_doses") != expected)).select(
        "county",
        "administered_date",
        "total_doses",
        "cumulative_total_doses",
        expected.alias("expected"),
        (F.col("cumulative_total_doses") - expected).alias("gap"),
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Records that first landed more than seven days after the day they count."""
    landed, _ = _inputs(spark, folder)
    head = F.substring("ADMINISTERED_DATE", 1, 10)
    day = F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
    recs = landed.where(F.col("COUNTY").isNotNull()).withColumn("__day", day).where(F.col("__day").isNotNull())
    first = recs.groupBy("COUNTY", "ADMINISTERED_DATE", "__day").agg(F.min(instant("_ingestion_timestamp")).alias("first_landed"))
    lag = F.datediff(F.to_date("first_landed"), F.col("__day"))
    return first.where(lag > 7).select(
        F.col("COUNTY").alias("county"),
        F.col("ADMINISTERED_DATE").alias("administered_date"),
        F.col("__day").alias("day"),
        "first_landed",
        lag.cast("int").alias("lag_days"),
    )


def record_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose values changed between landed runs, with first and last daily doses."""
    landed, _ = _inputs(spark, folder)
    content = [c for c in vx.BRONZE_COLUMNS if c not in ("_ingestion_timestamp", "_batch_id")]
    keyed = landed.select(
        "COUNTY",
        "ADMINISTERED_DATE",
        F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000null")) for c in content]).alias("__h"),
        F.struct(*content).alias("__v"),
        "_batch_id",
        instant("_ingestion_timestamp").alias("__t"),
        integer_or_zero("TOTAL_DOSES").alias("__d"),
    )
    agg = keyed.groupBy("COUNTY", "ADMINISTERED_DATE").agg(
        F.count_distinct("_batch_id").alias("runs"),
        F.count_distinct("__v").alias("versions"),
        F.min(F.struct("__t", (-F.col("__d")).alias("nd"))).alias("__first"),
        F.max(F.struct("__t", "__d")).alias("__last"),
    )
    return agg.where(F.col("versions") > 1).select(
        F.col("COUNTY").alias("county"),
        F.col("ADMINISTERED_DATE").alias("administered_date"),
        F.col("runs").cast("bigint"),
        F.col("versions").cast("bigint"),
        (-F.col("__first.nd")).alias("first_total_doses"),
        F.col("__last.__d").alias("last_total_doses"),
    )


def vaccine_landing_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed run: rows, exact repeats, keyless rows, unreadable dates and counts."""
    landed, _ = _inputs(spark, folder)
    grouped = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    keyless = F.col("COUNTY").isNull() | (strip_unicode("COUNTY") == "")
    bad_date = local_timestamp_or_null("ADMINISTERED_DATE").isNull()
    bad_cells = sum((~is_integer_text(c)).cast("bigint") for c in vx.COUNT_COLUMNS)
    per_run = grouped.groupBy("_batch_id").agg(
        F.min(instant("_ingestion_timestamp")).alias("ingested_at"),
        F.sum(n).alias("rows"),
        F.count(F.lit(1)).alias("__distinct"),
        F.sum(F.when(keyless, n).otherwise(0)).alias("keyless_rows"),
        F.sum(F.when(bad_date, n).otherwise(0)).alias("bad_dates"),
        F.sum(bad_cells * n).alias("bad_counts"),
    )
    return per_run.select(
        F.col("_batch_id").alias("batch_id"),
        "ingested_at",
        F.col("rows").cast("bigint"),
        (F.col("rows") - F.col("__distinct")).cast("bigint").alias("repeated_rows"),
        F.col("keyless_rows").cast("bigint"),
        F.col("bad_dates").cast("bigint"),
        F.col("bad_counts").cast("bigint"),
    )


UPSERT_CUTOFF = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def vaccine_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the fact of runs landed from 2023 on into the fact of earlier runs.

    Both facts use dimensions built over all runs. The source's keys are
    checked before the write; the merged table is the target's next version.
    """
    landed, population = _inputs(spark, folder)
    cut = F.timestamp_seconds(F.lit(int(UPSERT_CUTOFF.timestamp())))
    t = instant("_ingestion_timestamp")
    dd = vx.dim_date_rows(spark)
    dc = vx.county_members(vx.silver(vx.bronze_rows(landed)), population)

    def fact_of(rows: DataFrame) -> DataFrame:
        return vx.fact_rows(vx.silver(vx.bronze_rows(rows)), dd, dc)

    wh = Warehouse(spark, scratch_dir(spark, "vaccine-upsert"))
    before = fact_of(landed.where(t < cut))
    require_unique_keys(before, vx.FACT_KEYS, "vaccination fact target")
    target = wh.write("gold.fact_vaccinations", before)
    source = fact_of(landed.where(t >= cut))
    require_unique_keys(source, vx.FACT_KEYS, "vaccination fact source")
    from lakeloom.operators.merge import merge_upsert

    return wh.write("gold.fact_vaccinations", merge_upsert(target, source, vx.FACT_KEYS))
