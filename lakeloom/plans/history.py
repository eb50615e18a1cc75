"""What was known when: versions of vaccination records, admissions still to be reported, and what each run changed.

The feeds send whole snapshots again and again, with late records and revised counts.
These jobs keep the runs apart. A record is first reduced to one row per run, so the
windows over a record hold as many rows as there are runs, however often runs repeat it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.text import US_DATE_LOOSE, date_or_null, instant, strip_unicode
from lakeloom.operators.merge import require_unique_keys
from lakeloom.plans import providers as pv
from lakeloom.plans import respiratory as rx
from lakeloom.plans import vaccines as vx
from lakeloom.session import materialize, scratch_dir
from lakeloom.sources.pages import RUN, land_records, parse_once, require_complete, run_records
from lakeloom.sources.tables import read_table
from lakeloom.warehouse import Warehouse

#: The age group that sums up all others.
SUBTOTAL = "All Ages"

# ---------------------------------------------------------------- vintages


def dose_vintages(landed: DataFrame) -> DataFrame:
    """Doses of each month as known at the start of every later month.

    A record is reduced to its last row per month of landing. Such a row counts from the next
    month's start on, until the record's next one takes its place, so it adds its doses at one
    start and takes back the former row's. Sums of these changes per start are few, whatever the
    history's length, and their running totals are the doses known at each start.
    """
    known = F.add_months(F.trunc(instant("_ingestion_timestamp"), "month"), 1)
    runs = landed.withColumn("as_of", known)
    key = F.col("ADMINISTERED_DATE").alias("reported_date")
    rows = vx.silver(runs.select("*", key), by=["as_of", "reported_date"]).where(F.col("administered_date").isNotNull())
    before = F.lag("total_doses").over(Window.partitionBy("county", "reported_date").orderBy("as_of"))
    changes = rows.select(
        "as_of", F.trunc("administered_date", "month").alias("month"),
        before.isNull().cast("int").alias("rows"), (F.col("total_doses") - F.coalesce(before, F.lit(0))).alias("doses"),
    ).groupBy("as_of", "month").agg(F.sum("rows").alias("rows"), F.sum("doses").alias("doses"))
    changes = materialize(changes, "dose-changes")
    last = runs.agg(F.max("as_of").alias("last"))
    starts = changes.groupBy("month").agg(F.min("as_of").alias("first")).crossJoin(last)  # one row
    days = starts.select("month", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("as_of"))
    month = Window.partitionBy("month")
    so_far = month.orderBy("as_of")
    totals = days.join(changes, ["as_of", "month"], "left").select(
        "as_of", "month",
        F.sum("rows").over(so_far).cast("bigint").alias("county_days"),
        F.coalesce(F.sum("doses").over(so_far), F.lit(0)).cast("bigint").alias("doses"),
    )
    final = F.max_by("doses", "as_of").over(month)
    return totals.withColumn("completeness", F.when(final != 0, F.col("doses") / final).cast("double"))


def dose_report_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """How far early reports of a month's doses fell short of the final count."""
    return dose_vintages(read_table(spark, folder, "vaccine_landings"))


# ---------------------------------------------------------------- versions


def record_versions(landed: DataFrame) -> DataFrame:
    """Every published version of each (COUNTY, ADMINISTERED_DATE) text with the time it was current.

    A run is all rows with one ingestion instant. A version starts with the first run
    that gives the record its values and ends with the next run that gives it others;
    ``valid_to`` is NULL while it is current. Runs without the record change nothing.
    """
    runs = landed.select(instant("_ingestion_timestamp").alias("run"), F.col("ADMINISTERED_DATE").alias("reported_date"), "*")
    rows = vx.silver(runs, by=["run", "reported_date"]).withColumn("values", F.struct(*vx.MEASURES))
    record = Window.partitionBy("county", "reported_date")
    in_order = record.orderBy("run")
    before = F.lag("values").over(in_order)
    numbered = rows.select(
        "*",
        (before.isNull() | (before != F.col("values"))).alias("starts"),
        F.row_number().over(in_order).alias("n"),
        F.count(F.lit(1)).over(record).alias("all_runs"),
    ).where("starts")
    return numbered.select(
        "county", "reported_date", "administered_date", *vx.MEASURES,
        F.col("run").alias("valid_from"),
        F.lead("run").over(in_order).alias("valid_to"),
        (F.coalesce(F.lead("n").over(in_order), F.col("all_runs") + 1) - F.col("n")).cast("bigint").alias("runs"),
    )


def vaccine_silver_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the versions of all vaccination records."""
    wh = Warehouse(spark, scratch_dir(spark, "vaccine-history"))
    return wh.write("silver.vaccines_history", record_versions(read_table(spark, folder, "vaccine_landings")))


# ---------------------------------------------------------------- nowcast


def _full_weeks(start: Column, end: Column) -> Column:
    return F.greatest(F.floor(F.datediff(end, start) / 7), F.lit(0)).cast("int")


def reported_by_delay(bronze: DataFrame) -> DataFrame:
    """By how much each further week of reporting changed a week's admissions.

    One row per ``week_ending``, ``virus`` and ``delay`` (full weeks from the week to the
    run) in which something landed; summed over delays up to d, ``added`` is what was
    known after d weeks.
    """
    week = date_or_null(strip_unicode("WEEKENDING"), US_DATE_LOOSE)
    delay = _full_weeks(week, F.to_date(instant("_ingestion_timestamp")))
    dated = bronze.where(~F.col("AGE_GRP").eqNullSafe(SUBTOTAL)).select("*", delay.alias("delay"), F.col("WEEKENDING").alias("week_text"))
    latest = rx.silver(dated, by=["delay", "week_text"]).where(F.col("week_ending").isNotNull())
    record = Window.partitionBy("season", "age_group", "rpho_region", "week_text").orderBy("delay")
    change = lambda v: (F.col(f"{v}_adm") - F.coalesce(F.lag(f"{v}_adm").over(record), F.lit(0))).alias(v)
    changes = latest.select("week_ending", "delay", *[change(v) for v in rx.VIRUSES])
    sums = changes.groupBy("week_ending", "delay").agg(*[F.sum(v).alias(v) for v in rx.VIRUSES])
    return sums.unpivot(["week_ending", "delay"], rx.VIRUSES, "virus", "added")


def nowcast(added: DataFrame, today: Column) -> DataFrame:
    """Admissions per week and virus with what reports still to come will add.

    ``added`` is :func:`reported_by_delay`, ``today`` the day of the latest run. From one
    delay to the next, all weeks that are old enough grew by a common factor; a younger
    week is multiplied by the factors that lie ahead of it.
    """
    weeks = added.select("week_ending", "virus").distinct().withColumn("age", _full_weeks(F.col("week_ending"), today))
    grid = weeks.select("*", F.explode(F.sequence(F.lit(0), "age")).alias("delay")).join(added, ["week_ending", "virus", "delay"], "left")
    so_far = Window.partitionBy("week_ending", "virus").orderBy("delay")
    known = grid.select("week_ending", "virus", "age", "delay", F.sum(F.coalesce("added", F.lit(0))).over(so_far).alias("known"))
    known = materialize(known.withColumn("next", F.lead("known").over(so_far)), "nowcast-triangle")
    growth = known.where("delay < age").groupBy("virus", "delay").agg(F.sum("known").alias("now"), F.sum("next").alias("then"))
    factor = F.when(F.col("now") == 0, 1.0).otherwise(F.col("then") / F.col("now"))
    factors = growth.groupBy("virus").agg(F.sort_array(F.collect_list(F.struct("delay", factor.alias("factor")))).alias("factors"))
    ahead = F.filter(F.coalesce("factors", F.array().cast("array<struct<delay:int,factor:double>>")), lambda f: f["delay"] >= F.col("age"))
    to_come = F.aggregate(ahead, F.lit(1.0), lambda product, f: product * f["factor"])
    last = known.where("delay = age").join(factors, "virus", "left")
    estimated = last.select("week_ending", "virus", F.col("known").cast("bigint").alias("reported"), (F.col("known") * to_come).alias("nowcast"))
    return estimated.withColumn("completeness", F.when(F.col("nowcast") != 0, F.col("reported") / F.col("nowcast")))


def respiratory_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """Statewide admissions per week and virus, corrected for late reports."""
    bronze = materialize(rx.bronze(read_table(spark, folder, "respiratory_pages")), "nowcast-bronze")
    latest = bronze.agg(F.max(instant("_ingestion_timestamp"))).first()[0]
    return nowcast(reported_by_delay(bronze), F.to_date(F.lit(latest)))


# ---------------------------------------------------------------- load log


def _with_counts(runs: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    """``runs`` with the number of rows that ``counts`` has for each (column ``seq``)."""
    found = counts.groupBy("seq").agg(F.count(F.lit(1)).alias(name))
    return runs.join(found, "seq", "left").withColumn(name, F.coalesce(name, F.lit(0)))


def _number_runs(runs: DataFrame) -> DataFrame:
    """``runs`` (``feed, batch_id, run_time, bronze_rows``) with their order as ``seq``; one row per run, so the window is small."""
    order = Window.orderBy(F.col("run_time").asc_nulls_first(), "feed", "batch_id")
    return materialize(runs.withColumn("seq", F.row_number().over(order)), "load-runs")


def _log(dataset: str, runs: DataFrame, silver: DataFrame, reaching: DataFrame | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """The log rows of one dataset from its numbered runs, cleaned rows and the rows that reach its fact.

    A fact key is inserted by the first run that has it and overwritten by all later ones.
    """
    log = _with_counts(runs, silver, "silver_rows")
    inserted = updated = F.lit(None).cast("bigint")
    if reaching is not None:
        require_unique_keys(reaching, ["seq", *keys], f"{dataset} fact source")
        log = _with_counts(log, reaching, "reached")
        log = _with_counts(log, reaching.groupBy(*keys).agg(F.min("seq").alias("seq")), "inserted")
        inserted, updated = F.col("inserted"), F.col("reached") - F.col("inserted")
    return log.select(
        F.lit(dataset).alias("dataset"), "feed", "batch_id", "run_time",
        F.col("bronze_rows").cast("bigint").alias("bronze_rows"), F.col("silver_rows").cast("bigint").alias("silver_rows"),
        inserted.cast("bigint").alias("fact_inserted"), updated.cast("bigint").alias("fact_updated"),
    )


def _in_calendar(day: Column) -> Column:
    return day.between(F.lit(vx.CALENDAR_START), F.lit(vx.CALENDAR_END))


def vaccine_load_log(landed: DataFrame) -> DataFrame:
    """What every vaccination run did. A county's rows reach the fact from the run on that makes it a member."""
    runs = landed.groupBy(F.col("_batch_id").alias("batch_id")).agg(
        F.min(instant("_ingestion_timestamp")).alias("run_time"), F.count(F.lit(1)).alias("bronze_rows")
    )
    runs = _number_runs(runs.withColumn("feed", F.lit(None).cast("string")))
    rows = vx.bronze_rows(landed).join(runs.select(F.col("batch_id").alias("_batch_id"), "seq"), "_batch_id")
    silver = materialize(vx.silver(rows, by=["seq"]).select("seq", "county", F.to_date("administered_date").alias("day"), "california_flag"), "load-vaccines")
    members = silver.where("california_flag and county != ''").groupBy("county").agg(F.min("seq").alias("since"))
    reaching = silver.where(_in_calendar(F.col("day"))).join(members, "county").where("seq >= since")
    return _log("vaccines", runs, silver, reaching, ("day", "county"))


def _page_runs(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Numbered runs of a page feed; ``records`` has a row per record with ``feed`` and ``batch_id``."""
    counts = records.groupBy(*RUN).agg(F.count(F.lit(1)).alias("bronze_rows"))
    runs = pages.groupBy(*RUN).agg(F.min("fetched_at").alias("run_time")).join(counts, RUN, "left")
    return _number_runs(runs.withColumn("bronze_rows", F.coalesce("bronze_rows", F.lit(0))))


def respiratory_load_log(pages: DataFrame) -> DataFrame:
    """What every respiratory run did; incomplete runs and runs without records fail first, as in the refresh."""
    pages = parse_once(pages, rx.FEED)
    require_complete(pages, rx.FEED, allow_empty=False)
    landed = materialize(land_records(pages, rx.FEED, keep=["feed"]), "load-respiratory")
    runs = _page_runs(pages, landed.select("feed", F.col("_batch_id").alias("batch_id")))
    rows = landed.join(runs.select("feed", F.col("batch_id").alias("_batch_id"), "seq"), ["feed", "_batch_id"]).drop("feed")
    keys = ("week_ending", "rpho_region", "age_group", "season")
    silver = materialize(rx.silver(rows, by=["seq"]).select("seq", *keys), "load-respiratory-silver")
    return _log("respiratory", runs, silver, silver.where(_in_calendar(F.col("week_ending"))).dropna(subset=list(keys)), keys)


def provider_load_log(pages: DataFrame) -> DataFrame:
    """What every revoked-provider run did; it has no fact. Runs without records are listed with none."""
    pages = parse_once(pages, pv.FEED)
    require_complete(pages, pv.FEED)
    record = F.transform_keys("record", lambda k, v: F.lower(k))
    keys = [F.try_element_at(record, F.lit(k)).alias(k) for k in pv.SILVER_KEYS]
    records = materialize(run_records(pages, pv.FEED).select(*RUN, *keys), "load-providers")
    runs = _page_runs(pages, records)
    return _log("providers", runs, records.distinct().join(runs.select(*RUN, "seq"), RUN))


def refresh_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Records loaded, rows cleaned and facts inserted and overwritten by every landed run, in run order."""
    return (
        vaccine_load_log(read_table(spark, folder, "vaccine_landings"))
        .unionByName(respiratory_load_log(read_table(spark, folder, "respiratory_pages")))
        .unionByName(provider_load_log(read_table(spark, folder, "provider_pages")))
    )
