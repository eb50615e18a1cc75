"""The scheduled refresh jobs as restartable streams over the landing folders.

Each job reads its landed table as a file stream, applies every run that is
available, oldest first, to the warehouse below ``root`` and stops. Run again
with the same ``root`` after more runs have landed (or after a failure), it
continues after the last applied run.

Landing feeds deliver many small runs. Applying them one at a time would cost
a dozen Spark jobs per run, so the ready runs of a micro-batch are applied as
one plan with the same outcome: bronze and silver end as the last run's, the
dimensions gain every run's members, and each fact key takes the row of the
latest run that holds it (a row reaches the fact only if its county was a
dimension member by its own run). Provider runs are whole extracts that replace
every table: the tables of all ready runs are computed together, and each run
still leaves its own version of every table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.text import instant
from lakeloom.operators.dedup import latest_per_key
from lakeloom.operators.merge import merge_changed, merge_insert_only, merge_upsert, require_unique_keys
from lakeloom.plans import providers as pv
from lakeloom.plans import respiratory as rx
from lakeloom.plans import vaccines as vx
from lakeloom.session import scratch_dir
from lakeloom.sources.pages import RUN, PageFeed, land_records, pages_with_new_keys, parsed_pages, sequence_check
from lakeloom.sources.tables import read_table
from lakeloom.streaming.runs import SEQ, RunFeed, RunLedger, apply_runs_stream, stream_table
from lakeloom.warehouse import Warehouse


def _first(df: DataFrame) -> int | None:
    """Smallest run number of ``df`` (None when empty)."""
    v = df.agg(F.min(SEQ)).first()[0]
    return None if v is None else int(v)


def _earliest(*seqs: int | None) -> int | None:
    found = [s for s in seqs if s is not None]
    return min(found) if found else None


def _in_calendar(day: Column) -> Column:
    return day.between(F.lit(vx.CALENDAR_START), F.lit(vx.CALENDAR_END))


def _page_status(feed: PageFeed):
    """Per run number: pages complete (all present, gap-free)."""

    def ready(rows: DataFrame) -> dict[int, bool]:
        seq = rows.select(*RUN, SEQ).distinct()
        status = sequence_check(rows.drop(SEQ), feed).join(seq, RUN)
        return {int(r[SEQ]): bool(r["complete"]) for r in status.select(SEQ, "complete").collect()}

    return ready


# ---------------------------------------------------------------- vaccinations


def apply_vaccine_runs(wh: Warehouse, population: DataFrame, rows: DataFrame, runs: int) -> int | None:
    """Apply vaccination runs ``0 … runs-1`` (landed rows numbered in ``_run_seq``) as one step."""
    vx.create_gold_tables(wh)
    bronze = rows.select(*[F.col(c).cast("string").alias(c) for c in vx.BRONZE_COLUMNS], SEQ)
    s = wh.write("stage.vaccine_runs", vx.silver(bronze, by=[SEQ]))
    eligible = s.where(F.col("california_flag") & F.col("county").isNotNull() & (F.col("county") != ""))
    since = (
        wh.read("gold.dim_county").select("county_name", F.lit(-1).alias("since"))
        .unionByName(eligible.groupBy(F.col("county").alias("county_name")).agg(F.min(SEQ).alias("since")))
        .groupBy("county_name").agg(F.min("since").alias("since"))
    )
    day = F.to_date("administered_date")
    reaching = (
        s.where(_in_calendar(day))
        .join(since, F.col("county") == F.col("county_name"))
        .where(F.col("since") <= F.col(SEQ))
        .drop("county_name", "since")
        .withColumn("__day", day)
    )
    repeated = reaching.groupBy(SEQ, "__day", "county").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    failing = _first(repeated)
    done = runs if failing is None else failing
    if done == 0:
        return failing
    last = done - 1
    wh.write("bronze.vaccines", bronze.where(F.col(SEQ) == last).drop(SEQ))
    wh.write("silver.vaccines", s.where(F.col(SEQ) == last).drop(SEQ))
    kept = s.where(F.col(SEQ) < done)
    dim_date_next = merge_insert_only(wh.read("gold.dim_date"), vx.dim_date_rows(wh.spark), ["full_date"])
    dim_county_next = merge_changed(wh.read("gold.dim_county"), vx.county_members(kept, population), "county_name", "population")
    latest = latest_per_key(reaching.where(F.col(SEQ) < done), ["__day", "county"], F.col(SEQ))
    dd = wh.write("gold.dim_date", dim_date_next)
    dc = wh.write("gold.dim_county", dim_county_next)
    source = vx.fact_rows(latest.drop("__day", SEQ), dd, dc)
    require_unique_keys(source, vx.FACT_KEYS, "vaccination fact source")
    wh.write("gold.fact_vaccinations", merge_upsert(wh.read("gold.fact_vaccinations"), source, vx.FACT_KEYS))
    return failing


def refresh_vaccines(spark: SparkSession, folder: str, root: str) -> Warehouse:
    """Apply every landed vaccination run (by ``_batch_id``, in ``_ingestion_timestamp`` order)."""
    population = read_table(spark, folder, "county_population")
    schema = read_table(spark, folder, "vaccine_landings").schema
    wh = Warehouse(spark, f"{root}/warehouse")
    feed = RunFeed(
        ["_batch_id"],
        instant("_ingestion_timestamp"),
        lambda rows, runs: apply_vaccine_runs(wh, population, rows, runs),
        lambda rows: vx.refresh(wh, rows, population),
    )
    apply_runs_stream(
        stream_table(spark, folder, "vaccine_landings", schema), RunLedger(spark, f"{root}/runs", feed), f"{root}/checkpoint"
    )
    vx.create_gold_tables(wh)
    return wh


# ---------------------------------------------------------------- respiratory


def apply_respiratory_runs(wh: Warehouse, pages: DataFrame, runs: int) -> int | None:
    """Apply complete respiratory page runs ``0 … runs-1`` as one step."""
    rx.create_gold_tables(wh)
    empty = _first(pages.groupBy(SEQ).agg(F.sum("n").alias("records")).where(F.col("records") == 0))
    # Landing stops at a run with a record key that its first record lacks, so such runs are kept out.
    drifted = _first(pages_with_new_keys(pages, rx.FEED))
    sound = pages if drifted is None else pages.where(F.col(SEQ) < drifted)
    b = wh.write("stage.respiratory_bronze_runs", land_records(sound, rx.FEED, keep=[SEQ]))
    s = wh.write("stage.respiratory_runs", rx.silver(b, by=[SEQ], strict=False))
    malformed = _first(s.where(F.col("_malformed_date")))
    keys = ["week_ending", "season", "rpho_region", "age_group"]
    reaching = s.where(
        _in_calendar(F.col("week_ending")) & F.col("season").isNotNull() & F.col("rpho_region").isNotNull()
        & F.col("age_group").isNotNull()
    )
    repeated = _first(reaching.groupBy(SEQ, *keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    failing = _earliest(empty, drifted, malformed, repeated)
    done = runs if failing is None else failing
    if done == 0:
        return failing
    last = done - 1
    wh.write("bronze.respiratory", b.where(F.col(SEQ) == last).drop(SEQ))
    wh.write("silver.respiratory", s.where(F.col(SEQ) == last).drop(SEQ, "_malformed_date"))
    kept = s.where(F.col(SEQ) < done).drop("_malformed_date")
    dd = wh.write("gold.dim_date", merge_insert_only(wh.read("gold.dim_date"), vx.dim_date_rows(wh.spark), ["full_date"]))
    dims = {
        t: wh.write(t, merge_insert_only(wh.read(t), new, [rx.DIMENSIONS[t][1]]))
        for t, new in rx.dimension_rows(kept).items()
    }
    latest = latest_per_key(reaching.where(F.col(SEQ) < done).drop("_malformed_date"), keys, F.col(SEQ))
    source = rx.fact_rows(latest.drop(SEQ), dd, dims)
    require_unique_keys(source, rx.FACT_KEYS, "respiratory fact source")
    wh.write("gold.fact_respiratory", merge_upsert(wh.read("gold.fact_respiratory"), source, rx.FACT_KEYS))
    return failing


def refresh_respiratory(spark: SparkSession, folder: str, root: str) -> Warehouse:
    """Apply every complete landed respiratory page run, ordered by first fetch, then feed."""
    schema = read_table(spark, folder, "respiratory_pages").schema
    wh = Warehouse(spark, f"{root}/warehouse")
    feed = RunFeed(
        RUN,
        F.col("fetched_at"),
        lambda rows, runs: apply_respiratory_runs(wh, rows, runs),
        lambda rows: rx.refresh(wh, rows),
        _page_status(rx.FEED),
        lambda rows: parsed_pages(rows, rx.FEED),
    )
    apply_runs_stream(
        stream_table(spark, folder, "respiratory_pages", schema), RunLedger(spark, f"{root}/runs", feed), f"{root}/checkpoint"
    )
    rx.create_gold_tables(wh)
    return wh


# ---------------------------------------------------------------- revoked providers


def apply_provider_runs(wh: Warehouse, pages: DataFrame, runs: int) -> int | None:
    """Apply complete provider page runs ``0 … runs-1`` as one step; each run with records replaces every table."""
    # Landing stops at a run with a record key that its first record lacks.
    failing = _first(pages_with_new_keys(pages, pv.FEED))
    sound = pages.where(F.col(SEQ) < (runs if failing is None else failing))
    counts = sound.groupBy(SEQ).agg(F.sum("n").alias("records")).where(F.col("records") > 0)
    filled = [int(r[SEQ]) for r in counts.orderBy(SEQ).collect()]
    if not filled:
        return failing
    b = wh.write("stage.provider_bronze_runs", land_records(sound, pv.FEED, keep=[SEQ]))
    s = wh.write("stage.provider_runs", pv.silver(b, by=[SEQ]))
    wh.write_versions("bronze.providers", b, SEQ, filled)
    wh.write_versions("silver.providers", s, SEQ, filled)
    wh.write_versions("gold.revoked_trends", pv.trends(s, by=[SEQ]), SEQ, filled)
    wh.write_versions("gold.revoked_by_state", pv.by_state(s, by=[SEQ]), SEQ, filled)
    return failing


def refresh_providers(spark: SparkSession, folder: str, root: str) -> Warehouse:
    """Apply every complete landed revoked-provider run; runs without records change nothing."""
    schema = read_table(spark, folder, "provider_pages").schema
    wh = Warehouse(spark, f"{root}/warehouse")
    feed = RunFeed(
        RUN,
        F.col("fetched_at"),
        lambda rows, runs: apply_provider_runs(wh, rows, runs),
        lambda rows: pv.refresh(wh, rows),
        _page_status(pv.FEED),
        lambda rows: parsed_pages(rows, pv.FEED),
    )
    apply_runs_stream(
        stream_table(spark, folder, "provider_pages", schema), RunLedger(spark, f"{root}/runs", feed), f"{root}/checkpoint"
    )
    wh.create_if_absent("gold.revoked_by_state", pv.BY_STATE_SCHEMA)
    return wh


def vaccine_refresh_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The vaccination fact after streaming every landed run into a new warehouse."""
    return refresh_vaccines(spark, folder, scratch_dir(spark, "vaccine-stream")).read("gold.fact_vaccinations")


def respiratory_refresh_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The respiratory fact after streaming every landed page run into a new warehouse."""
    return refresh_respiratory(spark, folder, scratch_dir(spark, "respiratory-stream")).read("gold.fact_respiratory")


def provider_refresh_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The by-state mart after streaming every landed revoked-provider run."""
    return refresh_providers(spark, folder, scratch_dir(spark, "provider-stream")).read("gold.revoked_by_state")
