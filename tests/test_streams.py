"""Streaming refresh jobs: equal to applying each run in turn, and resumable after a stop."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeloom.functions.text import instant
from lakeloom.plans import providers as pv
from lakeloom.plans import respiratory as rx
from lakeloom.plans import vaccines as vx
from lakeloom.sources.pages import RUN, parsed_pages
from lakeloom.streaming import refresh as rf
from lakeloom.warehouse import Warehouse


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _runs_in_order(df, keys, time_col):
    order = df.groupBy(*keys).agg(F.min(time_col).alias("t")).orderBy(F.col("t").asc_nulls_first(), *keys)
    return [tuple(r[k] for k in keys) for r in order.collect()]


def _only(df, keys, runs):
    cond = None
    for run in runs:
        c = None
        for k, v in zip(keys, run):
            e = F.col(k).eqNullSafe(F.lit(v))
            c = e if c is None else c & e
        cond = c if cond is None else cond | c
    return df.where(cond)


def _land(df, folder, name):
    df.write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="lakeloom-stream-", dir="/tmp")


def test_vaccine_stream_equals_run_by_run_and_resumes(spark, sf0001, scratch):
    landed = spark.read.parquet(os.path.join(sf0001, "vaccine_landings.parquet"))
    population = spark.read.parquet(os.path.join(sf0001, "county_population.parquet"))
    runs = _runs_in_order(landed, ["_batch_id"], instant("_ingestion_timestamp"))[:12]
    seq_wh = Warehouse(spark, os.path.join(scratch, "sequential"))
    for run in runs:
        vx.refresh(seq_wh, _only(landed, ["_batch_id"], [run]), population)
    want = _rows(seq_wh.read("gold.fact_vaccinations"))

    landing = os.path.join(scratch, "landing")
    _land(population, landing, "county_population")
    _land(_only(landed, ["_batch_id"], runs[:5]), landing, "vaccine_landings")
    root = os.path.join(scratch, "stream")
    rf.refresh_vaccines(spark, landing, root)
    _land(_only(landed, ["_batch_id"], runs[5:]), landing, "vaccine_landings")
    wh = rf.refresh_vaccines(spark, landing, root)
    assert _rows(wh.read("gold.fact_vaccinations")) == want
    assert _rows(wh.read("gold.dim_county")) == _rows(seq_wh.read("gold.dim_county"))
    assert _rows(wh.read("silver.vaccines")) == _rows(seq_wh.read("silver.vaccines"))
    # Running again with nothing new changes nothing.
    again = rf.refresh_vaccines(spark, landing, root)
    assert _rows(again.read("gold.fact_vaccinations")) == want


def test_respiratory_stream_equals_run_by_run(spark, sf0001, scratch):
    pages = spark.read.parquet(os.path.join(sf0001, "respiratory_pages.parquet"))
    runs = _runs_in_order(pages, RUN, F.col("fetched_at"))[:10]
    seq_wh = Warehouse(spark, os.path.join(scratch, "sequential"))
    for run in runs:
        rx.refresh(seq_wh, _only(pages, RUN, [run]))
    landing = os.path.join(scratch, "landing")
    _land(_only(pages, RUN, runs[:4]), landing, "respiratory_pages")
    root = os.path.join(scratch, "stream")
    rf.refresh_respiratory(spark, landing, root)
    _land(_only(pages, RUN, runs[4:]), landing, "respiratory_pages")
    wh = rf.refresh_respiratory(spark, landing, root)
    for table in ("gold.fact_respiratory", "gold.dim_season", "gold.dim_region", "gold.dim_age_group", "silver.respiratory"):
        assert _rows(wh.read(table)) == _rows(seq_wh.read(table)), table


def test_provider_stream_keeps_last_run_with_records(spark, sf0001, scratch):
    pages = spark.read.parquet(os.path.join(sf0001, "provider_pages.parquet"))
    runs = _runs_in_order(pages, RUN, F.col("fetched_at"))
    seq_wh = Warehouse(spark, os.path.join(scratch, "sequential"))
    for run in runs:
        pv.refresh(seq_wh, _only(pages, RUN, [run]))
    landing = os.path.join(scratch, "landing")
    _land(pages, landing, "provider_pages")
    wh = rf.refresh_providers(spark, landing, os.path.join(scratch, "stream"))
    for table in ("gold.revoked_by_state", "gold.revoked_trends", "silver.providers"):
        assert _rows(wh.read(table)) == _rows(seq_wh.read(table)), table


def test_provider_stream_applies_every_run_and_stops_at_a_bad_one(spark, scratch):
    """Made-up extracts; the third has a record key that its first record lacks."""
    bodies = ['[{"npi": "1", "state": "CA"}]', '[{"npi": "2", "state": "NV"}]', '[{"npi": "3"}, {"npi": "4", "state": "CA"}]', '[{"npi": "5", "state": "OR"}]']
    rows = [(i, "revoked", f"b{i}", f"2024-01-0{i + 1} 00:00:00", 0, body) for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, feed string, batch_id string, fetched_at string, page_offset long, body string")
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "stream")
    _land(pages.withColumn("fetched_at", F.col("fetched_at").cast("timestamp")), landing, "provider_pages")
    with pytest.raises(Exception, match="record key absent"):
        rf.refresh_providers(spark, landing, root)
    wh = Warehouse(spark, os.path.join(root, "warehouse"))
    assert [r.state for r in wh.read("gold.revoked_by_state").collect()] == ["NV"]
    for table in ("bronze.providers", "silver.providers", "gold.revoked_trends", "gold.revoked_by_state"):
        assert len(wh._versions(table)) == 2, table
    assert _rows(spark.read.parquet(os.path.join(root, "runs", "applied"))) == [("revoked", "b0"), ("revoked", "b1")]


def test_provider_runs_share_their_jobs_and_leave_a_version_each(spark, scratch):
    """Made-up extracts; the second is empty and the third has no state."""
    bodies = ['[{"npi": "1", "state": "CA"}]', "[]", '[{"npi": "3", "state": null}]'] + ['[{"npi": "4", "state": "OR"}]'] * 9

    def apply(runs):
        rows = [("revoked", f"b{i}", 0, body, i) for i, body in enumerate(bodies[:runs])]
        pages = spark.createDataFrame(rows, "feed string, batch_id string, page_offset long, body string, _run_seq int")
        wh = Warehouse(spark, os.path.join(scratch, f"runs-{runs}"))
        spark.sparkContext.setJobGroup(wh.root, "provider runs")
        assert rf.apply_provider_runs(wh, parsed_pages(pages.withColumn("fetched_at", F.current_timestamp()), pv.FEED), runs) is None
        return wh, len(spark.sparkContext.statusTracker().getJobIdsForGroup(wh.root))

    (_, few), (wh, many) = apply(4), apply(12)
    assert many < 2 * few
    for table in ("bronze.providers", "silver.providers", "gold.revoked_trends", "gold.revoked_by_state"):
        assert len(wh._versions(table)) == 11, table
    states = [_rows(spark.read.parquet(f"{wh.root}/gold/revoked_by_state/v{v:08d}").select("state")) for v in (1, 2, 3)]
    assert states == [[("CA",)], [], [("OR",)]]
