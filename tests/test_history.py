"""Versions, nowcasts and the load log on rows written by hand."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from lakeloom.plans import history as hi
from lakeloom.plans import respiratory as rx
from lakeloom.plans import vaccines as vx

LANDED = ["_id", *vx.BRONZE_COLUMNS]


def landing(spark, rows):
    """Made-up landed rows from (day of the run, county, date, doses); other values are missing."""
    out = []
    for i, (day, county, date, doses, *flag) in enumerate(rows):
        values = dict.fromkeys(LANDED) | {"_id": str(i), "COUNTY": county, "ADMINISTERED_DATE": date, "TOTAL_DOSES": doses}
        values |= {"_ingestion_timestamp": f"2022-01-{day:02d}T07:00:00+00:00", "_batch_id": f"run-{day:02d}", "CALIFORNIA_FLAG": flag[0] if flag else None}
        out.append(tuple(values[c] for c in LANDED))
    return spark.createDataFrame(out, ", ".join(f"`{c}` string" for c in LANDED))


def _day(d):
    return dt.datetime(2022, 1, d, 7)


def test_versions(spark):
    date = "2022-01-01T00:00:00"
    landed = landing(spark, [
        (2, "Alva", date, "5"), (2, "Alva", date, "5"), (3, "Alva", date, " 5 "), (4, "Alva", date, "7"), (6, "Alva", date, "5"),
        (3, None, None, "1"), (5, None, None, "1"), (4, "alva", date, "n/a"),
    ])
    rows = hi.record_versions(landed).select("county", "reported_date", "total_doses", "valid_from", "valid_to", "runs").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([
        ("Alva", date, 5, _day(2), _day(4), 2), ("Alva", date, 7, _day(4), _day(6), 1), ("Alva", date, 5, _day(6), None, 1),
        (None, None, 1, _day(3), None, 2), ("alva", date, 0, _day(4), None, 1),
    ], key=repr)


def test_current_versions_are_the_silver_rows(spark, sf0001):
    landed = spark.read.parquet(f"{sf0001}/vaccine_landings.parquet")
    current = hi.record_versions(landed).where("valid_to is null").select("county", "administered_date", *vx.MEASURES)
    silver = vx.silver(landed).select("county", "administered_date", *vx.MEASURES)
    assert current.exceptAll(silver).isEmpty() and silver.exceptAll(current).isEmpty()


def surveillance(spark, rows):
    """Made-up bronze rows from (day of the run in January, week ending, region, age group, COVID admissions)."""
    out = []
    for day, week, region, age, adm in rows:
        values = dict.fromkeys(rx.BRONZE_KEYS) | {"SEASON": "s", "AGE_GRP": age, "RPHO_REGION": region, "WEEKENDING": week, "COV_ADM": adm}
        out.append((*values.values(), f"2022-01-{day:02d}T06:00:00+00:00", "b"))
    return spark.createDataFrame(out, ", ".join(f"{c} string" for c in [*rx.BRONZE_KEYS, "_ingestion_timestamp", "_batch_id"]))


def test_nowcast(spark):
    """The first week grew from 10 to 15 to 30 admissions; later weeks are expected to grow alike."""
    bronze = surveillance(spark, [
        (1, "1/1/2022", "R", "0-4", "10"), (8, "1/1/2022", "R", "0-4", "12"), (8, "01/01/2022", "R", None, "3"), (15, "1/1/2022", "R", "0-4", "27"),
        (8, "1/8/2022", "R", "0-4", "10"), (15, "1/8/2022", "R", "0-4", "25"), (15, "1/15/2022", "R", "0-4", "4"),
        (15, "1/15/2022", "R", "All Ages", "400"), (15, None, "R", "0-4", "9"),
    ])
    found = hi.nowcast(hi.reported_by_delay(bronze), F.lit(dt.date(2022, 1, 15))).where("virus = 'cov'").orderBy("week_ending").collect()
    first, second = (15 + 25) / (10 + 10), 30 / 15  # growth in the first and in the second week after
    assert [(r.week_ending.day, r.reported) for r in found] == [(1, 30), (8, 25), (15, 4)]
    assert [r.nowcast for r in found] == [30, 25 * second, 4 * first * second]
    assert found[2].completeness == 4 / (4 * first * second)


def test_vaccine_load_log(spark):
    """A county counts from the run that makes it a member; its earlier rows are not added later."""
    landed = landing(spark, [
        (2, "Alva", "2022-01-01T00:00:00", "5"), (2, "Alva", "2022-01-01T00:00:00", "5"), (2, "Bree", "2022-01-01T00:00:00", "1", "Not in California"),
        (3, "Alva", "2022-01-01T00:00:00", "5"), (3, "Bree", "2022-01-02T00:00:00", "1"), (3, "Alva", "1999-01-02T00:00:00", "1"),
        (4, "Bree", "2022-01-01T00:00:00", "1", "Not in California"), (4, "Bree", "2022-01-02T00:00:00", "2"), (4, None, None, "2"),
    ])
    log = hi.vaccine_load_log(landed).orderBy("run_time").drop("dataset", "feed", "run_time").collect()
    assert [tuple(r) for r in log] == [("run-02", 3, 2, 1, 0), ("run-03", 3, 3, 1, 1), ("run-04", 3, 3, 1, 1)]


def pages(spark, runs, enveloped):
    """Made-up pages, one per run, from (day, feed, records)."""
    body = lambda records: json.dumps({"result": {"records": records}} if enveloped else records)
    rows = [(i, feed, f"run-{day}", _day(day), 0, body(records)) for i, (day, feed, records) in enumerate(runs)]
    return spark.createDataFrame(rows, "page_id long, feed string, batch_id string, fetched_at timestamp, page_offset long, body string")


def test_page_load_logs(spark):
    week = lambda w, region="R": {"SEASON": "s", "AGE_GRP": "0-4", "RPHO_REGION": region, "WEEKENDING": w}
    found = hi.respiratory_load_log(pages(spark, [(2, "f", [week("1/1/2022")] * 2), (9, "f", [week("1/1/2022"), week("1/8/2022"), week("1/8/2022", None)])], True))
    assert [tuple(r)[4:] for r in found.orderBy("run_time").collect()] == [(2, 1, 1, 0), (3, 3, 1, 1)]
    provider = {"npi": "1", "enrollment_id": "e", "revocation_effective_date": None}
    found = hi.provider_load_log(pages(spark, [(2, "f", [provider, provider]), (3, "f", []), (3, "g", [provider, {**provider, "npi": "2"}])], False))
    assert [tuple(r)[1:3] + tuple(r)[4:] for r in found.orderBy("run_time", "feed").collect()] == [
        ("f", "run-2", 2, 1, None, None), ("f", "run-3", 0, 0, None, None), ("g", "run-3", 2, 2, None, None),
    ]


def test_vintages_equal_silver_of_the_rows_known_by_then(spark, sf0001):
    landed = spark.read.parquet(f"{sf0001}/vaccine_landings.parquet")
    got = hi.dose_vintages(landed).collect()
    days = sorted({r["as_of"] for r in got})
    assert all((b.year - a.year) * 12 + b.month - a.month == 1 and b.day == 1 for a, b in zip(days, days[1:]))
    final = {r["month"]: r["doses"] for r in got if r["as_of"] == days[-1]}
    for day in (days[0], days[len(days) // 2], days[-1]):
        known = vx.silver(landed.where(F.col("_ingestion_timestamp").cast("timestamp") < F.lit(day).cast("timestamp")))
        want = known.where("administered_date is not null").groupBy(F.trunc("administered_date", "month").alias("m")).agg(F.count("*"), F.sum("total_doses"))
        assert sorted((r["month"], r["county_days"], r["doses"]) for r in got if r["as_of"] == day) == sorted(map(tuple, want.collect()))
    assert all(r["completeness"] == (r["doses"] / final[r["month"]] if final[r["month"]] else None) for r in got)


def test_vintage_keeps_what_later_runs_leave_out(spark):
    """A run at the very start of a month is known only a month later."""
    rows = landing(spark, [(1, "Alva", "2021-12-05T00:00:00", "5"), (2, "Bea", "2021-12-05T00:00:00", "n/a"), (3, "Alva", "2021-12-05T00:00:00", "8")])
    times = {1: "2022-01-31T23:59:59+00:00", 2: "2022-02-01T00:00:00+00:00", 3: "2022-04-02T00:00:00+00:00"}
    at = F.create_map(*[F.lit(x) for d, t in times.items() for x in (f"run-{d:02d}", t)])
    got = hi.dose_vintages(rows.withColumn("_ingestion_timestamp", F.element_at(at, F.col("_batch_id")))).orderBy("as_of").collect()
    december = dt.date(2021, 12, 1)
    want = [(2, 1, 5, 5 / 8), (3, 2, 5, 5 / 8), (4, 2, 5, 5 / 8), (5, 2, 8, 1.0)]
    assert [tuple(r) for r in got] == [(dt.date(2022, m, 1), december, *rest) for m, *rest in want]
