"""Page landing, listings and dimension merges on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from lakeloom.plans import providers as pv
from lakeloom.plans import respiratory as rx
from lakeloom.plans import vaccines as vx
from lakeloom.session import scratch_dir
from lakeloom.sources.pages import PageFeed, land_records, sequence_check
from lakeloom.warehouse import Warehouse

PAGE = "page_id long, feed string, batch_id string, fetched_at timestamp, page_offset long, body string"


def _pages(spark, bodies):
    """One run, named by its position, per body."""
    at = dt.datetime(2024, 1, 2, 3)
    return spark.createDataFrame([(i, "f", f"run{i}", at, 0, b) for i, b in enumerate(bodies)], PAGE)


def _envelope(*records):
    return json.dumps({"result": {"records": records}})


def test_only_whole_json_bodies_are_read(spark):
    bodies = ['[{"a":"x"}]', '[{"a":"x"}] tail', "[{'a':'x'}]", '[{"a":"x"}],[{"a":"y"}]', "[]", "", None]
    rows = sequence_check(_pages(spark, bodies), PageFeed("pages", 10, False, ["a"])).orderBy("batch_id").collect()
    assert [(r["records"], r["complete"]) for r in rows] == [(1, True), *[(0, False)] * 3, (0, True), *[(0, False)] * 2]


def test_run_without_records_stops_the_respiratory_job_before_bronze(spark):
    wh = Warehouse(spark, scratch_dir(spark, "test-empty-run"))
    with pytest.raises(ValueError, match="in 1 .* runs, the first .*run1"):
        rx.refresh(wh, _pages(spark, [_envelope({"SEASON": "2023-24"}), _envelope()]))
    assert not wh.exists("bronze.respiratory")


def test_provider_bronze_stays_when_no_run_has_records(spark):
    wh = Warehouse(spark, scratch_dir(spark, "test-providers"))
    assert [r["npi"] for r in pv.load_bronze(wh, _pages(spark, ['[{"npi":" 1 "}]', "[]"])).collect()] == [" 1 "]
    assert pv.load_bronze(wh, _pages(spark, ["[]"])).count() == 0
    assert wh.read("bronze.providers").count() == 1


def test_region_merge_keeps_members_and_adds_new_ones(spark):
    wh = Warehouse(spark, scratch_dir(spark, "test-regions"))
    rx.create_dimension(wh, "gold.dim_region")
    wh.write("gold.dim_region", spark.createDataFrame([(7, "North")], "region_key long, rpho_region string"))
    silver = spark.createDataFrame([("North",), ("South",), ("South",), (None,)], "rpho_region string")
    merged = {r["rpho_region"]: r["region_key"] for r in rx.merge_dimension(wh, "gold.dim_region", silver).collect()}
    assert set(merged) == {"North", "South"} and merged["North"] == 7


def test_county_merge_updates_only_changed_populations(spark):
    wh = Warehouse(spark, scratch_dir(spark, "test-counties"))
    before = [(1, "Changed", 10), (2, "Unknown", None), (3, "Gone", 30)]
    wh.write("gold.dim_county", spark.createDataFrame(before, vx.DIM_COUNTY_SCHEMA))
    silver = spark.createDataFrame([("Changed", True), ("Unknown", True), ("New", True), ("Outside", False)], "county string, california_flag boolean")
    population = spark.createDataFrame([("changed", 11), ("unknown", 20), ("new", 40)], "county string, population long")
    merged = {r["county_name"]: (r["county_key"], r["population"]) for r in vx.merge_counties(wh, silver, population).collect()}
    assert merged.pop("New")[1] == 40
    assert merged == {"Changed": (1, 11), "Unknown": (2, None), "Gone": (3, 30)}


def test_text_after_a_value_is_not_json(spark):
    """Also where it closes the brackets or braces that a parser may have put around the value."""
    bodies = ['[{"a":"x"}]] tail', '[{"a":"x"}]} tail', '[{"a":"x"}],"end":"1"} tail', ' [{"a":"x"}] ']
    rows = sequence_check(_pages(spark, bodies), PageFeed("pages", 10, False, ["a"])).orderBy("batch_id").collect()
    assert [(r["records"], r["complete"]) for r in rows] == [(0, False)] * 3 + [(1, True)]


def test_numbers_keep_their_spelling(spark):
    """Records made up for the test, with numbers inside strings and nested values."""
    body = '[{"npi": 1.50, "state": "a \\"1.50\\", 2.0 ", "legal_name": -1e3, "first_name": true, "last_name": {"x": [1.0, "2.0"]}, "enrollment_id": null}]'
    row = pv.bronze(_pages(spark, [body])).first()
    assert (row["npi"], row["state"], row["legal_name"]) == ("1.50", 'a "1.50", 2.0 ', "-1e3")
    assert (row["first_name"], row["last_name"], row["enrollment_id"]) == ("true", '{"x":[1.0,"2.0"]}', None)


def test_keys_follow_the_first_record_of_the_run(spark):
    """The first record is that of the first page with records; a later one may lack keys but bring no new ones."""
    feed = PageFeed("pages", 1, False, ["a", "b"])
    at = dt.datetime(2024, 1, 2, 3)
    late = at + dt.timedelta(hours=1)
    pages = [(2, "f", "r", at, 1, '[{"A": "2"}]'), (1, "f", "r", late, 0, '[{"a": "1", "b": 7}]'), (3, "f", "r", late, 2, "[]")]
    landed = land_records(spark.createDataFrame(pages, PAGE), feed).orderBy("a").collect()
    assert [tuple(r) for r in landed] == [(a, b, "2024-01-02T03:00:00.000000+00:00", "r") for a, b in (("1", "7"), ("2", None))]
    with pytest.raises(Exception, match="absent from its run's first record: C"):
        land_records(spark.createDataFrame([*pages, (4, "f", "r", at, 3, '[{"c": null}]')], PAGE), feed).collect()
