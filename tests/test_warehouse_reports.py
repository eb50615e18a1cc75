"""Reports over both stars and the merge report, on rows written by hand."""

from __future__ import annotations

import datetime as dt

from lakeloom.plans import inventory as inv


def _day(text):
    return dt.date.fromisoformat(text)


def test_cost_changes(spark):
    """Project p: one resource leaves, one comes, one gets cheaper; project q has resources in the second scan only."""
    rows = [
        ("s1", "aws", "p", "gone", 0.1), ("s1", "aws", "p", "stays", 0.2), ("s1", "aws", "p", "stays", 0.1), ("s1", "aws", "p", "free", None),
        ("s2", "aws", "p", "stays", 0.2), ("s2", "aws", "p", "free", None), ("s2", "aws", "p", "new", 5.0), ("s2", "gcp", "q", "new", 1.0),
    ]
    resources = spark.createDataFrame(rows, "scan_id string, provider string, project string, resource_id string, monthly_cost double")
    at = lambda h: dt.datetime(2024, 1, 1, h)
    scans = spark.createDataFrame([("s2", at(2)), ("s1", at(1)), ("s3", at(3))], "scan_id string, first_at timestamp")
    assert sorted(map(tuple, inv.cost_changes(resources, scans).collect())) == [
        ("s2", "aws", "p", 0.4, 5.0, 0.1, -0.1, 5.2), ("s2", "gcp", "q", 0.0, 1.0, 0.0, 0.0, 1.0),
        ("s3", "aws", "p", 5.2, 0.0, 5.2, 0.0, 0.0), ("s3", "gcp", "q", 1.0, 0.0, 1.0, 0.0, 0.0),
    ]


def test_allocated_by_tag_group(spark):
    rows = [("s", "o", "p", {"b": "1", "a": "2"}, 0.1, True), ("s", "o", "p", {"a": "2", "b": "1"}, -0.1, True), ("s", "o", "p", {}, 3.0, True), ("s", "o", "p", {"c": "1"}, 9.0, False)]
    aws = spark.createDataFrame(rows, "scan_id string, org string, project string, tags map<string,string>, monthly_cost double, allocated boolean")
    found = inv.allocated_by_tag_group(aws).select("tag_group", "resources", "billed_cost").collect()
    assert sorted(map(tuple, found), key=repr) == [("a=2, b=1", 2, 0.0), (None, 1, 3.0)]
