"""Monthly facts: a merge changes the right rows and leaves the files of other months alone."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lakeloom.operators.merge import KeyViolation
from lakeloom.operators.monthly import merge_months, write_months
from lakeloom.session import scratch_dir

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))
SCHEMA = "k long, v long, x double, month date"
BEFORE = [(1, 10, 1.0, JAN), (2, None, None, JAN), (3, 30, None, FEB), (4, 40, float("nan"), FEB)]


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")}


def _rows(spark, path):
    return sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(path).select("k", "v", "month").collect())


def test_merge_rewrites_only_changed_months(spark):
    path = scratch_dir(spark, "test-months")
    write_months(spark.createDataFrame(BEFORE, SCHEMA), path)
    files = _files(path)
    # January gets equal rows only; February one change, to NULL, and one new row; March is new.
    source = spark.createDataFrame([(1, 10, 1.0, JAN), (2, None, None, JAN), (3, None, None, FEB), (5, 50, 0.0, FEB), (6, 60, 0.0, MAR)], SCHEMA)
    report = {r["month"]: tuple(r)[1:] for r in merge_months(path, source, ["k"]).collect()}
    assert report == {JAN: (2, 0, 0, 2, 2, False), FEB: (2, 1, 1, 1, 3, True), MAR: (0, 1, 0, 0, 1, True)}
    want = [(1, 10, JAN), (2, None, JAN), (3, None, FEB), (4, 40, FEB), (5, 50, FEB), (6, 60, MAR)]
    assert _rows(spark, path) == want
    after = _files(path)
    assert {f: t for f, t in files.items() if "2024-01" in f} == {f: t for f, t in after.items() if "2024-01" in f}

    again = merge_months(path, source, ["k"]).collect()
    assert not any(r["rewritten"] for r in again) and _files(path) == after
    merge_months(path, source.limit(0), ["k"])
    assert _files(path) == after


@pytest.mark.parametrize("bad", [[(1, 1, 1.0, JAN), (1, 2, 1.0, JAN)], [(None, 1, 1.0, JAN)]])
def test_bad_source_keys_leave_the_facts_as_they_were(spark, bad):
    path = scratch_dir(spark, "test-months")
    write_months(spark.createDataFrame(BEFORE, SCHEMA), path)
    files = _files(path)
    with pytest.raises(KeyViolation):
        merge_months(path, spark.createDataFrame(bad, SCHEMA), ["k"])
    assert _files(path) == files
