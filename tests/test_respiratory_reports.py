"""Respiratory reports on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeloom.plans import respiratory_reports as rr

WEEK = dt.date(2024, 1, 6)
SCHEMA = "season string, rpho_region string, age_group string, week_ending date, population long, cov_adm long, flu_adm long, rsv_adm long"


def test_age_adjusted_rates_take_out_the_age_structure(spark):
    """Both regions have the same rate per age group, but the Old region has more old residents."""
    rows = [
        ("S", "Young", "0-64", WEEK, 900, 9, 0, 0), ("S", "Young", "65+", WEEK, 100, 10, 0, 0),
        ("S", "Old", "0-64", WEEK, 100, 1, 0, 0), ("S", "Old", "65+", WEEK, 900, 90, 0, 0),
        # Left out: subtotal, no residents, missing keys.
        ("S", "Old", "All Ages", WEEK, 1000, 500, 0, 0), ("S", "Old", "65+", WEEK, 0, 500, 0, 0),
        ("S", "Old", None, WEEK, 100, 500, 0, 0), (None, "Old", "65+", WEEK, 100, 500, 0, 0), ("S", None, "65+", WEEK, 100, 500, 0, 0),
        ("S", "Old", "65+", None, 100, 500, 0, 0), ("S", "Old", "65+", WEEK, None, 500, 0, 0),
        # A region without the young group is judged by the other alone.
        ("S", "Part", "65+", WEEK, 1000, 200, 0, 0),
    ]
    got = {(r["rpho_region"], r["virus"]): tuple(r)[3:] for r in rr.age_adjusted_rates(spark.createDataFrame(rows, SCHEMA)).collect()}
    weights = (1000, 2000)  # residents of each age group in all regions
    adjusted = (weights[0] * 1000 + weights[1] * 10_000) / sum(weights)
    assert len(got) == 9
    assert got["Young", "cov"] == (19, pytest.approx(1900), pytest.approx(adjusted))
    assert got["Old", "cov"] == (91, pytest.approx(9100), pytest.approx(adjusted))
    assert got["Part", "cov"] == (200, pytest.approx(20_000), pytest.approx(20_000))
    assert got["Old", "flu"] == (0, 0.0, 0.0)
