"""Vaccination jobs over the sf0.01 tables: they run and keep their grain."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeloom.plans import vaccine_reports as vr


def test_monthly_county_doses_grain(spark, sf001):
    df = vr.monthly_county_doses(spark, sf001)
    assert df.columns == ["county_name", "year", "month", "doses", "days", "doses_per_resident"]
    assert df.count() == df.select("county_name", "year", "month").distinct().count()


def test_fact_keys_unique(spark, sf001):
    fact = vr.vaccine_refresh(spark, sf001)
    assert fact.count() == fact.select("date_key", "county_key").distinct().count()
    assert fact.where(F.col("date_key").isNull() | F.col("county_key").isNull()).isEmpty()
