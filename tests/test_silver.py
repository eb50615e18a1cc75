"""The three silver tables against rows written by hand; all landed values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from lakeloom.plans import providers as pv
from lakeloom.plans import respiratory as rx
from lakeloom.plans import vaccines as vx

FIRST, SECOND = "2024-01-01T00:00:00.000000+00:00", "2024-01-08T00:00:00.000000+00:00"


def _landed(spark, columns, rows):
    """Rows of text from dicts; columns that a row doesn't name are NULL."""
    values = [tuple(r.get(c) for c in columns) for r in rows]
    return spark.createDataFrame(values, ", ".join(f"`{c}` string" for c in columns))


def test_vaccine_silver(spark):
    day = "2023-05-06T00:00:00"
    rows = [
        {"COUNTY": "Alva", "ADMINISTERED_DATE": day, "TOTAL_DOSES": "1", "_ingestion_timestamp": FIRST},
        {"COUNTY": "Alva", "ADMINISTERED_DATE": day, "TOTAL_DOSES": " +12 ", "FULLY_VACCINATED": "3.0", "_ingestion_timestamp": SECOND},
        # Equally late: the row that is greater as text stays.
        {"COUNTY": "alva", "ADMINISTERED_DATE": day, "TOTAL_DOSES": "9", "_ingestion_timestamp": SECOND},
        {"COUNTY": "alva", "ADMINISTERED_DATE": day, "TOTAL_DOSES": "10", "_ingestion_timestamp": SECOND},
        {"COUNTY": None, "ADMINISTERED_DATE": "2023-05-06", "TOTAL_DOSES": "x", "CALIFORNIA_FLAG": " not in California\t", "_ingestion_timestamp": FIRST},
    ]
    silver = vx.silver(_landed(spark, vx.BRONZE_COLUMNS, rows))
    got = silver.select("county", "administered_date", "total_doses", "fully_vaccinated", "california_flag").collect()
    at = dt.datetime(2023, 5, 6)
    assert sorted(map(tuple, got), key=repr) == sorted(
        [("Alva", at, 12, 0, True), ("alva", at, 9, 0, True), (None, None, 0, 0, False)], key=repr
    )


def test_respiratory_silver(spark):
    key = {"SEASON": "2023-2024", "AGE_GRP": "65+", "RPHO_REGION": "North", "WEEKENDING": " 1/6/2024 "}
    rows = [
        {**key, "COV_ADM": "5", "_ingestion_timestamp": FIRST},
        {**key, "COV_ADM": "7", "COV_TP": "1.5e1", "COV_TP_LEVEL": None, "MMWR_WEEK": "one", "POP": "n/a", "_ingestion_timestamp": SECOND},
        {**key, "WEEKENDING": None, "FLU_ADM_RATE": ".5", "MMWR_WEEK": "52", "_ingestion_timestamp": FIRST},
    ]
    silver = rx.silver(_landed(spark, [*rx.BRONZE_KEYS, "_ingestion_timestamp", "_batch_id"], rows))
    got = silver.select("week_ending", "cov_adm", "cov_tp", "cov_tp_level", "mmwr_week", "population", "flu_adm_rate").collect()
    want = [(dt.date(2024, 1, 6), 7, 15.0, "", None, 0, 0.0), (None, 0, 0.0, "", 52, 0, 0.5)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_provider_silver(spark):
    key = {"npi": "1", "enrollment_id": "E", "revocation_effective_date": "2023-02-01"}
    rows = [
        {**key, "state": "nv", "_ingestion_timestamp": FIRST},
        {**key, "state": "　ca ", "reenrollment_bar_end": "2025-02-30", "_ingestion_timestamp": SECOND},
        # The same day in another spelling is another record.
        {**key, "revocation_effective_date": " 02/01/2023", "state": " ", "reenrollment_bar_end": "2025-02-28", "_ingestion_timestamp": FIRST},
        {"npi": None, "revocation_effective_date": "2023-2-1", "_ingestion_timestamp": FIRST},
        {"npi": None, "revocation_effective_date": "2023-2-1", "_ingestion_timestamp": FIRST},
    ]
    silver = pv.silver(_landed(spark, [*pv.RECORD_KEYS, "_ingestion_timestamp", "_batch_id"], rows))
    got = silver.select("npi", "state", "revocation_date", "reenrollment_bar_end").collect()
    day = dt.date(2023, 2, 1)
    want = [("1", "CA", day, None), ("1", None, day, dt.date(2025, 2, 28)), (None, None, None, None)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
