"""Billing jobs against their reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from lakeloom.plans import billing as bl
from lakeloom.plans import inventory_reports as ir


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW billing_exports AS SELECT * FROM read_parquet('{os.path.join(folder, 'billing_exports.parquet')}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(sorted(a, key=repr), sorted(b, key=repr)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-12, abs_tol=1e-12)
            else:
                assert u == v


@pytest.mark.parametrize(
    "query,sql",
    [(ir.billing_line_items, bl.LINE_ITEMS_SQL), (ir.service_costs_30d, bl.SERVICE_COSTS_SQL), (ir.service_cost_trend, bl.SERVICE_TREND_SQL)],
)
def test_matches_reference_sql(spark, sf001, query, sql):
    got = [tuple(r) for r in query(spark, sf001).collect()]
    _same(got, _duck(sf001, sql))


def test_amounts_beyond_exact_decimals_count(spark):
    """Made-up bills: one amount is too large for the exact type, small ones still add up exactly."""
    groups = ", ".join(
        f"named_struct('Keys', array('{s}'), 'Metrics', named_struct('BlendedCost', named_struct('Amount', '{a}', 'Unit', 'USD')))"
        for s, a in [("big", "1e20"), ("big", "5"), ("small", "0.1"), ("small", "0.2"), ("none", "x")]
    )
    period = f"named_struct('TimePeriod', named_struct('Start', '2024-01-01', 'End', '2024-02-01'), 'Groups', array({groups}), 'Estimated', false)"
    exports = spark.sql(f"select 1L export_id, 'a' account_id, timestamp'2024-01-10' exported_at, date'2024-01-10' as_of, array({period}) results")
    assert {r.service: r.amount for r in bl.service_costs(exports).collect()} == {"big": 1e20 + 5, "small": 0.3}
    assert [r.amount for r in bl.line_items(exports).orderBy("group_index").collect()] == [1e20, 5.0, 0.1, 0.2, None]
