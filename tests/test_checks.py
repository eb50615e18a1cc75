"""Post-load checks agree with each other and with a plain-Python paging model."""

from __future__ import annotations

import json
import os
from collections import defaultdict

from lakeloom.functions.text import integer_or_null
from lakeloom.plans import checks as ck


def test_post_load_checks_agree(spark, sf0001):
    wh = ck.refreshed_warehouse(spark, sf0001)
    counts = {r["table_name"]: r["row_count"] for r in ck.row_counts(wh).collect()}
    assert set(counts) == set(ck.WAREHOUSE_TABLES)
    assert counts["gold.dim_date"] == 4018
    gold = ck.gold_checks(wh).collect()
    assert len(gold) == 5 * 3 + 2 * 3
    assert all(r["violations"] == 0 for r in gold)
    lost = defaultdict(int)
    for r in ck.join_loss(wh).collect():
        lost[r["dataset"]] += r["rows"]
    assert counts["silver.vaccines"] - counts["gold.fact_vaccinations"] == lost["vaccines"]
    assert counts["silver.respiratory"] - counts["gold.fact_respiratory"] == lost["respiratory"]


def _model_sequence(pages, size, enveloped):
    runs = defaultdict(list)
    for p in pages:
        runs[(p["feed"], p["batch_id"])].append(p)
    out = {}
    for key, ps in runs.items():
        ps.sort(key=lambda p: p["page_offset"])
        ok, total = True, 0
        for i, p in enumerate(ps):
            try:
                body = json.loads(p["body"])
                recs = body["result"]["records"] if enveloped else body
                assert isinstance(recs, list)
            except (ValueError, KeyError, TypeError, AssertionError):
                recs, ok = [], False
            total += len(recs)
            last = i == len(ps) - 1
            ok &= p["page_offset"] == i * size and (len(recs) < size if last else len(recs) == size)
        out[key] = (len(ps), total, ok)
    return out


def test_page_sequence_matches_model(spark, sf0001):
    got = {(r["source"], r["feed"], r["batch_id"]): (r["pages"], r["records"], r["complete"])
           for r in ck.page_sequence_check(spark, sf0001).collect()}
    for feed in ck.PAGE_FEEDS:
        pages = [r.asDict() for r in spark.read.parquet(os.path.join(sf0001, f"{feed.source}.parquet")).collect()]
        want = _model_sequence(pages, feed.page_size, feed.enveloped)
        assert {k[1:]: v for k, v in got.items() if k[0] == feed.source} == want


def test_lost_values_are_those_that_silver_shows_as_zero(spark):
    """Landed counts made up for the test: readable, blank and unreadable ones."""
    values = [("0",), (" 7 ",), (None,), ("  ",), ("12.0",), ("12.0",), ("suppressed",), (" suppressed",)]
    latest = spark.createDataFrame(values, "DOSES string")
    lost = ck.lost_values(latest, "d", {"doses": ("DOSES", integer_or_null("DOSES"))}).collect()
    assert sorted(map(tuple, lost)) == [("d", "doses", " suppressed", 1), ("d", "doses", "12.0", 2), ("d", "doses", "suppressed", 1)]
