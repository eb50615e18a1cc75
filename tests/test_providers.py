"""Revoked-provider jobs: connected components against a union-find, and report invariants."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from itertools import combinations_with_replacement, product

from pyspark.sql import functions as F

from lakeloom.operators.components import bipartite_components
from lakeloom.plans import providers as pv


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(("l", a)), find(("r", b))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for a, _ in edges:
        groups.setdefault(find(("l", a)), set()).add(a)
    return {a: min(g) for g in groups.values() for a in g}


def test_components_small_chain(spark):
    # A long chain (a1-e1-a2-e2-…) needs many hops; a star and a singleton besides.
    edges = [(f"a{i:02d}", f"e{i}") for i in range(12)] + [(f"a{i + 1:02d}", f"e{i}") for i in range(11)]
    edges += [("z1", "hub"), ("z2", "hub"), ("z3", "hub"), ("solo", "x")]
    df = spark.createDataFrame(edges, "npi string, enrollment_id string")
    got = {r["npi"]: r["label"] for r in bipartite_components(df, "npi", "enrollment_id").collect()}
    assert got == _union_find(edges)


def test_entity_groups_match_union_find(spark, sf001):
    s = pv._silver(spark, sf001).where(F.col("npi").isNotNull() & F.col("enrollment_id").isNotNull())
    edges = [(r["npi"], r["enrollment_id"]) for r in s.select("npi", "enrollment_id").distinct().collect()]
    expected = _union_find(edges)
    got = {r["npi"]: r["group_id"] for r in pv.provider_entity_groups(spark, sf001).collect()}
    assert got == expected


def test_by_state_counts_add_up(spark, sf001):
    s = pv._silver(spark, sf001)
    mart = pv.by_state(s)
    assert mart.agg(F.sum("revocations")).first()[0] == s.where(F.col("state").isNotNull()).count()
    assert mart.count() == mart.select("state").distinct().count()


def test_trends_running_total(spark, sf001):
    rows = pv.trends(pv._silver(spark, sf001)).orderBy("month").collect()
    total = 0
    for r in rows:
        total += r["revocations"]
        assert r["running_total"] == total


def test_similar_names_match_all_pairs(spark):
    """Names made up from few letters, so that many are one edit apart, against comparing all pairs."""
    def one_edit(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    names = ["".join(p) for n in (1, 2, 3) for p in product("AÉ𝒳", repeat=n)]
    npis = {n: {str(i % 7), str(i % 3)} if i % 4 else {str(i % 5)} for i, n in enumerate(names)}
    want = {}
    for a, b in combinations_with_replacement(sorted(names, key=str.encode), 2):
        both = sorted(npis[a] | npis[b])
        if (a == b or one_edit(a, b)) and len(both) >= 2:
            want[a, b] = (int(a != b), len(both), both)
    rows = spark.createDataFrame([(n, i) for n in names for i in npis[n]], "name string, npi string")
    got = pv.similar_names(rows).collect()
    assert len(got) == len(want) and {(r[0], r[1]): tuple(r)[2:] for r in got} == want


def test_provider_names_are_cleaned(spark):
    rows = [("1", " Acme  \tCare ", "x", "y"), ("2", " ", "Jo", None), ("3", None, None, "Lee"), ("4", None, None, None), (None, "A", "", ""), ("1", "ACME CARE", None, None)]
    names = pv.provider_names(spark.createDataFrame(rows, "npi string, legal_name string, first_name string, last_name string"))
    assert sorted(map(tuple, names.collect())) == [("ACME CARE", "1"), ("JO", "2"), ("LEE", "3")]


def test_reports_on_hand_written_records(spark):
    """Landed pages made up for the test: a shared enrollment, a repeated revocation and a record without a state."""
    day = lambda text: dt.date.fromisoformat(text)
    keys = ["npi", "enrollment_id", "state", "revocation_effective_date", "revocation_reason", "reenrollment_bar_end"]
    records = [
        ("1", "E1", "CA", "2023-01-05", "Felony", "2026-01-01"), ("1", "E2", "ca ", "2024-03-01", " Felony ", "2025-01-01"),
        ("2", "E1", "CA", "2023-06-01", None, "2024-06-30"), ("3", "E3", None, "2023-06-02", None, "2026-01-01"),
    ]
    body = json.dumps([dict(zip(keys, r)) for r in records])
    pages = spark.createDataFrame(
        [(1, "f", "b", dt.datetime(2024, 5, 1), 0, body)],
        "page_id long, feed string, batch_id string, fetched_at timestamp, page_offset long, body string",
    )
    folder = tempfile.mkdtemp(prefix="lakeloom-providers-", dir="/tmp")
    pages.write.parquet(os.path.join(folder, "provider_pages.parquet"))
    rows = lambda report: sorted((tuple(r) for r in report(spark, folder).collect()), key=repr)
    assert rows(pv.revocations_by_reason) == [(2023, "Felony", 1, 1), (2023, None, 2, 2), (2024, "Felony", 1, 1)]
    assert rows(pv.provider_repeat_revocations) == [("1", 2, 2, 2, day("2023-01-05"), day("2024-03-01"))]
    assert rows(pv.enrollment_conflicts) == [("E1", 2, ["1", "2"], 2)]
    assert rows(pv.active_reenrollment_bars) == [("CA", 1, day("2026-01-01"))]
    assert rows(pv.approx_distinct_providers_by_state) == [("CA", 2.0)]
