"""Admission models: cut points against brute force over every pair, forecasts against seasons and held-out weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeloom.plans import admissions as am
from lakeloom.plans import respiratory as rx


def _silver(spark, folder):
    return am._silver(spark, folder)


def test_level_cuts_match_brute_force(spark, sf001):
    silver = _silver(spark, sf001).cache()
    got = {r["virus"]: r for r in am.level_cuts(silver).collect()}
    for v in rx.VIRUSES:
        rows = [(r[0], r[1]) for r in silver.select(f"{v}_adm_rate", f"{v}_adm_level").collect()]
        train = [(rate, lv) for rate, lv in rows if lv in am.LEVELS]
        cands = sorted({rate for rate, _ in train} | {float("inf")})
        best = None
        for t1 in cands:
            for t2 in cands:
                if t2 < t1:
                    continue
                ok = sum(1 for rate, lv in train if am.LEVELS[0 if rate < t1 else 1 if rate < t2 else 2] == lv)
                key = (-ok, t1, t2)
                best = key if best is None or key < best else best
        r = got[v]
        assert (r["correct"], r["low_cut"], r["high_cut"]) == (-best[0], best[1], best[2])
        assert r["training_rows"] == len(train)
        assert r["unlabeled_rows"] == sum(1 for _, lv in rows if lv == "")


def test_level_cuts_recover_planted_thresholds(spark):
    # Made-up rates labelled by known cut points 2.5 and 7.0, with one mislabelled row.
    rates = [0.5, 1.0, 2.5, 3.0, 6.9, 7.0, 9.0, 12.0]
    rows = [(r, "Low" if r < 2.5 else "Moderate" if r < 7.0 else "High") for r in rates] + [(8.0, "Low")]
    df = spark.createDataFrame(
        [tuple(x for _ in rx.VIRUSES for x in (rate, lv)) for rate, lv in rows],
        ", ".join(f"{v}_adm_rate double, {v}_adm_level string" for v in rx.VIRUSES),
    )
    for r in am.level_cuts(df).collect():
        assert (r["low_cut"], r["high_cut"], r["correct"], r["training_rows"]) == (2.5, 7.0, 8, 9)


def test_forecast_follows_the_season(spark):
    """Two made-up years with a peak in the same weeks; one region has three times the other's admissions."""
    start = dt.date(2022, 1, 1)
    peak = lambda i: 40 if i % 52 in (10, 11, 12) else 4
    rows = [(r, "flu", start + dt.timedelta(7 * i), n * peak(i)) for r, n in (("N", 1), ("S", 3)) for i in range(52 + 9)]
    rows.append(("N", "rsv", start, 6))
    weekly = spark.createDataFrame(rows, "rpho_region string, virus string, week_ending date, admissions long")
    got = {(r.rpho_region, r.virus, r.weeks_ahead): r.forecast_admissions for r in am.forecast(weekly).collect()}
    # The year before has 16 outside and 160 inside the peak, from its eleventh week on; each week is averaged with its neighbours.
    expected = [16, (16 + 16 + 160) / 3, (16 + 160 + 160) / 3, 160]
    assert [round(got["S", "flu", h], 6) for h in (1, 2, 3, 4)] == [round(0.75 * e, 6) for e in expected]
    assert [round(got["N", "flu", h], 6) for h in (1, 2, 3, 4)] == [round(0.25 * e, 6) for e in expected]
    assert [got["N", "rsv", h] for h in (1, 2, 3, 4)] == [6.0] * 4


def test_forecast_beats_last_value_and_mean(spark, data_root):
    """On weeks held out in three seasons of the last year, the forecast is closer than either."""
    weekly = am.weekly_admissions(_silver(spark, f"{data_root}/sf0.1")).cache()
    truth = {(r.rpho_region, r.virus, r.week_ending): r.admissions for r in weekly.collect()}
    end = max(day for _, _, day in truth)
    errors = {"forecast": 0.0, "last": 0.0, "mean": 0.0}
    for weeks in (4, 16, 28):
        cut = end - dt.timedelta(7 * weeks)
        for r in am.forecast(weekly.where(F.col("week_ending") <= F.lit(cut))).collect():
            series = {day: a for (region, virus, day), a in truth.items() if (region, virus) == (r.rpho_region, r.virus) and day <= cut}
            actual = truth.get((r.rpho_region, r.virus, r.week_ending), 0)
            for name, value in (("forecast", r.forecast_admissions), ("last", series[max(series)]), ("mean", sum(series.values()) / len(series))):
                errors[name] += abs(value - actual)
    assert errors["forecast"] < min(errors["last"], errors["mean"])
