"""Hospital admission models over the respiratory silver table.

``level_cuts`` recovers, per virus, the two admission-rate cut points behind the
feed's Low / Moderate / High admission levels, so that rows whose level is
missing can be labelled. ``forecast`` projects weekly admissions per region and
virus a few weeks ahead from a least-squares trend over the recent weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.plans import respiratory as rx
from lakeloom.sources.tables import read_table

LEVELS = ("Low", "Moderate", "High")
INF = float("inf")


def _per_virus(silver_df: DataFrame, cols: dict[str, str]) -> DataFrame:
    parts = [
        F.struct(F.lit(v).alias("virus"), *[F.col(f"{v}_{sfx}").alias(name) for name, sfx in cols.items()])
        for v in rx.VIRUSES
    ]
    return silver_df.select(F.explode(F.array(*parts)).alias("__v")).select("__v.*")


def level_cuts(silver_df: DataFrame) -> DataFrame:
    """Best cut points (t1 ≤ t2) per virus: most training labels right, then smallest t1, then t2.

    A cut pair labels rate < t1 Low, t1 ≤ rate < t2 Moderate and rate ≥ t2
    High. With L(x), M(x), H(x) the counts of Low, Moderate and High rows whose
    rate is below x, a pair gets ``L(t1) − M(t1) + M(t2) − H(t2) + H(∞)`` right,
    so one pass over the candidate values in ascending order suffices: a
    running best of the t1 part, combined with each t2. Only the per-(virus,
    rate) counts are sorted, never the rows.
    """
    rows = _per_virus(silver_df, {"rate": "adm_rate", "level": "adm_level"})
    labelled = rows.where(F.col("level").isin(*LEVELS))
    counts = labelled.groupBy("virus", "rate").agg(
        *[F.count_if(F.col("level") == lv).alias(lv) for lv in LEVELS]
    )
    # +∞ is a candidate too: every rate is below it.
    candidates = counts.unionByName(
        counts.select("virus").distinct().select(
            "virus", F.lit(INF).alias("rate"), *[F.lit(0).cast("bigint").alias(lv) for lv in LEVELS]
        )
    ).groupBy("virus", "rate").agg(*[F.sum(lv).alias(lv) for lv in LEVELS])
    below = Window.partitionBy("virus").orderBy("rate").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("virus").orderBy("rate").rowsBetween(Window.unboundedPreceding, 0)
    prefix = candidates.select(
        "virus", "rate",
        *[F.coalesce(F.sum(lv).over(below), F.lit(0)).alias(f"below_{lv}") for lv in LEVELS],
        F.sum("High").over(Window.partitionBy("virus")).alias("highs"),
    )
    scored = prefix.select(
        "virus", "rate", "highs",
        (F.col("below_Low") - F.col("below_Moderate")).alias("f"),
        (F.col("below_Moderate") - F.col("below_High")).alias("g"),
    )
    # Best t1 ≤ t2: greatest f, then smallest t1 (hence −t1 in the running maximum).
    best_low = scored.select(
        "*", F.max(F.struct(F.col("f").alias("f"), (-F.col("rate")).alias("neg_t1"))).over(upto).alias("b")
    )
    pairs = best_low.select(
        "virus",
        (F.col("b.f") + F.col("g") + F.col("highs")).alias("correct"),
        (-F.col("b.neg_t1")).alias("t1"),
        F.col("rate").alias("t2"),
    )
    best = pairs.groupBy("virus").agg(
        F.max(F.struct("correct", (-F.col("t1")).alias("n1"), (-F.col("t2")).alias("n2"))).alias("m")
    )
    sizes = rows.groupBy("virus").agg(
        F.count_if(F.col("level").isin(*LEVELS)).alias("training_rows"),
        F.count_if(F.col("level") == "").alias("unlabeled_rows"),
    )
    return best.join(sizes, "virus").select(
        "virus",
        (-F.col("m.n1")).alias("low_cut"),
        (-F.col("m.n2")).alias("high_cut"),
        F.col("m.correct").cast("bigint").alias("correct"),
        F.col("training_rows").cast("bigint").alias("training_rows"),
        F.col("unlabeled_rows").cast("bigint").alias("unlabeled_rows"),
    )


def label(rate: Column, low_cut: Column, high_cut: Column) -> Column:
    """The admission level a pair of cut points gives a rate."""
    return F.when(rate < low_cut, "Low").when(rate < high_cut, "Moderate").otherwise("High")


# Weeks forecast ahead, and weeks of a season (the last one takes the year's remaining days).
HORIZON_WEEKS = 4
SEASON_WEEKS = 52


def weekly_admissions(silver_df: DataFrame) -> DataFrame:
    """Admissions per (region, virus, week) over all age bands (the subtotal rows excluded)."""
    bands = silver_df.where(
        F.col("week_ending").isNotNull() & F.col("rpho_region").isNotNull() & ~F.col("age_group").eqNullSafe("All Ages")
    )
    per_virus = bands.select(
        "rpho_region", "week_ending",
        F.explode(F.array(*[F.struct(F.lit(v).alias("virus"), F.col(f"{v}_adm").alias("adm")) for v in rx.VIRUSES])).alias("__v"),
    ).select("rpho_region", "week_ending", "__v.*")
    return per_virus.groupBy("rpho_region", "virus", "week_ending").agg(F.sum("adm").cast("bigint").alias("admissions"))


def season_week(day: Column | str) -> Column:
    """Week of the year from 0 to 51, counted from January 1."""
    return F.least(F.floor((F.dayofyear(day) - 1) / 7), F.lit(SEASON_WEEKS - 1)).cast("int")


def forecast(weekly: DataFrame, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Admissions for the ``horizon`` weeks after each series' last week, from its whole history.

    Respiratory viruses return every year at about the same time. A week is expected to
    be like the average of its statewide total in all years, taken together with the week
    before and after, times the region's share of the virus's admissions. Where no year
    has the week yet, the region's own average stands in.
    """
    totals = weekly.groupBy("virus", "week_ending").agg(F.sum("admissions").alias("total"))
    around = F.explode(F.array(*[F.pmod(season_week("week_ending") + d, F.lit(SEASON_WEEKS)) for d in (-1, 0, 1)])).alias("season_week")
    seasons = totals.select("virus", "total", around).groupBy("virus", "season_week").agg(F.avg("total").alias("expected"))
    sums = weekly.groupBy("virus").agg(F.sum("admissions").alias("all_admissions"))
    series = weekly.groupBy("rpho_region", "virus").agg(
        F.max("week_ending").alias("last_week"), F.sum("admissions").alias("own"), F.avg("admissions").alias("average"), F.count(F.lit(1)).alias("weeks_used")
    )
    ahead = series.join(sums, "virus").select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("weeks_ahead"))
    dated = ahead.withColumn("week_ending", F.date_add("last_week", F.col("weeks_ahead") * 7)).withColumn("season_week", season_week("week_ending"))
    share = F.when(F.col("all_admissions") > 0, F.col("own") / F.col("all_admissions")).otherwise(0.0)
    return dated.join(seasons, ["virus", "season_week"], "left").select(
        "rpho_region", "virus", "week_ending", F.col("weeks_ahead").cast("int").alias("weeks_ahead"),
        F.coalesce(F.col("expected") * share, "average").alias("forecast_admissions"),
        F.col("weeks_used").cast("int").alias("weeks_used"),
    )


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return rx.silver(rx.bronze(read_table(spark, folder, "respiratory_pages")))


def admission_level_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Cut points of the admission levels per virus, learned from the labelled silver rows."""
    return level_cuts(_silver(spark, folder))


def admission_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly admissions per region and virus for the next weeks after the landed history."""
    return forecast(weekly_admissions(_silver(spark, folder)))
