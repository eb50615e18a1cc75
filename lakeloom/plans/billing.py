"""Cloud cost exports: nested billing results flattened and summed exactly.

Each ``billing_exports`` row is one cost report of one account: an array of
billing periods, each with an array of per-service groups whose amount is
decimal text. Amounts are summed as ``decimal(38,18)`` so totals do not depend
on the order in which Spark combines partial sums, and are returned as double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.text import ISO_DATE, date_or_null, decimal_or_null

# Plain decimal text: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
EXACT = "decimal(38,18)"
# Days of billing history that make up a monthly cost.
WINDOW_DAYS = 30


def exact_amount(col: Column | str) -> Column:
    """Decimal text → ``decimal(38,18)``; anything else (and out-of-range values) → NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_DECIMAL_TEXT), F.trim(c).try_cast(EXACT))


def total_amount() -> Column:
    """Sum of ``amount``: exact for all that ``exact`` holds, plus those few that are too large for it."""
    large = F.sum(F.when(F.col("exact").isNull(), F.col("amount")))
    return F.coalesce(F.sum("exact").cast("double") + large, F.sum("exact").cast("double"), large)


def periods(exports: DataFrame) -> DataFrame:
    """One row per billing period of every export, with its position and parsed dates."""
    exploded = exports.select(
        "export_id", "account_id", "as_of", "exported_at", F.posexplode("results").alias("period_index", "p")
    )
    return exploded.select(
        "export_id", "account_id", "as_of", "exported_at",
        F.col("period_index").cast("int").alias("period_index"),
        date_or_null(F.col("p.TimePeriod.Start"), ISO_DATE).alias("period_start"),
        date_or_null(F.col("p.TimePeriod.End"), ISO_DATE).alias("period_end"),
        F.col("p.Estimated").alias("estimated"),
        F.col("p.Groups").alias("groups"),
    )


def explode_groups(period_rows: DataFrame) -> DataFrame:
    """One row per service group of each period: service (first key), exact amount and unit."""
    keep = [c for c in period_rows.columns if c != "groups"]
    exploded = period_rows.select(*keep, F.posexplode("groups").alias("group_index", "g"))
    return exploded.select(
        *keep,
        F.col("group_index").cast("int").alias("group_index"),
        F.try_element_at(F.col("g.Keys"), F.lit(1)).alias("service"),
        exact_amount(F.col("g.Metrics.BlendedCost.Amount")).alias("exact"),
        decimal_or_null(F.col("g.Metrics.BlendedCost.Amount")).alias("amount"),
        F.col("g.Metrics.BlendedCost.Unit").alias("unit"),
    )


def line_items(exports: DataFrame) -> DataFrame:
    """Flattened exports: one row per (export, period, group)."""
    rows = explode_groups(periods(exports))
    return rows.select(
        "export_id", "period_index", "group_index", "account_id", "as_of", "period_start", "period_end",
        "estimated", "service", "amount", "unit",
    )


def latest_exports(exports: DataFrame) -> DataFrame:
    """Each account's newest export per ``as_of`` (latest ``exported_at``, then highest id)."""
    newest = exports.groupBy("account_id", "as_of").agg(
        F.max(F.struct("exported_at", "export_id"))["export_id"].alias("export_id")
    )
    return exports.join(newest, ["account_id", "as_of", "export_id"], "left_semi")


def service_costs(exports: DataFrame) -> DataFrame:
    """Billed amount per (account, as_of, service) over the last 30 days of each newest export."""
    recent = periods(latest_exports(exports)).where(
        F.col("period_start") >= F.date_sub("as_of", WINDOW_DAYS)
    )
    groups = explode_groups(recent).where(F.col("service").isNotNull() & F.col("amount").isNotNull())
    return groups.groupBy("account_id", "as_of", "service").agg(
        total_amount().alias("amount")
    )


def service_trend(exports: DataFrame) -> DataFrame:
    """Billed cost per service and period over all accounts, each period from its newest export."""
    spans = periods(exports)
    keys = ["account_id", "period_start", "period_end"]
    newest = spans.groupBy(*keys).agg(F.max(F.struct("exported_at", "export_id"))["export_id"].alias("export_id"))
    chosen = spans.join(newest, [*keys, "export_id"], "left_semi")
    groups = explode_groups(chosen).where(F.col("service").isNotNull() & F.col("amount").isNotNull())
    return groups.groupBy("service", "period_start", "period_end").agg(
        total_amount().alias("amount"),
        F.count_distinct("account_id").cast("bigint").alias("accounts"),
        F.bool_or(F.coalesce("estimated", F.lit(False))).alias("estimated"),
    )


# Reference SQL (DuckDB, over a ``billing_exports`` view) stating what the jobs above return.
_GROUPS_SQL = """
WITH periods AS (
    SELECT export_id, account_id, as_of, exported_at,
           UNNEST(results) AS p, UNNEST(generate_series(0, len(results) - 1)) AS period_index
    FROM billing_exports
), groups AS (
    SELECT export_id, account_id, as_of, exported_at, period_index,
           TRY_CAST(p.TimePeriod.Start AS DATE) AS period_start,
           TRY_CAST(p.TimePeriod."End" AS DATE) AS period_end,
           p.Estimated AS estimated,
           UNNEST(p.Groups) AS g, UNNEST(generate_series(0, len(p.Groups) - 1)) AS group_index
    FROM periods
), items AS (
    SELECT *, g.Keys[1] AS service,
           TRY_CAST(g.Metrics.BlendedCost.Amount AS DECIMAL(38, 18)) AS exact,
           g.Metrics.BlendedCost.Unit AS unit
    FROM groups
)
"""

LINE_ITEMS_SQL = _GROUPS_SQL + """
SELECT export_id, CAST(period_index AS INTEGER) AS period_index, CAST(group_index AS INTEGER) AS group_index,
       account_id, as_of, period_start, period_end, estimated, service, CAST(exact AS DOUBLE) AS amount, unit
FROM items
"""

SERVICE_COSTS_SQL = _GROUPS_SQL + """
, newest AS (
    SELECT account_id, as_of, arg_max(export_id, (exported_at, export_id)) AS export_id
    FROM billing_exports GROUP BY account_id, as_of
)
SELECT i.account_id, i.as_of, i.service, CAST(SUM(i.exact) AS DOUBLE) AS amount
FROM items i JOIN newest n USING (account_id, as_of, export_id)
WHERE i.period_start >= i.as_of - 30 AND i.service IS NOT NULL AND i.exact IS NOT NULL
GROUP BY i.account_id, i.as_of, i.service
"""

SERVICE_TREND_SQL = _GROUPS_SQL + """
, newest AS (
    SELECT account_id, TRY_CAST(p.TimePeriod.Start AS DATE) AS period_start,
           TRY_CAST(p.TimePeriod."End" AS DATE) AS period_end,
           arg_max(export_id, (exported_at, export_id)) AS export_id
    FROM periods GROUP BY ALL
)
SELECT i.service, i.period_start, i.period_end, CAST(SUM(i.exact) AS DOUBLE) AS amount,
       COUNT(DISTINCT i.account_id) AS accounts, bool_or(COALESCE(i.estimated, false)) AS estimated
FROM items i JOIN newest n USING (account_id, period_start, period_end, export_id)
WHERE i.service IS NOT NULL AND i.exact IS NOT NULL
GROUP BY i.service, i.period_start, i.period_end
"""
