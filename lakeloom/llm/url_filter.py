"""URL filtering by rules and by host reputation.

Hand-made rules decide the pages they fit; these pages are also the labelled
outcomes from which hosts get a reputation. Few outcomes say little about a host,
so its share of blocked pages is shrunk towards that of its registered domain,
which is shrunk towards its suffix, and that towards all pages: at each level the
parent's mean and a fitted strength form a beta prior, and the outcomes update
it. A page without a rule is blocked when even the lower bound of its host's
posterior share is over the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import materialize

#: Rules as (host and path prefix, verdict). They hold for the host and all of its subdomains.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.jp", "or.jp", "ac.jp", "com.br", "co.in", "co.nz", "co.za", "com.cn", "co.kr")
#: Standard deviations between a posterior's mean and its lower bound.
BOUND = 1.645
#: Share of blocked pages over which a host is blocked.
LIMIT = 0.5


def url_host(url: str) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str) -> Column:
    """From the host's end up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL without one."""
    choice = None
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        choice = F.when(fits, value) if choice is None else choice.when(fits, value)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if choice is None else choice


def _levels(host: Column) -> list[Column]:
    """Suffix, registered domain and host, from the widest to the narrowest."""
    two = F.substring_index(host, ".", -2)
    known = two.isin(*TWO_LABEL_SUFFIXES)
    suffix = F.when(known, two).otherwise(F.substring_index(host, ".", -1))
    domain = F.when(known, F.substring_index(host, ".", -3)).otherwise(two)
    return [suffix.alias("suffix"), domain.alias("domain")]


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of blocked pages per host, with its lower bound.

    ``outcomes`` holds one row per ``host`` with its ``blocked`` and ``labelled``
    pages; hosts without labelled pages are included and get their parents'
    share. At each level the strength of the prior comes from the spread of the
    children's shares around their parent's mean (method of moments): children
    that differ much get a weak prior.
    """
    hosts = outcomes.select("host", *_levels(F.col("host")), F.col("blocked").cast("double"), F.col("labelled").cast("double"))
    hosts = materialize(hosts, "host-outcomes")
    everything = hosts.agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("n"))
    parent = everything.select(((F.coalesce("b", F.lit(0.0)) + 0.5) / (F.coalesce("n", F.lit(0.0)) + 1)).alias("mean"))
    above: list[str] = []
    for level in (["suffix"], ["suffix", "domain"], ["suffix", "domain", "host"]):
        children = hosts.groupBy(*level).agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("n"))
        joined = children.join(parent, above) if above else children.join(F.broadcast(parent))  # one row
        share = F.col("b") / F.col("n")
        # Weighted spread of the children around the parent, and what chance alone would give.
        spread = joined.where("n > 0").groupBy(*above).agg(
            F.sum(F.col("n") * (share - F.col("mean")) ** 2).alias("spread"), F.sum("n").alias("pages"), F.count(F.lit(1)).alias("children")
        )
        fitted = joined.join(spread, above, "left") if above else joined.join(F.broadcast(spread))  # one row
        variance = F.col("mean") * (1 - F.col("mean"))
        between = (F.col("spread") - F.col("children") * variance) / F.greatest(F.col("pages") - F.col("children"), F.lit(1.0))
        strength = F.when(between > 0, variance / between - 1).otherwise(100.0)
        strength = F.least(F.greatest(F.coalesce(strength, F.lit(2.0)), F.lit(2.0)), F.lit(100.0))
        a = F.col("b") + strength * F.col("mean")
        total = F.col("n") + strength
        parent = materialize(fitted.select(*level, (a / total).alias("mean"), total.alias("strength")), "host-priors")
        above = level
        if level[-1] != "host":
            parent = parent.drop("strength")
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + 1))
    return parent.select("host", F.col("mean").alias("blocked_share"), F.greatest(F.col("mean") - BOUND * deviation, F.lit(0.0)).alias("lower_bound"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, limit: float = LIMIT) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``) by its url.

    Returns ``page_id, host, path, rule, verdict, blocked_share, lower_bound``.
    The longest fitting rule decides, else the reputation of the host. A NULL url
    or one without ``://`` has an empty host and path and is judged by the mean
    of all pages. Repeated rows are judged each.
    """
    judged = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    judged = judged.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    outcomes = judged.groupBy("host").agg(
        F.count(F.when(F.col("found.verdict") == "block", 1)).alias("blocked"), F.count("found").alias("labelled")
    )
    by_reputation = F.when(F.col("lower_bound") > limit, "block").otherwise("allow")
    return judged.join(host_reputation(outcomes), "host").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_reputation).alias("verdict"), "blocked_share", "lower_bound"
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"))
