"""Quality rules: fixed limits, and robust outliers among the documents of a language and source.

Every document gets a vector of transformed text statistics. For each language
and source, the minimum covariance determinant gives a mean and a covariance
that junk cannot pull towards itself: starting from medians, the half of the
documents that lies closest is taken, the estimates are made from it, and this
is repeated. The estimates of a language and source are blended with those of the
language, and these with those of all documents, so that few documents lean on
more and many stand for themselves. Documents with a large Mahalanobis distance
are rejected.

All of it is DataFrame expressions and grouped aggregates, which Spark combines
before shuffling, so a source with most of the documents is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import materialize

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: A text fails with fewer words, or with a larger share of its words in repeated windows, in hundredths.
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 10, 20, 5

#: Documents that the estimates rest on: the closest half. Steps of re-estimation.
CORE_SHARE, STEPS = 0.5, 3
#: Squared distance beyond which a document is an outlier: the 99.9% point of chi-square with three degrees of freedom.
MAX_DISTANCE = 16.27
#: Least standard deviation of each statistic, so that constant ones do not make every change an outlier.
LEAST_SPREAD = (0.15, 0.08, 0.12)
#: Documents that the wider group counts as when its estimates are blended into those of a narrower one.
WIDER_ROWS = 50
_STATS = ("x1", "x2", "x3")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and counts of every row of ``docs``; NULL counts as a text without words.

    ``n_repeat_words`` is the number of words in windows of five words that occur
    at least twice in the text. Equal windows are found by sorting their hashes.
    """
    text = F.coalesce("text", F.lit(""))
    has_word = lambda line: F.length(F.translate(line, BLANKS, "")) > 0
    counted = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
        F.length(F.translate(text, BLANKS, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        F.filter(F.split(text, "\n", -1), has_word).alias("lines"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
    )
    word = lambda i, k: F.get("words", i + F.lit(k))
    window = lambda i: F.struct(F.xxhash64(*[word(i, k) for k in range(WINDOW)]).alias("h"), i.alias("i"))
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW)).otherwise(F.array().cast("array<int>"))
    ordered = counted.select(
        "doc_id", "lang", "source", "word_chars", "n_symbols",
        F.size("words").cast("bigint").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.array_sort(F.transform(starts, window)).alias("windows"),
    )
    neighbour = lambda i, k: F.coalesce(F.get("windows", i + F.lit(k))["h"], F.lit(None))
    same = lambda w, i: F.coalesce(w["h"] == neighbour(i, -1), F.lit(False)) | F.coalesce(w["h"] == neighbour(i, 1), F.lit(False))
    repeated = ordered.withColumn("repeated", F.array_sort(F.transform(F.filter("windows", same), lambda w: w["i"]))).drop("windows")
    # A repeated window adds its words up to where the next one starts.
    added = F.transform("repeated", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("repeated", i + F.lit(1)) - at, F.lit(WINDOW))))
    total = F.aggregate(added, F.lit(0), lambda a, b: a + b).cast("bigint")
    return repeated.withColumn("n_repeat_words", total).drop("repeated")


def _vector(rows: DataFrame) -> DataFrame:
    """Transformed statistics: word length, share of symbols and share of repeated words."""
    words = F.greatest("n_words", F.lit(1))
    return (
        rows.withColumn("x1", F.log((F.col("word_chars") + 1) / words))
        .withColumn("x2", F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))))
        .withColumn("x3", F.sqrt(F.col("n_repeat_words") / words))
    )


def _distance(e: str = "e") -> Column:
    """Squared Mahalanobis distance by the closed inverse of a symmetric 3x3 covariance."""
    d = [F.col(x) - F.col(f"{e}.m{i}") for i, x in enumerate(_STATS)]
    c = lambda i, j: F.col(f"{e}.c{min(i, j)}{max(i, j)}")
    minor = lambda i, j: c((i + 1) % 3, (j + 1) % 3) * c((i + 2) % 3, (j + 2) % 3) - c((i + 1) % 3, (j + 2) % 3) * c((i + 2) % 3, (j + 1) % 3)
    determinant = sum((c(0, j) * minor(0, j) for j in range(1, 3)), c(0, 0) * minor(0, 0))
    parts = [d[i] * d[j] * minor(i, j) for i in range(3) for j in range(3)]
    return sum(parts[1:], parts[0]) / determinant


def _estimates(rows: DataFrame, scale: float) -> DataFrame:
    """Mean and covariance of each group, the covariance scaled up for the tails that were cut off."""
    out = [F.avg(x).alias(f"m{i}") for i, x in enumerate(_STATS)]
    for i, x in enumerate(_STATS):
        for j in range(i, 3):
            least = LEAST_SPREAD[i] ** 2 if i == j else 0.0
            out.append((F.covar_pop(x, _STATS[j]) * scale + least).alias(f"c{i}{j}"))
    return rows.groupBy("group").agg(F.struct(*out).alias("e"))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """``group, n, e`` with the rows and the minimum-covariance-determinant mean and covariance of ``x1, x2, x3``."""
    middle = [F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(_STATS)]
    medians = materialize(rows.groupBy("group").agg(F.count(F.lit(1)).alias("n"), *middle), "outlier-medians")
    apart = [F.percentile_approx(F.abs(F.col(x) - F.col(f"m{i}")), 0.5, 1000).alias(f"d{i}") for i, x in enumerate(_STATS)]
    spreads = rows.join(medians, "group").groupBy("group").agg(*apart)
    c = [(F.pow(F.col(f"d{i}") * 1.4826, 2) + LEAST_SPREAD[i] ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in range(3) for j in range(i, 3)]
    found = medians.join(spreads, "group").select("group", F.struct("m0", "m1", "m2", *c).alias("e"))
    for _ in range(STEPS):
        found = materialize(found, "outlier-estimates")
        measured = rows.join(found, "group").withColumn("distance", _distance())
        limits = materialize(measured.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit")), "outlier-limits")
        core = measured.join(limits, "group").where("distance <= limit")
        # The closest half of a normal vector of three has 1 / 2.6 of the whole covariance.
        found = _estimates(core.drop("e"), 2.6)
    return materialize(found.join(medians.select("group", "n"), "group"), "outlier-estimates")


def _blend(own: str, n: str, wider: str) -> Column:
    """Mean and covariance of ``n`` rows like ``own`` together with ``WIDER_ROWS`` rows like ``wider``."""
    share = F.col(n) / (F.col(n) + WIDER_ROWS)
    both = lambda k: share * F.col(f"{own}.{k}") + (1 - share) * F.col(f"{wider}.{k}")
    gap = [F.col(f"{own}.m{i}") - F.col(f"{wider}.m{i}") for i in range(3)]
    means = [both(f"m{i}").alias(f"m{i}") for i in range(3)]
    # Means that lie apart add to the covariance of the whole.
    spread = [(both(f"c{i}{j}") + share * (1 - share) * gap[i] * gap[j]).alias(f"c{i}{j}") for i in range(3) for j in range(i, 3)]
    return F.when(F.col(own).isNull(), F.col(wider)).otherwise(F.struct(*means, *spread))


def judge_quality(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    ``base_failed`` marks texts that break a fixed limit; of the others,
    ``kept`` is false for outliers within their language and source. NULL is a
    language or source of its own, and an empty input gives no rows.
    """
    rows = materialize(_vector(text_statistics(docs)), "outlier-statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    own, language, every = F.to_json(F.array("lang", "source")), F.to_json(F.array("lang")), F.lit("all")
    levels = rows.where("not base_failed").select(F.explode(F.array(own, language, every)).alias("group"), *_STATS)
    estimates = robust_estimates(levels)
    of = lambda group, e, n: estimates.select(F.col("group").alias(group), F.col("e").alias(e), F.col("n").alias(n))
    common = estimates.where("group = 'all'").agg(F.first("e").alias("common"))
    groups = rows.select(own.alias("group"), language.alias("language")).distinct()
    groups = groups.join(of("group", "own", "n"), "group", "left").join(of("language", "wider", "m"), "language", "left").join(F.broadcast(common))  # one row
    blended = groups.withColumn("wider", _blend("wider", "m", "common")).select("group", _blend("own", "n", "wider").alias("e"))
    judged = rows.withColumn("group", own).join(materialize(blended, "outlier-groups"), "group").withColumn("distance", _distance())
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(True))
    return judged.withColumn("kept", kept).drop("group", "e", *_STATS)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    judged = judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
