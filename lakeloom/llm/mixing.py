"""Mixing sources to target weights with Pareto order sampling.

Every source gets a target number of words. A document's expected number of
repeats follows from its source's target and, mildly, from its length. The whole
part of that number is certain; the rest is the document's inclusion odds in a
sample. The sample ranks documents by random odds divided by inclusion odds and
takes them in this order until the source's target is met, so its size is fixed
although the probabilities differ.

Only sums per source and a histogram of the ranks are shuffled. What comes out
per source is one cut value, so each document is decided on its own, and the
texts do not move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.session import materialize

#: Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order of their names, repeated; the source NULL comes last.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words.
TOTAL_SHARE = 1.5
#: Most repeats of a source's words, and of a document.
MAX_REPEATS = 2
#: How far a source's longest or shortest documents may depart from its mean repeats, as a share of the room there is.
LENGTH_TILT = 0.25
#: Resolution of the histogram of ranks.
RANK_BUCKETS = 4096


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _sized(docs: DataFrame, *more: Column) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "source", word_count("text").alias("size"), *more)


def source_targets(sizes: DataFrame, weights: Sequence[int], total_share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    The total is shared by weight. A target stops at ``max_repeats`` times its
    source's size, and the others share what is over. They all rise to the same
    level of words per weight, which is the highest mean that is reached when
    sources are taken as full one by one, the tightest first.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    nth = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]), nth + 1))
    tightness = [F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*tightness).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*tightness).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = total_share * F.sum("source_size").over(everything)
    level = (total - max_repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(onward)
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("level") * F.col("weight"), F.lit(float(max_repeats)) * F.col("source_size")))
        .drop("level", "weight")
    )


def _length_scale(size: Column) -> Column:
    """Thousandths of the binary logarithm: whole numbers, whose sums do not depend on the order of adding."""
    return F.floor(F.log2(size + 1) * 1000)


def _with_odds(rows: DataFrame, max_repeats: float, seed: int) -> DataFrame:
    """Add ``certain`` whole copies and ``rank``, the random odds over the inclusion odds scaled to 0..1 (NULL: no odds)."""
    mean = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    centre = F.when(F.col("source_size") > 0, F.col("scale_sum") / F.col("source_size")).otherwise(0.0)
    reach = F.greatest(F.col("scale_max") - centre, centre - F.col("scale_min"))
    lean = F.when(reach > 0, (_length_scale(F.col("size")) - centre) / reach).otherwise(0.0)
    room = F.least(mean, F.lit(float(max_repeats)) - mean)
    expected = F.greatest(F.lit(0.0), F.least(F.lit(float(max_repeats)), mean + LENGTH_TILT * room * lean))
    uniform = (F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(2**52)) + 0.5) / float(2**52)
    p, u = F.col("expected") - F.col("certain"), F.col("uniform")
    # q / (1 + q) for q = (u / (1 - u)) / (p / (1 - p)).
    rank = u * (1 - p) / (u * (1 - p) + p * (1 - u))
    return (
        rows.withColumn("expected", expected)
        .withColumn("uniform", uniform)
        .withColumn("certain", F.floor("expected"))
        .withColumn("rank", F.when((p > 0) & (F.col("size") > 0), rank))
        .drop("expected", "uniform")
    )


def source_cuts(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """One row per source of ``docs``: its size, target, and the rank up to which documents get one more copy."""
    sized = materialize(_sized(docs), "mixing-sizes")
    scale = _length_scale(F.col("size"))
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * scale).alias("scale_sum"),
        F.min(scale).alias("scale_min"),
        F.max(scale).alias("scale_max"),
    )
    targets = materialize(source_targets(sources, weights, total_share, max_repeats), "mixing-targets")
    rows = _with_odds(_per_source(sized, targets), max_repeats, seed).withColumn(
        "bucket", F.floor(F.col("rank") * RANK_BUCKETS)
    )
    histogram = rows.groupBy("source", "bucket").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("certain")).alias("certain_words")
    )
    source = Window.partitionBy("source")
    so_far = source.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranked = F.when(F.col("bucket").isNotNull(), F.col("words")).otherwise(0)
    filled = (
        _per_source(histogram, targets.select("source", "target"))
        .withColumn("needed", F.col("target") - F.sum("certain_words").over(source))
        .withColumn("before", F.coalesce(F.sum(ranked).over(so_far), F.lit(0)))
    )
    # The bucket in which the target is met; its documents are taken one by one.
    last = filled.where("bucket is not null and before < needed and before + words >= needed").select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), "needed", "before"
    )
    r = rows.join(last, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    in_order = Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0))
    cuts = (
        r.withColumn("taken", reached + F.col("size") / 2 <= F.col("needed"))
        .groupBy("s", "b")
        .agg(F.max(F.when(F.col("taken"), F.struct("rank", "doc_id"))).alias("cut"))
    )
    out = targets.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").withColumn(
        # Without a document taken in the last bucket, the buckets before it are; without a last bucket, nothing is needed.
        "cut",
        F.coalesce("cut", F.struct((F.col("b") / RANK_BUCKETS).alias("rank"), F.lit(None).cast("bigint").alias("doc_id"))),
    )
    return materialize(out.drop("s", "b"), "mixing-cuts")


def _per_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    s = sources.withColumnRenamed("source", "__source")
    return rows.join(s, rows["source"].eqNullSafe(s["__source"])).drop("__source")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """Decide how often each row of ``docs`` (``doc_id``, ``text``, ``source``) goes into the mix.

    Returns ``doc_id, source, size, source_size, target, copies, taken`` with
    ``taken = copies * size``. The options are those of :func:`source_cuts`.
    The draw depends only on ``doc_id``, size and seed, so reruns agree; rows
    that repeat an id are taken or left together. A NULL text has size 0, a NULL
    source is a source of its own, and an empty input gives no rows.
    """
    cuts = source_cuts(docs, **options)
    return _copies(_per_source(_sized(docs), cuts), **options).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def _copies(rows: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = 0, **_) -> DataFrame:
    drawn = F.struct("rank", "doc_id") <= F.col("cut")
    return _with_odds(rows, max_repeats, seed).withColumn(
        "copies", (F.col("certain") + F.when(F.col("rank").isNotNull() & drawn, 1).otherwise(0)).cast("int")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as :func:`mix_documents` decides, with the same columns."""
    columns = docs.columns
    whole = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    rows = _copies(_per_source(_sized(docs, whole), source_cuts(docs, **options)), **options)
    # Documents without words say nothing about weights; they go in once.
    times = F.when(F.col("size") == 0, 1).otherwise(F.col("copies"))
    return rows.where(times > 0).select("row", F.explode(F.sequence(F.lit(1), times))).select(*[F.col(f"row.`{c}`") for c in columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    mix = mix_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")
