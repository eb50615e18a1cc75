"""Near-duplicates by min-max hashing of word shingles.

Every hash function of the signature gives two values of a shingle set, its
minimum and its maximum, so a signature costs half the hash evaluations of plain
MinHash. Bands of the signature bring similar documents into common buckets, and
what they suggest is confirmed on the full shingle sets.

Documents with equal sets are one class throughout. Within the buckets, every
class is first compared with a single pivot, which links most of a large group of
copies by few comparisons. A class that isn't linked with the pivot can still be
linked with others of its bucket, but then both differ from the pivot in some of the
same shingles: see :func:`_compared`. Only classes that share such a difference are
compared with each other, so a group of loosely similar texts doesn't bring forth
all of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.operators.components import bipartite_components
from lakeloom.session import materialize

SHINGLE_WORDS = 5
#: Least similarity of a link, in hundredths of the union.
MIN_PERCENT = 85
#: Hash functions of a band, with 2 values each, and the share of the pairs at the least similarity that may meet in no band.
BAND_FUNCTIONS, MAX_MISSED = 4, 1 / 25_000
#: Shingles hashed by all functions at a time.
BLOCK = 2048

_MIX = np.uint64(0x9E3779B97F4A7C15)


def band_count(min_percent: int) -> int:
    """Bands that a signature needs to miss no more than ``MAX_MISSED`` of the pairs at ``min_percent``."""
    if not 0 < min_percent <= 100:
        raise ValueError(f"min_percent must be above 0 and at most 100, not {min_percent}")
    agree = (min_percent / 100) ** (2 * BAND_FUNCTIONS)
    return 1 if agree == 1 else math.ceil(math.log(MAX_MISSED) / math.log1p(-agree))


def hash_factors(bands: int) -> np.ndarray:
    """Odd factors, one for each hash function of ``bands`` bands."""
    return np.random.default_rng(20).integers(1, 2**63, bands * BAND_FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _fold(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One well-mixed 64-bit hash of each row of several columns."""
    out = None
    for c in columns:
        out = c.copy() if out is None else out * _MIX + c
        out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is a single shingle, one without words has none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # of bytes, both know ASCII only
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return hashes
    return np.unique(_fold(hashes[i : len(words) - width + 1 + i] for i in range(width)))


def band_keys(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One bucket key per band of the min-max signature."""
    bands = len(factors) // BAND_FUNCTIONS
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(factors), np.uint64)
    for i in range(0, len(shingles), BLOCK):
        values = factors[:, None] * shingles[None, i : i + BLOCK]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    values = np.concatenate([low.reshape(bands, -1), high.reshape(bands, -1)], axis=1)
    return _fold([np.arange(bands, dtype=np.uint64), *values.T])


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _signatures(batches: Iterable[pa.RecordBatch], factors: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands = [], [], []
        for value in batch.column(1):
            s = shingle_set(value.as_py())
            sizes.append(len(s))
            digests.append(_digest(s))
            bands.append(band_keys(s, factors).view(np.int64) if len(s) else None)
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "class", "bands"])


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            sets = [shingle_set(v.as_py()) for v in batch.column(0)[i : i + 500]]
            columns = [pa.array([_digest(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["class", "shingles"])


def _differences(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``a`` has and ``b`` lacks, and the other way round; both are sorted."""
    mine = b[np.minimum(np.searchsorted(b, a), len(b) - 1)] != a
    theirs = a[np.minimum(np.searchsorted(a, b), len(a) - 1)] != b
    return a[mine], b[theirs]


def _compared(batches: Iterable[pa.RecordBatch], min_percent: int) -> Iterator[pa.RecordBatch]:
    """Whether classes ``a`` are linked with ``b``, and where they differ from it.

    Let d(X, Y) be the number of shingles that only one of X and Y has. X and Y are
    linked when d(X, Y) is at most k * (|X| + |Y|) with k = (100 - p) / (100 + p). Take
    a pivot P, a class B that isn't linked with it, and a class A that is linked with B.
    The differences of A and B from P have (d(A, P) + d(B, P) - d(A, B)) / 2 shingles in
    common, which is more than (d(A, P) + k * (|P| - |A|)) / 2. Of A's differences so
    many may be left out, less one, and one of the rest is still a difference of B.
    ``telling`` is the number of those that remain.
    """
    p = min_percent
    for batch in batches:
        linked, differing, telling = [], [], []
        for pivot, many, x, y in zip(*batch.columns[1:]):
            a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            added, removed = _differences(a, b)
            apart = len(added) + len(removed)
            linked.append((100 + p) * apart <= (100 - p) * (len(a) + len(b)))
            shared = ((100 + p) * apart + (100 - p) * (len(b) - len(a))) // (2 * (100 + p)) + 1
            telling.append(max(0, apart - shared + 1))
            own = np.full(apart, np.frombuffer(pivot.as_buffer(), np.uint64, 1)[0])  # each pivot has differences of its own
            differing.append(_fold([np.concatenate([added, removed]), own]).view(np.int64) if many.as_py() else None)
        columns = [*batch.columns[:2], pa.array(linked), pa.array(telling, pa.int32()), pa.array(differing, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "linked", "telling", "differing"])


def class_sets(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``class, shingles``: the full shingle sets of ``classes`` (``class``, ``first_id``), made from their first texts."""
    ids = classes.select(F.col("first_id").alias("__id"))
    # The ids grow with the documents, so both are dealt out by id whatever their size.
    texts = docs.join(ids.hint("merge"), docs["doc_id"].eqNullSafe(ids["__id"]), "left_semi").select("text")
    sets = texts.mapInArrow(_sets, "class binary, shingles binary")
    return materialize(sets.join(classes, "class", "left_semi").dropDuplicates(["class"]), "near-sets")


def compare(sets: DataFrame, pairs: DataFrame, min_percent: int) -> DataFrame:
    """``pairs`` (``a``, ``b``, ``many``) of classes, compared on their full shingle sets.

    Adds whether they are ``linked`` and, where ``many`` is true, how ``a`` differs from ``b``.
    """
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "many", "x", "y")
    found = "a binary, b binary, linked boolean, telling int, differing array<bigint>"
    return materialize(both.mapInArrow(lambda b: _compared(b, min_percent), found), "near-compared")


def _candidates(compared: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of classes with a common pivot that could be linked although one of them isn't linked with it.

    They have some of the differences that are telling for ``a`` in common, the rarest of
    all taken first. If neither is linked with the pivot, the rarest one that they have in
    common is telling for both.
    """
    each = compared.where("differing is not null").select("a", "b", "linked", "telling", F.size("differing").alias("n"), F.explode("differing").alias("shingle"))
    # A changed word makes several shingles that the same classes have: they count as one, known by who has them.
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("classes"), F.bit_xor(F.xxhash64("a")).alias("holders")).where("classes > 1")
    found = F.sort_array(F.collect_list(F.struct("classes", "holders"))).alias("found")
    differences = each.join(common, "shingle").groupBy("a", "b", "linked", "telling", "n").agg(found)
    # Differences that no other class has are the rarest and come before.
    rarest = F.slice("found", F.lit(1), F.greatest(F.lit(0), F.col("telling") - F.col("n") + F.size("found")))
    placed = differences.select("a", "linked", rarest.alias("rarest"), F.explode(F.array_distinct("found")).alias("shared"))
    placed = placed.select("a", "linked", F.array_contains("rarest", F.col("shared")).alias("telling"), "shared.holders")
    placed = materialize(placed, "near-differences")
    one, other = placed.where("telling").alias("one"), placed.where("not linked").alias("other")
    met = (F.col("one.holders") == F.col("other.holders")) & (F.col("one.a") != F.col("other.a")) & (F.col("one.linked") | F.col("other.telling"))
    return one.join(other, met).select(F.least("one.a", "other.a").alias("a"), F.greatest("one.a", "other.a").alias("b")).distinct()


def _components(links: DataFrame) -> DataFrame:
    """``class, label`` for every class that has a link."""
    ends = links.union(links.select("b", "b"))
    return bipartite_components(ends, "a", "b").withColumnRenamed("a", "class")


def near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Size of the shingle set and component of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when they share ``min_percent`` hundredths of their
    distinct shingles. ``component_id`` is the smallest ``doc_id`` that can be
    reached over links. Texts without words, and NULL, have no shingles and are
    components of their own; a NULL id is never the smallest unless all are NULL.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    factors = hash_factors(band_count(min_percent))
    signatures = rows.mapInArrow(lambda b: _signatures(b, factors), "doc_id long, n_shingles long, class binary, bands array<bigint>")
    signed = materialize(signatures, "near-signatures")
    full = signed.where("n_shingles > 0")
    classes = materialize(full.groupBy("class").agg(F.min("doc_id").alias("first_id")), "near-classes")
    buckets = full.select("class", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket")).distinct()
    buckets = materialize(buckets, "near-buckets")

    # What others were copied from meets more of them than they meet each other: it makes the best pivot.
    members = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = buckets.join(members, "bucket")
    degrees = met.groupBy("class").agg(F.sum("members").alias("degree"))
    shared = materialize(met.drop("members").join(degrees, "class"), "near-shared")
    pivots = shared.groupBy("bucket").agg(F.max(F.struct("degree", "class", "n")).alias("pivot"))
    to_pivot = shared.join(pivots, "bucket").where(F.col("class") != F.col("pivot.class"))
    to_pivot = to_pivot.select(F.col("class").alias("a"), F.col("pivot.class").alias("b")).distinct()
    many = to_pivot.groupBy("b").agg((F.count(F.lit(1)) > 1).alias("many"))
    stars = materialize(to_pivot.join(many, "b"), "near-stars")
    met = stars.select(F.col("a").alias("class")).union(stars.select(F.col("b").alias("class"))).distinct()
    sets = class_sets(rows, classes.join(met, "class", "left_semi"))
    compared = compare(sets, stars, min_percent)
    links = compared.where("linked").select("a", "b")

    # Others of a bucket can only be linked if one of them isn't linked with the pivot.
    possible = _candidates(compared)
    labels = materialize(_components(links), "near-labels")
    label = lambda c: labels.select(F.col("class").alias(c), F.col("label").alias(f"label_{c}"))
    known = possible.join(label("a"), "a", "left").join(label("b"), "b", "left")
    apart = known.where(F.coalesce("label_a", "a") != F.coalesce("label_b", "b")).select("a", "b", F.lit(False).alias("many"))
    links = links.union(compare(sets, materialize(apart, "near-pairs"), min_percent).where("linked").select("a", "b"))

    labelled = classes.join(_components(links), "class")
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    linked = labelled.join(smallest, "label").select("class", "component_id")
    member_of = classes.join(linked, "class", "left").select("class", F.coalesce("component_id", "first_id").alias("component_id"))
    out = full.select("doc_id", "n_shingles", "class").join(materialize(member_of, "near-members"), "class")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return out.select("doc_id", "n_shingles", "component_id").union(alone)


def drop_near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest ``doc_id``; texts without words all stay.

    All columns are kept. Of rows that repeat the staying id, one stays.
    """
    gone = near_duplicates(docs, min_percent).where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__id"))
    left = docs.join(gone, docs["doc_id"].eqNullSafe(gone["__id"]), "left_anti")
    words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    copy = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(1)))
    return left.withColumn("__copy", copy).where((F.col("__copy") == 1) | ~words).drop("__copy")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of near-duplicates, and whether it is the one that stays."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
