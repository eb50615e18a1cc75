import math
import random

import pytest
from pyspark.sql import functions as F

from lakeloom.llm import exact_search as es

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute(rows, k, every):
    """All pairs, compared one by one."""
    sound = [r for r in rows if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    weights = [(r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in sound if r.vec_id is not None]
    out = []
    for q in {i for i, _ in weights if i % every == 0}:
        query = max((list(r.embedding), w) for (i, w), r in zip(weights, [r for r in sound if r.vec_id is not None]) if i == q)[1]
        near = sorted((-sum(a * b for a, b in zip(query, w)), i) for i, w in weights if i != q)[:k]
        out += [(q, n, i, -s) for n, (s, i) in enumerate(near, 1)]
    return sorted(out)


def vectors(spark):
    """Random vectors, some of them sparse, with many equal ones, repeated ids and vectors that must stay out."""
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.2) if i % 3 or rng.random() < 0.2 else 0.0 for _ in range(16)], 1, "x") for i in range(300)]
    rows += [(300 + i, rows[8][1], 1, "x") for i in range(60)]
    rows += [(20, rows[3][1], 1, "x"), (21, rows[3][1], 1, "x"), (21, rows[3][1], 1, "x"), (400, rows[5][1][:7], None, None), (410, [], 1, "x")]
    odd = [None, [None] + [0.1] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    rows += [(420 + 10 * i, v, 1, "x") for i, v in enumerate(odd)] + [(None, rows[1][1], 1, "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("k", [1, 5, 1000])
def test_against_all_pairs(spark, monkeypatch, k):
    frame = vectors(spark)
    found = es.exact_neighbours(frame, F.col("vec_id") % 10 == 0, k)
    assert sorted(map(tuple, found.collect())) == brute(frame.collect(), k, 10)


def test_several_strips_in_a_block(spark):
    frame = vectors(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = es.exact_neighbours(frame, F.col("vec_id") % 10 == 0).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found)) == brute(frame.collect(), 5, 10)


def test_large_weights_and_no_rows(spark):
    frame = spark.createDataFrame([(0, [1e6, -1e6], 1, "x"), (1, [0.5, 1.0], 1, "x"), (2, [3e7, 0.0], 1, "x")], SCHEMA)
    assert sorted(map(tuple, es.exact_neighbours(frame, F.col("vec_id") == 0).collect())) == brute(frame.collect(), 5, 5)
    assert es.exact_neighbours(frame.limit(0), F.lit(True)).count() == 0
