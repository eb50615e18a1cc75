import re
from collections import defaultdict

import pytest

from lakeloom.llm import mixing


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Reshare what is over the limit by weight until no target is above it."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        rest = share * sum(sizes.values()) - sum(fixed.values())
        free = [s for s in names if s not in fixed]
        goal = {s: rest * w[s] / sum(w[x] for x in free) for s in free}
        over = {s: most * sizes[s] for s in free if goal[s] > most * sizes[s]}
        if not over:
            return fixed | goal
        fixed |= over


def check(docs, slack):
    rows = docs.collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += len(re.findall(mixing.WORD, r.text or ""))
    want, taken = targets(sizes), defaultdict(int)
    got = mixing.mix_documents(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
    for s in sizes:
        assert abs(taken[s] - want[s]) <= slack(s)
    return got


def test_targets_are_met(spark):
    rows = [(i, "w " * (1 + i * 37 % 90), f"s{min(i % 17, 7)}" if i % 17 != 11 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    got = check(docs, lambda s: 90)
    again = mixing.mix_documents(docs.repartition(3)).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))


def test_longer_documents_get_better_odds(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "repeat('w ', if(id % 2 = 0, 10, 200)) AS text", "if(id % 3 = 0, 'a', 'b') AS source")
    mean = {r["size"]: r["c"] for r in mixing.mix_documents(docs).where("source = 'b'").groupBy("size").agg({"copies": "avg"}).withColumnRenamed("avg(copies)", "c").collect()}
    assert mean[200] > mean[10]


def test_odd_rows(odd_documents, no_documents):
    check(odd_documents, lambda s: 6000)  # within the longest document
    assert mixing.mix_documents(no_documents).count() == 0
    assert mixing.mixed_documents(no_documents).count() == 0


def test_the_mix_repeats_rows(odd_documents):
    mixed = mixing.mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    decided = mixing.mix_documents(odd_documents).selectExpr("sum(if(size = 0, 1, copies))").first()[0]
    assert mixed.count() == decided
