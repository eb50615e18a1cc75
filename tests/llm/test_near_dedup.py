import random

import corpus_pipeline
from lakeloom.llm import near_dedup as nd


def brute(rows, percent=nd.MIN_PERCENT):
    """Components over all pairs of documents, compared on the shingles themselves."""
    sets = []
    for r in rows:
        w = "".join(c.lower() if c.isascii() else c for c in r.text or "")
        for blank in "\t\n\x0b\x0c\r":
            w = w.replace(blank, " ")
        w = [x for x in w.split(" ") if x]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    out = []
    for i, r in enumerate(rows):
        ids = [rows[j].doc_id for j in range(len(rows)) if label[j] == label[i] and rows[j].doc_id is not None]
        out.append((r.doc_id, len(sets[i]), min(ids, default=None)))
    return sorted(out, key=repr)


def result(df):
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in df.collect()), key=repr)


def edited(spark):
    """Copies with growing numbers of changed words, and texts that share a passage only."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts, shared = [], [word() for _ in range(120)]
    for _ in range(8):
        base = [word() for _ in range(200)]
        for changes in range(8):
            w = list(base)
            for i in rng.sample(range(200), changes):
                w[i] = word()
            texts.append(" ".join(w))
        texts.append(" ".join(shared + base[:100]))
    rng.shuffle(texts)
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_against_all_pairs(spark, odd_documents):
    for docs in (odd_documents, edited(spark)):
        assert result(nd.near_duplicates(docs)) == brute(docs.collect())


def test_dropping(spark, odd_documents, no_documents):
    docs = edited(spark)
    assert {r.doc_id for r in nd.drop_near_duplicates(docs).collect()} == {c for _, _, c in brute(docs.collect())}
    assert nd.drop_near_duplicates(odd_documents).columns == odd_documents.columns
    assert nd.drop_near_duplicates(no_documents).count() == nd.near_duplicates(no_documents).count() == 0


def test_corpus_leaves_out_copies_from_80_percent(spark):
    """Made-up texts of 100 shingles; changing the last words of a copy leaves 90 or 88 of them in common."""
    base = [f"w{i}" for i in range(104)]
    copy = lambda changed: " ".join(base[:-changed] + [f"x{i}" for i in range(changed)])
    for changed, left in ((10, {1}), (12, {1, 2})):  # 90 of 110 and 88 of 112 shingles
        docs = spark.createDataFrame([(1, " ".join(base)), (2, copy(changed))], "doc_id long, text string")
        assert {r.doc_id for r in corpus_pipeline.remove_near_copies(spark, docs, "").collect()} == left


def test_bands_for_each_limit():
    """Pairs at the least similarity are missed equally seldom, whatever it is."""
    for percent in (50, 80, 85, 99, 100):
        assert (1 - (percent / 100) ** (2 * nd.BAND_FUNCTIONS)) ** nd.band_count(percent) <= nd.MAX_MISSED
