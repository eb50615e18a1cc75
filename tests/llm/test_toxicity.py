import itertools
import random

import numpy as np

from lakeloom.llm import toxicity as tx


def examples(n, seed):
    """Made up for the test: harmless words, among which some texts have words with a marked stem."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 9)))
    texts, toxic = [], []
    for i in range(n):
        words = [word() for _ in range(rng.randrange(20, 200))]
        if i % 4 == 0:
            for at in rng.sample(range(len(words)), 4):
                words[at] = "zorgvik" + word()[:3]
        texts.append(" ".join(words))
        toxic.append(int(i % 4 == 0))
    return texts, toxic


def test_marginals_against_all_taggings():
    rng = np.random.default_rng(1)
    change, weights = rng.normal(size=(2, 2)), rng.normal(size=9)
    matrix, at = tx.segments(weights, np.array([9]))
    got = tx.marginals(matrix, np.array([True]), change).ravel()[at]
    total, toxic = 0.0, np.zeros(9)
    for tags in itertools.product((0, 1), repeat=9):
        path = [0, *tags, 0]
        p = np.exp(sum(change[a, b] for a, b in zip(path, path[1:])) + np.dot(tags, weights))
        total += p
        toxic += p * np.array(tags)
    assert np.allclose(got, toxic / total)


def test_expected_pairs_against_all_taggings():
    rng = np.random.default_rng(3)
    change, weights = rng.normal(size=(2, 2)), rng.normal(size=6)
    matrix, _ = tx.segments(weights, np.array([6]))
    got, total, expected = np.zeros((2, 2)), 0.0, np.zeros((2, 2))
    tx.marginals(matrix, np.array([True]), change, got)
    padding = matrix.shape[1] - 6
    for tags in itertools.product((0, 1), repeat=6):
        path = [0, *tags] + [0] * padding
        p = np.exp(sum(change[a, b] for a, b in zip(path, path[1:])) + np.dot(tags, weights))
        total += p
        for a, b in zip(path, path[1:]):
            expected[a, b] += p
    assert np.allclose(got, expected / total)


def labelled(spark, texts, toxic):
    return spark.createDataFrame([(i, v, t) for i, (t, v) in enumerate(zip(texts, toxic))], "id long, toxic int, text string")


def test_long_texts_do_not_depend_on_their_neighbours(spark):
    model = tx.train(labelled(spark, *examples(200, 1)))
    texts = [" ".join(examples(30, 2)[0]), "", *examples(6, 3)[0]]
    together = model.tag(texts)
    assert all(np.allclose(a, model.tag([t])[0]) for a, t in zip(together, texts))


def test_held_out_accuracy(spark):
    texts, toxic = examples(600, 4)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    model = tx.fit_toxicity(docs, labels)
    rows = tx.score_toxicity(docs, model).where(tx.held_out()).collect()
    right = [(r.score >= 0.5) == bool(toxic[r.doc_id]) for r in rows]
    assert len(rows) > 80 and sum(right) >= 0.97 * len(right)
    for r in rows:
        for s in r.spans:
            assert texts[r.doc_id][s.start : s.end].startswith("zorgvik")
    kept = {r.doc_id for r in tx.drop_toxic(docs, model).collect()}
    assert kept == {r.doc_id for r in tx.score_toxicity(docs, model).where("score < 0.5").collect()}


def test_odd_rows(spark, odd_documents, no_documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = tx.fit_toxicity(odd_documents, none)
    assert tx.score_toxicity(odd_documents, model).count() == tx.drop_toxic(odd_documents, model).count() == odd_documents.count()
    assert tx.drop_toxic(odd_documents, model).columns == odd_documents.columns
    assert tx.score_toxicity(no_documents, model).count() == 0
