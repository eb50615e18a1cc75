import random
import re
from collections import Counter

from lakeloom.llm import outliers as ol


def counts(text):
    text = text or ""
    words = re.findall(ol.WORD, text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(ol.WORD, x)]
    return len(words), sum(map(len, words)), sum(c in ol.SYMBOLS for c in text), len(lines) - len(set(lines)), len(covered)


def test_counts_against_brute_force(spark, odd_documents):
    rng = random.Random(7)
    texts = ["".join(rng.choice(["a", "b", " ", " ", "\n", "#"]) for _ in range(rng.randrange(300))) for _ in range(80)]
    made = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    key = lambda r: repr(r)
    for docs in (odd_documents, made):
        got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ol.text_statistics(docs).collect()]
        assert sorted(got, key=key) == sorted(((r.doc_id, *counts(r.text)) for r in docs.collect()), key=key)


def test_distance_and_verdicts(spark):
    """A quarter of the texts are made-up symbol junk, which plain means would be drawn to."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    rows = []
    for i in range(400):
        words = [word() for _ in range(rng.randrange(20, 80))]
        rows.append((i, " ".join(w + "$$$%%%" * (i % 4 == 0) for w in words), "en", "big" if i % 10 else None))
    judged = ol.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in judged if not r.kept} == {i for i in range(0, 400, 4)}


def test_small_groups_have_their_own_measure(spark):
    """Made-up texts: 20 and 49 clean ones in a script with few blanks are kept, and symbol junk among them is not."""
    rng = random.Random(9)
    word = lambda least, most: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(least, most)))
    text = lambda least, most: [word(least, most) for _ in range(rng.randrange(20, 80))]
    rows = [(i, " ".join(text(2, 9)), "en", "s") for i in range(400)]
    rows += [(1000 + i, " ".join(text(15, 40)), "th", "s") for i in range(49)]
    rows += [(2000 + i, " ".join(text(15, 40)), "ja", "s") for i in range(20)]
    rows += [(3000 + i, " ".join(w + "$%" * 30 for w in text(15, 40)), lang, "s") for i, lang in enumerate(["th", "ja", "en"])]
    judged = ol.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in judged if not r.kept} == {3000, 3001, 3002}


def test_odd_rows(odd_documents, no_documents):
    judged = ol.judge_quality(odd_documents)
    assert judged.count() == odd_documents.count() and judged.where("kept is null").count() == 0
    assert ol.judge_quality(no_documents).count() == 0
