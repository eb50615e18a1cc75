import random
import re

from lakeloom.llm import licenses as li


def places(text):
    """Every place of every phrase, by looking at each word."""
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(li.WORD, text)
    found = []
    for phrase, label in li.PHRASES.items():
        p = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    return len(words), sorted(found)


def test_phrases_against_brute_force(spark, odd_documents):
    rng = random.Random(5)
    vocabulary = "cc by general public license all rights reserved gnu other BY, CC-BY licensed under the sa 4 0".split()
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(400))) for _ in range(60)]
    own = [p.split() for passages in li.TEMPLATES.values() for p in passages]  # runs of the passages' own words
    runs = lambda: (w[a : a + rng.randrange(1, 9)] for w in rng.choices(own, k=40) for a in [rng.randrange(len(w))])
    texts += ["the apache license, the general public license"] + [" ".join(w for run in runs() for w in run) for _ in range(60)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for docs in (odd_documents, made):
        got = li.scan_licenses(docs).collect()
        want = sorted((r.doc_id is None, r.doc_id or 0, *places(r.text)) for r in docs.collect())
        assert sorted((r.doc_id is None, r.doc_id or 0, r.n_words, sorted((p.word, p.label) for p in r.places)) for r in got) == want


def test_runs_are_the_longest_known():
    rng = random.Random(6)
    passages = [[rng.choice("abc") for _ in range(12)] for _ in range(5)]
    known = {tuple(p[i:j]) for p in passages for i in range(12) for j in range(i + 1, 13)}
    automaton = li.SuffixAutomaton(passages)
    text = [rng.choice("abcd") for _ in range(500)]
    state = length = 0
    for i, word in enumerate(text):
        state, length = automaton.step(state, length, word)
        assert length == max((n for n in range(1, min(12, i + 1) + 1) if tuple(text[i + 1 - n : i + 1]) in known), default=0)
        run = text[i + 1 - length : i + 1]
        ends = {(p, j) for p, words in enumerate(passages) for j in range(12) if length and words[max(0, j + 1 - length) : j + 1] == run}
        assert not length or automaton.ends[state] == ends


def test_passages_with_changed_words():
    scan = li.LicenseScanner(li.PHRASES, li.TEMPLATES).scan
    text = li.TEMPLATES["mit"][0].split()
    spans = scan("Some words. " + " ".join(text[:8] + ["and"] + text[9:]).upper())["spans"]
    assert [(s["label"], s["first_word"], s["last_word"]) for s in spans] == [("mit", 2, len(text) + 1)]
    assert scan("permission is granted to go")["spans"] == []


def test_related_notices():
    """Every passage is found under its own label alone, also where another differs from it in a word."""
    scan = li.LicenseScanner(li.PHRASES, li.TEMPLATES).scan
    for label, passages in li.TEMPLATES.items():
        for p in passages:
            assert [(s["label"], s["covered"]) for s in scan(f"Made up. {p.title()}. Made up.")["spans"]] == [(label, 1.0)]


def test_no_rows(no_documents):
    assert li.scan_licenses(no_documents).count() == 0
