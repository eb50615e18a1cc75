import hashlib
import random
import re

import numpy as np

from lakeloom.llm import infill as fi


def brute(doc_id, text):
    """The same text cut with a regular expression and joined again."""
    text = text or ""
    h = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text):
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 50:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def lines(n):
    """Made-up texts of short lines with markers, parts of markers and characters of up to four bytes."""
    rng = random.Random(11)
    pieces = ["", "a", "é", "𝒳y", "<", "<P", ">", "<S", "\r", "M>", " ", "long words " * 9]
    texts = ["".join(rng.choice(pieces) + rng.choice(["\n", "\n", " "]) for _ in range(rng.randrange(12))) for _ in range(n)]
    return [t[:-1] if i % 3 else t for i, t in enumerate(texts)] + ["x<P>y\nz", "<M>", "<S", "\n", "\n\n\n"]


def test_against_regular_expressions(spark, odd_documents):
    texts = lines(400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for frame in (docs, odd_documents.where("doc_id is not null")):
        turned = fi.infill_documents(frame)
        assert sorted(map(tuple, turned.collect()), key=repr) == sorted((brute(r.doc_id, r.text) for r in frame.collect()), key=repr)
        before = sorted((r.doc_id, r.text or "") for r in frame.collect())
        assert sorted((r.doc_id, r.text) for r in fi.restore_documents(turned).collect()) == before


def test_texts_longer_than_a_block(monkeypatch):
    """Cuts before, at and after the borders of blocks move the same bytes."""
    monkeypatch.setattr(fi, "BLOCK", 7)
    texts = [t.encode() for t in lines(60)]
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
    t = fi.turn(data, ends, fi.Infill().choices(list(range(len(texts)))), fi.Infill())
    outputs = np.split(t["data"], t["ends"][:-1])
    assert [o.tobytes().decode() for o in outputs] == [brute(i, x.decode())[5] for i, x in enumerate(texts)]
    back, back_ends = fi.turn_back(t["data"], t["ends"], t["form"])
    assert back.tobytes() == data.tobytes() and (back_ends == ends).all()


def test_shares(spark):
    docs = spark.range(2000).selectExpr("id doc_id", "'one\ntwo\nthree' text")
    counts = lambda how: {r.form: r["count"] for r in fi.infill_documents(docs, how).groupBy("form").count().collect()}
    assert counts(fi.Infill(percent=0)) == {"plain": 2000}
    some = counts(fi.Infill(percent=50, spm_percent=20))
    assert 900 < some["plain"] < 1100 and 150 < some["spm"] < 250


def test_odd_rows(spark, odd_documents, no_documents):
    turned = fi.infill_documents(odd_documents)
    assert turned.count() == fi.restore_documents(turned).count() == odd_documents.count()
    assert fi.restore_documents(fi.infill_documents(no_documents)).count() == 0
