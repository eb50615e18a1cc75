import hashlib
import random
import re
from collections import defaultdict

from lakeloom.llm import exact_dedup as ed


def brute(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append(r)
    out = []
    for text, same in groups.items():
        best = min(same, key=lambda r: (-len(r.text or ""), r.doc_id is not None, r.doc_id or 0))
        done = False
        for r in same:
            kept = not done and (r.doc_id, len(r.text or "")) == (best.doc_id, len(best.text or ""))
            done |= kept
            out.append((r.doc_id, best.doc_id, len(same), kept, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=repr)


def result(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()), key=repr)


def long_texts(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice("abcdefgh \n") for _ in range(rng.randrange(20000))) for _ in range(12)]
    texts += [t.replace(" ", "\n\n") for t in texts[:6]] + [t[:-1] + "z" for t in texts[:4]]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_against_brute_force(spark, odd_documents):
    for docs in (odd_documents, long_texts(spark)):
        assert result(ed.exact_duplicates(docs)) == brute(docs.collect())


def test_identifiers_that_clash_are_widened(spark):
    docs = long_texts(spark)
    widths = {len(r.recipe) % 2 for r in ed.chunk_recipes(docs, id_bytes=1).collect()}
    assert widths == {0}  # one byte cannot tell these chunks apart
    assert result(ed.exact_duplicates(docs, id_bytes=1)) == brute(docs.collect())


def test_chunks_survive_an_insertion():
    rng = random.Random(2)
    data = rng.randbytes(200_000)
    cut = lambda d: [d[a:b] for a, b in zip([0, *ed.chunk_ends(d)], ed.chunk_ends(d))]
    before, after = cut(data), cut(data[:1000] + b"inserted" + data[1000:])
    assert b"".join(before) == data and len(set(before) & set(after)) > 0.9 * len(before)


def test_dropping(odd_documents, no_documents):
    kept = ed.drop_exact_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    want = sum(r[3] for r in brute(odd_documents.collect()))
    assert kept.count() == want
    assert ed.drop_exact_duplicates(no_documents).count() == ed.exact_duplicates(no_documents).count() == 0
