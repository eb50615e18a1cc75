import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from lakeloom.llm import repeats as rp


def brute(rows, length):
    texts = [(r.text or "").encode() for r in rows]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for r, t in zip(rows, texts):
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i in range(len(t)) if gone[i] and (i == 0 or not gone[i - 1]))
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out.append((r.doc_id, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def result(df):
    return sorted(map(tuple, df.collect()), key=repr)


def passages(spark):
    """Texts that share passages just below, at and above the length, whole copies and near copies."""
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdefghé ") for _ in range(n))
    common, rows = text(300), []
    for i in range(60):
        n = rng.choice([30, 150, 170, 200, 300])
        rows.append(text(rng.randrange(400)) + common[:n] + text(rng.randrange(1, 300)))
    near = text(900)
    rows += [near[:i] + "#" + near[i:] for i in range(0, 900, 90)] + [near, near, "x" * 199, "x" * 200, "y" * 201, "ab" * 300]
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


def test_suffix_array_and_common_prefixes():
    rng = random.Random(1)
    for data in (b"", b"a", b"\0" * 30, b"ab" * 40, bytes(rng.choice(b"\0ab") for _ in range(500))):
        order, words = rp.suffix_array(np.frombuffer(data, np.uint8))
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        shared = rp.common_prefixes(order, words, np.array([0]), np.array([len(data)]), 20)
        for a, b in zip(order.tolist(), order[1:].tolist()):
            same = next((k for k in range(20) if data[a + k : a + k + 1] != data[b + k : b + k + 1] or max(a, b) + k >= len(data)), 20)
            assert shared[b] == same


@pytest.mark.parametrize("shard", [rp.SHARD_STRETCHES, 7])
def test_against_counting_all_strings(spark, odd_documents, shard, monkeypatch):
    """Small shards split the common passage's anchors, whose strings are merged in several parts."""
    monkeypatch.setattr(rp, "SHARD_STRETCHES", shard)
    monkeypatch.setattr(rp, "MERGE_STRINGS", 100 * shard)
    for docs in (passages(spark), odd_documents):
        assert result(rp.repeated_passages(docs)) == brute(docs.collect(), rp.LENGTH)


def test_blocks_and_no_documents(spark, no_documents, monkeypatch):
    text = passages(spark).first().text.encode() * 3
    monkeypatch.setattr(rp, "BLOCK", 100)
    found = list(rp.stretches(text, 200))
    assert sum(c for _, c, _, _ in found) == len(text) - 199
    assert [s for s, *_ in found[1:]] == [s + c for s, c, *_ in found[:-1]]
    assert rp.repeated_passages(no_documents).count() == 0
