import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeloom.llm import packing


def test_plan_fills_windows_with_whole_items():
    lengths = np.array([300, 700, 1048] * 50 + [900, 1148] * 50 + [2047, 1])
    full, rest = packing.plan_block(lengths, 2048)
    assert all(sum(n for *_, n in s) == 2048 for s in full)
    assert sum(len(s) for s in full) + len(rest) == len(lengths)  # nothing is cut


def test_repeat_counts_fit_the_histogram():
    counts = np.zeros(101)
    counts[[30, 70, 50]] = 40, 40, 20
    combinations = packing.length_combinations(counts)
    x = packing.repeat_counts(counts, combinations)
    used = np.zeros(101)
    for c, r in zip(combinations, x):
        np.add.at(used, list(c), r)
    assert np.allclose(used, counts, atol=0.5)


def test_round_trip(spark, odd_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(odd_documents.coalesce(2), window=64, block_tokens=500).collect()
    want = defaultdict(list)
    for r in odd_documents.collect():
        want[r.doc_id].append([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT])
    got, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.token_ids, dtype="<u4").tolist()
        assert len(ids) == p.length
        got[p.doc_id].append((p.start, ids))
        sequences[p.sequence_id].append((p.offset, p.length, p.sequence_length))
    for doc_id, texts in want.items():
        assert sorted(i for _, ids in got[doc_id] for i in ids) == sorted(i for ids in texts for i in ids)
        if len(texts) == 1:
            assert [i for _, ids in sorted(got[doc_id]) for i in ids] == texts[0]
    for parts in sequences.values():
        at = 0
        for offset, length, total in sorted(parts):
            assert offset == at
            at += length
        assert at == total and (at == 64 or at & (at - 1) == 0)


def test_empty(no_documents):
    assert packing.pack_documents(no_documents).count() == 0


@pytest.mark.parametrize("text", ["a<|endoftext|>b", " " * 5000, "\x85\x1c x\u2028 'll'S", "字" * 3000, "１２ ½ Ⅷ\u200d"])
def test_ids_are_those_of_the_tokenizers_library(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.byte_level_encoder(path)(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
