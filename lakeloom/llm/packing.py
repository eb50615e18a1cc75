"""Packing tokenized documents into fixed-length training sequences.

A token window can be filled exactly by a few short documents (say 900 + 1148,
or 300 + 700 + 1048). Each task enumerates such shallow combinations of the
document lengths it holds, solves by non-negative least squares how often each
combination must be repeated to use up the length histogram, rounds the repeat
counts and places whole documents accordingly. What rounding leaves over is
packed greedily, cutting a document only where nothing fits the gap.

The plan is made per task over blocks of bounded size, so packing needs no
shuffle, holds one block of token ids in memory, and a lost task is simply run
again. A task's last, partly filled sequence is cut into power-of-two lengths,
which need no padding.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 2048
END_OF_DOCUMENT = 1
#: Token ids held by a task at a time (4 bytes each), unless one document has more.
BLOCK_TOKENS = 8_000_000
#: Lengths of which all pairs are tried for combinations of three.
FREQUENT_LENGTHS = 96

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, sequence_length long, token_ids binary"


def length_combinations(counts: np.ndarray, frequent: int = FREQUENT_LENGTHS) -> list[tuple[int, ...]]:
    """Multisets of one to three lengths (or one length repeated) that sum to the window.

    ``counts[n]`` is the number of documents of length ``n``; the window is the
    last index. All pairs are enumerated, and all triples that hold two of the
    ``frequent`` most frequent lengths.
    """
    window = len(counts) - 1
    present = [int(n) for n in np.flatnonzero(counts) if n]
    found = {(n,) * (window // n) for n in present if window % n == 0 and window // n <= 8}
    found |= {(n, window - n) for n in present if n <= window - n and counts[window - n]}
    top = sorted(sorted(present, key=lambda n: (-counts[n], n))[:frequent])
    for i, a in enumerate(top):
        for b in top[i:]:
            c = window - a - b
            if c > 0 and counts[c]:
                found.add(tuple(sorted((a, b, c))))
    return sorted(found)


def repeat_counts(counts: np.ndarray, combinations: list[tuple[int, ...]], steps: int = 150) -> np.ndarray:
    """Non-negative least squares: repeats x of the combinations that bring A·x close to ``counts``.

    Solved with multiplicative updates, which keep x non-negative and never
    increase the squared error.
    """
    if not combinations:
        return np.zeros(0)
    rows = np.concatenate([np.asarray(c) for c in combinations])
    cols = np.repeat(np.arange(len(combinations)), [len(c) for c in combinations])
    n = len(combinations)
    goal = np.bincount(cols, weights=counts[rows], minlength=n)
    x = np.ones(n)
    for _ in range(steps):
        used = np.bincount(rows, weights=x[cols], minlength=len(counts))
        x *= goal / np.maximum(np.bincount(cols, weights=used[rows], minlength=n), 1e-12)
    return x


def plan_block(lengths: np.ndarray, window: int) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Arrange items of the given lengths (each below the window) into full sequences.

    Returns the full sequences and the items of the last, partly filled one, as
    lists of ``(item, start within the item, length)``.
    """
    counts = np.bincount(lengths, minlength=window + 1)
    waiting: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for item in range(len(lengths) - 1, -1, -1):
        if lengths[item]:
            waiting[int(lengths[item])].append((item, 0))
    counts[0] = 0
    sequences = []
    combinations = length_combinations(counts)
    repeats = np.rint(repeat_counts(counts, combinations)).astype(int)
    for k in np.argsort(-repeats, kind="stable"):
        parts = combinations[k]
        for _ in range(repeats[k]):
            if any(len(waiting[n]) < parts.count(n) for n in parts):
                break
            sequences.append([(*waiting[n].pop(), n) for n in parts])

    # The rest: the longest item that fits the gap, else one is cut to fill it.
    # Bit n of `lengths_left` tells whether an item of length n waits.
    lengths_left = sum(1 << n for n, items in waiting.items() if items)

    def take(n: int) -> tuple[int, int]:
        nonlocal lengths_left
        got = waiting[n].pop()
        if not waiting[n]:
            lengths_left ^= 1 << n
        return got

    current, gap = [], window
    while lengths_left:
        fitting = lengths_left & ((1 << (gap + 1)) - 1)
        if fitting:
            n = fitting.bit_length() - 1
            current.append((*take(n), n))
            gap -= n
        else:
            n = lengths_left.bit_length() - 1
            item, start = take(n)
            current.append((item, start, gap))
            waiting[n - gap].append((item, start + gap))
            lengths_left |= 1 << (n - gap)
            gap = 0
        if not gap:
            sequences.append(current)
            current, gap = [], window
    return sequences, current


def _powers_of_two(parts: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut the parts of one sequence into sequences whose lengths are powers of two."""
    total = sum(n for *_, n in parts)
    parts = parts[::-1]
    for bit in range(total.bit_length() - 1, -1, -1):
        gap, current = total & (1 << bit), []
        while gap:
            item, start, n = parts.pop()
            if n > gap:
                parts.append((item, start + gap, n - gap))
                n = gap
            current.append((item, start, n))
            gap -= n
        if current:
            yield current


def byte_level_encoder(tokenizer_file: str):
    """``text -> numpy uint32 ids`` for a byte-level BPE vocabulary file of the ``tokenizers`` library.

    The merges are run by ``tiktoken``, which gives the same ids several times
    faster. Texts it refuses (very long runs without a split point) go through
    ``tokenizers`` itself.
    """
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    # Byte-level vocabularies write the 188 printable Latin-1 bytes as themselves, the others from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", []) if t.get("special")}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    slow = []

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except BaseException as refused:  # the merge code reports its own limits as a panic, not as an Exception
            if isinstance(refused, (KeyboardInterrupt, SystemExit, MemoryError)):
                raise
            if not slow:
                from tokenizers import Tokenizer

                slow.append(Tokenizer.from_file(tokenizer_file))
            return np.asarray(slow[0].encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode


def _pack(batches: Iterable[pa.RecordBatch], tokenizer_file: str, window: int, end_id: int, block_tokens: int) -> Iterator[pa.RecordBatch]:
    encode = byte_level_encoder(tokenizer_file)
    task = TaskContext.get()
    next_sequence = (task.partitionId() if task else 0) << 36
    end = np.array([end_id], dtype=np.uint32)
    #: Items still to place: (doc_id, tokens of the whole document, start of the item in it, ids of the item).
    pool: list[tuple[int | None, int, int, np.ndarray]] = []
    held = 0
    out: list[tuple] = []

    def emit(parts: list[tuple[int, int, int]]) -> None:
        nonlocal next_sequence
        offset, total = 0, sum(n for *_, n in parts)
        for item, start, n in parts:
            doc_id, doc_tokens, first, ids = pool[item]
            out.append((doc_id, first + start, n, doc_tokens, next_sequence, offset, total, ids[start : start + n].astype("<u4").tobytes()))
            offset += n
        next_sequence += 1

    def flush() -> Iterator[pa.RecordBatch]:
        for i in range(0, len(out), 2000):
            names = [c.split()[0] for c in _PIECES.split(", ")]
            types = [pa.int64()] * 7 + [pa.binary()]
            columns = zip(*out[i : i + 2000])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
        out.clear()

    def place(last: bool) -> None:
        nonlocal pool, held
        full, rest = plan_block(np.array([len(ids) for *_, ids in pool], dtype=np.int64), window)
        for parts in full:
            emit(parts)
        if last:
            for parts in _powers_of_two(rest):
                emit(parts)
            rest = []
        pool = [(pool[i][0], pool[i][1], pool[i][2] + s, pool[i][3][s : s + n].copy()) for i, s, n in rest]
        held = sum(len(ids) for *_, ids in pool)

    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids = np.concatenate([encode(text.as_py() or ""), end])
            whole = len(ids) // window * window
            pool.append((doc_id.as_py(), len(ids), 0, ids))
            for start in range(0, whole, window):
                emit([(len(pool) - 1, start, window)])
            pool[-1] = (doc_id.as_py(), len(ids), whole, ids[whole:].copy())
            if whole == len(ids):
                pool.pop()
            held += len(ids) - whole
            if held >= block_tokens:
                place(last=False)
            if len(out) >= 2000:
                yield from flush()
    if pool:
        place(last=True)
    yield from flush()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = WINDOW,
    end_id: int = END_OF_DOCUMENT,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack every token into sequences of at most ``window``.

    Each document's ids are those of the byte-level vocabulary in
    ``tokenizer_file`` (default: ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names) followed by ``end_id``. One row
    per piece of a document: where it starts in the document, its length, the
    document's token count, its sequence and offset there, the sequence's length,
    and the piece's ids as little-endian unsigned 32-bit integers. Every
    sequence is full or has a power-of-two length.

    A NULL or empty text is a document of the end token alone. Rows that repeat a
    ``doc_id`` are packed separately, rows without one keep NULL; other columns
    are ignored. An empty input gives no rows.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pack(batches, path, window, end_id, block_tokens), _PIECES
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into 2048-token sequences: one row per piece, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_length"
    )
