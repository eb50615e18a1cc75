"""Repeated passages, found with suffix arrays and cut out of the texts.

A byte goes when a string of ``length`` bytes that covers it also starts anywhere
else, in the same text or another. Texts are bytes in UTF-8.

Every such string has an anchor: of its 32-byte grams the one with the smallest
hash. Equal strings have equal anchors, so a text is cut into stretches of strings
with one anchor, and only stretches with a common anchor are compared. Stretches
that are equal as a whole are settled by their digests. The bytes of the others go
to shards by anchor, and each shard sorts its suffixes and takes the common prefixes
of neighbours. An anchor with too many stretches for one shard is dealt over
several, whose sorted strings are then merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import materialize

#: Bytes of a string that counts as repeated.
LENGTH = 200
#: Stretches of a shard, and strings of a merge, on average.
SHARD_STRETCHES, MERGE_STRINGS = 2048, 200_000
#: Starts that are searched for anchors at a time.
BLOCK = 1 << 20

_GRAM = 32
_STRETCHES = "text_id long, start long, n_starts long, anchor long, digest binary"
_FOUND = "text_id long, start long, n_starts long, part long, strings binary, places binary"


def stretches(data: bytes, length: int) -> Iterator[tuple[int, int, int, bytes]]:
    """``start, number of starts, anchor, digest`` of the stretches of ``data``."""
    view, width = memoryview(data), length - _GRAM + 1
    for offset in range(0, len(data) - length + 1, BLOCK):
        h = np.frombuffer(view[offset : offset + BLOCK + length - 1], np.uint8).astype(np.uint64)
        for step in (1, 2, 4, 8, 16):
            h = h[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + h[step:]
            h ^= h >> np.uint64(31)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        # The smallest hash of each string's grams, and where it is; of equal ones the first.
        low = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
        span, n = 1, len(h) - width + 1
        while 2 * span <= width:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        low = np.minimum(low[:n], low[width - span : width - span + n])
        first = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
        counts = np.diff(np.append(first, n))
        anchors = h[(low[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)].view(np.int64)
        for s, c, a in zip((first + offset).tolist(), counts.tolist(), anchors.tolist()):
            yield s, c, a, xxhash.xxh3_128_digest(view[s : s + c + length - 1])


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of ``data`` by Larsson-Sadakane refinement, and its 8-byte words at every position."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(n, np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i : i + n]
    order = np.argsort(words)
    ranks, slots, keys, depth = np.empty(n, np.int64), np.arange(n), words[order], 8
    suffixes, moved = order.copy(), order
    while True:
        # Suffixes with equal keys share the slot of their first as their rank; those that stand alone are settled.
        head = np.ones(len(keys), bool)
        head[1:] = keys[1:] != keys[:-1]
        ranks[moved] = slots[np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))]
        slots = slots[~(head & np.append(head[1:], True))]
        if not len(slots):
            return suffixes, words
        moved = suffixes[slots]
        ahead = moved + depth
        following = np.where(ahead < n, ranks[np.minimum(ahead, n - 1)], n - 1 - ahead)
        keys = ranks[moved] * (n + depth + 1) + following + depth
        order = np.argsort(keys)
        moved, keys = moved[order], keys[order]
        suffixes[slots] = moved
        depth *= 2


def common_prefixes(suffixes: np.ndarray, words: np.ndarray, begins: np.ndarray, sizes: np.ndarray, most: int) -> np.ndarray:
    """Bytes, up to ``most``, that each suffix shares with the one before it in order, by text position.

    Kasai's rule, applied to all pieces of the text (``begins``, ``sizes``) at a time:
    the next position shares at least one byte less than this one.
    """
    n = len(words)
    before = np.full(n, -1)
    before[suffixes[1:]] = suffixes[:-1]
    words = np.concatenate([words, np.zeros(most + 8, np.uint64)])
    borders = np.uint64(1) << (np.arange(8, dtype=np.uint64) * np.uint64(8))
    longest_first = np.argsort(-sizes)
    begins, sizes = begins[longest_first], -sizes[longest_first]
    shared, known = np.zeros(n, np.int64), np.zeros(len(begins), np.int64)
    for j in range(-sizes[0] if len(sizes) else 0):
        at = begins[: np.searchsorted(sizes, -j)] + j
        other = before[at]
        known = np.where(other < 0, 0, np.maximum(known[: len(at)] - 1, 0))
        todo = np.flatnonzero((other >= 0) & (known < most))
        while len(todo):
            k = known[todo]
            equal = 8 - np.searchsorted(borders, words[at[todo] + k] ^ words[other[todo] + k], "right")
            known[todo] = k + equal
            todo = todo[(equal == 8) & (k + 8 < most)]
        known = np.minimum(known, np.minimum(most, n - np.maximum(at, other)))
        shared[at] = known
    return shared


def repeated_starts(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes inside the ``pieces``, in sorted order.

    Returns where they start in the joined pieces, which of them equal the string
    before them, and where the pieces begin.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    begins = np.cumsum(sizes) - sizes
    suffixes, words = suffix_array(data)
    shared = common_prefixes(suffixes, words, begins, sizes, length)[suffixes]
    left = np.repeat(begins + sizes, sizes) - np.arange(len(data))
    whole = np.flatnonzero(left[suffixes] >= length)
    equal = np.zeros(len(whole), bool)
    if len(whole) > 1:
        equal[1:] = np.minimum.reduceat(shared[: whole[-1] + 1], whole[:-1] + 1) >= length
    return suffixes[whole], equal, begins


def _to_stretches(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, pa.int64()) for n in ("text_id", "start", "n_starts", "anchor")] + [("digest", pa.binary())])

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    rows = []
    for batch in batches:
        for text_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for s in stretches(text.as_py(), length):
                rows.append((text_id, *s))
                if len(rows) == 50_000:
                    yield batch_of(rows)
                    rows = []
    if rows:
        yield batch_of(rows)


def _to_pieces(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches of each text."""
    for batch in batches:
        for text_id, text, wanted in zip(batch.column(0), batch.column(1), batch.column(2)):
            data = memoryview(text.as_buffer())
            w = pa.RecordBatch.from_struct_array(wanted.values)
            for i in range(0, w.num_rows, 10_000):
                part = w.slice(i, 10_000)
                ends = zip(part.column("start").to_pylist(), part.column("n_starts").to_pylist())
                pieces = pa.array([bytes(data[s : s + c + length - 1]) for s, c in ends], pa.binary())
                ids = pa.array([text_id.as_py()] * part.num_rows, pa.int64())
                columns = [ids, *(part.column(n) for n in ("start", "single", "shard", "split")), pieces]
                yield pa.RecordBatch.from_arrays(columns, names=["text_id", "start", "single", "shard", "split", "piece"])


def _search_shard(table: pa.Table, length: int, parts: int) -> pa.Table:
    """Repeated starts of a shard's stretches; of a split anchor, also its sorted strings, cut into ``parts``."""
    pieces = table.column("piece").to_pylist()
    text_ids, starts, single = (table.column(c).to_numpy() for c in ("text_id", "start", "single"))
    at, equal, begins = repeated_starts(pieces, length)
    repeated = equal | np.append(equal[1:], False)
    joined = b"".join(pieces)
    marks = np.zeros(len(joined) + 2, np.int8)
    marks[at[repeated] + 1] = 1
    edges = np.diff(marks)
    first, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    piece = np.searchsorted(begins, first, "right") - 1
    new = single[piece]
    first, end, piece = first[new], end[new], piece[new]
    rows = {"text_id": text_ids[piece], "start": starts[piece] + first - begins[piece], "n_starts": end - first}
    found = pa.table({**rows, "part": pa.nulls(len(first), pa.int64()), "strings": pa.nulls(len(first), pa.binary()), "places": pa.nulls(len(first), pa.binary())})
    if table.column("split")[0].as_py() < 0:
        return found
    distinct, open_ = at[~equal], ~repeated[~equal]
    strings = np.array([xxhash.xxh3_128_digest(joined[i : i + length]) for i in distinct.tolist()], "S16")
    piece = np.searchsorted(begins, distinct, "right") - 1
    open_ &= single[piece]
    places = np.stack([np.where(open_, text_ids[piece], -1), starts[piece] + distinct - begins[piece]], axis=1)
    order = np.argsort(strings)
    strings, places = strings[order], places[order]
    borders = np.array([((i << 64) // parts).to_bytes(8, "big") for i in range(parts)], "S16")
    cuts = [*np.searchsorted(strings, borders).tolist(), len(strings)]
    runs = [(i, strings[a:b].tobytes(), places[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    none = pa.nulls(len(runs), pa.int64())
    part, strings, places = zip(*runs)
    columns = [none, none, none, pa.array(part, pa.int64()), pa.array(strings, pa.binary()), pa.array(places, pa.binary())]
    return pa.concat_tables([found, pa.table(columns, names=found.column_names)])


def _merge_shards(table: pa.Table) -> pa.Table:
    """Places whose string another shard has too."""
    runs = [np.frombuffer(s, "S16") for s in table.column("strings").to_pylist()]
    every = np.sort(np.concatenate(runs))
    out = []
    for run, places in zip(runs, table.column("places").to_pylist()):
        places = np.frombuffer(places, np.int64).reshape(-1, 2)
        wanted = places[:, 0] >= 0
        run, places = run[wanted], places[wanted]
        out.append(places[np.searchsorted(every, run, "right") - np.searchsorted(every, run, "left") > 1])
    places = np.concatenate(out)
    return pa.table({"text_id": places[:, 0], "start": places[:, 1], "n_starts": np.ones(len(places), np.int64)})


def _cut(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sha, text, found in zip(batch.column(0), batch.column(1), batch.column(2)):
            data, spans = text.as_py(), []
            for s, n in sorted((f["start"], f["n_starts"]) for f in found.as_py()):
                stop = s + n + length - 1
                if spans and s <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], stop)
                else:
                    spans.append([s, stop])
            ends = zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(data)])
            kept = b"".join(data[a:b] for a, b in ends)
            removed = pa.array([[{"start": a, "stop": b} for a, b in spans]], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
            columns = [pa.array([sha.as_py()]), removed, pa.array([kept], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["text_sha256", "spans", "kept"])


def _repeated_places(texts: DataFrame, length: int) -> DataFrame:
    """``text_id, start, n_starts``: runs of starts in distinct ``texts`` whose strings start elsewhere too."""
    long_ = texts.where(F.octet_length("text") >= length).select("text_id", "text")
    places = long_.mapInArrow(lambda b: _to_stretches(b, length), _STRETCHES)
    places = materialize(places.withColumn("place", F.monotonically_increasing_id()), "repeat-stretches")
    kinds = places.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("places"), F.min("place").alias("first"))
    kinds = materialize(kinds, "repeat-kinds")
    variants = materialize(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1"), "repeat-anchors")
    shared = materialize(kinds.join(variants, "anchor", "left").where("places > 1 or variants > 1"), "repeat-shared")
    hits = materialize(places.join(shared, ["anchor", "digest"]), "repeat-hits")
    settled = hits.where("places > 1").select("text_id", "start", "n_starts")

    # One stretch of each kind stands for all equal ones.
    unsettled = hits.where("variants > 1 and place = first")
    split = F.col("variants") > SHARD_STRETCHES
    sizes = unsettled.agg(F.count(F.lit(1)), F.sum(F.when(split, F.col("n_starts")))).first()
    shards, parts = sizes[0] // SHARD_STRETCHES + 1, (sizes[1] or 0) // MERGE_STRINGS + 1
    share = F.when(split, F.pmod(F.xxhash64("digest"), F.ceil(F.col("variants") / SHARD_STRETCHES))).otherwise(F.lit(-1))
    shard = F.when(split, F.col("anchor")).otherwise(F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    stretch = F.struct("start", "n_starts", (F.col("places") == 1).alias("single"), shard.alias("shard"), share.cast("long").alias("split"))
    wanted = unsettled.groupBy("text_id").agg(F.collect_list(stretch).alias("wanted"))
    pieces = long_.join(wanted.hint("shuffle_hash"), "text_id").mapInArrow(
        lambda b: _to_pieces(b, length), "text_id long, start long, single boolean, shard long, split long, piece binary"
    )
    found = materialize(pieces.groupBy("shard", "split").applyInArrow(lambda t: _search_shard(t, length, parts), _FOUND), "repeat-found")
    merged = found.where("part is not null").groupBy("part").applyInArrow(_merge_shards, "text_id long, start long, n_starts long")
    return settled.union(found.where("part is null").select("text_id", "start", "n_starts")).union(merged)


def cut_texts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every distinct text of ``docs`` (``text``) that loses bytes, with what it loses and what stays.

    Returns ``text_sha256`` (of the whole text, lowercase hex), ``spans`` (the maximal
    removed runs, in bytes) and ``kept`` (the remaining bytes). ``length`` is at
    least 32. A text that occurs twice goes entirely if it has ``length`` bytes;
    NULL and shorter texts lose nothing.
    """
    if length < _GRAM:
        raise ValueError(f"length must be at least {_GRAM}")
    texts = docs.select(F.col("text").cast("binary").alias("text")).where("text is not null").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    texts = materialize(texts.withColumn("text_id", F.monotonically_increasing_id()), "repeat-texts")
    found = _repeated_places(texts, length).groupBy("text_id").agg(F.collect_list(F.struct("start", "n_starts")).alias("found"))
    once = texts.where("copies = 1").join(found.hint("shuffle_hash"), "text_id").select(F.sha2("text", 256), "text", "found")
    spans = "array<struct<start: bigint, stop: bigint>>"
    cut = once.mapInArrow(lambda b: _cut(b, length), f"text_sha256 string, spans {spans}, kept binary")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.octet_length("text").cast("long").alias("stop"))).cast(spans)
    copied = texts.where((F.col("copies") > 1) & (F.octet_length("text") >= length))
    return cut.union(copied.select(F.sha2("text", 256), whole, F.lit(b"")))


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What every row of ``docs`` (``doc_id``, ``text``) loses: see :func:`cut_texts`.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``; NULL texts count as empty.
    Rows that repeat an id are judged one by one, like all others.
    """
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    cut = cut_texts(docs, length).select("text_sha256", removed.alias("removed"), F.size("spans").cast("long").alias("spans"), F.sha2("kept", 256).alias("rest"))
    cut = materialize(cut, "repeat-cut")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("text_sha256"))
    none = F.lit(0).cast("long")
    return rows.join(cut, "text_sha256", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("removed", none).alias("n_removed"),
        F.coalesce("spans", none).alias("n_spans"),
        F.coalesce("rest", "text_sha256").alias("kept_sha256"),
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the bytes it loses to repeated passages and the digest of what stays."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
