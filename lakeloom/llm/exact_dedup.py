"""Exact duplicates by content-defined chunk recipes.

A text is cut into chunks where a rolling hash of its last bytes says so, so
equal texts get equal chunks. Chunks are deduplicated to identifiers, and a
document becomes its recipe: the ordered list of its chunks' identifiers. Equal
recipes mean equal texts, so only recipes are compared and moved; each distinct
chunk's bytes move once, to verify that no two different chunks share an
identifier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.session import materialize

#: Characters that do not count when texts are compared: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
#: Bytes of a chunk: at least, on average beyond that, and at most.
CHUNK_MIN, CHUNK_MEAN, CHUNK_MAX = 512, 1024, 16384

_RECIPES = "doc_id long, n_chars long, text_sha256 string, recipe binary"


def chunk_ends(data: bytes) -> list[int]:
    """End positions of the content-defined chunks of ``data``."""
    n = len(data)
    if n <= CHUNK_MIN:
        return [n] if n else []
    b = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    # A hash of the 8 bytes from each position on, built from pairs, then fours, then eights.
    for width, factor in ((1, 0x01000193), (2, 0x85EBCA6B), (4, 0xC2B2AE35)):
        b = b[:-width] * np.uint32(factor) + b[width:]
    b ^= b >> np.uint32(15)
    cuts = np.flatnonzero(b * np.uint32(0x9E3779B1) < np.uint32(2**32 // CHUNK_MEAN)) + 8
    ends, last = [], 0
    for cut in [*cuts.tolist(), n]:
        while cut - last > CHUNK_MAX:
            last += CHUNK_MAX
            ends.append(last)
        if cut - last >= CHUNK_MIN and cut < n:
            ends.append(cut)
            last = cut
    if last < n:
        ends.append(n)
    return ends


def _chunks(text: str | None) -> tuple[bytes, list[bytes]]:
    data = (text or "").encode("utf-8", "surrogatepass").translate(None, BLANKS)
    ends = chunk_ends(data)
    return data, [data[a:b] for a, b in zip([0, *ends], ends)]


def _recipes(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chars, shas, recipes = [], [], []
        for value in batch.column(1):
            text = value.as_py()
            data, chunks = _chunks(text)
            chars.append(len(text or ""))
            shas.append(hashlib.sha256(data).hexdigest())
            recipes.append(b"".join(hashlib.sha256(c).digest()[:width] for c in chunks))
        columns = [batch.column(0).cast(pa.int64()), pa.array(chars, pa.int64()), pa.array(shas, pa.string()), pa.array(recipes, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_chars", "text_sha256", "recipe"])


def _contents(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: dict[bytes, bytes] = {}
        clashing = []
        for value in batch.column(0):
            for c in _chunks(value.as_py())[1]:
                key = hashlib.sha256(c).digest()[:width]
                if seen.setdefault(key, c) != c:
                    clashing.append((key, c))
        rows = [*seen.items(), *clashing]
        for i in range(0, len(rows), 4000):
            keys, contents = zip(*rows[i : i + 4000])
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(contents, pa.binary())], names=["id", "chunk"])


def chunk_recipes(docs: DataFrame, id_bytes: int = 16) -> DataFrame:
    """Recipe, length and normalized SHA-256 of every document, with verified chunk identifiers.

    Identifiers are ``id_bytes`` of the chunk's digest. If two different chunks
    share one, the width is doubled and the recipes are made again.
    """
    while True:
        width = id_bytes
        chunks = docs.select("text").mapInArrow(lambda b: _contents(b, width), "id binary, chunk binary")
        shared = chunks.distinct().groupBy("id").count().where("count > 1")
        if width >= 32 or shared.isEmpty():
            break
        id_bytes *= 2
    recipes = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(lambda b: _recipes(b, width), _RECIPES)
    return materialize(recipes, "recipes")


def exact_duplicates(docs: DataFrame, id_bytes: int = 16) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the row that stays for its text.

    Texts are equal when they are identical without blanks; NULL counts as
    empty. Of equal texts the one with the most characters stays, then the one
    with the smallest ``doc_id`` (a NULL id counts as the smallest). Of rows that repeat both id and text,
    one has ``kept`` true. Returns ``doc_id, n_chars, keep_id, group_size, kept, text_sha256``.
    """
    recipes = chunk_recipes(docs, id_bytes)
    groups = recipes.groupBy("recipe").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id")).alias("best")
    )
    # Repeated rows travel as one row with a count. They are dealt out by id as well, so that the
    # join below gets its own exchange, which Spark can split where one text has very many copies.
    rows = recipes.repartition("recipe", "doc_id").groupBy("recipe", "doc_id", "n_chars", "text_sha256").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    best = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("n_chars") == -F.col("best.shorter"))
    return rows.join(groups, "recipe").select(
        "doc_id",
        "n_chars",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        best.alias("best"),
        "text_sha256",
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
    ).select("doc_id", "n_chars", "keep_id", "group_size", (F.col("best") & (F.col("copy") == 1)).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another, staying row has; all columns are kept.

    See :func:`exact_duplicates` for which row stays. The documents are matched
    to the verdicts on their id, so each moves once.
    """
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("__id"), F.col("n_chars").alias("__n"))
    same = docs["doc_id"].eqNullSafe(kept["__id"]) & (F.length(F.coalesce(docs["text"], F.lit(""))) == kept["__n"])
    found = docs.join(kept, same, "left_semi")
    # Rows that repeat an id and a text all match its verdict; the first of them stays.
    blanks = F.translate(F.coalesce("text", F.lit("")), BLANKS.decode(), "")
    first = Window.partitionBy("doc_id", F.xxhash64(blanks)).orderBy(F.lit(1))
    return found.withColumn("__copy", F.row_number().over(first)).where("__copy = 1").drop("__copy")


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text, the group's size and the text's digest."""
    verdicts = exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return verdicts.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
