"""Fill-in-the-middle training texts: a text's middle moves behind its prefix and suffix.

Texts are cut at line ends. All bytes of a batch are moved together: the cuts give a
difference array whose running sum is each byte's shift, and the bytes are scattered
to their shifted places. The way back finds the markers in the written text and
gathers the bytes from where they lie, so it needs neither the cuts nor the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Markers before the prefix, the suffix and the middle; all have the form ``<letter>``.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Orders of the parts: the prefix first, or the suffix first.
PSM, SPM, PLAIN = "psm", "spm", "plain"
#: Bytes that are moved at a time, and texts are taken together up to so many bytes.
BLOCK, GROUP = 1 << 20, 1 << 24

_MARK = len(PREFIX)
_TURNED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class Infill:
    """How texts are turned: a seed for all choices, and percentages of texts turned and of those with the suffix first."""

    seed: int = 7
    percent: int = 100
    spm_percent: int = 50

    def choices(self, doc_ids: list[int | None]) -> np.ndarray:
        """Four 32-bit numbers of each document, from a hash of the seed and its id."""
        digests = (hashlib.sha256(f"{self.seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids)
        return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def move(data: np.ndarray, at: np.ndarray, shifts: np.ndarray, out: np.ndarray, back: bool = False) -> None:
    """Shift runs of bytes: the run that begins at ``at[i]`` (ascending; the first is 0) goes ``shifts[i]`` places on.

    With ``back``, bytes are gathered from their shifted places in ``data`` instead.
    """
    changes = np.diff(shifts, prepend=0)
    shift, size = 0, len(out) if back else len(data)
    for a in range(0, size, BLOCK):
        b = min(a + BLOCK, size)
        i, j = np.searchsorted(at, [a, b])
        moved = np.zeros(b - a, np.int64)
        np.add.at(moved, at[i:j] - a, changes[i:j])  # runs without bytes share their place with the next
        moved[0] += shift
        np.cumsum(moved, out=moved)
        shift = moved[-1]
        moved += np.arange(a, b)
        if back:
            out[a:b] = data[moved]
        else:
            out[moved] = data[a:b]


def _markers(data: np.ndarray) -> np.ndarray:
    """Places of markers."""
    at = np.flatnonzero(data[: -_MARK + 1] == PREFIX[0]) if len(data) >= _MARK else np.zeros(0, np.int64)
    at = at[data[at + 2] == PREFIX[2]]
    return at[np.isin(data[at + 1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])]


def _parts(lengths: np.ndarray, spm: np.ndarray, turned: np.ndarray) -> np.ndarray:
    """Where prefix, middle and suffix begin in a turned text, from their lengths (three columns each)."""
    prefix, middle, suffix = lengths.T
    first = np.where(spm, suffix, prefix) + 2 * _MARK
    places = np.stack([np.where(spm, first, _MARK), prefix + suffix + 3 * _MARK, np.where(spm, _MARK, first)], axis=1)
    plain = np.cumsum(lengths, axis=1) - lengths
    return np.where(turned[:, None], places, plain)


def turn(data: np.ndarray, ends: np.ndarray, numbers: np.ndarray, how: Infill) -> dict[str, np.ndarray]:
    """Turn the texts that end at ``ends`` in ``data``; ``numbers`` are their :meth:`Infill.choices`."""
    starts = np.append(0, ends[:-1])
    line_ends = np.flatnonzero(data == 10) + 1
    before = np.searchsorted(line_ends, starts, "right")
    lines = np.searchsorted(line_ends, ends, "right") - before
    open_ = (ends > starts) & (data[np.maximum(ends, 1) - 1] != 10) if len(data) else np.zeros(len(ends), bool)
    n = lines + open_

    marks = _markers(data)
    holder = np.searchsorted(ends, marks, "right")
    plain = (ends == starts) | (numbers[:, 2] % 100 >= how.percent)
    plain[holder[marks + _MARK <= ends[holder]]] = True
    spm = ~plain & (numbers[:, 3] % 100 < how.spm_percent)

    units = np.sort(numbers[:, :2] % (n + 1)[:, None], axis=1)
    line_ends = np.append(line_ends, 0)  # for texts without lines
    cuts = [np.where(u == 0, starts, np.where(u > lines, ends, line_ends[np.minimum(before + u - 1, len(line_ends) - 1)])) for u in units.T]
    begins = np.stack([starts, *cuts], axis=1)
    lengths = np.diff(np.column_stack([begins, ends]), axis=1)
    sizes = ends - starts + np.where(plain, 0, 3 * _MARK)
    first = np.cumsum(sizes) - sizes
    places = first[:, None] + _parts(lengths, spm, ~plain)

    out = np.empty(int(sizes.sum()), np.uint8)
    move(data, begins.ravel(), (places - begins).ravel(), out)
    for mark, place in zip((PREFIX, MIDDLE, SUFFIX), places[~plain].T):
        out[(place - _MARK)[:, None] + np.arange(_MARK)] = np.frombuffer(mark, np.uint8)

    # Characters begin with every byte that doesn't continue one.
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80, dtype=np.int64))
    counts = np.diff(chars[np.column_stack([begins, ends])], axis=1)
    form = np.where(plain, PLAIN, np.where(spm, SPM, PSM))
    return {"n": n, "form": form, "plain": plain, "prefix_chars": counts[:, 0], "middle_chars": counts[:, 1], "data": out, "ends": first + sizes}


def turn_back(data: np.ndarray, ends: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The original texts, and where they end, from turned texts and their forms."""
    starts = np.append(0, ends[:-1])
    turned, spm = forms != PLAIN, forms == SPM
    marks = _markers(data)
    marks = marks[turned[np.searchsorted(ends, marks, "right")]]
    if len(marks) != 3 * turned.sum():
        raise ValueError("a turned text doesn't have exactly three markers")
    lengths = np.zeros((len(ends), 3), np.int64)
    lengths[:, 0] = ends - starts
    first, second, third = marks.reshape(-1, 3).T
    parts = np.stack([second - first - _MARK, ends[turned] - third - _MARK, third - second - _MARK], axis=1)
    lengths[turned] = np.where(spm[turned][:, None], parts[:, [2, 1, 0]], parts)
    places = starts[:, None] + _parts(lengths, spm, turned)
    sizes = lengths.sum(axis=1)
    begins = (np.cumsum(sizes) - sizes)[:, None] + np.cumsum(lengths, axis=1) - lengths
    out = np.empty(int(sizes.sum()), np.uint8)
    move(data, begins.ravel(), (places - begins).ravel(), out, back=True)
    return out, np.cumsum(sizes)


def _groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows whose texts have some ``GROUP`` bytes together, with these bytes and where each text ends."""
    for batch in batches:
        texts = batch.column(column)
        width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        a = 0
        while a < len(texts):
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + GROUP, "right")) - 1)
            yield batch.slice(a, b - a), data[offsets[a] : offsets[b]], offsets[a + 1 : b + 1] - offsets[a]
            a = b


def _strings(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.append(0, ends).astype(np.int64)
    large = pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(data))
    return large.cast(pa.string())


def _turn(batches: Iterable[pa.RecordBatch], how: Infill) -> Iterator[pa.RecordBatch]:
    for batch, data, ends in _groups(batches, "text"):
        t = turn(data, ends, how.choices(batch.column("doc_id").to_pylist()), how)
        chars = [pa.array(t[c], pa.int64(), mask=t["plain"]) for c in ("prefix_chars", "middle_chars")]
        columns = [batch.column("doc_id"), pa.array(t["n"], pa.int64()), pa.array(t["form"]), *chars, _strings(t["data"], t["ends"])]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def _turn_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, ends in _groups(batches, "output"):
        texts = _strings(*turn_back(data, ends, np.array(batch.column("form").to_pylist(), dtype=object)))
        yield batch.append_column("text", texts)


def infill_documents(docs: DataFrame, how: Infill = Infill()) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) as a fill-in-the-middle text.

    Returns ``doc_id``, ``n`` (lines), ``form`` (``psm``, ``spm`` or ``plain``), the
    characters of prefix and middle, and ``output``. Empty texts, NULL and texts that
    contain a marker stay ``plain``. Choices depend on the id alone, so rows that
    repeat an id are cut by the same numbers; a NULL id counts as an id of its own.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(lambda batches: _turn(batches, how), _TURNED)


def restore_documents(turned: DataFrame) -> DataFrame:
    """``turned`` with the original ``text``, rebuilt from ``output`` and ``form``; other columns stay."""
    rest = turned.drop("text")
    return rest.mapInArrow(_turn_back, StructType([*rest.schema, StructField("text", StringType())]))


def infill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Form and cuts of every document, with digests of the turned text and of the text restored from it."""
    restored = restore_documents(infill_documents(spark.read.parquet(f"{folder}/documents.parquet")))
    return restored.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"),
    )
