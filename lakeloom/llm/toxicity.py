"""Toxicity scores from a linear-chain conditional random field over words.

Every word is tagged toxic or clean. A tag's weight comes from the word, its
beginnings and its end, so that inflected forms of an insult are known by their
stem; transitions make tags of neighbouring words depend on each other.
Forward-backward gives each word's marginal probability, from which follow the
toxic spans and, through a small logistic model, the score of the document.

The labels say only which documents are toxic. For training, words of toxic
documents count as toxic where they carry a mark that toxic documents have far
more often than clean ones. The model is fitted on a bounded number of labelled
documents, each taken whole. Executors keep their words and add up the slopes of
every step, so that the driver holds the weights and no text. Scoring takes memory
proportional to the longest text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import materialize

#: Labelled rows to learn from at most, of each label.
SAMPLE_ROWS = 4000
#: One in so many labelled rows is held out: those whose CRC-32 of the id is a multiple of it.
HELD_OUT = 5
#: Weights of hashed marks.
BUCKETS = 1 << 20
#: Words of a segment that is computed as one row of a matrix.
SEGMENT = 64
#: Segments that are trained on at a time, passes over all of them and the step of the gradient ascent.
GROUP, EPOCHS, STEP = 1000, 25, 0.5
#: Tasks of a pass at most; the driver gets the slopes of all of them at once.
TASKS = 32
#: One in so many sampled documents is set aside for the weights of the document score.
SCORED = 4
#: A mark needs so many toxic documents, and so many times the share that it has among clean documents.
MIN_DOCUMENTS, MIN_RATIO = 5, 25.0
#: Weight by which padding is clean for certain.
CLEAN = -30.0

WORD = re.compile(r"[^\W\d_]+")

_TRAINED = "marks binary, words binary, tags binary, ends binary"
_SLOPES = "at binary, slopes binary, bias double, pairs array<double>"
_SCORES = "doc_id long, score double, spans array<struct<start:int,end:int,probability:double>>"


def marks(word: str) -> list[int]:
    """Hashed marks of a lower-case word: the word itself, its beginnings and its end."""
    parts = ("=" + word, word[:5], word[:6], word[:7], word[:8], "-" + word[-4:])
    return [zlib.crc32(p.encode("utf-8", "surrogatepass")) % BUCKETS for p in parts]


def segments(weights: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay out word weights of several texts in rows of ``SEGMENT``; each text starts a row and ends with padding.

    Returns the matrix and the flat position of every word in it.
    """
    lengths = np.diff(ends, prepend=0)
    rows = lengths // SEGMENT + 1
    first = (np.cumsum(rows) - rows) * SEGMENT
    at = np.arange(len(weights)) + np.repeat(first - (ends - lengths), lengths)
    matrix = np.full(int(rows.sum()) * SEGMENT, CLEAN)
    matrix[at] = weights
    return matrix.reshape(-1, SEGMENT), at


def marginals(matrix: np.ndarray, starts: np.ndarray, change: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
    """Probability of the toxic tag for every cell; ``starts`` marks rows that begin a text.

    ``change`` holds the weights of going from tag to tag. Texts begin and end
    clean. Rows are first reduced to one transfer matrix each, then the few row
    borders are passed along one after the other, then all rows are filled in.
    The expected number of each pair of tags is added to ``pairs``, if given.
    """
    step = np.exp(change)
    weight = np.exp(np.clip(matrix, CLEAN, -CLEAN))
    n, width = matrix.shape
    # whole[:, i, j]: from tag i before the row to tag j at its end.
    whole = np.broadcast_to(np.eye(2), (n, 2, 2)).copy()
    for t in range(width):
        whole = whole @ step
        whole[:, :, 1] *= weight[:, t, None]
        whole /= whole.sum(axis=(1, 2), keepdims=True)
    before, after = np.empty((n, 2)), np.empty((n, 2))
    rows, begins = whole.reshape(n, 4).tolist(), starts.tolist()
    a, b = 1.0, 0.0
    for r in range(n):
        if begins[r]:
            a, b = 1.0, 0.0
        before[r] = a, b
        w = rows[r]
        a, b = a * w[0] + b * w[2], a * w[1] + b * w[3]
        a, b = a / (a + b), b / (a + b)
    a, b = 1.0, 1.0
    for r in range(n - 1, -1, -1):
        if r == n - 1 or begins[r + 1]:
            a, b = 1.0, 1.0
        after[r] = a, b
        w = rows[r]
        a, b = w[0] * a + w[1] * b, w[2] * a + w[3] * b
        a, b = a / (a + b), b / (a + b)
    forward, first = np.empty((width, n, 2)), before
    for t in range(width):
        before = before @ step
        before[:, 1] *= weight[:, t]
        before /= before.sum(axis=1, keepdims=True)
        forward[t] = before
    out = np.empty((n, width))
    for t in range(width - 1, -1, -1):
        toxic = forward[t, :, 1] * after[:, 1]
        out[:, t] = toxic / (toxic + forward[t, :, 0] * after[:, 0])
        onward = after * np.stack([np.ones(n), weight[:, t]], axis=1)
        if pairs is not None:
            joint = (forward[t - 1] if t else first)[:, :, None] * step * onward[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        after = onward @ step.T
        after /= after.sum(axis=1, keepdims=True)
    return out


class ToxicityModel:
    """Weights of marks and transitions, and of the document score."""

    def __init__(self, marks_: np.ndarray, change: np.ndarray, bias: float):
        self.marks, self.change, self.bias = marks_, change, bias
        self.document = np.array([-3.0, 0.0, 0.0])
        self.words: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": {}}  # every task fills its own

    def weight(self, word: str) -> float:
        known = self.words.get(word)
        if known is None:
            if len(self.words) > 500_000:
                self.words.clear()
            lower = word.lower()
            known = self.words[word] = self.bias + float(self.marks[marks(lower)].sum())
        return known

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """Marginal probabilities of the words of each text."""
        found = [WORD.findall(t) for t in texts]
        ends = np.cumsum([len(w) for w in found])
        weights = np.fromiter((self.weight(w) for words in found for w in words), float)
        matrix, at = segments(weights, ends)
        starts = np.zeros(len(matrix), bool)
        lengths = np.diff(ends, prepend=0)
        rows = lengths // SEGMENT + 1
        starts[np.cumsum(rows) - rows] = True
        p = marginals(matrix, starts, self.change).ravel()[at]
        return np.split(p, ends[:-1])

    @staticmethod
    def summary(p: np.ndarray) -> list[float]:
        """What a document's score rests on: the expected number of toxic words and their share."""
        total = float(p.sum())
        return [1.0, np.log(total + 0.05), np.log(total / (len(p) + 20) + 1e-3)]

    def score(self, p: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.document, self.summary(p)))))


def _count_marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents (toxic, text) of this task each mark occurs."""
    seen = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = set(WORD.findall((text.as_py() or "").lower()))
            seen[toxic, list({m for w in words for m in marks(w)})] += 1
    at = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[1, at]), pa.array(seen[0, at])], names=["mark", "toxic", "clean"])


def _training_words(batches: Iterable[pa.RecordBatch], marked: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Words and their tags of documents (toxic, text), cut into segments of which each row has ``GROUP``.

    A word is its marks, as places in the list of the marks that the row has.
    """
    known: dict[str, list[int]] = {}
    words, tags, lengths = [], [], []

    def row() -> pa.RecordBatch:
        here, places = np.unique(np.concatenate(words), return_inverse=True)
        parts = here.astype(np.int32), places.astype(np.int32), np.concatenate(tags), np.cumsum(lengths)
        return pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], names=["marks", "words", "tags", "ends"])

    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for part in _slices(WORD.finditer((text.as_py() or "").lower()), SEGMENT - 1):
                if len(known) > 200_000:
                    known.clear()
                found = np.array([known.get(w) or known.setdefault(w, marks(w)) for w in part])
                words.append(found)
                tags.append(marked[found].any(axis=1) & bool(toxic))
                lengths.append(len(part))
                if len(words) == GROUP:
                    yield row()
                    words, tags, lengths = [], [], []
    if words:
        yield row()


def _slices(found: Iterator[re.Match], size: int) -> Iterator[list[str]]:
    while part := [m.group() for m in islice(found, size)]:
        yield part


def _slopes(batches: Iterable[pa.RecordBatch], mark_weights: np.ndarray, change: np.ndarray, start: float) -> Iterator[pa.RecordBatch]:
    """How the likelihood of this task's tags changes with the weights."""
    slopes, bias, pairs = np.zeros(BUCKETS), 0.0, np.zeros((2, 2))
    for batch in batches:
        for row in zip(*batch.columns):
            here, words, tags, ends = (np.frombuffer(v.as_buffer(), t) for v, t in zip(row, (np.int32, np.int32, bool, np.int64)))
            weights = mark_weights[here][words].reshape(len(tags), -1)
            matrix, at = segments(start + weights.sum(axis=1), ends)
            true = np.zeros(matrix.size, np.int64)
            true[at] = tags
            before = np.pad(true.reshape(matrix.shape), ((0, 0), (1, 0)))[:, :-1].ravel()
            expected = np.zeros((2, 2))
            error = tags - marginals(matrix, np.ones(len(matrix), bool), change, expected).ravel()[at]
            pairs += np.bincount(2 * before + true, minlength=4).reshape(2, 2) - expected
            bias += error.sum()
            slopes[here] += np.bincount(words, np.repeat(error, weights.shape[1]), len(here))
    at = np.flatnonzero(slopes)
    columns = [pa.array([at.astype(np.int32).tobytes()], pa.binary()), pa.array([slopes[at].tobytes()], pa.binary())]
    columns += [pa.array([bias]), pa.array([pairs.ravel().tolist()], pa.list_(pa.float64()))]
    yield pa.RecordBatch.from_arrays(columns, names=["at", "slopes", "bias", "pairs"])


def _fit_tags(words: DataFrame) -> ToxicityModel:
    """Gradient ascent on the likelihood of the tags, with a step of its own for every weight."""
    context = words.sparkSession.sparkContext
    model = ToxicityModel(np.zeros(BUCKETS), np.zeros((2, 2)), -4.0)
    squares, bias_square, pair_squares = np.full(BUCKETS, 1e-2), 1e-2, np.full((2, 2), 1e-2)
    for _ in range(EPOCHS):
        shared = context.broadcast((model.marks.astype(np.float32), model.change, model.bias))
        slope, bias, pairs = -0.05 * model.marks, 0.0, np.zeros((2, 2))
        for part in words.mapInArrow(lambda batches: _slopes(batches, *shared.value), _SLOPES).collect():
            slope[np.frombuffer(part.at, np.int32)] += np.frombuffer(part.slopes)
            bias += part.bias
            pairs += np.reshape(part.pairs, (2, 2))
        shared.destroy()  # with its copies on the executors
        squares += slope**2
        bias_square += bias**2
        pair_squares += pairs**2
        model.marks += STEP * slope / np.sqrt(squares)
        model.bias += STEP * bias / np.sqrt(bias_square)
        model.change += STEP * pairs / np.sqrt(pair_squares)
    model.marks = model.marks.astype(np.float32)
    return model


def _summaries(batches: Iterable[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            x = model.summary(model.tag([text.as_py() or ""])[0])
            yield pa.RecordBatch.from_arrays([pa.array([float(toxic)]), pa.array([x], pa.list_(pa.float64()))], names=["toxic", "x"])


def train(sample: DataFrame) -> ToxicityModel:
    """Fit the model to whole documents (``id``, ``toxic`` 0 or 1, ``text``).

    Without documents of both labels there is nothing to tell apart, and all texts score alike.
    """
    tasks = min(TASKS, sample.sparkSession.sparkContext.defaultParallelism)
    sample = sample.repartition(tasks, "id").withColumn("scored", F.pmod(F.xxhash64("id"), F.lit(SCORED)) == 0)
    counts = {(r.toxic, r.scored): r["count"] for r in sample.groupBy("toxic", "scored").count().collect()}
    n_clean, n_toxic = counts.get((0, False), 0), counts.get((1, False), 0)
    if not n_clean or not n_toxic:
        model = ToxicityModel(np.zeros(BUCKETS), np.zeros((2, 2)), -4.0)
        model.document[0] = 3.0 if n_toxic else -3.0
        return model
    fitted = sample.where("not scored").select("toxic", "text")
    seen = fitted.mapInArrow(_count_marks, "mark long, toxic long, clean long").groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = (F.col("toxic") >= MIN_DOCUMENTS) & (F.col("toxic") * n_clean >= MIN_RATIO * n_toxic * (F.col("clean") + 1))
    marked = np.zeros(BUCKETS, bool)
    marked[[r.mark for r in seen.where(telling).select("mark").toLocalIterator()]] = True
    # Kept for all passes; what is lost with an executor is made again from the written sample.
    words = fitted.mapInArrow(lambda batches: _training_words(batches, marked), _TRAINED).persist()
    model = _fit_tags(words)
    words.unpersist()

    scored = sample.where("scored").select("toxic", "text").mapInArrow(lambda b: _summaries(b, model), "toxic double, x array<double>").collect()
    target = np.array([r.toxic for r in scored])
    if target.any() and not target.all():
        x, w = np.array([r.x for r in scored]), np.zeros(3)
        for _ in range(30):  # Newton's method with a light penalty
            p = 1 / (1 + np.exp(-x @ w))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
            w += np.linalg.solve(hessian, x.T @ (target - p) - 0.1 * w)
        model.document = w
    return model


def held_out(doc_id: str = "doc_id"):
    """Whether a row's label is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` documents of each label (``labels.toxic``), picked by a hash of the text's id.

    Labels other than 0 and 1 don't count. An id with both labels counts as both, and
    documents that repeat an id are all learned from.
    """
    marked = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")).distinct()
    picked = [marked.where(F.col("toxic") == v).orderBy(F.xxhash64("id"), "id").limit(rows) for v in (0, 1)]
    known = docs.select(F.col("doc_id").alias("id"), "text")
    return train(materialize(known.join(picked[0].unionByName(picked[1]), "id"), "toxicity-sample"))


def _spans(text: str, p: np.ndarray) -> list[dict]:
    """Runs of words that are more likely toxic than not, as character offsets."""
    hot = np.flatnonzero(p > 0.5)
    if not len(hot):
        return []
    where = [m.span() for m in WORD.finditer(text)]
    runs = np.split(hot, np.flatnonzero(np.diff(hot) > 1) + 1)
    return [{"start": where[r[0]][0], "end": where[r[-1]][1], "probability": float(p[r].max())} for r in runs]


def _score(batches: Iterable[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    kinds = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
    for batch in batches:
        a = 0
        texts = [t or "" for t in batch.column(1).to_pylist()]
        while a < len(texts):
            b, size = a, 0
            while b < len(texts) and (b == a or size + len(texts[b]) < 4_000_000):
                size += len(texts[b])
                b += 1
            tagged = model.tag(texts[a:b])
            scores = pa.array([model.score(p) for p in tagged], pa.float64())
            spans = pa.array([_spans(t, p) for t, p in zip(texts[a:b], tagged)], kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], scores, spans], names=["doc_id", "score", "spans"])
            a = b


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, spans`` for every row of ``docs`` (``doc_id``, ``text``).

    Spans are character offsets of toxic runs of words. NULL and texts without
    words get the score of a text in which nothing toxic was found.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(lambda batches: _score(batches, model), _SCORES)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``limit`` or more; the other rows stay as they are, repeats included."""

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.schema.get_field_index("text")
            scores = [s for part in _score([batch.select([text, text])], model) for s in part.column(1).to_pylist()]
            yield batch.filter(pa.array([s < limit for s in scores], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict for every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )
