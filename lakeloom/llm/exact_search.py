"""Exact nearest vectors by integer inner product, without an index that could miss one.

Vectors count as sparse rows of integer weights. Candidates are turned over into posting
lists, one per component. Every query adds its weighted postings, term after term, to a
dense array with one score per candidate, and a partition of that array selects the best.
Candidates are dealt over blocks, which all queries pass through; what the blocks select
is merged per query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A component x weighs floor(SCALE * x).
SCALE = 256
#: Candidates of a block on average; smaller inputs make one block for each core.
BLOCK_VECTORS = 1 << 18

_HITS = "query_id long, vec_id long, score long"


def to_weights(vectors: pa.ListArray) -> np.ndarray:
    """Integer weights, one row for each vector; shorter vectors end in zeros."""
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if np.abs(values).max(initial=0) >= 1 << 62:
        raise OverflowError("a component is too large for integer weights")
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores in falling order; of equal scores the first come first."""
    chosen = np.arange(len(scores))
    if k < len(scores):
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        chosen = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
    return chosen[np.lexsort([chosen, -scores[chosen]])]


class Postings:
    """Posting lists of some candidates, which are sorted by id: per component, places and weights."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        self.ids, self.most = ids, int(np.abs(weights).max(initial=0))
        self.lists = []
        for column in weights.T.astype(np.int32 if self.most < 1 << 31 else np.int64, order="C"):
            places = np.flatnonzero(column)
            # Where most candidates have the component, adding zeros to the others is quicker than picking places.
            self.lists.append((slice(None), column) if 2 * len(places) > len(ids) else (places, column[places]))

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` candidates with another id than the query's."""
        bound = self.most * int(np.abs(query).max(initial=0)) * max(1, len(query))
        if bound >= 1 << 63:
            raise OverflowError(f"scores of vector {query_id} don't fit 64 bits")
        query = query.astype(np.int32 if bound < 1 << 31 else np.int64)
        scores = np.zeros(len(self.ids), query.dtype)
        for weight, (places, weights) in zip(query, self.lists):
            if weight:
                scores[places] += weight * weights
        own = slice(*np.searchsorted(self.ids, [query_id, query_id + 1]))
        ids, scores = (np.delete(a, own) if own.stop > own.start else a for a in (self.ids, scores))
        chosen = best(scores, k)
        return ids[chosen], scores[chosen].astype(np.int64)


def _search(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows (block, is_query, vec_id, vector) come sorted: the candidates of a block, then all queries."""
    block, strips = None, []
    for batch in batches:
        kinds = 2 * batch.column(0).to_numpy() + batch.column(1).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(kinds)) + 1).tolist(), len(kinds)]
        for a, b in zip(edges, edges[1:]):
            part = batch.slice(a, b - a)
            ids, weights = part.column(2).to_numpy(), to_weights(part.column(3))
            number, is_query = divmod(int(kinds[a]), 2) if b > a else (block, True)
            if number != block:
                block, strips = number, []
            if not is_query:
                strips.append(Postings(ids, weights))
                continue
            for query_id, query in zip(ids.tolist(), weights):
                found = [s.search(query_id, query, k) for s in strips]
                if not found:
                    continue
                near, scores = (np.concatenate(c) for c in zip(*found))
                chosen = best(scores, k)  # strips follow each other by id
                columns = [np.full(len(chosen), query_id), near[chosen], scores[chosen]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def exact_neighbours(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row that ``queries`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id, rank, vec_id,
    score``; equal scores rank by ``vec_id``, and with fewer candidates there are fewer
    rows. Rows without an id, and vectors that are NULL or hold a NULL, NaN or infinite
    component, take no part. A query never finds its own id. Of rows that repeat an id
    all are candidates, and the greatest vector is the query.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = whole.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    blocks = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // BLOCK_VECTORS))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    candidates = rows.select(block.alias("block"), F.lit(0).alias("is_query"), "vec_id", "embedding")
    asked = whole.where(queries).groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.max("embedding").alias("embedding"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    both = candidates.union(asked.select(everywhere, F.lit(1), "vec_id", "embedding"))
    dealt = both.repartitionById(blocks, "block").sortWithinPartitions("block", "is_query", "vec_id")
    hits = dealt.mapInArrow(lambda batches: _search(batches, k), _HITS)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    return exact_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
