"""Exact top-k search by integer inner product, a block of vectors at a time.

Each component is a term with an integer weight. A shard's vectors are ordered so
that similar ones lie in the same block, and every block knows the largest and
smallest weight of each term. For a query these give a bound on the score of any
vector in the block. Blocks are scored in the order of their bounds, until no
bound reaches the k-th best score found so far.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.vectors import search_shards, usable
from stagewise.sources.tables import read_table

SCALE = 256
BLOCK = 32
# Sums of products below this are exact in double precision.
EXACT = float(2**53)
LONG = 2**63 - 1


class BlockIndex:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Vectors next to the same one of a few evenly spaced vectors share blocks.
        pivots = vectors[:: max(1, len(vectors) // 64)]
        nearest = (vectors @ pivots.T - (pivots**2).sum(axis=1) / 2).argmax(axis=1)
        order = np.lexsort((ids, nearest))
        self.ids, self.weights = ids[order], np.floor(vectors[order] * SCALE)
        starts = np.arange(0, len(ids), BLOCK)
        self.most = np.maximum.reduceat(self.weights, starts)
        self.least = np.minimum.reduceat(self.weights, starts)
        self.largest = float(np.abs(self.weights).max())

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        if self.largest * float(np.abs(query).max()) * len(query) < EXACT:
            return (self.weights[rows] @ query).astype(np.int64)
        whole = [int(x) for x in query]
        sums = (sum(int(a) * b for a, b in zip(row, whole)) for row in self.weights[rows])
        return np.array([max(-LONG, min(LONG, s)) for s in sums], np.int64)

    def search(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        queries = np.floor(vectors * SCALE)
        bounds = np.maximum(queries, 0) @ self.most.T + np.minimum(queries, 0) @ self.least.T
        slack = np.abs(queries) @ np.maximum(np.abs(self.most), np.abs(self.least)).T * 1e-9  # 0.0 where sums are exact
        bounds += np.where(slack < EXACT * 1e-9, 0, slack)
        at, found, scores = [], [], []
        for i, (own, query) in enumerate(zip(ids, queries)):
            best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
            order = np.argsort(-bounds[i], kind="stable")
            done, wave = 0, 4
            while done < len(order) and (len(best) < k or bounds[i, order[done]] >= best[-1]):
                rows = (order[done:done + wave, None] * BLOCK + np.arange(BLOCK)).ravel()
                rows = rows[rows < len(self.ids)]
                rows = rows[self.ids[rows] != own]
                best_ids = np.concatenate((best_ids, self.ids[rows]))
                best = np.concatenate((best, self._scores(rows, query)))
                # One place per id, so that repeated rows cannot push others out.
                top = np.lexsort((best_ids, -best))
                top = top[np.sort(np.unique(best_ids[top], return_index=True)[1])][:k]
                best_ids, best = best_ids[top], best[top]
                done, wave = done + wave, wave * 2
            at.append(np.full(len(best), i))
            found.append(best_ids)
            scores.append(best)
        return np.concatenate(at), np.concatenate(found), np.concatenate(scores)


def top_k(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query the ``k`` rows with the highest inner product: ``query_id, rank, vec_id, score``.

    Components are multiplied by 256 and rounded down. ``is_query`` is a condition on the column ``id``. Ties go
    to the smaller id, and a query never finds its own id. Vectors that are null, empty or hold null or non-finite
    components take no part; vectors of different lengths do not meet. Scores beyond the range of a long are set
    to its end. Other columns are ignored.
    """
    return search_shards(usable(vectors, id_col, vector_col), is_query, BlockIndex, k, "long")


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the whole embeddings table for every row whose id is divisible by 50."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)
