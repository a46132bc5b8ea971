"""Approximate nearest neighbours by cosine on a robust-pruned directed graph.

Each shard of vectors has a graph of its own. Vectors join it in batches: a
greedy search from the entry point proposes neighbours, and pruning keeps an edge
only if no kept neighbour is nearer to its end by a set factor, so that edges
point in different directions. A query searches every shard's graph with a beam.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.vectors import search_shards, usable
from stagewise.sources.tables import read_table

DEGREE = 24
BEAM = 64
SEARCH_BEAM = 128
RELAX = 1.2
BATCH = 512
FAR = np.float32(9)


class PrunedGraph:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        keep = np.linalg.norm(vectors, axis=1) > 0
        ids, vectors = ids[keep], vectors[keep]
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        unit = (self.vectors / self.lengths[:, None]).astype(np.float32)
        # Equal directions are one node, however many vectors share it.
        self.points, node = np.unique(unit, axis=0, return_inverse=True)
        node = node.ravel()
        members = np.argsort(node, kind="stable")
        # A repeated row is one member, so that copies cannot push others out.
        same = (np.diff(node[members]) == 0) & (np.diff(self.ids[members]) == 0)
        members = members[np.concatenate((np.ones(min(1, len(members)), bool), ~same))]
        self.members = np.split(members, np.cumsum(np.bincount(node[members], minlength=len(self.points)))[:-1])
        self.edges = np.full((len(self.points), DEGREE), -1)
        if len(self.points):
            self._build()

    def _build(self) -> None:
        mix = np.random.default_rng(1).permutation(len(self.points))
        self.entry = int((self.points @ self.points.mean(axis=0)).argmax())
        mix = np.concatenate(([self.entry], mix[mix != self.entry]))
        done = 1
        while done < len(mix):
            new = mix[done:done + min(BATCH, max(8, done))]
            found, far = self._beam(self.points[new], BEAM)
            # Vectors of one batch do not find each other in the graph yet, so they are proposed as well.
            near = 1 - self.points[new] @ self.points[new].T
            np.fill_diagonal(near, FAR)
            peers = np.argsort(near, axis=1)[:, :DEGREE]
            found = np.concatenate((found, new[peers]), axis=1)
            far = np.concatenate((far, np.take_along_axis(near, peers, axis=1)), axis=1)
            self.edges[new] = self._prune(found, far)
            self._link_back(new)
            done += len(new)

    def _beam(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes that a best-first walk meets, nearest first, for all queries at once; -1 pads."""
        n = len(queries)
        found, far = np.full((n, width), -1), np.full((n, width), FAR)
        found[:, 0], far[:, 0] = self.entry, 1 - queries @ self.points[self.entry]
        walked = found < 0
        while len(open_ := np.flatnonzero(~walked.all(axis=1))):
            at = (~walked[open_]).argmax(axis=1)
            walked[open_, at] = True
            next_ = self.edges[found[open_, at]]
            known = (next_[:, :, None] == found[open_][:, None, :]).any(axis=2) | (next_ < 0)
            away = 1 - np.matmul(self.points[next_], queries[open_][:, :, None])[:, :, 0]
            away[known] = FAR
            all_far = np.concatenate((far[open_], away), axis=1)
            best = np.argsort(all_far, axis=1, kind="stable")[:, :width]
            far[open_] = np.take_along_axis(all_far, best, axis=1)
            found[open_] = np.take_along_axis(np.concatenate((found[open_], np.where(known, -1, next_)), axis=1), best, axis=1)
            walked[open_] = np.take_along_axis(np.concatenate((walked[open_], known), axis=1), best, axis=1)
        return found, far

    def _prune(self, found: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Up to ``DEGREE`` diverse neighbours from each row of candidates."""
        order = np.argsort(far, axis=1, kind="stable")
        found, far = np.take_along_axis(found, order, axis=1), np.take_along_axis(far, order, axis=1)
        points = self.points[found]
        between = 1 - np.matmul(points, points.transpose(0, 2, 1))
        left = (found >= 0) & (far < FAR)
        out, rows = np.full((len(found), DEGREE), -1), np.arange(len(found))
        for i in range(DEGREE):
            pick = left.argmax(axis=1)
            some = left[rows, pick]
            if not some.any():
                break
            out[some, i] = found[some, pick[some]]
            left &= (RELAX * between[rows, pick] > far) & (found != found[rows, pick][:, None])
        return out

    def _link_back(self, new: np.ndarray) -> None:
        """Add the reverse of the new nodes' edges and prune the nodes that get them."""
        to, source = self.edges[new].ravel(), np.repeat(new, DEGREE)
        to, source = to[to >= 0], source[to >= 0]
        away = 1 - np.einsum("nd,nd->n", self.points[to], self.points[source])
        order = np.lexsort((away, to))
        to, source = to[order], source[order]
        nodes, first, counts = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, counts)
        near = place < 2 * DEGREE  # a hub weighs its nearest new neighbours only; they all keep their edge to it
        found = np.full((len(nodes), 3 * DEGREE), -1)
        found[:, :DEGREE] = self.edges[nodes]
        found[np.repeat(np.arange(len(nodes)), counts)[near], DEGREE + place[near]] = source[near]
        far = 1 - np.matmul(self.points[found], self.points[nodes][:, :, None])[:, :, 0]
        self.edges[nodes] = self._prune(found, np.where(found < 0, FAR, far))

    def search(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.linalg.norm(vectors, axis=1)
        at, found, scores = [], [], []
        usable_rows = np.flatnonzero(lengths > 0) if len(self.points) else np.zeros(0, int)
        nodes, _ = self._beam((vectors[usable_rows] / lengths[usable_rows, None]).astype(np.float32), SEARCH_BEAM) if len(usable_rows) else (np.zeros((0, 0), int), None)
        for i, row in zip(usable_rows, nodes):
            for width in (2 * k, len(row)):  # more directions only if the nearest ones hold too few ids
                # Of vectors in one direction only the first can be among the k best.
                near = np.concatenate([self.members[n][: 2 * k] for n in row[row >= 0][:width]])
                near = near[self.ids[near] != ids[i]]
                cosines = self.vectors[near] @ vectors[i] / (self.lengths[near] * lengths[i])
                best = np.lexsort((self.ids[near], -cosines))
                best = best[np.sort(np.unique(self.ids[near[best]], return_index=True)[1])][:k]
                if len(best) == k:
                    break
            at.append(np.full(len(best), i))
            found.append(self.ids[near[best]])
            scores.append(cosines[best])
        if not at:
            return np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0)
        return np.concatenate(at), np.concatenate(found), np.concatenate(scores)


def nearest(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query about the ``k`` rows with the largest cosine: ``query_id, rank, vec_id, score``.

    ``score`` is the exact cosine in double precision. Every row is indexed. ``is_query`` is a condition on the
    column ``id``. Ties go to the smaller id, and a query never finds its own id. Vectors that are null, empty,
    zero or hold null or non-finite components take no part; vectors of different lengths do not meet. Other
    columns are ignored.
    """
    return search_shards(usable(vectors, id_col, vector_col), is_query, PrunedGraph, k, "double")


def nearest_by_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the whole embeddings table for every row whose id is divisible by 50."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)
