"""Search a stated set of query vectors against all vectors, shard by shard."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4096


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose id and components are all there and finite."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 0))


def search_shards(vectors: DataFrame, is_query, index: Callable, k: int, score_type: str,
                  shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` best ``(query_id, rank, vec_id, score)`` of each query among all ``vectors(id, vector)`` but its own.

    Vectors are dealt to shards of about ``shard_rows`` by a hash of their id, and each query visits every shard
    of vectors as long as itself. A task reads a shard's vectors first, builds ``index(ids, matrix)`` from them
    and then answers the queries as they stream by with ``search(ids, matrix, k)``, which returns positions of
    queries, ids and scores. So memory depends on the shard's size, not on the number of vectors or queries. An
    id that occurs more than once counts once, with its best score.
    """
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    sized = vectors.withColumn("dims", F.size("vector"))
    rows = sized.select("dims", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(False).alias("query"), "id", "vector")
    queries = sized.where(is_query).select(
        "dims", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        F.lit(True).alias("query"), "id", "vector")

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, parts, built = None, [], None
        for batch in batches:
            for own, run in batch.groupby(["dims", "shard", "query"], sort=True):
                if own[:2] != key:
                    key, parts, built = own[:2], [], None
                if not own[2]:
                    parts.append(run)
                    continue
                if built is None:
                    kept = pd.concat(parts) if parts else run.iloc[:0]
                    built = index(kept["id"].to_numpy(), matrix(kept["vector"])) if len(kept) else False
                if built:
                    ids = run["id"].to_numpy()
                    at, found, scores = built.search(ids, matrix(run["vector"]), k)
                    yield pd.DataFrame({"query_id": ids[at], "vec_id": found, "score": scores})

    found = (
        rows.union(queries).repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("dims", "shard", "query")
        .mapInPandas(answer, f"query_id long, vec_id long, score {score_type}")
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
