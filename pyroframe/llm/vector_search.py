"""Exact nearest vectors by inner product, with blocks skipped that cannot hold any.

Vectors are rounded down to steps of ``1 / STEPS``, so scores are whole numbers. Queries and
vectors are dealt into groups, and each pair of groups is a task. There the vectors lie in
blocks of neighbouring ids with the largest and smallest value of every component. Summed
up with a query's components these bound every score in the block. Blocks are taken in the
order of their bounds, and a query leaves out those whose bound is below its k-th best
score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyroframe.llm.files import kept, table

STEPS = 256
QUERY_GROUP, VECTOR_GROUP = 4_096, 8_192
BLOCK = 256
_FOUND = "query_id bigint, vec_id bigint, score bigint"


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """The ids and rounded vectors; those that miss a component or have one that is not
    finite are left out, and repeated rows count once."""
    values = F.col(vector_column)
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rounded = F.transform(values, lambda x: F.floor(x.cast("double") * STEPS).cast("bigint"))
    return (vectors.where(values.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("bigint").alias("id"), rounded.alias("vector")).distinct())


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; missing last components are 0."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def best_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The query, vector and score of each query's ``k`` best vectors, and of all that tie
    with the last."""
    limit = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float64 if limit < 2**53 else np.int64  # doubles add up whole numbers exactly up to there
    queries, vectors = queries.astype(kind), vectors[np.argsort(ids, kind="stable")].astype(kind)
    ids = np.sort(ids, kind="stable")
    edges = np.arange(0, len(ids), BLOCK)
    bounds = np.maximum(queries, 0) @ np.maximum.reduceat(vectors, edges).T + np.minimum(queries, 0) @ np.minimum.reduceat(vectors, edges).T
    lowest = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
    best, found = np.full((len(queries), k), lowest, kind), []
    for block in np.argsort(-bounds.max(0)):
        alive = np.flatnonzero(bounds[:, block] >= best.min(1))
        if not len(alive):
            continue
        part = slice(edges[block], edges[block] + BLOCK)
        scores = queries[alive] @ vectors[part].T
        own = query_ids[alive][:, None] == ids[part]
        scores[own] = lowest
        best[alive] = np.partition(np.hstack([best[alive], scores]), -k, axis=1)[:, -k:]
        row, column = np.nonzero((scores >= best[alive].min(1)[:, None]) & ~own)
        found.append((alive[row], ids[part][column], scores[row, column]))
    query, vector, score = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))
    good = score >= best.min(1)[query] if len(query) else np.zeros(0, bool)
    return query_ids[query[good]], vector[good], score[good].astype(np.int64)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` vectors with the highest inner products, ranked from 1, ties to the
    smaller id; all if there are fewer. A vector with the query's own id is none of them.

    Both have ``id`` and ``vector``, of whole numbers. Of vectors that share an id the best
    counts.
    """

    def groups(rows: DataFrame, size: int) -> int:
        return max(1, -(-rows.count() // size))

    packs, shards = groups(queries, QUERY_GROUP), groups(vectors, VECTOR_GROUP)

    def dealt(rows: DataFrame, mine: str, number: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return rows.select("*", F.pmod(F.xxhash64("id"), F.lit(number)).cast("int").alias(mine), every)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if left.num_rows and right.num_rows:
            width = max(int(t["vector"].combine_chunks().value_lengths().to_numpy().max()) for t in (left, right))
            found = best_scores(left["id"].to_numpy(), _matrix(left["vector"], width), right["id"].to_numpy(), _matrix(right["vector"], width), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    asked = dealt(queries, "pack", packs, "shard", shards).groupBy("pack", "shard")
    held = dealt(vectors, "shard", shards, "pack", packs).groupBy("pack", "shard")
    found = asked.cogroup(held).applyInArrow(search, _FOUND).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = kept(whole_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding"), "vectors")
    return nearest(vectors.where(F.col("id") % 50 == 0), vectors)
