"""Exact top-k search by inner product over sorted lists.

Every dimension of a block of vectors is a list sorted by value.  A query reads
each list from the end where its own component gains most, a stretch at a time.
What has been read, and the value where reading stands, give every vector a
lower and an upper bound of its score.  Reading stops when no vector outside
the current candidates can reach the k-th lower bound; only the candidates'
scores are then worked out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP = 5
QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192
FIRST_READ = 8


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, score) of each query's k best vectors other than its own id."""
    gain, loss = np.maximum(queries, 0), np.minimum(queries, 0)
    lists = np.sort(vectors, axis=0)
    n = len(vectors)
    own = query_ids[:, None] == ids[None, :]
    low_end, high_end = lists[0], lists[-1]
    depth = max(1, n // FIRST_READ)
    while True:
        top, bottom = lists[n - depth], lists[depth - 1]
        upper = gain @ np.maximum(vectors, top).T + loss @ np.minimum(vectors, bottom).T
        lower = upper if depth == n else (gain @ np.where(vectors >= top, vectors, low_end).T
                                          + loss @ np.where(vectors <= bottom, vectors, high_end).T)
        least = np.iinfo(np.int64).min if lower.dtype.kind == "i" else -np.inf
        reach = np.where(own, least, lower)
        bar = np.partition(reach, n - k, axis=1)[:, n - k] if n > k else np.full(len(queries), least)
        open_ = (upper >= bar[:, None]) & ~own
        if depth == n or np.count_nonzero(open_) <= 4 * k * len(queries):
            break
        depth = min(n, 2 * depth)
    q, v = np.nonzero(open_)
    score = np.einsum("ij,ij->i", queries[q], vectors[v])
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], v[place < k], score[place < k]


def _matrix(column: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Scaled and floored components; a shorter vector counts as zero in its missing ones."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(scale * column.flatten().to_numpy().astype(np.float64))
    return out


def nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = TOP, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other vectors of every query.

    Components x count as floor(scale * x); the score is their integer inner
    product, which must fit in 64 bits.  Ties go to the smaller id.  Vectors
    that are null or hold a null or non-finite component, and rows without an
    id, take no part.  Queries and vectors meet block by block; every block
    keeps k rows per query.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
              .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("x"),
                      is_query.alias("asks")))
    n, n_queries = usable.agg(F.count("*"), F.count_if("asks")).first()
    n_blocks, n_query_blocks = -(-n // VECTOR_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int, asks: bool) -> DataFrame:
        return rows.select("id", "x", F.pmod(F.xxhash64("id"), F.lit(n_own)).alias(own),
                           F.explode(F.expr(f"sequence(0L, {n_other - 1}L)")).alias(other),
                           F.lit(asks).alias("asks"))

    meeting = (dealt(usable.where("asks").dropDuplicates(["id"]), "qb", n_query_blocks, "vb", n_blocks, True)
               .unionByName(dealt(usable, "vb", n_blocks, "qb", n_query_blocks, False)))

    def run(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        width = int(np.diff(table.column("x").combine_chunks().offsets.to_numpy()).max())
        ids, x = table.column("id").to_numpy(), _matrix(table.column("x"), width, scale)
        if np.abs(x).max(initial=0) ** 2 * width >= 1 << 53:  # beyond what doubles add exactly
            x = x.astype(np.int64)
        a, b = np.flatnonzero(asks), np.flatnonzero(~asks)
        if not len(a) or not len(b):
            a = b = a[:0]
            q = v = score = a
        else:
            q, v, score = search_block(ids[a], x[a], ids[b], x[b], k)
        return pa.table({"query_id": ids[a][q], "vec_id": ids[b][v], "score": score.astype(np.int64)})

    best = meeting.groupBy("qb", "vb").applyInArrow(run, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth id of the ``embeddings`` table."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
