"""Exact top-k search by inner product with vector-approximation files.

Vectors lie in blocks. A block holds a 16-cell approximation of every component beside
the exact vectors. A query scans the cells first, which bounds every score from above,
then reads exact vectors in the order of their bounds until no unread one can enter the
best k. Query blocks meet every vector block once; vector blocks share shelves, and each
shelf gets one copy of the queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall._shipping import ship_with_tasks

ship_with_tasks(__name__)

CELLS = 16
VECTOR_BLOCK = 4096
QUERY_BLOCK = 512
#: Vector blocks on a shelf, of which a task holds one shelf at a time.
SHELF_BLOCKS = 16


def approximate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell of each component, and the lower and upper end of every cell by dimension."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    width = (high - low) // CELLS + 1
    cells = ((vectors - low) // width).astype(np.uint8)
    lower = low + np.arange(CELLS)[:, None] * width
    return cells, lower, np.minimum(lower + width - 1, high)


def best_in_block(query_ids, queries, vector_ids, vectors, cells, lower, upper, k: int):
    """Exact best k of a block for each query: query number, vector id, score.

    Ties go to the smaller vector id; a query never meets its own id.
    """
    dims = np.arange(vectors.shape[1])
    # floats hold these sums exactly as long as they stay below 2 ** 53
    bound = float(np.abs(queries).max(initial=0)) * float(max(np.abs(lower).max(), np.abs(upper).max())) * len(dims)
    kind = np.float64 if bound < 2 ** 53 else np.int64
    q = queries.astype(kind)
    bounds = np.maximum(q, 0) @ upper[cells, dims].astype(kind).T + np.minimum(q, 0) @ lower[cells, dims].astype(kind).T
    own = query_ids[:, None] == vector_ids[None, :]
    least = np.iinfo(np.int64).min
    bounds = np.where(own, least, bounds.astype(np.int64))
    found = []
    open_queries, read = np.arange(len(queries)), min(8 * k, len(vectors))
    while len(open_queries):
        # The vectors with the highest bounds, and the highest bound left unread.
        if read < len(vectors):
            order = np.argpartition(-bounds[open_queries], read, axis=1)
            first, rest = order[:, :read], np.take_along_axis(bounds[open_queries], order[:, read:read + 1], axis=1)[:, 0]
        else:
            first = np.broadcast_to(np.arange(len(vectors)), (len(open_queries), len(vectors)))
            rest = np.full(len(open_queries), least)
        unsure = []
        for number, at, unread in zip(open_queries, first, rest):
            at = at[~own[number, at]]
            scores = vectors[at] @ queries[number]
            best = np.lexsort((vector_ids[at], -scores))[:k]
            if unread != least and (len(best) < k or unread >= scores[best[-1]]):
                unsure.append(number)
            else:
                found.append((np.full(len(best), query_ids[number]), vector_ids[at][best], scores[best]))
        open_queries, read = np.array(unsure, dtype=int), min(read * 8, len(vectors))
    return [np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), (), ()))]


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and floor(scale * x) of every component.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def _packed(vectors: DataFrame, blocks: int, cells: bool) -> DataFrame:
    """Blocks of vectors with equal dimensions as packed arrays."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        ids, matrix = group["vec_id"].to_numpy(np.int64), np.stack(group["vector"].to_numpy()).astype(np.int64)
        parts = approximate(matrix) if cells else ()
        return pd.DataFrame({"dims": [matrix.shape[1]], "block": group["block"].iloc[:1].to_numpy(), "ids": [ids.tobytes()],
                             "vectors": [matrix.tobytes()], "cells": [parts[0].tobytes() if cells else None],
                             "ends": [np.stack(parts[1:]).tobytes() if cells else None]})

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("long")
    return (vectors.where(F.size("vector") > 0).withColumn("dims", F.size("vector")).withColumn("block", block)
            .groupBy("dims", "block").applyInPandas(
                pack, "dims int, block long, ids binary, vectors binary, cells binary, ends binary"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k best vectors of each query by integer inner product.

    Both tables are (vec_id, vector of integers). Rows: query_id, rank from 1, vec_id and
    score; ties go to the smaller vec_id. All rows of ``vectors`` are candidates except
    those with the query's own id; a query with fewer candidates gets them all. Vectors
    are compared only with vectors of as many components.
    """
    blocks = vectors.count() // VECTOR_BLOCK + 1
    shelves = min(blocks, max(vectors.sparkSession.sparkContext.defaultParallelism, blocks // SHELF_BLOCKS + 1))
    files = _packed(vectors, blocks, cells=True).withColumn("shelf", F.col("block") % shelves).drop("block")
    asked = _packed(queries, queries.count() // QUERY_BLOCK + 1, cells=False).select(
        "dims", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shelves - 1).cast("long"))).alias("shelf"),
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                dims = row["dims"]
                whole = {n: np.frombuffer(row[n], dtype=np.int64) for n in ("ids", "vectors", "ends", "query_ids", "queries")}
                lower, upper = whole["ends"].reshape(2, CELLS, dims)
                found = best_in_block(
                    whole["query_ids"], whole["queries"].reshape(-1, dims), whole["ids"], whole["vectors"].reshape(-1, dims),
                    np.frombuffer(row["cells"], dtype=np.uint8).reshape(-1, dims), lower, upper, k)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["query_id", "vec_id", "score"])

    # Spark takes the copied queries for as small as one copy; merging keeps them out of its driver.
    near = asked.join(files.hint("merge"), ["dims", "shelf"]).mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
