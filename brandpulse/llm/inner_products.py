"""Exact search for the largest inner products, over vectors in the order of their length.

An inner product is never above the product of the two lengths, so that long vectors come
first and the search for a query stops where even the best direction would not do.  Before that, all
vectors are rotated to the axes on which the data vary most.  The first three quarters of the components then
make up most of an inner product, and what the rest can add is bounded by the lengths of the
remainders.  Only pairs whose bound reaches the query's worst result so far are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.algorithms.lineage import cut_lineage
from brandpulse.llm.vector_blocks import finite_vector, pack_blocks, unpack

_LONG = np.iinfo(np.int64)
_RESULTS = "query long, place long, query_id long, vec_id long, score long"


def main_axes(blocks: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all vectors, largest singular value first, as columns.

    Every task sums the products of components over its blocks; only those sums leave it.
    """

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            for ids, vectors in zip(batch["ids"], batch["vectors"], strict=True):
                matrix = unpack(ids, vectors)[1]
                total += matrix.T @ matrix
        yield pd.DataFrame({"place": np.arange(width * width), "value": total.ravel()})

    sums = blocks.select("ids", "vectors").mapInPandas(products, "place long, value double").groupBy("place").agg(F.sum("value"))
    gram = np.zeros(width * width)
    for place, value in sums.collect():
        gram[place] = value
    gram = np.nan_to_num(gram.reshape(width, width), posinf=0.0, neginf=0.0)
    return np.linalg.eigh(gram)[1][:, ::-1]


def exact_products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Row by row inner products of whole-numbered vectors, held to the range of a 64-bit integer."""
    if np.abs(one).max(initial=0) * np.abs(two).max(initial=0) * one.shape[1] < 2**53:
        return np.einsum("ij,ij->i", one, two).astype(np.int64)
    products = [sum(int(a) * int(b) for a, b in zip(x, y, strict=True)) for x, y in zip(one, two, strict=True)]
    return np.array([min(max(value, _LONG.min), _LONG.max) for value in products], dtype=np.int64)


def rotated(ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray):
    """Vectors, longest first, ready to be searched: ids, components, leading ones along the axes, and lengths of all and of the rest."""
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, leading = ids[order], vectors[order], vectors.shape[1] * 3 // 4
    turned = vectors @ axes
    return ids, vectors, turned[:, :leading].copy(), lengths[order], np.linalg.norm(turned[:, leading:], axis=1)


def search_block(queries, vectors, axes: np.ndarray, k: int, floors: np.ndarray, step: int = 512):
    """The ``k`` best of ``vectors`` for each query: places of the queries, ids and scores.

    ``queries`` is a pair of ids and matrix, and ``vectors`` comes from :func:`rotated`.  Scores below a
    query's floor are left out; a floor is minus infinity, or the k-th best score known from other vectors.
    """
    (query_ids, q), (ids, x, x_main, x_length, x_rest) = queries, vectors
    leading = x_main.shape[1]
    q_main, q_length = q @ axes, np.linalg.norm(q, axis=1)
    q_rest = np.linalg.norm(q_main[:, leading:], axis=1)
    floors = floors.copy()
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    for first in range(0, len(x), step):
        part = slice(first, first + step)
        # Room for rounding in the rotation, relative to the lengths.
        slack = 1e-9 * q_length * x_length[first] + 1e-6
        open_queries = np.flatnonzero(q_length * x_length[first] + slack >= floors)
        if not len(open_queries):
            break
        bound = q_main[open_queries, :leading] @ x_main[part, :leading].T
        bound += q_rest[open_queries, None] * x_rest[None, part]
        which, row = np.nonzero(bound + slack[open_queries, None] >= floors[open_queries, None])
        which, row = open_queries[which], row + first
        other = query_ids[which] != ids[row]
        which, row = which[other], row[other]
        scores = np.concatenate([exact_products(q[which[i : i + 65536]], x[row[i : i + 65536]]) for i in range(0, len(row), 65536)] or [row])
        best = [np.concatenate(pair) for pair in zip(best, (which, ids[row], scores), strict=True)]
        order = np.lexsort((best[1], ~best[2], best[0]))
        best = [column[order] for column in best]
        rank = np.arange(len(order)) - np.searchsorted(best[0], best[0])
        last = rank == k - 1
        floors[best[0][last]] = np.maximum(floors[best[0][last]], best[2][last])
        best = [column[rank < k] for column in best]
    return best


def largest_products(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    scale: float = 256.0,
    block_rows: int = 8192,
    query_rows: int = 1024,
    stripe_blocks: int = 8,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are multiplied by ``scale`` and rounded down to whole numbers, so scores are exact.
    Queries are the rows where ``is_query`` holds; candidates are all rows with another id.
    Ties go to the smaller id.  Vectors that are null or hold a null or non-finite component take no part;
    those of different lengths are compared as if padded with zeros.  A query whose row is repeated
    has its results repeated.  Scores beyond 64 bits are held to that range.

    Vectors are dealt into blocks by length.  Every query block meets the block of the longest
    vectors first, which gives each query a floor.  Up to ``stripe_blocks`` neighbouring blocks then form a
    stripe, which one task holds while it reads the queries; stripes too short to reach a query's floor do not get it.
    The queries are sent to the stripes by a shuffle, so only one block and one row for each stripe are ever broadcast.
    """
    whole = F.transform(finite_vector(vector_col), lambda x: F.floor(x * scale).cast("double"))
    vectors = vectors.select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), is_query.alias("query"))
    vectors = vectors.where("id IS NOT NULL AND vector IS NOT NULL")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    vectors, seen = cut_lineage(vectors.withColumn("length", length), {"n": F.count(F.lit(1)), "width": F.max(F.size("vector"))})
    width, spark = max(seen["width"] or 0, 1), vectors.sparkSession
    if not seen["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    ranges = -(-seen["n"] // block_rows)
    by_length = vectors.repartitionByRange(ranges, F.desc("length"), "id")
    blocks = cut_lineage(pack_blocks(by_length.sortWithinPartitions(F.desc("length"), "id"), width, block_rows))
    query_parts = -(-seen["n"] // (50 * query_rows))
    queries = pack_blocks(vectors.where("query").repartition(query_parts), width, query_rows)
    queries = cut_lineage(queries.toDF("query", "query_ids", "query_vectors", "query_length"))
    axes = main_axes(blocks, width)

    def with_floors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                own = unpack(row.query_ids, row.query_vectors)
                floors = np.full(len(own[0]), -np.inf)
                which, _, scores = search_block(own, rotated(*unpack(row.ids, row.vectors), axes), axes, k, floors)
                rank = np.arange(len(which)) - np.searchsorted(which, which)
                floors[which[rank == k - 1]] = scores[rank == k - 1]
                found = {"query": row.query, "ids": [row.query_ids], "vectors": [row.query_vectors], "length": row.query_length}
                yield pd.DataFrame(found | {"floors": [floors.tobytes()], "floor": floors.min()})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stripe, held, ready = None, [], None
        for batch in batches:
            for row in batch.itertuples():
                if row.stripe != stripe:
                    stripe, held, ready = row.stripe, [], None
                if row.query < 0:
                    held.append(unpack(row.ids, row.vectors))
                    continue
                if ready is None:
                    ready, held = rotated(*[np.concatenate(parts) for parts in zip(*held, strict=True)], axes), []
                own = unpack(row.ids, row.vectors)
                which, ids, scores = search_block(own, ready, axes, k, np.frombuffer(row.floors, np.float64))
                yield pd.DataFrame({"query": row.query, "place": which, "query_id": own[0][which], "vec_id": ids, "score": scores})

    # Every query block meets the one block that holds the longest vectors.
    longest = blocks.select(F.max_by("block", "length")).first()[0]
    longest = blocks.where(F.col("block") == longest).select("ids", "vectors")
    first = queries.repartition(query_parts).crossJoin(F.broadcast(longest))
    floors = "query long, ids binary, vectors binary, length double, floors binary, floor double"
    queries = cut_lineage(first.mapInPandas(with_floors, floors))

    # Few vectors still make a stripe for every core.  A block's number begins with that of its range of lengths.
    stripes = min(ranges, max(-(-ranges // stripe_blocks), 3 * spark.sparkContext.defaultParallelism))
    blocks = blocks.withColumn("stripe", F.floor(F.shiftright("block", 33) * stripes / ranges).cast("int"))
    lengths = blocks.groupBy("stripe").agg(F.max("length").alias("longest"))
    reached = F.col("length") * F.col("longest") * (1 + 1e-9) + 1e-6 >= F.col("floor")
    asked = queries.join(F.broadcast(lengths), reached).select("stripe", "query", "ids", "vectors", "floors")
    held = blocks.select("stripe", F.lit(-1).cast("long").alias("query"), "ids", "vectors", F.lit(None).cast("binary").alias("floors"))
    dealt = held.union(asked).repartitionById(stripes, F.col("stripe")).sortWithinPartitions("stripe", "query")
    found = dealt.mapInPandas(search, _RESULTS)
    rank = F.row_number().over(Window.partitionBy("query", "place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
