"""Clustering vectors around centroids, with the dimensions dealt over tasks.

Vectors are cut into blocks of rows and slices of columns.  A task knows one slice of the
centroids and computes what its columns add to the squared distances.  These parts are added up
for each block of rows, which gives every vector its nearest centroid.  The choice goes back
to the slices, and each slice moves its own part of the centroids.  All sums are of whole numbers, so
the result does not depend on how rows and columns are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.algorithms.lineage import cut_lineage
from brandpulse.llm.vector_blocks import finite_vector
from brandpulse.sources.catalog import spread

_LIMIT = 1 << 27
_RESULT = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def _cut(vectors: DataFrame, columns: int, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` rows, one row for each slice of ``columns`` columns; the first slice has the ids."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, len(batch), rows):
                part = batch.iloc[first : first + rows]
                matrix = np.stack(part["vector"].to_numpy()).astype(np.int32)
                slices = [matrix[:, i : i + columns].tobytes() for i in range(0, matrix.shape[1], columns)]
                ids = [part["id"].to_numpy(np.int64).tobytes()] + [None] * (len(slices) - 1)
                yield pd.DataFrame({"block": block, "slice": range(len(slices)), "ids": ids, "part": slices})
                block += 1

    return vectors.mapInPandas(cut, "block long, slice int, ids binary, part binary")


def _distances(slices: RDD, centroids: np.ndarray, columns: int) -> RDD:
    """For each block its ids and the squared distances of its rows to all centroids."""

    def partial(item):
        (block, number), (ids, part) = item
        own = centroids[:, number * columns : (number + 1) * columns]
        return block, (ids, np.stack([((part - centre) ** 2).sum(axis=1) for centre in own], axis=1))

    def add(one, two):
        return one[0] if two[0] is None else two[0], one[1] + two[1]

    return slices.map(partial).reduceByKey(add, slices.getNumPartitions())


def _moved(slices: RDD, centroids: np.ndarray, columns: int) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down."""
    numbers = range(-(-centroids.shape[1] // columns))
    nearest = _distances(slices, centroids, columns).mapValues(lambda found: found[1].argmin(axis=1).astype(np.int32))
    nearest = nearest.flatMap(lambda item: [((item[0], number), item[1]) for number in numbers])

    def sums(item):
        (_, number), ((_, part), chosen) = item
        total = np.zeros((len(centroids), part.shape[1]), dtype=np.int64)
        np.add.at(total, chosen, part)
        return number, (total, np.bincount(chosen, minlength=len(centroids)))

    def move(item):
        number, (total, count) = item
        own = centroids[:, number * columns : (number + 1) * columns]
        return number, np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], own)

    # Both sides are dealt alike, so only the choices travel to the slices.
    joined = slices.join(nearest.partitionBy(slices.getNumPartitions()), slices.getNumPartitions())
    totals = joined.map(sums).reduceByKey(lambda one, two: (one[0] + two[0], one[1] + two[1]), len(numbers))
    return np.hstack([own for _, own in sorted(totals.map(move).collect(), key=lambda item: item[0])])


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    width: int = 64,
    k: int = 8,
    rounds: int = 10,
    seed: int = 3,
    scale: float = 1024.0,
    columns: int = 16,
    block_rows: int = 4096,
) -> DataFrame:
    """The nearest of ``k`` centroids for every vector after ``rounds`` rounds of Lloyd's algorithm.

    Returns ``id_col``, ``cluster``, the squared ``distance``, its sums ``cluster_inertia`` and ``inertia``
    over the cluster and over all vectors, and ``centroid_sha256``, the digest of the centroid's components.
    Vectors of another length than ``width``, and those with a null or non-finite component or a null id, take no part.
    Components are multiplied by ``scale``, rounded down and held to 27 bits; sums beyond 64 bits are held to that range.

    The ids with the smallest digests together with ``seed`` are the first centroids; with fewer than ``k`` vectors
    there are as many.  Ties go to the centroid with the smaller number.  A centroid without vectors stays.
    Repeated rows are vectors of their own.  Only centroids reach the driver.
    """
    spark = vectors.sparkSession
    whole = F.transform(finite_vector(vector_col), lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(_LIMIT)), F.lit(-_LIMIT)).cast("int"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") == width))
    digest = F.sha2(F.concat_ws(":", F.lit(seed), "id"), 256)
    centroids = np.array([row["vector"] for row in rows.orderBy(digest, "vector").limit(k).collect()], dtype=np.int64)
    if not len(centroids):
        return spark.createDataFrame([], f"{id_col} long, {_RESULT}")

    cut, seen = cut_lineage(_cut(spread(rows), columns, block_rows), {"n": F.count(F.lit(1))})
    tasks = min(seen["n"], max(spark.sparkContext.defaultParallelism, seen["n"] // 64))

    def read(row):
        part = np.frombuffer(row["part"], np.int32).reshape(-1, min(columns, width - row["slice"] * columns))
        return (row["block"], row["slice"]), (row["ids"], part.astype(np.int64))

    slices = cut.rdd.map(read).partitionBy(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(rounds):
            centroids = _moved(slices, centroids, columns)

        def assigned(item):
            ids, distances = item[1]
            nearest = distances.argmin(axis=1)
            return zip(np.frombuffer(ids, np.int64).tolist(), nearest.tolist(), distances.min(axis=1).tolist(), strict=True)

        found = _distances(slices, centroids, columns).flatMap(assigned)
        found = cut_lineage(spark.createDataFrame(found, f"{id_col} long, cluster int, distance long", verifySchema=False))
    finally:
        slices.unpersist()
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(19,0)")).alias("sum")).collect()
    sums = {row["cluster"]: int(row["sum"]) for row in sums}
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centroids.tolist()]
    most = 2**63 - 1
    table = [(number, min(own, most), min(sum(sums.values()), most), digests[number]) for number, own in sums.items()]
    clusters = spark.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(id_col, *[part.split()[0] for part in _RESULT.split(", ")])
