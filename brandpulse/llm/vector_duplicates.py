"""Near-duplicate embeddings: a navigable graph for each shard, searched with every vector."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.algorithms.lineage import cut_lineage
from brandpulse.llm.components import connected_components
from brandpulse.llm.vector_blocks import finite_vector, pack_blocks, unpack
from brandpulse.llm.vector_graph import WIDTH, build_graph, search_graph

_AUDITED = 64


def _near(graph: np.ndarray, vectors: np.ndarray, queries: np.ndarray, cosine: float, beam: int):
    """Places of queries and of the vectors found near them; a full beam is widened.

    Once a beam would hold much of the shard, the whole shard is compared instead.
    """
    rows, found, todo = [], [], np.arange(len(queries))
    margin = cosine - 1e-5
    while len(todo) and beam * 32 < len(vectors):
        ids, near = search_graph(graph, vectors, queries[todo], beam)
        full = near[:, -1] >= margin
        row, column = np.nonzero((near >= margin) & ~full[:, None])
        rows.append(todo[row])
        found.append(ids[row, column])
        todo, beam = todo[full], beam * 2
    for first in range(0, len(todo), 256):
        row, column = np.nonzero(queries[todo[first : first + 256]] @ vectors.T >= margin)
        rows.append(todo[first + row])
        found.append(column)
    return np.concatenate(rows or [todo]), np.concatenate(found or [todo])


def _audited(graph: np.ndarray, vectors: np.ndarray, queries: np.ndarray, cosine: float, recall: float) -> Iterator:
    """As :func:`_near`, some queries at a time, with a beam that finds enough of what a full scan finds for a sample."""
    beam = 16
    sample = queries[:: max(1, len(queries) // _AUDITED)]
    there = int((sample @ vectors.T >= cosine + 1e-5).sum())
    while beam * 32 < len(vectors) and len(_near(graph, vectors, sample, cosine, beam)[0]) < recall * there:
        beam *= 2
    for first in range(0, len(queries), 512):
        row, found = _near(graph, vectors, queries[first : first + 512], cosine, beam)
        yield row + first, found


def _roots(one: np.ndarray, two: np.ndarray, size: int) -> np.ndarray:
    """The smallest place linked with each place, directly or over others."""
    root = np.arange(size)
    while True:
        lower = np.minimum(root[one], root[two])
        before = root.copy()
        np.minimum.at(root, one, lower)
        np.minimum.at(root, two, lower)
        root = root[root]
        if (root == before).all():
            return root


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.9,
    recall: float = 0.98,
    shard_rows: int = 16384,
) -> DataFrame:
    """Links and component of every vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine is at least ``cosine``, in double precision.
    ``n_links`` counts the other vectors linked with one, ``component_id`` is the smallest id
    that its links reach, and ``kept`` marks the vector that has that id.

    Equal vectors are searched for as one.  The rest are dealt at random into shards of ``shard_rows``,
    each with a graph of its own that the vectors of all shards search.  A beam that fills up is widened, and
    beams start wide enough to find ``recall`` of the links that a full scan finds for a
    sample.  Tasks return sums and a spanning forest, never the pairs themselves.

    Vectors that are null, zero, or hold a null or non-finite component have no links.  Shorter
    vectors are padded with zeros.  Every row returns a row; rows with the same id are different vectors
    with a shared component.  Other columns are ignored.
    """
    vectors = vectors.select(F.col(id_col).cast("long").alias("id"), finite_vector(vector_col).alias("vector"))
    vectors = vectors.withColumn("vector", F.when(F.exists("vector", lambda x: x != 0), F.col("vector")))
    vectors = cut_lineage(vectors)
    distinct = vectors.where("vector IS NOT NULL AND id IS NOT NULL").groupBy("vector")
    distinct = distinct.agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    # A vector is known by a number of its own, since equal ids may stand for different vectors.
    distinct = distinct.withColumn("id", F.monotonically_increasing_id())
    distinct, seen = cut_lineage(distinct, {"n": F.count(F.lit(1)), "width": F.max(F.size("vector"))})
    shards = max(1, -(-(seen["n"] or 0) // shard_rows))
    width = seen["width"] or 1
    rows = -(-(seen["n"] or 1) // shards)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                graph = build_graph(_unit(unpack(row.ids, row.vectors)[1][:, 1:]).astype(np.float32))
                yield pd.DataFrame({"block": row.block, "ids": [row.ids], "vectors": [row.vectors], "graph": [graph.tobytes()]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, own = unpack(row.ids, row.vectors)
                copies, own, same = own[:, 0], _unit(own[:, 1:]), row.block == row.other_block
                if same:
                    others = own
                else:
                    other_ids, others = unpack(row.other_ids, row.other_vectors)
                    ids, copies, others = np.concatenate([ids, other_ids]), np.concatenate([copies, others[:, 0]]), _unit(others[:, 1:])
                graph = np.frombuffer(row.graph, np.int32).reshape(-1, len(own), WIDTH)
                links, root = np.zeros(len(ids)), np.arange(len(ids))
                for two, one in _audited(graph, own.astype(np.float32), others.astype(np.float32), cosine, recall):
                    # Within a shard, each pair counts once, for the later vector.
                    sure = one < two if same else np.ones(len(one), dtype=bool)
                    one, two = one[sure], two[sure]
                    cosines = [np.einsum("ij,ij->i", own[one[i : i + 65536]], others[two[i : i + 65536]]) for i in range(0, len(one), 65536)]
                    sure = np.concatenate(cosines or [np.zeros(0)]) >= cosine
                    one, two = one[sure], two[sure] + (0 if same else len(own))
                    links += np.bincount(one, copies[two], len(ids)) + np.bincount(two, copies[one], len(ids))
                    root = _roots(np.append(one, np.arange(len(ids))), np.append(two, root), len(ids))
                linked = np.flatnonzero(links)
                yield pd.DataFrame({"a": ids[linked], "b": ids[root[linked]], "links": links[linked].astype(np.int64)})

    # The number of copies travels as the first component.
    counted = distinct.select("id", F.concat(F.array(F.col("copies").cast("double")), "vector").alias("vector"))
    blocks = cut_lineage(pack_blocks(counted.repartition(shards), width + 1, rows).drop("length"))
    graphs = cut_lineage(blocks.repartition(shards).mapInPandas(index, "block long, ids binary, vectors binary, graph binary"))
    # Every vector block meets every shard of one of the stripes.
    stripes = min(1000, shards)
    graphs = graphs.withColumn("stripe", F.pmod(F.xxhash64("block"), F.lit(stripes)).cast("int"))
    others = blocks.toDF("other_block", "other_ids", "other_vectors").withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))))
    pairs = graphs.join(others, "stripe").where("block <= other_block").drop("stripe").repartition(shards * (shards + 1) // 2 if shards < 100 else 5000)
    linked = cut_lineage(pairs.mapInPandas(compare, "a long, b long, links long"))

    components = connected_components(linked.select("a", "b"))
    numbers = distinct.select("id", "first").join(components, distinct["id"] == components["node"])
    smallest = numbers.groupBy("component").agg(F.min("first").alias("smallest"))
    sums = linked.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    found = distinct.join(sums, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left").join(smallest, "component", "left")
    found = cut_lineage(
        found.select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("smallest", "first").alias("component_id"),
        )
    )
    result = vectors.join(found, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    return result.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled by the largest component first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
