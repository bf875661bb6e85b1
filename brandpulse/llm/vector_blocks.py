"""Packing vectors into blocks, so that one row holds a matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEMA = "block long, ids binary, vectors binary, length double"


def finite_vector(vector: Column | str) -> Column:
    """The vector as doubles; null if it is null or holds a null, infinite or undefined component."""
    doubles = F.col(vector).cast("array<double>") if isinstance(vector, str) else vector.cast("array<double>")
    # A comparison with NaN, which sorts above infinity, is true here, and one with null is null.
    usual = F.forall(doubles, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usual, doubles)


def pack_blocks(vectors: DataFrame, width: int, rows: int = 8192) -> DataFrame:
    """One row for every ``rows`` neighbouring rows of a partition of ``id`` and ``vector``.

    ``ids`` are 64-bit integers and ``vectors`` 64-bit floats of ``width`` components, shorter
    vectors padded with zeros.  ``length`` is that of the longest vector and ``block`` a number of the block's own.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, matrices, held = [], [], 0

        def block() -> pd.DataFrame:
            own, matrix = np.concatenate(ids), np.concatenate(matrices)
            length = np.sqrt((matrix**2).sum(axis=1).max())
            return pd.DataFrame({"block": own[0], "ids": [own.tobytes()], "vectors": [matrix.tobytes()], "length": length})

        for batch in batches:
            first = 0
            while first < len(batch):
                part = batch.iloc[first : first + rows - held]
                first += len(part)
                matrix = np.zeros((len(part), width))
                for row, vector in zip(matrix, part["vector"], strict=True):
                    row[: len(vector)] = vector
                ids.append(part["id"].to_numpy(np.int64))
                matrices.append(matrix)
                held += len(part)
                if held >= rows:
                    yield block()
                    ids, matrices, held = [], [], 0
        if held:
            yield block()

    numbered = vectors.select("id", "vector").mapInPandas(pack, SCHEMA)
    return numbered.withColumn("block", F.monotonically_increasing_id())


def unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors, np.float64).reshape(len(ids), -1)
