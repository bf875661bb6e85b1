"""Inner product search and vector near-duplicates against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brandpulse.llm.inner_products import largest_products
from brandpulse.llm.vector_blocks import pack_blocks, unpack
from brandpulse.llm.vector_duplicates import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"
# Vectors that take no part, and a zero vector, which does in the search only.
ODD = [(9000, None, ""), (9050, [1.0, None], ""), (9100, [float("nan")] * 20, ""), (9150, [float("inf")] * 20, ""), (9200, [0.0] * 20, "")]


def vectors(count, seed):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, 20))
    rows = centres[draw.integers(12, size=count)] + draw.normal(size=(count, 20)) * draw.choice([0.1, 1.0], size=(count, 1))
    return (rows * draw.exponential(size=(count, 1))).astype(np.float32)


@pytest.mark.parametrize(("every", "block_rows", "query_rows"), [(50, 100, 8), (1, 8192, 64), (1, 300, 37)])
def test_largest_products_equal_brute_force(spark, every, block_rows, query_rows):
    rows = vectors(700, 1)
    rows[60:70] = rows[50]
    table = [(i, row.tolist(), "x") for i, row in enumerate(rows)]
    frame = spark.createDataFrame(table + ODD, SCHEMA)
    found = largest_products(frame, F.col("vec_id") % every == 0, block_rows=block_rows, query_rows=query_rows).collect()
    whole = np.floor(256 * np.vstack([rows, np.zeros(20)]).astype(float)).astype(int)
    ids = np.array([*range(700), 9200])
    want = set()
    for i in np.flatnonzero(ids % every == 0):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        want |= {(int(ids[i]), rank + 1, int(ids[j]), int(scores[j])) for rank, j in enumerate(order)}
    assert {tuple(row) for row in found} == want and len(found) == len(want)


def test_blocks_hold_every_row_once_when_batches_do_not_fit(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 100)
    try:
        rows = spark.range(850).coalesce(1).select("id", F.array(F.col("id").cast("double")).alias("vector"))
        packed = [unpack(row["ids"], row["vectors"]) for row in pack_blocks(rows, 1, rows=819).collect()]
    finally:
        spark.conf.set(setting, before)
    assert [len(ids) for ids, _ in packed] == [819, 31]
    assert np.concatenate([ids for ids, _ in packed]).tolist() == list(range(850))
    assert all((matrix[:, 0] == ids).all() for ids, matrix in packed)


def test_products_of_few_or_huge_vectors(spark):
    assert largest_products(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    rows = [(0, [1e30, 2.0], ""), (1, [1e30], ""), (2, [-1.0, 3.0, 4.0], "")]
    found = largest_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(row["rank"], row["vec_id"]) for row in found] == [(1, 1), (2, 2)]
    assert found[0]["score"] == 2**63 - 1


def test_vector_links_and_components(spark):
    rows = vectors(1500, 2)
    rows[100:140] = rows[99]
    table = [(i + 5, row.tolist(), "x") for i, row in enumerate(rows)]
    found = near_duplicate_vectors(spark.createDataFrame(table + ODD, SCHEMA), shard_rows=400).collect()
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    root = np.arange(len(rows))
    for _ in range(50):
        root = np.array([root[row].min() for row in linked])
    got = {row["vec_id"]: row for row in found}
    assert len(found) == len(table) + len(ODD)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, *_ in ODD)
    links = np.array([got[i + 5]["n_links"] for i in range(len(rows))])
    true = linked.sum(axis=1) - 1
    assert (links <= true).all() and links.sum() >= 0.97 * true.sum()
    assert np.mean([got[i + 5]["component_id"] == root[i] + 5 for i in range(len(rows))]) > 0.99
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_queries_are_not_broadcast_to_every_block(spark):
    """The search's plan sends queries to the vectors by a shuffle, whatever Spark takes their size to be."""
    frame = spark.createDataFrame([(i, row.tolist(), "x") for i, row in enumerate(vectors(600, 2))], SCHEMA)
    found = largest_products(frame, F.lit(True), block_rows=50, query_rows=20)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if " Join " in line or line.lstrip(" :+-").startswith("Join")]
    assert joins and all("rightHint=(strategy=broadcast)" in line for line in joins)
    assert "explode" not in plan
