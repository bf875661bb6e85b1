"""PageRank (Brin and Page, 1998) in its unnormalised form.

Every score starts at ``1 - damping``.  Each iteration sets
``score(v) = (1 - damping) + damping * sum over edges u -> v of score(u) / outdeg(u)``.
Nothing is redistributed from vertices without out-edges.  The loop stops early once an
iteration changes no score, which is exact: from then on every iteration repeats it.

A vertex without incoming edges keeps its first score.  What such vertices give to others is summed
once, before the loop, and only vertices with incoming edges are scored in it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.algorithms.lineage import cut_lineage


def pagerank(
    vertices: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """``(vid, score)`` for every vertex of ``vertices``; ``edges`` is ``(src, dst)``."""
    # Rounded so that the teleport term is exactly 0.15 for the usual damping of 0.85.
    base = round(1.0 - damping, 12)
    links = edges.select("src", "dst").distinct()
    out_degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    receivers = links.select(F.col("dst").alias("src")).distinct().withColumn("varies", F.lit(True))
    known = vertices.select("vid").distinct()
    weighted = links.join(out_degree, "src").join(receivers, "src", "left").select("src", "dst", "outdeg", "varies")
    # The weighted edges never change, so they are kept in memory and on disk; only the
    # scores, which every iteration rewrites, are cut from their lineage.
    weighted = weighted.persist(StorageLevel.MEMORY_AND_DISK)
    constant = weighted.where("varies IS NULL").join(known.withColumnRenamed("vid", "src"), "src", "left_semi")
    constant = constant.groupBy("dst").agg(F.sum(F.lit(base) / F.col("outdeg")).alias("constant"))
    start = known.join(receivers.select(F.col("src").alias("vid")), "vid").join(constant.withColumnRenamed("dst", "vid"), "vid", "left")
    scores = cut_lineage(start.select("vid", F.coalesce("constant", F.lit(0.0)).alias("constant"), F.lit(base).alias("score")))
    varying = weighted.where("varies")
    for _ in range(iterations):
        received = (
            varying.join(scores.select(F.col("vid").alias("src"), "score"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("score") / F.col("outdeg")).alias("_in"))
        )
        step, seen = cut_lineage(
            scores.join(received.withColumnRenamed("dst", "vid"), "vid", "left").select(
                "vid",
                "constant",
                (F.lit(base) + F.lit(damping) * (F.col("constant") + F.coalesce("_in", F.lit(0.0)))).alias("new"),
                "score",
            ),
            {"changed": F.sum((F.col("new") != F.col("score")).cast("long"))},
        )
        changed = seen["changed"] or 0
        scores = step.select("vid", "constant", F.col("new").alias("score"))
        if changed == 0:
            break
    weighted.unpersist()
    return known.join(scores.select("vid", "score"), "vid", "left").select("vid", F.coalesce("score", F.lit(base)).alias("score"))
