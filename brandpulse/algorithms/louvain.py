"""Louvain modularity communities (Blondel et al., 2008), with the deterministic parallel
moves of Lu, Halappanavar and Kalyanaraman (2015).

The graph is undirected and stored as a directed edge list holding every edge in both
directions.  The vertices of coarse levels keep the summed degree of the community they stand
for, so that the total weight ``2m`` is preserved without self-loops.

Within a level, round ``r`` has two half-steps in which only the vertices with
``portable_hash(vid, r) % 2 == b`` move.  A moving vertex ``i`` in community ``D`` goes to the
neighbouring community ``C`` with the largest gain

    dQ = (k_i,C - k_i,D) / m - k_i * (tot_C - tot_D + k_i) / (2 m^2),

if that gain is strictly positive; ties go to the smallest community.  Here ``k_i,X`` is the
weight from ``i`` to the other members of ``X`` and ``tot_X`` the summed degree of ``X``.  A
half-step that lowers modularity is discarded.  A level ends after ``max_iter`` rounds or a
round without moves; the communities then become the vertices of the next level.  Each final
community is named by its smallest original vertex id.  Resolution is 1.

Vertices are numbered in the order of their ids, and the loop works on numbers.  The edges of a
level never change, so they stay dealt out by one end, and a half-step shuffles only the links of
the vertices that may move, summed by community.  The modularity after a half-step follows from the
moves and from the edges between two moved vertices; the other edges are not read again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.algorithms.lineage import cut_lineage
from brandpulse.functions.hashing import portable_hash
from brandpulse.operators.positions import running_positions, task_number, with_scan_position

MODULARITY_SLACK = 1e-12


def undirected_edges(edges: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Both directions of every edge of ``(src, dst[, weight])``, parallel edges summed.
    Self-loops are dropped: a level-0 vertex has no internal weight."""
    w = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    e = edges.select("src", "dst", w.alias("w")).filter(F.col("src") != F.col("dst"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    return both.groupBy("src", "dst").agg(F.sum("w").alias("w"))


def modularity(edges: DataFrame, communities: DataFrame, two_m: float | None = None) -> float:
    """Modularity of ``communities`` ``(vid, comm)`` on a symmetric edge list ``(src, dst, w)``
    whose weights sum to ``two_m`` (computed when not given).  One pass over the edges."""
    c = communities.select("vid", "comm")
    tagged = edges.join(c.withColumnRenamed("vid", "src").withColumnRenamed("comm", "cs"), "src").join(
        c.withColumnRenamed("vid", "dst").withColumnRenamed("comm", "cd"), "dst"
    )
    per_comm = tagged.groupBy("cs").agg(
        F.sum("w").alias("tot"), F.sum(F.when(F.col("cs") == F.col("cd"), F.col("w")).otherwise(0.0)).alias("inside")
    )
    if two_m is None:
        two_m = edges.agg(F.sum("w")).first()[0] or 0.0
    if two_m == 0:
        return 0.0
    row = per_comm.agg(
        F.sum(F.col("inside") / F.lit(two_m)).alias("a"),
        F.sum((F.col("tot") / F.lit(two_m)) * (F.col("tot") / F.lit(two_m))).alias("b"),
    ).first()
    return float((row["a"] or 0.0) - (row["b"] or 0.0))


def _numbered(vertices: DataFrame, max_iter: int) -> DataFrame:
    """``(vid, n, turns)``: vertices numbered by ``vid``; bit ``r - 1`` of ``turns`` is the half of round ``r`` in which they move."""
    ordered = vertices.select("vid").where("vid IS NOT NULL").distinct().orderBy("vid")
    placed = cut_lineage(with_scan_position(ordered).withColumn("_task", task_number()))
    turns = F.lit(0).cast("long")
    for r in range(1, max_iter + 1):
        turns = turns + (portable_hash(F.col("vid"), r) % 2) * (1 << (r - 1))
    return cut_lineage(running_positions(placed, ["_task"], "n").select("vid", "n", turns.alias("turns")))


def _level_links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """The edges of a level with the degree and turns of ``src`` and the turns of ``dst``, dealt out by ``dst`` and kept."""
    sources = nodes.select(F.col("vid").alias("src"), "k", "turns")
    targets = nodes.select(F.col("vid").alias("dst"), F.col("turns").alias("dst_turns"))
    width = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = edges.join(sources, "src").join(targets, "dst").repartition(width, "dst")
    return links.persist(StorageLevel.MEMORY_AND_DISK)


def _move_step(links: DataFrame, nodes: DataFrame, totals: DataFrame, two_m: float, updating) -> DataFrame:
    """``(vid, k, turns, comm, old, gained)`` after one half-step of moves.

    ``gained`` is the weight to the other members of the new community less that to those of the old one.
    """
    placed = nodes.join(totals, "comm")
    ends = placed.select(F.col("vid").alias("dst"), F.col("comm").alias("cand"), "tot")
    to_others = links.where(updating(F.col("turns"))).join(ends, "dst")
    to_others = to_others.select("src", "cand", "w", "tot", "k", F.lit(-1).cast("long").alias("turns"))
    # A row without weight for a vertex's own community; only these rows have its turns.
    own = placed.where(updating(F.col("turns"))).select("vid", "comm", F.lit(0.0), "tot", "k", "turns")
    sums = to_others.union(own).groupBy("src", "cand").agg(
        F.sum("w").alias("w"), F.max("tot").alias("tot"), F.max("k").alias("k"), F.max("turns").alias("turns")
    )
    # The gain without what is the same for all candidates, times 2 m^2: whole numbers for whole weights, so ties are exact.
    score = F.col("k") * F.col("tot") - F.lit(two_m) * F.col("w")
    is_own, state = F.col("turns") >= 0, F.struct("cand", "w", "tot")
    best = sums.groupBy(F.col("src").alias("vid")).agg(
        F.max("k").alias("k"),
        F.max("turns").alias("turns"),
        F.max(F.when(is_own, state)).alias("here"),
        F.min_by(state, F.when(~is_own, F.struct(score.alias("score"), "cand"))).alias("there"),
    )
    gained = F.col("there.w") - F.col("here.w")
    gain = F.lit(two_m) * gained - F.col("k") * (F.col("there.tot") - F.col("here.tot") + F.col("k"))
    moves = F.coalesce(gain > 0, F.lit(False))
    moved = best.select(
        "vid",
        "k",
        "turns",
        F.when(moves, F.col("there.cand")).otherwise(F.col("here.cand")).alias("comm"),
        F.col("here.cand").alias("old"),
        F.when(moves, gained).otherwise(0.0).alias("gained"),
    )
    waiting = nodes.where(~updating(F.col("turns")))
    return moved.union(waiting.select("vid", "k", "turns", "comm", F.col("comm").alias("old"), F.lit(0.0).alias("gained")))


def _between_moved(links: DataFrame, step: DataFrame, updating) -> float:
    """What the gains of a half-step leave out of the weight inside communities: edges whose two ends moved."""
    moved = step.where("comm <> old")
    sources = moved.select(F.col("vid").alias("src"), F.col("comm").alias("src_new"), F.col("old").alias("src_old"))
    targets = moved.select(F.col("vid").alias("dst"), F.col("comm").alias("dst_new"), F.col("old").alias("dst_old"))
    both = links.where(updating(F.col("turns")) & updating(F.col("dst_turns"))).select("src", "dst", "w")
    together = F.expr("int(src_new = dst_new) + int(src_old = dst_old) - 2 * int(src_new = dst_old)")
    return both.join(targets, "dst").join(sources, "src").agg(F.sum(F.col("w") * together)).first()[0] or 0.0


def _totals(nodes: DataFrame, two_m: float) -> tuple[DataFrame, float]:
    """``(comm, tot)``: the summed degree of every community; and the sum of the squares of their shares."""
    totals = nodes.groupBy("comm").agg(F.sum("k").alias("tot"))
    share = F.col("tot") / F.lit(two_m)
    totals, seen = cut_lineage(totals, {"squares": F.sum(share * share)})
    return totals, seen["squares"] or 0.0


def _one_level(links: DataFrame, nodes: DataFrame, inside: float, two_m: float, max_iter: int):
    """The nodes with their communities, the total of each, the weight inside communities, and the number of moves."""
    totals, squares = _totals(nodes, two_m)
    current_q = inside / two_m - squares
    total_moves = 0
    for r in range(1, max_iter + 1):
        moves = 0
        for b in (0, 1):
            def updating(turns: Column, r=r, b=b) -> Column:
                return F.shiftright(turns, r - 1).bitwiseAND(F.lit(1)) == b

            step, seen = cut_lineage(
                _move_step(links, nodes, totals, two_m, updating),
                {"moved": F.count_if(F.col("comm") != F.col("old")), "gained": F.sum("gained")},
            )
            if not seen["moved"]:
                continue
            step_totals, squares = _totals(step, two_m)
            step_inside = inside + 2 * seen["gained"] + _between_moved(links, step, updating)
            q = step_inside / two_m - squares
            if q < current_q - MODULARITY_SLACK:
                continue
            nodes, totals, inside, current_q = step.select("vid", "k", "turns", "comm"), step_totals, step_inside, q
            moves += seen["moved"]
        total_moves += moves
        if moves == 0:
            break
    return nodes, totals, inside, total_moves


def louvain(
    vertices: DataFrame,
    edges: DataFrame,
    weight_col: str | None = None,
    max_levels: int = 10,
    max_iter: int = 10,
) -> DataFrame:
    """``(vid, community)`` for every vertex of ``vertices`` (``vid``); ``edges`` is
    ``(src, dst[, weight])`` between them and is read as undirected.  ``max_iter`` is at most 62."""
    names = _numbered(vertices, max_iter)
    ends = edges.join(names.select(F.col("vid").alias("src"), F.col("n").alias("_src")), "src")
    ends = ends.join(names.select(F.col("vid").alias("dst"), F.col("n").alias("_dst")), "dst")
    ends = ends.drop("src", "dst").withColumnsRenamed({"_src": "src", "_dst": "dst"})
    level_edges, seen = cut_lineage(undirected_edges(ends, weight_col), {"two_m": F.sum("w")})
    two_m = float(seen["two_m"] or 0.0)
    if two_m == 0:
        return names.select("vid", F.col("vid").alias("community"))
    # Vertices without edges never move and take no part.
    degree = level_edges.groupBy(F.col("src").alias("n")).agg(F.sum("w").alias("k"))
    nodes = cut_lineage(names.join(degree, "n").select(F.col("n").alias("vid"), "k", "turns", F.col("n").alias("comm")))
    membership, inside = nodes.select(F.col("vid").alias("n"), "comm"), 0.0
    for _ in range(max_levels):
        links = _level_links(level_edges, nodes)
        links.count()
        nodes, totals, inside, moves = _one_level(links, nodes, inside, two_m, max_iter)
        if moves == 0:
            links.unpersist()
            break
        assignment = nodes.select(F.col("vid").alias("comm"), F.col("comm").alias("next"))
        membership = cut_lineage(membership.join(assignment, "comm").select("n", F.col("next").alias("comm")))
        half = links.join(assignment.toDF("dst", "to"), "dst").groupBy("src", "to").agg(F.sum("w").alias("w"))
        whole = half.join(assignment.toDF("src", "from"), "src").where(F.col("from") != F.col("to"))
        level_edges = cut_lineage(whole.groupBy(F.col("from").alias("src"), F.col("to").alias("dst")).agg(F.sum("w").alias("w")))
        links.unpersist()
        turns = nodes.select(F.col("vid").alias("comm"), "turns")
        nodes = cut_lineage(totals.join(turns, "comm").select(F.col("comm").alias("vid"), F.col("tot").alias("k"), "turns", "comm"))
    smallest = membership.groupBy("comm").agg(F.min("n").alias("first"))
    smallest = smallest.join(names.select(F.col("n").alias("first"), F.col("vid").alias("community")), "first")
    found = membership.join(smallest, "comm").select("n", "community")
    return names.join(found, "n", "left").select("vid", F.coalesce("community", "vid").alias("community"))
