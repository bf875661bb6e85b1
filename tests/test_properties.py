"""Properties of the approximate, iterative and planned jobs on the shared tables."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brandpulse.algorithms import modularity
from brandpulse.algorithms.louvain import undirected_edges
from brandpulse.operators import analytics
from brandpulse.plans import algorithms, common, graph, posts
from tests.compare import norm


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.01"


def _hash(value, salt):
    return int(hashlib.md5(f"{value}:{salt}".encode()).hexdigest()[:7], 16)


def _brute_force_propagation(labels, edges, rounds=10):
    neighbours = defaultdict(dict)
    for src, dst, w in edges:
        neighbours[dst][src] = w
    labels = dict(labels)
    for r in range(1, rounds + 1):
        changed = 0
        for b in (0, 1):
            snapshot = dict(labels)
            for v in labels:
                if _hash(v, r) % 2 != b or not neighbours[v]:
                    continue
                votes = defaultdict(int)
                for u, w in neighbours[v].items():
                    votes[snapshot[u]] += w
                best = max(votes.values())
                top = [lab for lab, w in votes.items() if w == best]
                new = snapshot[v] if snapshot[v] in top else min(top)
                if new != snapshot[v]:
                    labels[v] = new
                    changed += 1
        if changed == 0:
            break
    return labels


def test_propagation_matches_brute_force(spark, data_root):
    g = algorithms.materialized_log_graph(spark, f"{data_root}/sf0.001")
    initial, final = algorithms.propagated_labels(g)
    seeds = {r.hashtag: r.sent_label for r in initial.collect()}
    edges = [(r.src, r.dst, r.weight) for r in analytics.cooccurrence_graph(g).collect()]
    expected = _brute_force_propagation(seeds, edges)
    assert dict(final.collect()) == expected
    assert set(expected.values()) <= set(seeds.values())


def test_louvain_covers_hashtags_and_raises_modularity(spark, data_root):
    g = algorithms.materialized_log_graph(spark, f"{data_root}/sf0.001")
    communities = algorithms.modularity_communities(g)
    assert communities.count() == g.hashtag.count()
    vertices, edges = algorithms.bipartite(g)
    from brandpulse.algorithms import louvain

    all_vertices = louvain(vertices, edges).withColumnRenamed("community", "comm")
    sym = undirected_edges(edges)
    singletons = vertices.select("vid", F.col("vid").alias("comm"))
    assert modularity(sym, all_vertices) > modularity(sym, singletons)
    assert modularity(sym, all_vertices) > 0.3


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            top = graph.top_hashtags_by_company(spark, tables_dir)
            results.append(sorted(tuple(r) for r in top.collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _table_rows(df):
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def test_merge_and_prune_are_idempotent(spark, data_root):
    from brandpulse.operators import graph as g

    log = common.mention_log(spark, f"{data_root}/sf0.001")
    first, later = log.filter("batch_id < 17280"), log.filter("batch_id >= 17280")
    once = g.merge_graph(g.build_graph(first), later)
    twice = g.merge_graph(once, later)
    for name in ("post", "hashtag", "contains", "about", "company"):
        assert _table_rows(getattr(once, name)) == _table_rows(getattr(twice, name)), name
    pruned = g.prune_graph(g.build_graph(log))
    again = g.prune_graph(pruned)
    for name in ("hashtag", "contains", "about"):
        assert _table_rows(getattr(pruned, name)) == _table_rows(getattr(again, name)), name


def test_probabilities_sum_to_one_and_cooccurrence_is_symmetric(spark, data_root):
    g = common.log_graph(spark, f"{data_root}/sf0.001")
    for r in analytics.hashtag_probabilities(g).collect():
        assert r.prob_1 + r.prob_0 == pytest.approx(1.0)
    edges = {(r.src, r.dst): r.weight for r in analytics.cooccurrence_graph(g).collect()}
    assert all(edges[(d, s)] == w for (s, d), w in edges.items())
    assert all(s != d for s, d in edges)
