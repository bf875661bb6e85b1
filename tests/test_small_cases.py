"""Hand-worked cases for parsing, token counts, table edits and communities."""

import random
import sys

import pytest

from brandpulse.algorithms import louvain, modularity
from brandpulse.algorithms.lineage import cut_lineage
from brandpulse.algorithms.louvain import _level_links, _one_level, undirected_edges
from brandpulse.operators import analytics


def test_token_counts_keep_case_punctuation_and_line_breaks(spark):
    texts = spark.createDataFrame([("#a #a #A # #a: x#a",), ("#a\nb",)], "text string")
    counts = {r.token: r["count"] for r in analytics.hashtag_token_counts(texts).collect()}
    assert counts == {"#a": 2, "#A": 1, "#": 1, "#a:": 1, "#a\nb": 1}


def _index_rows(spark, values):
    return spark.createDataFrame([(i, v, 0.0) for i, v in enumerate(values)], "pos long, Company string, Sentiment double")


def test_louvain_recovers_two_cliques(spark):
    a, b = ["a1", "a2", "a3", "a4"], ["b1", "b2", "b3", "b4"]
    edges = [(g[i], g[j]) for g in (a, b) for i in range(4) for j in range(i + 1, 4)] + [("a1", "b1")]
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(x,) for x in a + b], "vid string")
    communities = dict(louvain(v, e).collect())
    assert {communities[x] for x in a} == {"a1"}
    assert {communities[x] for x in b} == {"b1"}
    q = modularity(undirected_edges(e), louvain(v, e).withColumnRenamed("community", "comm"))
    assert q == pytest.approx(11 / 26)


def test_spread_only_widens_narrow_inputs(spark):
    from brandpulse.sources.catalog import spread

    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 100, 1, 1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(0, 100, 1, cores + 3)
    assert spread(wide) is wide
    assert sorted(r.id for r in spread(narrow).collect()) == list(range(100))


def test_louvain_knows_the_modularity_after_moves_without_reading_all_edges(spark):
    draw = random.Random(5)
    pairs = {tuple(sorted(draw.sample(range(30), 2))) for _ in range(90)}
    edges = undirected_edges(spark.createDataFrame([(a, b, float(draw.randint(1, 4))) for a, b in pairs], "src long, dst long, w double"), "w")
    rows = edges.collect()
    two_m = sum(row.w for row in rows)
    degree = {row.src: 0.0 for row in rows}
    for row in rows:
        degree[row.src] += row.w
    # Even and odd vertices take turns, so that many neighbours move at once.
    state = [(v, k, 7 if v % 2 else 0, v) for v, k in degree.items()]
    nodes = spark.createDataFrame(state, "vid long, k double, turns long, comm long")
    links = _level_links(edges, nodes)
    found, _, inside, moves = _one_level(links, nodes, 0.0, two_m, 3)
    comm = {row.vid: row.comm for row in found.collect()}
    links.unpersist()
    assert moves > 0
    assert inside == sum(row.w for row in rows if comm[row.src] == comm[row.dst])


def test_pagerank_scores_only_vertices_with_incoming_edges_in_its_loop(spark, monkeypatch):
    module, written = sys.modules["brandpulse.algorithms.pagerank"], []

    def counted(df, *metrics):
        written.append(df.count())
        return cut_lineage(df, *metrics)

    monkeypatch.setattr(module, "cut_lineage", counted)
    edges = spark.createDataFrame([(f"p{i}", "x") for i in range(20)] + [("x", "c"), ("p0", "c")], "src string, dst string")
    vertices = edges.selectExpr("src AS vid").union(edges.selectExpr("dst")).distinct()
    scores = dict(module.pagerank(vertices, edges).collect())
    x = 0.15 + 0.85 * (19 * 0.15 + 0.15 / 2)
    assert scores["x"] == pytest.approx(x) and scores["p3"] == 0.15 and len(scores) == 22
    assert scores["c"] == pytest.approx(0.15 + 0.85 * (x + 0.15 / 2))
    assert set(written) == {2}
