"""The whole chain on ten hand-checked posts: tagging, scoring, graph, rankings,
sentiment labels, propagation, PageRank and windows."""

import pytest

from brandpulse.algorithms import pagerank
from brandpulse.operators import analytics, enrich, graph
from brandpulse.plans.algorithms import graph_scores, hashtag_communities, propagated_labels
from tests import fixtures

ORDER = ("seq", "company_pos")


@pytest.fixture(scope="module")
def mentions(spark):
    posts = fixtures.golden_posts(spark)
    return enrich.to_mentions(posts, fixtures.watchlist(spark), fixtures.lexicon(spark), keep=["seq"]).cache()


@pytest.fixture(scope="module")
def pruned(mentions):
    return graph.prune_graph(graph.build_graph(mentions, ORDER))


def test_track_filter_drops_case_miss_and_language(spark):
    kept = enrich.track_filter(fixtures.golden_posts(spark), fixtures.WATCH_LIST, ["en"])
    assert sorted(r.seq for r in kept.collect()) == [1, 2, 3, 4, 5, 7, 9, 10]


def test_filters_and_dashboard_rounding(mentions):
    assert enrich.with_hashtags(mentions).count() == 9
    assert enrich.non_neutral(enrich.with_hashtags(mentions)).count() == 8
    rows = enrich.dashboard_rows(mentions.filter("seq = 5")).collect()
    assert [tuple(r) for r in rows] == [("quillo", 0.12)]


def test_graph_tables(mentions, pruned):
    full = graph.build_graph(mentions, ORDER)
    assert full.company.count() == 4
    assert full.post.count() == 7
    assert full.hashtag.count() == 7
    assert full.contains.count() == 13
    assert graph.describes_edges(graph.graph_rows(mentions)).count() == 8
    assert graph.minute_vertices(graph.created_on_edges(graph.graph_rows(mentions))).count() == 4
    assert pruned.hashtag.count() == 5
    assert pruned.contains.count() == 11
    post = {r.post_id: r.retweet_count for r in full.post.collect()}
    assert post["201"] == 0
    about = dict(pruned.about.collect())
    assert about == {"#Kitchen": "zentro", "#Tea": "zentro", "#Light": "lumo", "#Disk": "lumo", "#Rail": "vexa"}


def test_hashtag_statistics(pruned):
    means = dict(analytics.hashtag_sentiment(pruned).collect())
    assert means == pytest.approx({"#Kitchen": 0.71875, "#Tea": -0.125, "#Light": -1 / 3, "#Disk": -0.125, "#Rail": 0.0})
    prob = {r.hashtag: r.prob_1 for r in analytics.hashtag_probabilities(pruned).collect()}
    assert prob["#Tea"] == pytest.approx(0.4375)
    labels = dict(analytics.hashtag_labels(pruned).collect())
    assert labels == {"#Kitchen": 1, "#Tea": -1, "#Light": -1, "#Disk": -1, "#Rail": 0}
    positive = [r.hashtag for r in analytics.positive_hashtags(pruned).collect()]
    assert positive == ["#Kitchen"]


def test_rankings(pruned):
    trending = [tuple(r) for r in analytics.trending_companies(pruned).collect()]
    assert trending == [(1, 5, "lumo"), (2, 4, "zentro"), (3, 2, "vexa")]
    top = analytics.top_hashtags_by_company(pruned).filter("company = 'lumo'").orderBy("rank")
    assert [r.hashtag for r in top.collect()] == ["#Light", "#Disk"]


def test_cooccurrence(pruned):
    edges = {(r.src, r.dst): r.weight for r in analytics.cooccurrence_graph(pruned).collect()}
    one_way = {("#Kitchen", "#Tea"): 1, ("#Light", "#Tea"): 1, ("#Disk", "#Light"): 2}
    assert edges == one_way | {(dst, src): weight for (src, dst), weight in one_way.items()}


def test_label_propagation_reports_first_post(pruned):
    communities = dict(hashtag_communities(pruned).collect())
    assert communities == {"#Kitchen": "p:201", "#Tea": "p:201", "#Light": "p:204", "#Disk": "p:206", "#Rail": "p:208"}


def test_propagated_sentiment(pruned):
    _, final = propagated_labels(pruned)
    # Only '#Kitchen' has a neighbour of another sign and none of its own.
    assert dict(final.collect()) == {"#Kitchen": -1, "#Tea": -1, "#Light": -1, "#Disk": -1, "#Rail": 0}


def test_pagerank_and_popularity(pruned):
    scores = {r.vid: r.score for r in graph_scores(pruned).collect()}
    assert scores["p:201"] == pytest.approx(0.15)
    expected = {"#Kitchen": 0.34125, "#Tea": 0.2775, "#Light": 0.34125, "#Disk": 0.2775, "#Rail": 0.405,
                "c:zentro": 0.6759375, "c:lumo": 0.6759375, "c:vexa": 0.49425}
    for vid, value in expected.items():
        assert scores[vid] == pytest.approx(value, abs=1e-12)
    scored = graph_scores(pruned)
    assert analytics.popular_hashtags(pruned, scored).count() == 5
    companies = analytics.popular_companies(pruned, scored).collect()
    by_score = {r.score: (r.popular_companies, r.avg_sentiment) for r in companies}
    # Nine paths from both companies' hashtags to posts, whose scores sum up to -0.0625.
    assert by_score[0.6759375] == (["lumo", "zentro"], pytest.approx(-0.0625 / 9))
    assert by_score[0.49425] == (["vexa"], 0.0)


AS_OF = {
    "2020-06-18 09:00:05": [1, 7],
    "2020-06-18 09:05:00": [1, 2, 2, 4, 5, 7],
    "2020-06-18 09:05:05": [2, 2, 4, 5],
    "2020-06-18 09:10:05": [6],
    "2020-06-18 09:10:10": [],
    "2020-06-18 09:30:05": [8, 9, 10],
}
