"""Jobs running the graph algorithms on the log graph, and their reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.algorithms import label_propagation, louvain, pagerank
from brandpulse.algorithms.lineage import cut_lineage
from brandpulse.operators import analytics
from brandpulse.operators.graph import PostGraph, prune_graph
from brandpulse.operators.graph_store import GraphStore
from brandpulse.plans import common
from brandpulse.session import new_run_folder

POST_PREFIX = "p:"
COMPANY_PREFIX = "c:"
MAX_ROUNDS = 10
PAGERANK_ITERATIONS = 20


def pruned_log_graph(spark: SparkSession, tables_dir: str) -> PostGraph:
    """The log graph for jobs that write all its tables: the contains edges, whose counts decide what is
    pruned from three of them, are drawn from the log once and written."""
    graph = common.unpruned_log_graph(spark, tables_dir)
    return prune_graph(replace(graph, contains=cut_lineage(graph.contains)))


def materialized_log_graph(spark: SparkSession, tables_dir: str) -> PostGraph:
    """The log graph with every table written to the shared checkpoint folder, for jobs that
    read it many times.  Written rather than cached, so nothing is left pinned in executor
    memory once the caller has read the result."""
    graph = pruned_log_graph(spark, tables_dir)
    return PostGraph(**{name: cut_lineage(df) for name, df in graph.tables().items()})


def _post_vid(col: str = "post_id"):
    return F.concat(F.lit(POST_PREFIX), F.col(col))


def bipartite(graph: PostGraph) -> tuple[DataFrame, DataFrame]:
    """Vertices (posts as 'p:'+id, hashtags by name) and post-to-hashtag edges."""
    vertices = graph.post.select(_post_vid().alias("vid")).unionByName(
        graph.hashtag.select(F.col("hashtag").alias("vid"))
    )
    edges = graph.contains.select(_post_vid().alias("src"), F.col("hashtag").alias("dst"))
    return vertices, edges


def hashtag_communities(graph: PostGraph) -> DataFrame:
    """``(hashtag, community)`` from unseeded label propagation over incoming contains edges."""
    vertices, edges = bipartite(graph)
    labels = label_propagation(vertices, edges, direction="incoming", max_iter=MAX_ROUNDS)
    return graph.hashtag.join(labels.withColumnRenamed("vid", "hashtag"), "hashtag").select(
        "hashtag", F.col("label").alias("community")
    )


def label_propagation_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hashtag's community from label propagation over the post-hashtag edges.  The
    graph is read once before the loop, so it is not materialized."""
    return hashtag_communities(common.log_graph(spark, tables_dir))


def community_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label-propagation community: hashtags, pair count and summed sentiment."""
    graph = materialized_log_graph(spark, tables_dir)
    return analytics.community_report(graph, hashtag_communities(graph))


def community_company_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label-propagation community and company: hashtags, path count, mean sentiment."""
    graph = materialized_log_graph(spark, tables_dir)
    return analytics.community_company_report(graph, hashtag_communities(graph))


def propagated_labels(graph: PostGraph) -> tuple[DataFrame, DataFrame]:
    """The prepared hashtag labels and their propagation over co-occurrence:
    ``(hashtag, sent_label)`` and ``(name, label)``."""
    initial = cut_lineage(analytics.hashtag_labels(graph))
    edges = analytics.cooccurrence_graph(graph)
    final = label_propagation(
        initial.select(F.col("hashtag").alias("vid"), "sent_label"),
        edges,
        seed_col="sent_label",
        weight_col="weight",
        direction="incoming",
        max_iter=MAX_ROUNDS,
    )
    return initial, final.select(F.col("vid").alias("name"), F.col("label").cast("int").alias("label"))


def propagate_hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag sentiment labels spread over the co-occurrence graph, by label then name."""
    _, final = propagated_labels(common.log_graph(spark, tables_dir))
    return final.orderBy("label", "name")


def label_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hashtag's label before and after propagation, by name."""
    initial, final = propagated_labels(common.log_graph(spark, tables_dir))
    return analytics.label_transitions(initial, final)


def hashtag_sentiment_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare, propagate and export hashtag labels as a CSV file with a header."""
    initial, final = propagated_labels(common.log_graph(spark, tables_dir))
    transitions = analytics.label_transitions(initial, final)
    path = new_run_folder(spark, "hashtag-labels-csv")
    transitions.write.option("header", True).csv(path)
    exported = (
        spark.read.option("header", True)
        .schema("name string, initial_label int, final_label int")
        .csv(path)
    )
    return exported.orderBy("name")


def graph_scores(graph: PostGraph) -> DataFrame:
    """``(vid, kind, score)``: PageRank of every post, hashtag and company vertex along
    contains and about edges."""
    vertices = (
        graph.post.select(_post_vid().alias("vid"), F.lit("post").alias("kind"))
        .unionByName(graph.hashtag.select(F.col("hashtag").alias("vid"), F.lit("hashtag").alias("kind")))
        .unionByName(
            graph.company.select(
                F.concat(F.lit(COMPANY_PREFIX), "company").alias("vid"), F.lit("company").alias("kind")
            )
        )
    )
    edges = graph.contains.select(_post_vid().alias("src"), F.col("hashtag").alias("dst")).unionByName(
        graph.about.select(
            F.col("hashtag").alias("src"), F.concat(F.lit(COMPANY_PREFIX), "company").alias("dst")
        )
    )
    vertices = cut_lineage(vertices)
    scores = pagerank(vertices.select("vid"), edges, iterations=PAGERANK_ITERATIONS)
    return vertices.join(scores, "vid").select("vid", "kind", "score")


def pagerank_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every vertex of the log graph, twenty iterations."""
    return graph_scores(common.log_graph(spark, tables_dir))


def popular_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags grouped by PageRank score and company, highest score first."""
    graph = materialized_log_graph(spark, tables_dir)
    return analytics.popular_hashtags(graph, cut_lineage(graph_scores(graph)))


def popular_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies grouped by PageRank score, highest score first."""
    graph = materialized_log_graph(spark, tables_dir)
    return analytics.popular_companies(graph, cut_lineage(graph_scores(graph)), COMPANY_PREFIX)


def nightly_brand_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly batch: store the log graph, write each report on it as a table, and sum them up
    in one row per company.  All reports read the one stored version of the graph."""
    folder = new_run_folder(spark, "brand-report")
    store = GraphStore(spark, f"{folder}/graph")
    store.write(pruned_log_graph(spark, tables_dir))
    graph = store.read()

    def written(name: str, report: DataFrame) -> DataFrame:
        report.write.parquet(f"{folder}/{name}")
        return spark.read.schema(report.schema).parquet(f"{folder}/{name}")

    scores = written("scores", graph_scores(graph)).where(F.col("kind") == "company")
    company = F.expr(f"substring(vid, {len(COMPANY_PREFIX) + 1})").alias("company")
    return analytics.brand_report(
        graph,
        ranking=written("ranking", analytics.trending_companies(graph)),
        top_hashtags=written("top_hashtags", analytics.top_hashtags_by_company(graph)),
        labels=written("labels", analytics.hashtag_labels(graph)),
        scores=scores.select(company, "score"),
    )


def modularity_communities(graph: PostGraph) -> DataFrame:
    """``(hashtag, community)`` from Louvain over the undirected post-hashtag graph."""
    vertices, edges = bipartite(graph)
    communities = louvain(vertices, edges)
    return graph.hashtag.join(communities.withColumnRenamed("vid", "hashtag"), "hashtag").select(
        "hashtag", "community"
    )


def louvain_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hashtag's modularity community over the post-hashtag graph."""
    return modularity_communities(common.log_graph(spark, tables_dir))


def louvain_community_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per modularity community: hashtags, pair count and summed sentiment."""
    graph = materialized_log_graph(spark, tables_dir)
    return analytics.community_report(graph, cut_lineage(modularity_communities(graph)))
