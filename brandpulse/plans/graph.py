"""Jobs that build, store and query the post-hashtag-company graph."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandpulse.operators import analytics
from brandpulse.operators import graph as g
from brandpulse.operators.graph_store import GraphStore
from brandpulse.plans import common
from brandpulse.session import new_run_folder


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.graph_rows(common.mention_log(spark, tables_dir))


def company_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vertex per company of the hashtagged mentions."""
    return g.company_vertices(_rows(spark, tables_dir))


def post_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vertex per post with the values of its first mention."""
    return g.post_vertices(_rows(spark, tables_dir))


def hashtag_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vertex per distinct hashtag, before pruning."""
    return g.hashtag_vertices(_rows(spark, tables_dir))


def about_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hashtag linked to the company it was first seen with."""
    return g.about_edges(_rows(spark, tables_dir)).select("hashtag", "company")


def contains_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post linked to each distinct hashtag it carries."""
    return g.contains_edges(_rows(spark, tables_dir))


def created_on_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post linked to its creation minute."""
    return g.created_on_edges(_rows(spark, tables_dir))


def describes_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post linked to every company it mentions."""
    return g.describes_edges(_rows(spark, tables_dir))


def prune_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contains edges left after removing hashtags used by fewer than two posts."""
    return g.prune_graph(common.unpruned_log_graph(spark, tables_dir)).contains.select("post_id", "hashtag")


def build_graph_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, prune and store the graph of the mention log; report its hashtags.

    The hashtagged log rows feed all five tables, so they are cached for the duration of
    the write (which is eager) and released afterwards."""
    store = GraphStore(spark, new_run_folder(spark, "log-graph"))
    rows = g.graph_rows(common.mention_log(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.write(g.prune_graph(g.build_graph(rows)))
    finally:
        rows.unpersist()
    return g.hashtag_summary(store.read())


def graph_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the unpruned graph of the first day's batches, then merge the later batches."""
    log = g.graph_rows(common.mention_log(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    store = GraphStore(spark, new_run_folder(spark, "merged-graph"))
    try:
        store.write(g.build_graph(log.filter(F.col("batch_id") < common.MERGE_FROM_BATCH)))
        store.merge(log.filter(F.col("batch_id") >= common.MERGE_FROM_BATCH))
    finally:
        log.unpersist()
    return g.hashtag_summary(store.read())


def rebuild_brand_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch rebuild of one company's graph from its post file."""
    from brandpulse.plans.jobs import rebuild_graph

    store = GraphStore(spark, new_run_folder(spark, "brand-graph"))
    rebuild_graph(
        spark,
        posts=common.posts(spark, tables_dir),
        company=common.REBUILD_COMPANY,
        lexicon=common.lexicon(spark, tables_dir),
        store=store,
    )
    return g.hashtag_summary(store.read())


def hashtag_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag of the log graph with each of its posts."""
    return analytics.hashtag_posts(common.log_graph(spark, tables_dir))


def hashtag_company_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company-hashtag-post paths of the log graph."""
    return analytics.hashtag_company_paths(common.log_graph(spark, tables_dir))


def hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean post sentiment per hashtag of the log graph."""
    return analytics.hashtag_sentiment(common.log_graph(spark, tables_dir))


def positive_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags with a positive mean sentiment, highest first."""
    return analytics.positive_hashtags(common.log_graph(spark, tables_dir))


def top_hashtags_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's three most used hashtags."""
    return analytics.top_hashtags_by_company(common.log_graph(spark, tables_dir), 3)


def trending_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies ranked by the summed post counts of their hashtags."""
    return analytics.trending_companies(common.log_graph(spark, tables_dir))


def normalize_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post sentiment mapped from [-1, 1] to [0, 1] in a new column."""
    return analytics.normalize_sentiment(common.log_graph(spark, tables_dir))


def hashtag_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtag, the probabilities of being positive and negative."""
    return analytics.hashtag_probabilities(common.log_graph(spark, tables_dir))


def hashtag_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A discrete sentiment label per hashtag."""
    return analytics.hashtag_labels(common.log_graph(spark, tables_dir))


def cooccurrence_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted hashtag-hashtag edges counting shared posts."""
    return analytics.cooccurrence_graph(common.log_graph(spark, tables_dir))


def hashtag_company_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hashtag, the share of its posts that name each company.

    ``first_owns_most`` tells whether the company the hashtag was first seen with is still named by
    more than half of them.  Rare hashtags are included.
    """
    rows = g.graph_rows(common.mention_log(spark, tables_dir))
    contains = g.contains_edges(rows)
    named = contains.join(g.describes_edges(rows), "post_id").groupBy("hashtag", "company")
    totals = g.hashtag_post_counts(contains).withColumnRenamed("n_posts", "total_posts")
    first = g.about_edges(rows).withColumnRenamed("company", "first_company")
    shares = named.agg(F.count(F.lit(1)).alias("n_posts")).join(totals, "hashtag").join(first, "hashtag")
    owned = F.when(F.col("company") == F.col("first_company"), F.col("n_posts") * 2 > F.col("total_posts"))
    owns = F.coalesce(F.max(owned).over(Window.partitionBy("hashtag")), F.lit(False))
    share = F.col("n_posts") / F.col("total_posts")
    return shares.select("hashtag", "company", "n_posts", "total_posts", share.alias("share"), "first_company", owns.alias("first_owns_most"))
