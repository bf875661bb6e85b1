"""Batch jobs with explicit inputs, for use outside a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandpulse.operators import enrich
from brandpulse.operators import graph as g
from brandpulse.operators.graph_store import GraphStore
from brandpulse.sources.feed import parse_posts, read_numbered_posts


def rebuild_graph(
    spark: SparkSession, posts: DataFrame, company: str, lexicon: DataFrame, store: GraphStore, min_posts: int = 2
) -> int:
    """Clear the stored graph and rebuild it from one company's typed posts.

    Every post is given ``company`` without reading its text and scored; posts without
    hashtags are dropped, neutral ones stay.  A post keeps the values of its lowest ``seq``.
    Hashtags used by fewer than ``min_posts`` posts are pruned once, after the full load.
    Returns the committed version.
    """
    store.clear()
    mentions = enrich.to_mentions(posts, None, lexicon, keep=["seq"], company=company)
    graph = g.prune_graph(g.build_graph(mentions, order=("seq", "company_pos")), min_posts)
    return store.write(graph)


def rebuild_graph_from_file(
    spark: SparkSession, posts_path: str, company: str, lexicon: DataFrame, store_path: str, min_posts: int = 2
) -> int:
    """The same rebuild from JSON-lines post files; a post keeps the values of its first line."""
    store = GraphStore(spark, store_path)
    store.clear()
    posts, _ = parse_posts(read_numbered_posts(spark, posts_path), keep=["line_id"])
    mentions = enrich.to_mentions(posts, None, lexicon, keep=["line_id"], hashtags_col="hashtags", company=company)
    graph = g.prune_graph(g.build_graph(mentions, order=("line_id", "company_pos")), min_posts)
    return store.write(graph)
