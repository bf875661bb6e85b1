"""The post-hashtag-company graph as a set of DataFrames, built from mentions.

A mention is one row per (post, company).  Graph rows are mentions with at least one hashtag.
The graph has one table per vertex and edge type:

- ``company(company)``, ``post(post_id, sentiment, retweet_count)``, ``hashtag(hashtag)``;
- ``contains(post_id, hashtag)``: a post carries a hashtag;
- ``about(hashtag, company)``: the company a hashtag was first seen with.

"First" is an explicit order over mention columns, by default ``(ts, id, company_pos,
retweet_count)``: distributed data has no arrival order.  A hashtag belongs to exactly one
company, and every post carrying it counts for that company whichever company the post
names.  A post keeps the values of its first mention.  Vertices and edges are sets, and
hashtags are case-sensitive.

Each table is one aggregation of the mentions.  ``min_by`` and ``distinct`` aggregate
partially before the shuffle, so a hashtag on a third of all posts costs one row per map
task, not a third of the data in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.functions.text import minute_key
from brandpulse.operators.enrich import with_hashtags

DEFAULT_ORDER = ("ts", "id", "company_pos", "retweet_count")

TABLES = ("company", "post", "hashtag", "contains", "about")

# Over how many tasks the posts of one hashtag are dealt in a join on the hashtag.
HASHTAG_PARTS = 16


@dataclass(frozen=True)
class PostGraph:
    company: DataFrame
    post: DataFrame
    hashtag: DataFrame
    contains: DataFrame
    about: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}


def _order(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def graph_rows(mentions: DataFrame) -> DataFrame:
    """Mentions that carry at least one hashtag."""
    return with_hashtags(mentions)


def tag_rows(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """One row per hashtag of every graph row, with the row's place in ``order`` as ``_ord``."""
    return rows.select(
        F.col("id").alias("post_id"),
        "company",
        _order(order).alias("_ord"),
        F.explode("hashtags").alias("hashtag"),
    ).filter(F.col("hashtag").isNotNull())


def company_vertices(rows: DataFrame) -> DataFrame:
    """One vertex per company among the graph rows."""
    return rows.select("company").distinct()


def post_vertices(rows: DataFrame, order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """One vertex per post id with the sentiment and retweet count of its first row."""
    first = F.min_by(F.struct("sentiment", "retweet_count"), _order(order))
    return rows.groupBy(F.col("id").alias("post_id")).agg(first.alias("_v")).select(
        "post_id", "_v.sentiment", "_v.retweet_count"
    )


def hashtag_vertices(rows: DataFrame) -> DataFrame:
    """One vertex per distinct hashtag string, case-sensitive."""
    return (
        rows.select(F.explode("hashtags").alias("hashtag"))
        .filter(F.col("hashtag").isNotNull())
        .distinct()
    )


def about_edges(rows: DataFrame, order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Each hashtag linked to the company of the first row that lists it."""
    return (
        tag_rows(rows, order)
        .groupBy("hashtag")
        .agg(F.min_by("company", "_ord").alias("company"))
    )


def contains_edges(rows: DataFrame) -> DataFrame:
    """The set of (post_id, hashtag) pairs."""
    return (
        rows.select(F.col("id").alias("post_id"), F.explode("hashtags").alias("hashtag"))
        .filter(F.col("hashtag").isNotNull())
        .distinct()
    )


def describes_edges(rows: DataFrame) -> DataFrame:
    """The set of (post_id, company) pairs."""
    return rows.select(F.col("id").alias("post_id"), "company").distinct()


def created_on_edges(rows: DataFrame) -> DataFrame:
    """The set of (post_id, date, minute) triples; the minute vertices are its (date, minute)
    pairs."""
    return rows.select(
        F.col("id").alias("post_id"), "date", minute_key(F.col("time")).alias("minute")
    ).distinct()


def minute_vertices(created_on: DataFrame) -> DataFrame:
    return created_on.select("date", "minute").distinct()


def build_graph(mentions: DataFrame, order: Sequence[str] = DEFAULT_ORDER) -> PostGraph:
    """The unpruned graph of the mentions that carry hashtags; neutral mentions stay."""
    rows = graph_rows(mentions)
    return PostGraph(
        company=company_vertices(rows),
        post=post_vertices(rows, order),
        hashtag=hashtag_vertices(rows),
        contains=contains_edges(rows),
        about=about_edges(rows, order),
    )


def hashtag_post_counts(contains: DataFrame) -> DataFrame:
    """``(hashtag, n_posts)``: distinct posts per hashtag, from a set of contains edges."""
    return contains.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n_posts"))


def join_on_hashtag(contains: DataFrame, hashtags: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``contains`` edges to a table with one row per hashtag.

    The edges of each hashtag are dealt over ``HASHTAG_PARTS`` parts by their post, and every
    row of ``hashtags`` is repeated once per part, so that the posts of a hot hashtag do not all
    meet in one task.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(HASHTAG_PARTS - 1)))
    dealt = contains.withColumn("_part", F.pmod(F.hash("post_id"), F.lit(HASHTAG_PARTS)))
    return dealt.join(hashtags.withColumn("_part", parts), ["hashtag", "_part"], how).drop("_part")


def prune_graph(graph: PostGraph, min_posts: int = 2) -> PostGraph:
    """Delete hashtags contained in fewer than ``min_posts`` distinct posts, with their
    ``contains`` and ``about`` edges, in one pass.  Posts and companies stay, even without
    edges.  Pruning a pruned graph changes nothing."""
    keep = hashtag_post_counts(graph.contains).filter(F.col("n_posts") >= min_posts).select("hashtag")
    return PostGraph(
        company=graph.company,
        post=graph.post,
        hashtag=graph.hashtag.join(keep, "hashtag", "left_semi"),
        contains=join_on_hashtag(graph.contains, keep, "left_semi"),
        about=graph.about.join(keep, "hashtag", "left_semi"),
    )


def merge_graph(
    stored: PostGraph,
    new_mentions: DataFrame,
    order: Sequence[str] = DEFAULT_ORDER,
) -> PostGraph:
    """Add the vertices and edges of ``new_mentions`` that the stored graph lacks.

    Stored rows never change: a stored post keeps its values and a stored hashtag its
    company.  A new one takes the values of its first new row.  Merging the same rows twice
    changes nothing.
    """
    new = build_graph(new_mentions, order)

    def add(old: DataFrame, fresh: DataFrame, key: list[str]) -> DataFrame:
        return old.unionByName(fresh.join(old.select(*key), key, "left_anti"))

    return PostGraph(
        company=add(stored.company, new.company, ["company"]),
        post=add(stored.post, new.post, ["post_id"]),
        hashtag=add(stored.hashtag, new.hashtag, ["hashtag"]),
        contains=add(stored.contains, new.contains, ["post_id", "hashtag"]),
        about=add(stored.about, new.about, ["hashtag"]),
    )


def hashtag_summary(graph: PostGraph) -> DataFrame:
    """One row per hashtag of the graph: ``hashtag, company, n_posts``."""
    return graph.hashtag.join(graph.about, "hashtag", "left").join(
        hashtag_post_counts(graph.contains), "hashtag", "left"
    ).select("hashtag", "company", F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"))
