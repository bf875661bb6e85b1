"""Rankings, sentiment preparation and reports over a :class:`PostGraph`.

``paths`` are the company-hashtag-post paths: one per ``contains`` edge, with the hashtag's
``about`` company and the post's sentiment.  Counts over paths are path counts, so a post
with three hashtags in one group counts three times and weighs three times in a mean or sum.

Aggregations run per hashtag before any join to ``about`` where the result allows it, so the
hot hashtags shrink to one row each before they meet the smaller tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.functions.text import hashtag_tokens
from brandpulse.operators.graph import PostGraph, hashtag_post_counts, join_on_hashtag

LABEL_TOLERANCE = 1e-12


def hashtag_posts(graph: PostGraph) -> DataFrame:
    """Every hashtag with each of its posts and the post's sentiment and retweet count."""
    return graph.contains.join(graph.post, "post_id").select(
        "hashtag", "post_id", "sentiment", "retweet_count"
    )


def hashtag_company_paths(graph: PostGraph) -> DataFrame:
    """``(company, hashtag, post_id, sentiment)``, one row per contains edge whose hashtag has
    an about company and whose post is a vertex."""
    return (
        join_on_hashtag(graph.contains, graph.about)
        .join(graph.post.select("post_id", "sentiment"), "post_id")
        .select("company", "hashtag", "post_id", "sentiment")
    )


def hashtag_sentiment(graph: PostGraph, sentiment_col: str = "sentiment") -> DataFrame:
    """``(hashtag, average_sentiment)``: mean post sentiment over the posts containing it."""
    return (
        graph.contains.join(graph.post.select("post_id", sentiment_col), "post_id")
        .groupBy("hashtag")
        .agg(F.avg(sentiment_col).alias("average_sentiment"))
    )


def positive_hashtags(graph: PostGraph) -> DataFrame:
    """Hashtags whose mean raw sentiment is above zero, highest first, ties by name."""
    return (
        hashtag_sentiment(graph)
        .filter(F.col("average_sentiment") > 0)
        .select("hashtag", F.col("average_sentiment").alias("positive"))
        .orderBy(F.desc("positive"), "hashtag")
    )


def company_hashtag_counts(graph: PostGraph) -> DataFrame:
    """``(company, hashtag, n_posts)`` for every hashtag about a company."""
    return hashtag_post_counts(graph.contains).join(graph.about, "hashtag").select(
        "company", "hashtag", "n_posts"
    )


def top_hashtags_by_company(graph: PostGraph, k: int = 3) -> DataFrame:
    """Each company's ``k`` most used hashtags: ``(company, rank, hashtag, n_posts)``.

    Ranked by distinct posts descending, then name.  The row-number filter becomes a
    per-partition group limit before the shuffle, so a company with a huge tail of hashtags
    still sends only ``k`` rows per task.
    """
    w = Window.partitionBy("company").orderBy(F.desc("n_posts"), F.asc("hashtag"))
    return (
        company_hashtag_counts(graph)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("company", F.col("rank").cast("int").alias("rank"), "hashtag", "n_posts")
    )


def trending_companies(graph: PostGraph) -> DataFrame:
    """Companies ranked 1..n by their path count (the summed post counts of the hashtags about
    them), descending, then by name.  Companies without a path are left out.

    The ranking window has no partition key, but it runs on one row per company after the
    aggregation, so it sorts at most as many rows as there are watched companies.
    """
    weights = company_hashtag_counts(graph).groupBy("company").agg(F.sum("n_posts").alias("weight"))
    w = Window.orderBy(F.desc("weight"), F.asc("company"))
    return weights.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("weight").cast("bigint").alias("weight"),
        "company",
    )


def hashtag_token_counts(texts: DataFrame, text_col: str = "text", k: int | None = None) -> DataFrame:
    """Counts of the '#'-tokens of raw text split on spaces only, most frequent first, then by
    token; the first ``k`` when given.  Case, punctuation and line breaks make distinct
    tokens."""
    counts = (
        texts.select(F.explode(hashtag_tokens(F.col(text_col))).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "token")
    )
    return counts.limit(k) if k is not None else counts


def normalize_sentiment(graph: PostGraph) -> DataFrame:
    """Post vertices with ``sentiment_norm = (sentiment + 1) / 2`` added; the raw score is kept,
    so running it twice gives the same result."""
    return graph.post.select(
        "post_id", "sentiment", ((F.col("sentiment") + 1) / 2).alias("sentiment_norm")
    )


def hashtag_probabilities(graph: PostGraph) -> DataFrame:
    """``(hashtag, prob_1, prob_0)`` from the normalised sentiment s' of its distinct posts:
    ``prob_1 = sum(s') / (sum(s') + sum(1 - s'))`` and ``prob_0`` the complement."""
    norm = normalize_sentiment(graph).select("post_id", "sentiment_norm")
    sums = (
        graph.contains.join(norm, "post_id")
        .groupBy("hashtag")
        .agg(
            F.sum("sentiment_norm").alias("_p"),
            F.sum(1 - F.col("sentiment_norm")).alias("_n"),
        )
    )
    return sums.select(
        "hashtag",
        (F.col("_p") / (F.col("_p") + F.col("_n"))).alias("prob_1"),
        (F.col("_n") / (F.col("_p") + F.col("_n"))).alias("prob_0"),
    )


def hashtag_labels(graph: PostGraph) -> DataFrame:
    """``(hashtag, sent_label)`` for every hashtag vertex: 1 if prob_1 exceeds prob_0 by more
    than 1e-12, -1 if it falls short by more, otherwise 0 (also without probabilities)."""
    diff = F.col("prob_1") - F.col("prob_0")
    label = (
        F.when(diff > LABEL_TOLERANCE, F.lit(1))
        .when(diff < -LABEL_TOLERANCE, F.lit(-1))
        .otherwise(F.lit(0))
    )
    return graph.hashtag.join(hashtag_probabilities(graph), "hashtag", "left").select(
        "hashtag", label.cast("int").alias("sent_label")
    )


def cooccurrence_graph(graph: PostGraph) -> DataFrame:
    """``(src, dst, weight)``: ordered pairs of different hashtags with the number of distinct
    posts that contain both.  Each pair appears in both directions; there are no self-loops.

    The self-join is on the post, so its size is the sum over posts of the squared hashtags
    per post; ``contains`` is a set, so re-sent copies of a post add nothing.
    """
    left = graph.contains.select("post_id", F.col("hashtag").alias("src"))
    right = graph.contains.select("post_id", F.col("hashtag").alias("dst"))
    return (
        left.join(right, "post_id")
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def hashtag_totals(graph: PostGraph) -> DataFrame:
    """``(hashtag, n, total)``: the number and summed sentiment of each hashtag's posts.

    The reports join this table, one row per hashtag, rather than the posts.
    """
    return (
        graph.contains.join(graph.post.select("post_id", "sentiment"), "post_id")
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("sentiment").alias("total"))
    )


def company_totals(graph: PostGraph) -> DataFrame:
    """``(company, n, total)``: the number and summed sentiment of each company's paths."""
    named = hashtag_totals(graph).join(graph.about, "hashtag")
    return named.groupBy("company").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def _grouped_report(
    totals: DataFrame, group_cols: list[str], item_col: str, list_name: str, value_name: str, mean: bool
) -> DataFrame:
    """Aggregate ``totals``, one row per item, per group; the list holds each item once."""
    value = (F.sum("total") / F.sum("n")) if mean else F.sum("total")
    return totals.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(item_col)).alias(list_name),
        F.sum("n").cast("bigint").alias("n_posts"),
        value.alias(value_name),
    )


def community_company_report(graph: PostGraph, communities: DataFrame) -> DataFrame:
    """Per (community, company): the sorted distinct hashtags, the path count and the mean post
    sentiment over the paths; largest first.  ``communities`` is ``(hashtag, community)``."""
    totals = hashtag_totals(graph).join(graph.about, "hashtag").join(communities, "hashtag")
    return _grouped_report(
        totals, ["community", "company"], "hashtag", "hashtags", "avg_sentiment", mean=True
    ).orderBy(F.desc("n_posts"), "community", "company")


def community_report(graph: PostGraph, communities: DataFrame) -> DataFrame:
    """Per community: the sorted distinct hashtags, the (hashtag, post) pair count and the
    summed post sentiment over the pairs; largest first."""
    totals = hashtag_totals(graph).join(communities, "hashtag")
    return _grouped_report(
        totals, ["community"], "hashtag", "hashtags", "overall_sentiment", mean=False
    ).orderBy(F.desc("n_posts"), "community")


def label_transitions(initial: DataFrame, final: DataFrame) -> DataFrame:
    """``(name, initial_label, final_label)`` sorted by name, from ``(hashtag, sent_label)``
    and ``(name, label)``."""
    return (
        initial.select(F.col("hashtag").alias("name"), F.col("sent_label").alias("initial_label"))
        .join(final.select("name", F.col("label").alias("final_label")), "name", "left")
        .orderBy("name")
    )


def _rounded_score(scores: DataFrame, kind: str) -> DataFrame:
    # Rounded half-up at 9 places (a decimal round), so that summation order cannot split a
    # group of equal scores.
    return scores.filter(F.col("kind") == kind).select(
        "vid", F.round(F.col("score"), 9).alias("score")
    )


def popular_hashtags(graph: PostGraph, scores: DataFrame) -> DataFrame:
    """Per (rounded PageRank score, company): the sorted hashtags with that score about that
    company, their path count and mean post sentiment; highest score first.

    ``scores`` is ``(vid, kind, score)`` with hashtag vids equal to hashtag names.
    """
    hashtag_scores = _rounded_score(scores, "hashtag").withColumnRenamed("vid", "hashtag")
    totals = hashtag_totals(graph).join(graph.about, "hashtag").join(hashtag_scores, "hashtag")
    return _grouped_report(
        totals, ["score", "company"], "hashtag", "popular_hashtags", "avg_sentiment", mean=True
    ).orderBy(F.desc("score"), "company")


def popular_companies(graph: PostGraph, scores: DataFrame, company_prefix: str = "c:") -> DataFrame:
    """Per rounded PageRank score: the sorted companies with that score, their path count and
    mean post sentiment; highest score first.  Companies without paths are left out."""
    company_scores = _rounded_score(scores, "company").select(
        F.expr(f"substring(vid, {len(company_prefix) + 1})").alias("company"), "score"
    )
    return _grouped_report(
        company_totals(graph).join(company_scores, "company"), ["score"], "company", "popular_companies", "avg_sentiment", mean=True
    ).orderBy(F.desc("score"))


def brand_report(
    graph: PostGraph, ranking: DataFrame, top_hashtags: DataFrame, labels: DataFrame, scores: DataFrame
) -> DataFrame:
    """One row per ranked company: rank, weight, PageRank score, top hashtags in rank order, mean
    sentiment over its paths, and how many of its hashtags are positive, neutral and negative.

    The other tables come from :func:`trending_companies`, :func:`top_hashtags_by_company` and
    :func:`hashtag_labels` on the same graph; ``scores`` is ``(company, score)``.
    """
    top = top_hashtags.groupBy("company").agg(F.array_sort(F.collect_list(F.struct("rank", "hashtag"))).alias("_top"))
    counts = labels.join(graph.about, "hashtag").groupBy("company").agg(
        *[F.count_if(F.col("sent_label") == label).alias(name) for name, label in (("n_positive", 1), ("n_neutral", 0), ("n_negative", -1))]
    )
    joined = ranking.join(scores, "company", "left").join(top, "company", "left").join(counts, "company", "left")
    return joined.join(company_totals(graph), "company", "left").select(
        "company",
        "rank",
        "weight",
        "score",
        F.col("_top.hashtag").alias("top_hashtags"),
        (F.col("total") / F.col("n")).alias("avg_sentiment"),
        "n_positive",
        "n_neutral",
        "n_negative",
    )
