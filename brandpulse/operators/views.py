"""A batch view of stored posts and a speed view of streamed ones, read together so that each post counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.operators import enrich

VIEW = "id string, line_id bigint, companies array<string>, sentiment double"


def post_view(posts: DataFrame, watchlist: DataFrame | list, lexicon) -> DataFrame:
    """One row per post id from parsed posts with ``line_id``: its first line, the companies it names and its score.

    Posts that name no company stay, with null ``companies``, because a later copy that does name one
    must not count.  Only posts' ids are shuffled, not their texts.
    """
    first = posts.groupBy(F.col("id_str").alias("id")).agg(F.min("line_id").alias("line_id"))
    mentions = enrich.to_mentions(posts, watchlist, lexicon, keep=["line_id"], hashtags_col="hashtags")
    named = mentions.groupBy("id", "line_id").agg(F.collect_set("company").alias("companies"), F.first("sentiment").alias("sentiment"))
    return first.join(named, ["id", "line_id"], "left")


def merge_views(stored: DataFrame, live: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per watched company the stored and the live posts that name it, and their mean sentiment.

    ``stored`` has one row per post.  ``live`` may have one for each micro-batch that brought the post, of which the
    first counts, unless the post is stored.
    """
    earliest = F.min_by(F.struct("companies", "sentiment"), "line_id").alias("first")
    new = live.join(stored.select("id"), "id", "left_anti").groupBy("id").agg(earliest).select("first.*")
    posts = stored.select("companies", "sentiment", F.lit(1).alias("stored")).unionByName(new.withColumn("stored", F.lit(0)))
    counts = posts.select(F.explode("companies").alias("company"), "sentiment", "stored").groupBy("company").agg(
        F.sum("stored").alias("n_stored"), F.sum(1 - F.col("stored")).alias("n_live"), F.avg("sentiment").alias("avg_sentiment")
    )
    companies = watchlist.select("company").filter(F.col("company").isNotNull()).distinct()
    return companies.join(counts, "company", "left").fillna(0, ["n_stored", "n_live"])
