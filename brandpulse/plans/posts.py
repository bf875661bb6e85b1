"""Jobs over the typed post table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandpulse.functions.sentiment import score_sentiment as score
from brandpulse.functions.text import hashtag_tokens
from brandpulse.operators import analytics, approx, enrich
from brandpulse.plans import common
from brandpulse.session import new_run_folder


def track_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English posts that name a watched company as a whole word, ignoring case."""
    tracked = enrich.track_watched(common.posts(spark, tables_dir), common.watchlist(spark, tables_dir), ["seq"])
    return tracked.select("seq", "id_str")


def tag_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post and watched company whose name occurs in its text."""
    tagged = enrich.tag_companies(
        common.posts(spark, tables_dir), common.watchlist(spark, tables_dir), key_cols=["seq"]
    )
    return tagged.select("seq", "id_str", "company", "company_pos")


def assign_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post given the one company of the batch rebuild."""
    return enrich.assign_company(common.posts(spark, tables_dir), common.REBUILD_COMPANY).select(
        "seq", "id_str", "company"
    )


def score_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lexicon score of each post."""
    scored = score(common.posts(spark, tables_dir), common.lexicon(spark, tables_dir), key_cols=["seq"])
    return scored.select("seq", "sentiment")


def extract_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's hashtags with a leading '#', order, case and repeats kept."""
    return enrich.extract_hashtags(common.posts(spark, tables_dir).select("seq", "entities")).select(
        "seq", "hashtags"
    )


def date_time_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date and time keys and the event timestamp of each post."""
    return enrich.date_time_keys(common.posts(spark, tables_dir).select("seq", "created_at")).select(
        "seq", "date", "time", "ts"
    )


def to_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mention record of every post and company it names."""
    return enrich.to_mentions(
        common.posts(spark, tables_dir),
        common.watchlist(spark, tables_dir),
        common.lexicon(spark, tables_dir),
        keep=["seq"],
    )


def hashtag_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of '#'-tokens in raw post text, most frequent first."""
    return analytics.hashtag_token_counts(common.posts(spark, tables_dir).select("text")).select(
        "token", "count"
    )


def posts_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id with the values of its earliest arrival (smallest seq).

    ``min_by`` aggregates partially, so a post re-sent many times is reduced to one row per
    task before the shuffle.
    """
    p = common.posts(spark, tables_dir)
    cols = p.columns
    return (
        p.groupBy("id_str")
        .agg(F.min_by(F.struct(*cols), F.col("seq")).alias("_first"))
        .select(*[F.col(f"_first.{c}").alias(c) for c in cols])
    )


def company_top_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most retweeted posts about each watched company, with their text and sentiment.

    A post re-sent several times counts once, with its earliest text and highest retweet count.
    """
    sent = common.posts(spark, tables_dir).groupBy("id_str")
    once = sent.agg(F.min_by("text", "seq").alias("text"), F.max("retweet_count").alias("retweet_count"))
    tagged = enrich.tag_companies(once, common.watchlist(spark, tables_dir), key_cols=["id_str"])
    rank = F.row_number().over(Window.partitionBy("company").orderBy(F.desc("retweet_count"), "id_str"))
    top = tagged.withColumn("rank", rank).filter("rank <= 10")
    scored = score(top, common.lexicon(spark, tables_dir), key_cols=["company", "rank"])
    return scored.select("company", "rank", "id_str", "text", "retweet_count", "sentiment")


def rolling_day_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used hashtags of the last 24 hours, for every full hour, from one stored sketch per hour."""
    p = enrich.date_time_keys(common.posts(spark, tables_dir).select("created_at", "text"))
    tokens = p.select("ts", F.explode(hashtag_tokens(F.col("text"))).alias("token"))
    path = new_run_folder(spark, "hashtag-sketches")
    approx.hourly_token_sketches(tokens).write.parquet(path)
    return approx.rolling_top_tokens(spark.read.parquet(path))
