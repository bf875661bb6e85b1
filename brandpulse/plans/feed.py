"""Jobs over the raw feed lines: parsing, quarantine, replay and the document collection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.operators import enrich
from brandpulse.operators.tables import DOCUMENTS, append_documents
from brandpulse.plans import common
from brandpulse.session import new_run_folder
from brandpulse.sources.feed import parse_posts

log = logging.getLogger(__name__)


def parse_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed posts from the raw lines; the rejects are written to a quarantine table."""
    posts, rejects = parse_posts(common.feed_lines(spark, tables_dir), keep=["line_id"])
    rejects.write.parquet(new_run_folder(spark, "feed-rejects"))
    return posts


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines that are not usable posts, with the reason."""
    _, rejects = parse_posts(common.feed_lines(spark, tables_dir), keep=["line_id"])
    return rejects


def mentions_from_lines(lines: DataFrame, watchlist: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The mention rows the stream job logs for a table of raw lines with ``line_id``."""
    posts, _ = parse_posts(lines, keep=["line_id"])
    return enrich.to_mentions(posts, watchlist, lexicon, keep=["line_id"], hashtags_col="hashtags")


def write_mention_table(mentions: DataFrame, path: str) -> None:
    """Write mentions partitioned by event date (``event_date``, null for unparsed times)."""
    mentions.withColumn("event_date", F.to_date("ts")).write.partitionBy("event_date").parquet(path)


def read_mention_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("event_date", "batch")


def backfill_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the archived lines into mention rows, written partitioned by event date."""
    mentions = mentions_from_lines(
        common.feed_lines(spark, tables_dir), common.watchlist(spark, tables_dir), common.lexicon(spark, tables_dir)
    )
    path = new_run_folder(spark, "backfill-mentions")
    write_mention_table(mentions, path)
    return read_mention_table(spark, path).select(*mentions.columns)


def load_document_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every raw line that is a JSON object to the document collection."""
    path = new_run_folder(spark, "documents")
    failed = append_documents(spark, path, common.feed_lines(spark, tables_dir))
    log.info("document collection %s: %d lines could not be stored", path, failed)
    return spark.read.schema(DOCUMENTS).parquet(path).select(F.col("doc_id").alias("line_id"), "doc")
