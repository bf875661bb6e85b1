"""Loading the shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandpulse.operators.graph import PostGraph, build_graph, prune_graph
from brandpulse.sources.catalog import read_table, spread

# The instant whose five-minute window the serving-table jobs publish.
SNAPSHOT_AS_OF = "2026-03-03 15:00:00"
# Mentions logged before the first micro-batch of this number form the stored graph that
# later batches are merged into (17280 five-second batches make one day).
MERGE_FROM_BATCH = 17280
# The one company the batch rebuild assigns to every post of its file.
REBUILD_COMPANY = "zentro"


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post table, spread over the cores when it is stored too narrowly for the per-row
    parsing and scoring that follow."""
    return spread(read_table(spark, tables_dir, "posts"))


def mention_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mention_log")


def watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlist")


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines, spread like the post table."""
    return spread(read_table(spark, tables_dir, "feed_lines"))


def log_graph(spark: SparkSession, tables_dir: str) -> PostGraph:
    """The pruned graph of the mention log: hashtags used by fewer than two posts removed."""
    return prune_graph(build_graph(mention_log(spark, tables_dir)))


def unpruned_log_graph(spark: SparkSession, tables_dir: str) -> PostGraph:
    return build_graph(mention_log(spark, tables_dir))
