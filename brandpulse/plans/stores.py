"""Jobs that preview and edit the document collection and the serving index."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.functions.rounding import round_dashboard
from brandpulse.operators import enrich, tables, windows
from brandpulse.plans import common
from brandpulse.session import new_run_folder
from brandpulse.sources.catalog import read_table

log = logging.getLogger(__name__)

DELETE_LANG = "und"
DELETE_RANGE = 100
SNAPSHOT_ORDER = ["ts", "id", "company_pos", "retweet_count"]
# Snapshots are published every six hours in the three days after this time.
UPKEEP_FROM = datetime(2026, 3, 2, tzinfo=timezone.utc)


def preview_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten stored documents in insertion order."""
    docs = read_table(spark, tables_dir, "doc_store")
    return tables.preview_documents(docs, 10, "doc_id").select("doc_id", "doc")


def _editable(spark: SparkSession, tables_dir: str, name: str) -> tables.VersionedTable:
    """A table that holds ``name`` until its first edit, which is written elsewhere."""
    return tables.VersionedTable(spark, new_run_folder(spark, name), start=read_table(spark, tables_dir, name))


def delete_documents_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete the documents whose top-level ``lang`` is 'und' and read the rest back."""
    store = _editable(spark, tables_dir, "doc_store")
    deleted = tables.delete_where(store, tables.document_path("doc", "$.lang") == F.lit(DELETE_LANG))
    log.info("document collection %s: %d documents deleted", store.folders.root, deleted)
    return store.read().select("doc_id", "stored_at", "doc")


def truncate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty the document collection, keeping its schema, and read it back."""
    store = _editable(spark, tables_dir, "doc_store")
    tables.truncate(store)
    return store.read().select("doc_id", "stored_at", "doc")


def snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard rows of the snapshot window, with the mention order columns kept."""
    window = windows.window_snapshot(common.mention_log(spark, tables_dir), common.SNAPSHOT_AS_OF)
    return window.select(
        *SNAPSHOT_ORDER,
        F.col("company").alias("Company"),
        round_dashboard(F.col("sentiment")).alias("Sentiment"),
    )


def index_rows_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the snapshot window's dashboard rows into the index by list position."""
    store = _editable(spark, tables_dir, "serving_index")
    tables.index_rows(store, snapshot_rows(spark, tables_dir), SNAPSHOT_ORDER)
    return store.read().select("_id", "Company", "Sentiment")


def delete_index_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete the index rows with ids 0..99."""
    store = _editable(spark, tables_dir, "serving_index")
    tables.delete_id_range(store, DELETE_RANGE)
    return store.read().select("_id", "Company", "Sentiment")


def publish_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the serving table with the snapshot window's rows, unless the window is empty."""
    store = _editable(spark, tables_dir, "serving_index")
    window = windows.window_snapshot(common.mention_log(spark, tables_dir), common.SNAPSHOT_AS_OF)
    tables.publish_snapshot(store, enrich.dashboard_rows(window))
    return store.read().select("_id", "Company", "Sentiment")


def serving_table_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a snapshot every six hours, then free the storage of all that were replaced."""
    store = _editable(spark, tables_dir, "serving_index")
    log_rows = common.mention_log(spark, tables_dir)
    for hours in range(6, 73, 6):
        as_of = UPKEEP_FROM + timedelta(hours=hours)
        tables.publish_snapshot(store, enrich.dashboard_rows(windows.window_snapshot(log_rows, as_of)))
    removed = store.remove_replaced()
    log.info("serving table %s: %d replaced snapshots removed", store.folders.root, removed)
    return store.read().select("_id", "Company", "Sentiment")
