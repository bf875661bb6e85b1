"""Each operator applied to a whole table of a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.byte_bpe import round_trip, token_count
from brandpulse.llm.centroids import cluster_vectors
from brandpulse.llm.inner_products import largest_products
from brandpulse.llm.languages import held_out, identify_languages, learn_languages
from brandpulse.llm.licenses import find_licenses, known_licenses
from brandpulse.llm.mixing import words_taken
from brandpulse.llm.near_duplicates import near_duplicate_classes
from brandpulse.llm.passages import shared_passages
from brandpulse.llm.ranked_search import ranked_documents
from brandpulse.llm.repeated_lines import drop_repeated_lines
from brandpulse.llm.token_counts import token_counts
from brandpulse.llm.url_rules import judge_urls
from brandpulse.llm.vector_duplicates import near_duplicate_vectors
from brandpulse.llm.workers import bound_batches, share_import_path
from brandpulse.sources.catalog import read_table

# The crawl's rules: verdict, host and beginning of the path.
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    share_import_path(spark)
    bound_batches(spark)
    return read_table(spark, tables_dir, name)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and which one of each class to keep."""
    return near_duplicate_classes(_table(spark, tables_dir, "documents"))


def shared_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a document that a document with a smaller id has too."""
    return shared_passages(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over a context of 1,024 tokens."""
    return token_counts(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    coded = round_trip("text", _tokenizer("byte_bpe_50k.tiktoken")).alias("coded")
    return _table(spark, tables_dir, "documents").select("doc_id", coded).select(
        "doc_id",
        token_count("coded.ids").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    profiles = learn_languages(docs.where(~held_out("doc_id")))
    found = identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence texts and notices in every document."""
    return find_licenses(_table(spark, tables_dir, "documents"), known_licenses(spark))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl keeps each page, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return judge_urls(_table(spark, tables_dir, "pages"), rules)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with weights 5, 2 and 1 takes."""
    return words_taken(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth embedding."""
    return largest_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and keeper of all embeddings at a cosine of 0.9."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def documents_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that hold most of each benchmark item's words, rare words first."""
    return ranked_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of eight centroids for every embedding of 64 components."""
    return cluster_vectors(_table(spark, tables_dir, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of every document are boilerplate of other documents, and the digest of the rest."""
    kept = drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
