"""A training corpus from raw documents: five stages, each a job whose result the next one reads.

``run`` applies them to the ``documents`` table of a table folder.  Every stage takes the
session, the documents so far and the folder, and returns documents with the same columns;
the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.byte_bpe import round_trip, token_count
from brandpulse.llm.languages import UNKNOWN, identify_languages, learn_languages
from brandpulse.llm.mixing import mixed_documents
from brandpulse.llm.near_duplicates import near_duplicate_classes
from brandpulse.llm.passages import remove_passages, shared_passages
from brandpulse.llm.workers import bound_batches, share_import_path
from brandpulse.session import new_run_folder
from brandpulse.sources.catalog import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without an identifiable language: null texts and those without letters."""
    bound_batches(spark)
    found = identify_languages(docs, learn_languages(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate class."""
    bound_batches(spark)
    others = near_duplicate_classes(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too out of the later ones."""
    bound_batches(spark)
    return _measured(remove_passages(docs, shared_passages(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words of every source up to its target; a document may come twice, or in part."""
    bound_batches(spark)
    return _measured(mixed_documents(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, their number, and whether they decode to the very text."""
    bound_batches(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = docs.withColumn("coded", round_trip("text", ranks)).select("doc_id", "source", "text", "coded.*")
    intact = F.col("decoded") == F.col("text").cast("binary")
    return coded.select("doc_id", "source", "ids", token_count("ids").alias("n_tokens"), intact.alias("intact"))


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` of the present text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("identify languages", keep_known_languages),
    ("drop near duplicates", keep_one_of_near_duplicates),
    ("cut repeated passages", remove_repeated_passages),
    ("mix sources", mix_sources),
    ("encode", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; each result is written and read again."""
    share_import_path(spark)
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
