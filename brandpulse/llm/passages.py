"""Passages that several documents share: paragraph MinHash banding, exact checks and removal.

A shared passage rarely fills a paragraph of its own: it is pasted into the middle of other
text.  Paragraphs are therefore windows of ``window`` words at places that the text itself
selects: of every ``window`` consecutive windows, the one with the smallest hash.  Two
documents that share ``2 * window - 1`` words in a row select the same window there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandpulse.algorithms.lineage import cut_lineage
from brandpulse.llm.components import connected_components
from brandpulse.llm.hashing import mix, run_hashes, shingle_hashes, text_slices, word_hashes
from brandpulse.llm.near_duplicates import with_similarity
from brandpulse.session import shuffle_files_removed

SHINGLE = 5
_WORD = re.compile(r"[^\x20\x09-\x0d]+")


def _sliding(values: np.ndarray, width: int, smaller) -> np.ndarray:
    """``smaller`` over each run of ``width`` values, one result for each run."""
    span = 1
    while 2 * span <= width:
        values, span = smaller(values[: len(values) - span], values[span:]), 2 * span
    rest = width - span
    return smaller(values[: len(values) - rest], values[rest:]) if rest else values


def select_paragraphs(texts: list, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word, digest and shingles of the paragraphs that the texts select.

    A text of fewer than ``window`` words has none.
    """
    words, first = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    digests, offsets = shingle_hashes(words, first, window)
    if not len(digests):
        return owner, owner, digests, np.zeros((0, window - SHINGLE + 1), np.uint64)
    # Positions beside the last text are padded; more of them being selected does no harm.
    edge = np.full(window - 1, np.iinfo(np.uint64).max)
    lowest = _sliding(np.concatenate([edge, digests, edge]), window, np.minimum)
    chosen = np.flatnonzero(_sliding(lowest, window, np.maximum) == digests)
    text = np.searchsorted(offsets, chosen, side="right") - 1
    start = chosen - offsets[text]
    full = np.diff(first)[text] >= window
    chosen, text, start = chosen[full], text[full], start[full]
    shingles, shingle_offsets = shingle_hashes(words, first, SHINGLE)
    at = (shingle_offsets[text] + start)[:, None] + np.arange(window - SHINGLE + 1)
    return text, start, digests[chosen], shingles[at]


def shared_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 24,
    bands: int = 2,
    similarity: float = 0.8,
) -> DataFrame:
    """Passages that an earlier document has too: ``id_col``, ``first_word``, ``last_word``, ``first_id``.

    Any run of ``2 * window - 1`` words (47) that two documents share is found, wherever it
    stands; all but its first ``window - 1`` and last ``window - 1`` words are certain to be
    covered, and up to two words beside it may be.  Words are numbered from 0 and are runs of characters other than ASCII white
    space, compared in lower case.  ``first_id`` is the smallest id that has the passage; that
    document keeps it and has no row for it.  Rows of one document do not overlap.

    Paragraphs with the same words are grouped by digest first and go on as one.  Each has one
    MinHash for each band over its five-word shingles.  Those of several documents that collide in a band
    are linked with one of them if they have a Jaccard similarity of ``similarity``.  Those unlike it are linked
    where they share a run of words that makes them as similar (22 of 24 words at 0.8); paragraphs
    without repeated shingles are never that similar otherwise.  Components of the links decide what is kept.

    Null and short texts share nothing.  Rows with a null id are left out.  Rows with the
    same id count as one document, and repetition inside a document is left alone.
    Other columns are ignored.

    The result is a written table, and so are the steps on the way.  Each step's shuffle files go when its table
    is there, so that the disk holds those of one step at a time.
    """
    with shuffle_files_removed(docs.sparkSession):
        return cut_lineage(_shared_passages(docs, id_col, text_col, window, bands, similarity))


def _shared_passages(docs: DataFrame, id_col: str, text_col: str, window: int, bands: int, similarity: float) -> DataFrame:
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL")
    doc_field = T.StructField("doc", docs.schema["doc"].dataType)

    def paragraphs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_slices(texts):
                text, start, digest, shingles = select_paragraphs(texts[part], window)
                ids = batch["doc"].iloc[part].to_numpy()[text]
                columns = {"doc": ids, "start": start, "digest": digest.view(np.int64)}
                for band, name in enumerate(names):
                    lowest = mix(shingles ^ mix(np.full(1, band, np.uint64))).min(axis=1, initial=np.iinfo(np.uint64).max)
                    columns[name] = lowest.view(np.int64)
                yield pd.DataFrame(columns)

    names = [f"band_{band}" for band in range(bands)]
    schema = T.StructType([doc_field, *[T.StructField(name, T.LongType()) for name in ("start", "digest", *names)]])
    found = cut_lineage(docs.mapInPandas(paragraphs, schema))
    # Each distinct paragraph with the first and last document that has it.
    texts = found.groupBy("digest").agg(
        F.min("doc").alias("first"), F.min_by("start", "doc").alias("start"), F.max("doc").alias("last"), *[F.min(name).alias(name) for name in names]
    )
    texts = cut_lineage(texts)
    members = reduce(DataFrame.union, [cut_lineage(_colliding(texts, name)) for name in names])
    places = members.select("id", "first", "start", "last").distinct()

    def across_documents(links: DataFrame) -> DataFrame:
        ends = places.select(F.col("id").alias("a"), F.col("first").alias("low"), F.col("last").alias("high"))
        others = ends.toDF("b", "other_low", "other_high")
        return links.join(ends, "a").join(others, "b").where("least(low, other_low) < greatest(high, other_high)").select("a", "b")

    # Paragraphs that differ in this many shingles each are still similar enough.
    count = window - SHINGLE + 1
    differing = int(count * (1 - similarity) / (1 + similarity) + 1e-9)
    sets = _shingle_sets(docs, places, window, window - differing)
    hubs = members.groupBy("band").agg(F.min("id").alias("other"))
    pairs = members.join(hubs, "band").where("id <> other").select("id", "other").distinct()
    packed = sets.select("id", "shingles")
    near = with_similarity(pairs.join(packed, "id").join(packed.toDF("other", "other_shingles"), "other"))
    near = near.where(F.col("similarity") >= similarity).select(F.col("id").alias("a"), F.col("other").alias("b"))
    # All paragraphs with a run are linked if any two of them are in different documents.
    runs = sets.select("id", F.explode("runs").alias("run")).join(places, "id")
    common = runs.groupBy("run").agg(F.min("id").alias("b"), F.min("first").alias("low"), F.max("last").alias("high"))
    alike = runs.join(common.where("low < high"), "run").select(F.col("id").alias("a"), "b")
    linked = connected_components(cut_lineage(across_documents(near)).union(cut_lineage(alike)))

    shared = texts.join(linked, texts["digest"] == linked["node"], "left").where("component IS NOT NULL OR first < last")
    shared = cut_lineage(shared.select("digest", "first", F.coalesce("component", "digest").alias("component")))
    owners = shared.groupBy("component").agg(F.min("first").alias("first_id"))
    later = found.join(shared.join(owners, "component").select("digest", "first_id"), "digest").where("doc <> first_id")
    later = later.select("doc", F.col("start").alias("first_word"), "first_id")
    by_doc = Window.partitionBy("doc").orderBy("first_word")
    before = F.max(F.col("first_word") + window).over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    later = later.withColumn("new", F.coalesce(F.col("first_word") > before, F.lit(True)).cast("int"))
    spans = later.withColumn("span", F.sum("new").over(by_doc)).groupBy("doc", "span")
    spans = spans.agg(
        F.min("first_word").alias("first_word"),
        (F.max("first_word") + window - 1).alias("last_word"),
        F.min("first_id").alias("first_id"),
    )
    return spans.select(F.col("doc").alias(id_col), "first_word", "last_word", "first_id")


def _colliding(texts: DataFrame, name: str) -> DataFrame:
    """The paragraphs that share their MinHash ``name`` with another one, where several documents have them: ``band`` is that hash."""
    members = texts.select(F.col("digest").alias("id"), "first", "start", "last", F.col(name).alias("band"))
    crowds = members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("low"), F.max("last").alias("high"))
    return members.join(crowds.where("n > 1 AND low < high").select("band"), "band")


def _shingle_sets(docs: DataFrame, places: DataFrame, window: int, run: int) -> DataFrame:
    """The packed distinct ``shingles`` of paragraphs by ``id``, and hashes of their ``runs`` of ``run`` words, in a written table.

    ``places`` has the ``id`` of each, its digest, and where it is: the document ``first`` and the word ``start``.
    """
    places = places.groupBy(F.col("first").alias("doc")).agg(F.collect_list(F.struct("start", F.col("id").alias("digest"))).alias("places"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for found, words in _words_at_places(batch, window):
                packed = [np.unique(row).tobytes() for row in run_hashes(words, SHINGLE)]
                runs = [*run_hashes(words, run).view(np.int64)]
                yield pd.DataFrame({"id": found["digest"].to_numpy(), "shingles": packed, "runs": runs})

    return cut_lineage(docs.join(places.hint("merge"), "doc").mapInPandas(sets, "id long, shingles binary, runs array<long>"))


def _words_at_places(batch: pd.DataFrame, window: int) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The ``places`` in the texts of a batch, and the hashes of the ``window`` words of each.

    A place has a ``start`` and the ``digest`` of its words; those that are in another text of the same
    id are left out.
    """
    texts = batch["text"].tolist()
    for part in text_slices(texts):
        own = batch["places"].iloc[part].tolist()
        places = pd.DataFrame([(place["start"], place["digest"]) for wanted in own for place in wanted], columns=["start", "digest"])
        text = np.repeat(np.arange(len(own)), [len(wanted) for wanted in own])
        hashes, first = word_hashes(texts[part])
        start = first[text] + places["start"].to_numpy(np.int64)
        padded = np.concatenate([hashes, np.zeros(1, np.uint64)])
        words = padded[np.minimum(start[:, None] + np.arange(window), len(hashes))]
        same = run_hashes(words, window)[:, 0].view(np.int64) == places["digest"].to_numpy(np.int64)
        here = same & (start + window <= first[text + 1])
        yield places[here], words[here]


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the given passages; a document with no word left goes.

    ``passages`` has ``id_col``, ``first_word`` and ``last_word``, as :func:`shared_passages`
    returns them.  Documents without passages stay as they are, null texts and ids included.
    """
    spans = passages.groupBy(F.col(id_col).alias("_passage_id"))
    spans = spans.agg(F.sort_array(F.collect_list(F.struct("first_word", "last_word"))).alias("_passages"))
    joined = docs.join(spans, docs[id_col] == spans["_passage_id"], "left")

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        cut = [None if text is None else cut_words(text, own) for text, own in zip(texts, spans, strict=True)]
        return pd.Series(cut, dtype=object)

    # Spark would cut every text once more to filter by the result, in a second Python worker for each task.
    without = without.asNondeterministic()
    # One pass over all documents, so that their texts are shuffled once; only those with passages go to Python.
    touched = F.col("_passages").isNotNull() & F.col(text_col).isNotNull()
    cut = joined.withColumn("_cut", without(F.when(touched, F.col(text_col)), "_passages"))
    cut = cut.where(~touched | (F.col("_cut") != ""))
    return cut.withColumn(text_col, F.when(touched, F.col("_cut")).otherwise(F.col(text_col))).select(*docs.columns)


def cut_words(text: str, spans, keep: bool = False) -> str:
    """``text`` without the words of the ``spans``, or with ``keep`` only them; spans are sorted.

    White space goes with the word before it.  Spans beyond the last word are cut short.
    """
    starts = [match.start() for match in _WORD.finditer(text)]
    place = lambda word: starts[word] if word < len(starts) else len(text)
    inside, outside, end = [], [], 0
    for span in spans:
        first, last = place(span["first_word"]), place(span["last_word"] + 1)
        outside.append(text[end:first])
        inside.append(text[first:last])
        end = last
    return "".join(inside if keep else [*outside, text[end:]]).strip()
