"""Exact ranked search for words, with posting lists cut into blocks of similar documents.

Every task searches its own documents, a few thousand at a time.  The documents that hold a term are its
posting list.  They are grouped by similarity, and each group is summed up by the highest value
that any of its documents has for each term.  No document of a group can score above the sum of these for
an item's terms.  So a group is skipped if that sum is below the worst result the item has so far, and
every other document is scored in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.algorithms.lineage import cut_lineage
from brandpulse.sources.catalog import spread

# ASCII letters, in lower case, digits and all bytes of other characters; the rest separates terms.
_TERM_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower())
_FOUND = "item_no int, doc_id long, score long"


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, digits and non-ASCII characters, A to Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split() if text else []


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For every document with a term, how many it has, and which of ``vocabulary`` how often."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                terms = text_terms(text)
                if terms:
                    known = np.array([vocabulary[term] for term in terms if term in vocabulary], dtype=np.int32)
                    places, counts = np.unique(known, return_counts=True)
                    rows.append((doc, len(terms), places.tobytes(), counts.tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_terms", "places", "counts"])

    return docs.mapInPandas(count, "doc_id long, n_terms long, places binary, counts binary")


def document_counts(counted: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` terms of the vocabulary."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for places in batch["places"]:
                total[np.frombuffer(places, np.int32)] += 1
        held = np.flatnonzero(total)
        yield pd.DataFrame({"place": held, "n": total[held]})

    held = counted.select("places").mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect()
    totals = np.zeros(size, dtype=np.int64)
    for place, n in held:
        totals[place] = n
    return totals


class ItemSearch:
    """The ``k`` best documents so far for each of a number of items, which are arrays of term places."""

    def __init__(self, items: list[np.ndarray], n_terms: int, k: int):
        self.items, self.k = items, k
        self.holds = np.zeros((n_terms, len(items)))
        for number, terms in enumerate(items):
            self.holds[terms, number] = 1
        self.floors = np.ones(len(items))
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Search documents with one row of ``values`` each: what every term adds to their score."""
        groups = self._groups(values)
        order = np.argsort(groups, kind="stable")
        groups, ids, values = groups[order], ids[order], values[order]
        reached = np.zeros((len(ids), len(self.items)), dtype=bool)
        for term, items in self._open_lists(values.max(axis=0)).items():
            rows = np.flatnonzero(values[:, term])
            starts = np.flatnonzero(np.diff(groups[rows], prepend=-1))
            others = np.flatnonzero(self.holds[:, items].any(axis=1))
            highest = np.maximum.reduceat(values[np.ix_(rows, others)], starts, axis=0)
            bounds = highest @ self.holds[np.ix_(others, items)]
            # Sums are exact up to 2**53; the margin covers rounding beyond.
            near = bounds * (1 + 1e-9) >= self.floors[items]
            reached[np.ix_(rows, items)] |= np.repeat(near, np.diff(starts, append=len(rows)), axis=0)
        for number, terms in enumerate(self.items):
            rows = np.flatnonzero(reached[:, number])
            if len(rows):
                scores = values[np.ix_(rows, terms)].astype(np.int64).sum(axis=1)
                self._keep(number, ids[rows], scores)

    @staticmethod
    def _groups(values: np.ndarray, size: int = 32) -> np.ndarray:
        """For every document the most similar of some documents that stand for a group."""
        unit = values.astype(np.float32)
        unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-30)
        return (unit @ unit[:: size].T).argmax(axis=1)

    def _open_lists(self, highest: np.ndarray) -> dict[int, list[int]]:
        """The posting lists to search, each with its items.

        An item's lists with the lowest values stay closed as long as even all their highest values together
        miss its floor: a document found in no other list can't be a result.
        """
        lists: dict[int, list[int]] = {}
        for number, terms in enumerate(self.items):
            terms = terms[highest[terms] > 0]
            terms = terms[np.argsort(highest[terms], kind="stable")]
            reach = np.cumsum(highest[terms]) * (1 + 1e-9) >= self.floors[number]
            for term in terms[reach].tolist():
                lists.setdefault(term, []).append(number)
        return lists

    def _keep(self, number: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids = np.concatenate([self.best[number][0], ids])
        scores = np.concatenate([self.best[number][1], scores])
        first = np.lexsort((ids, -scores))[: self.k]
        self.best[number] = ids[first], scores[first]
        if len(first) == self.k:
            self.floors[number] = max(1, scores[first[-1]])


def _search(docs: DataFrame, texts: list[str | None], k: int, cells: int) -> DataFrame:
    """The best documents for each text, as :data:`_FOUND`."""
    terms = [sorted(set(text_terms(text))) for text in texts]
    vocabulary = {term: place for place, term in enumerate(sorted(set().union(*terms)))}
    items = [np.array([vocabulary[term] for term in own], dtype=np.int64) for own in terms]
    size = max(1, len(vocabulary))
    metrics = {"n": F.count(F.lit(1)), "total": F.sum("n_terms")}
    counted, seen = cut_lineage(count_terms(docs, vocabulary), metrics)
    n, total = seen["n"] or 0, seen["total"] or 0
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * held + 1))) for held in document_counts(counted, size).tolist()]
    weights = np.array(weights, dtype=np.int64)
    chunk = min(4096, max(64, cells // size))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = ItemSearch(items, size, k)
        ids, values = np.zeros(chunk, np.int64), np.zeros((chunk, size))
        used = 0
        for batch in batches:
            for row in batch.itertuples():
                places, counts = np.frombuffer(row.places, np.int32), np.frombuffer(row.counts, np.int64)
                length = 10 + 90 * row.n_terms * n // total
                ids[used], values[used] = row.doc_id, 0
                values[used, places] = weights[places] * (1_000_000_000 * counts // (1000 * counts + 8 * length))
                used += 1
                if used == chunk:
                    found.add(ids, values)
                    used = 0
        if used:
            found.add(ids[:used], values[:used])
        for number, (docs_found, scores) in enumerate(found.best):
            yield pd.DataFrame({"item_no": number, "doc_id": docs_found, "score": scores})[scores > 0]

    return spread(counted.where("length(places) > 0")).mapInPandas(search, _FOUND)


def ranked_documents(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    k: int = 10,
    items_at_once: int = 1000,
    cells: int = 1 << 23,
) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_col``, ``rank``, ``doc_id``, ``score``.

    A term counts once for an item, by its rarity, and more the more often a document holds it and the shorter that is.
    Only scores above zero are results; ties go to the smaller id.  Null and empty texts have no terms:
    such documents are never found, such items have no results.  Documents with a null id take no part.
    Every row of ``items`` is searched by itself, so repeated rows have repeated results.

    Items are read by the driver ``items_at_once`` at a time, with one pass over the documents each.
    A task holds ``cells`` values of documents by terms at once.
    """
    spark, results = docs.sparkSession, None
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    rows = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).toLocalIterator()
    best = Window.partitionBy("item_no").orderBy(F.desc("score"), "doc_id")
    kind = items.select(item_col).schema[0].dataType.simpleString()
    while results is None or own:
        own = list(islice(rows, items_at_once))
        names = spark.createDataFrame([(number, row["item"]) for number, row in enumerate(own)], f"item_no int, item {kind}")
        found = _search(docs, [row["text"] for row in own], k, cells) if own else spark.createDataFrame([], _FOUND)
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        found = found.join(F.broadcast(names), "item_no").select(F.col("item").alias(item_col), "rank", "doc_id", "score")
        results = found if results is None else results.unionByName(found)
    return results
