"""Near-duplicate documents: dart-throwing weighted MinHash, banding, and exact Jaccard similarity.

A document is the set of its five-word shingles.  Each shingle owns a region of a plane as
wide as its weight.  Hashing throws the same darts into that region for every document that
holds the shingle, at random heights, and each dart belongs to one of ``k`` coordinates.  The
lowest dart of each coordinate is the document's signature there, so two documents agree in a
coordinate with a probability equal to their weighted Jaccard similarity.  Only about
``k log k`` darts are looked at, however long the text is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandpulse.algorithms.lineage import cut_lineage
from brandpulse.llm.components import connected_components
from brandpulse.llm.hashing import mix, shingle_hashes, text_slices, uniform, word_hashes

_NEXT_DART = np.uint64(0xD1342543DE82EF95)
# How many documents of a group tell which shingles are common in it.
_COUNTED = 48


def dart_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, k: int, effort: float = 1.0
) -> np.ndarray:
    """Signatures of ``k`` coordinates, one row for each set of weighted elements.

    ``elements`` holds the distinct 64-bit elements of all sets in order, ``weights`` their
    positive weights and ``offsets`` where each set begins, with the total length last.  The
    row of an empty set is all zeros.
    """
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    total = np.bincount(owner, weights, minlength=len(sizes))
    ceiling = effort * k * (math.log(k) + 2) / np.maximum(total, 1e-300)
    # An element's region is cut into layers of width one, each with darts of its own.
    layers = np.ceil(weights).astype(np.int64)
    layer = np.arange(layers.sum()) - np.repeat(np.cumsum(layers) - layers, layers)
    room = np.repeat(weights, layers) - layer
    owner = np.repeat(owner, layers)
    dart = mix(np.repeat(elements, layers) + layer.astype(np.uint64) * _NEXT_DART)
    height = np.zeros(len(dart))
    found = []
    while len(dart):
        dart = mix(dart ^ _NEXT_DART)
        height = height - np.log(uniform(dart))
        low = height < ceiling[owner]
        dart, height, owner, room = dart[low], height[low], owner[low], room[low]
        inside = uniform(mix(dart + _NEXT_DART)) < room
        found.append((owner[inside], dart[inside], height[inside]))
    owner, dart, height = (np.concatenate([part[i] for part in found] or [[]]) for i in range(3))
    slot = owner.astype(np.int64) * k + (mix(dart.astype(np.uint64)) % np.uint64(k)).astype(np.int64)
    order = np.lexsort((height, slot))
    slots, lowest = np.unique(slot[order], return_index=True)
    signatures = np.zeros(len(sizes) * k, dtype=np.uint64)
    signatures[slots] = dart[order][lowest]
    signatures = signatures.reshape(len(sizes), k)
    # Where a coordinate got no dart below the ceiling, look higher.
    short = np.flatnonzero((np.bincount(slots // k, minlength=len(sizes)) < k) & (sizes > 0))
    if len(short):
        pick = np.concatenate([np.arange(offsets[i], offsets[i + 1]) for i in short])
        again = np.concatenate([[0], np.cumsum(sizes[short])])
        signatures[short] = dart_signatures(elements[pick], weights[pick], again, k, effort * 2)
    return signatures


def shingle_sets(texts: list, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text, and where each text's begin."""
    shingles, offsets = shingle_hashes(*word_hashes(texts), size)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(texts)))]).astype(int)


def _band_hashes(texts: list, size: int, bands: int, rows: int) -> list:
    sets, offsets = shingle_sets(texts, size)
    signatures = dart_signatures(sets, np.ones(len(sets)), offsets, bands * rows).reshape(-1, bands, rows)
    hashes = np.broadcast_to(np.arange(bands, dtype=np.uint64), signatures.shape[:2])
    for row in range(rows):
        hashes = mix(hashes ^ signatures[:, :, row])
    return [h if filled else None for h, filled in zip(hashes.view(np.int64), np.diff(offsets) > 0, strict=True)]


def _words_digest(text: str | None) -> bytes | None:
    words = text.lower().encode("utf-8", "surrogatepass").split() if text else None
    return hashlib.md5(b" ".join(words)).digest() if words else None


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = 0.8,
    shingle_words: int = 5,
    bands: int = 20,
    rows: int = 5,
) -> DataFrame:
    """The near-duplicate class of every document: ``id_col``, ``class_id`` and ``kept``.

    Two documents are linked when the Jaccard similarity of their word shingles is at least
    ``similarity``.  Classes are the connected components of the links; ``class_id`` is the
    smallest id in the class and ``kept`` marks the document that has it.  With 20 bands of 5
    coordinates a pair at 0.8 is found with a probability of 0.9996.

    Texts with the same words are grouped by digest first and go on as one.  In each bucket of
    colliding documents, all are compared with a hub, the one that meets the most others.
    Where this leaves several components around a hub, documents are compared that differ in the same
    way from what the hub's group has in common: first with one of those they meet, then, if they are still in
    different components, with each.  Edited copies of one text hardly meet, so even a large group
    without the text itself costs a few comparisons per copy.

    A null text, or one without words, is a class of its own.  Rows with the same id count as one
    document that has all their links; each returns a row, all marked alike.  A null id is
    never ``kept`` unless no other document has its words.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_slices(texts):
                yield pd.DataFrame(
                    {
                        "id": batch["id"].iloc[part].to_numpy(),
                        "digest": [_words_digest(text) for text in texts[part]],
                        "bands": _band_hashes(texts[part], shingle_words, bands, rows),
                    }
                )

    schema = T.StructType(
        [T.StructField("id", id_type), T.StructField("digest", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))]
    )
    signed = cut_lineage(docs.mapInPandas(sign, schema))
    texts = signed.where("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest")
    texts = cut_lineage(texts.agg(F.min("id").alias("first"), F.min("bands").alias("bands")))

    members = texts.select(F.col("first").alias("id"), F.explode("bands").alias("band"))
    crowds = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = cut_lineage(members.join(crowds, "band"))
    # The document that meets the most others is likely the one the others were copied from.
    met = members.groupBy("id").agg(F.sum("n").alias("met"))
    hubs = members.join(met, "id").groupBy("band").agg(F.max_by("id", F.struct("met", "id")).alias("hub"))
    members = cut_lineage(members.join(hubs, "band"))
    sets = _shingle_sets(docs, members.select("id").distinct(), shingle_words)
    compared = _compared(members.select("id", F.col("hub").alias("other")), sets)
    linked = connected_components(_links(compared, similarity))

    # Buckets of three or more may hold links between documents that are unlike the hub.
    crowded = members.where("n > 2 AND id <> hub").select("hub", "id").distinct()
    groups = cut_lineage(_with_component(_with_component(crowded, linked, "id"), linked, "hub"))
    groups = groups.join(groups.where("component <> hub_component").select("hub").distinct(), "hub", "left_semi")
    places = cut_lineage(_meeting_places(cut_lineage(groups.select("hub", "id", "component")), sets, similarity))
    near = _links(_compared(_with_center(places, similarity), sets), similarity)
    linked = connected_components(linked.toDF("a", "b").union(near))
    apart = _with_component(places.where("mine >= -1").drop("component"), linked, "id")
    near = _links(_compared(_apart(cut_lineage(apart), similarity), sets), similarity)
    linked = connected_components(linked.toDF("a", "b").union(near))

    classes = texts.join(linked, texts["first"] == linked["node"], "left")
    classes = classes.select("digest", F.coalesce("component", "first").alias("class_id"))
    result = signed.select("id", "digest").join(classes, "digest", "left")
    result = result.select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))
    return result.withColumn("kept", F.col(id_col).eqNullSafe(F.col("class_id")))


def _links(compared: DataFrame, similarity: float) -> DataFrame:
    return compared.where(F.col("similarity") >= similarity).select(F.col("id").alias("a"), F.col("other").alias("b"))


def _with_component(rows: DataFrame, linked: DataFrame, column: str) -> DataFrame:
    """``rows`` with the component of the document in ``column``: itself where it has no link."""
    name = "component" if column == "id" else f"{column}_component"
    rows = rows.join(linked.toDF(column, "_component"), column, "left")
    return rows.withColumn(name, F.coalesce("_component", column)).drop("_component")


def _common_shingles(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """``hub`` and ``common``, the shingles that a quarter of its group holds, the most frequent first.

    They are counted in up to ``_COUNTED`` documents of each group.  Which ones they are decides only how many
    documents are compared, not which links are found.
    """

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for hub, packed in zip(batch["hub"], batch["shingles"], strict=True):
                yield pd.DataFrame({"hub": hub, "shingle": np.frombuffer(packed, np.int64)})

    order = Window.partitionBy("hub").orderBy(F.xxhash64("id"), "id")
    some = groups.select("hub", "id", F.row_number().over(order).alias("place")).where(F.col("place") <= _COUNTED)
    schema = T.StructType([groups.schema["hub"], T.StructField("shingle", T.LongType())])
    held = some.join(sets, "id").select("hub", "shingles").mapInPandas(unpack, schema)
    held = held.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("held"))
    sizes = groups.groupBy("hub").agg(F.least(F.count(F.lit(1)), F.lit(_COUNTED)).alias("counted"))
    frequent = held.join(sizes, "hub").where("4 * held >= counted").groupBy("hub")
    ranked = F.sort_array(F.collect_list(F.struct("held", "shingle")), asc=False)
    return frequent.agg(F.transform(ranked, lambda one: one["shingle"]).alias("common"))


def _meeting_places(groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The keys under which documents of a group meet if they can be linked.

    Two edited copies of one text differ from the shingles ``common`` to their group, each in its own way.  To be linked,
    they must do one of three things.

    - Share a shingle that is not common.  They meet there, with ``mine`` and ``theirs`` -1.
    - Lack the same common shingles, so many of them that they meet in the most frequent few that each lacks.
      How many those are depends on how much the other has in common; documents are dealt to levels by that.
      They meet where each one's own level, ``mine``, is what the other calls ``theirs``.
    - Have so much in common that both are also linked with the document that has the most.  All of a group
      meet it with ``mine`` and ``theirs`` -2.
    """
    part = similarity / (1 + similarity)
    kept = groups.columns

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                some = batch.iloc[start : start + 64]
                found = [_places(np.frombuffer(own, np.int64), common, part) for own, common in zip(some["shingles"], some["common"], strict=True)]
                rows = some[kept].iloc[np.repeat(np.arange(len(found)), [len(one) for one in found])].reset_index(drop=True)
                yield rows.join(pd.DataFrame(np.concatenate(found), columns=names))

    names = ["size", "shared", "shingle", "mine", "theirs"]
    rows = groups.join(sets, "id").join(_common_shingles(groups, sets), "hub").select(*kept, "shingles", "common")
    return rows.mapInPandas(places, T.StructType([*groups.schema.fields, *[T.StructField(name, T.LongType()) for name in names]]))


def _places(own: np.ndarray, common: np.ndarray, part: float) -> np.ndarray:
    """The rows of :func:`_meeting_places` for one document; a link needs ``part`` of both sizes in common."""
    missing = common[~np.isin(common, own)]
    shared = len(common) - len(missing)
    need, width = part * len(own), max(1.0, len(common) / 32)
    level = math.ceil((shared - need) / width - 1e-9)
    # What the other shares beyond its own need must cover this one's, and the other way round.
    most = min(len(common) * (1 - part), (shared - need) * (1 - part) / part)
    keys = [(np.zeros(1, np.int64), -2, -2), (np.setdiff1d(own, common, True), -1, -1)]
    for other in range(math.ceil(need / width - 1e-6), math.ceil(most / width + 1e-6) + 1):
        keys.append((missing[: math.floor(other * width - need + 1e-6) + 1], level, other))
    rows = [np.stack(np.broadcast_arrays(len(own), shared, shingles, mine, theirs), axis=1) for shingles, mine, theirs in keys]
    return np.concatenate(rows)


def _can_link(similarity: float) -> Column:
    """Whether two documents that met may be similar enough, by their sizes and what they share with the common shingles."""
    beyond = F.least(F.col("size") - F.col("shared"), F.col("other_size") - F.col("other_shared"))
    most = F.least("shared", "other_shared") + F.when(F.col("mine") < 0, beyond).otherwise(0)
    enough = similarity / (1 + similarity) * (F.col("size") + F.col("other_size")) - 1e-6
    return (F.col("component") != F.col("other_component")) & (most >= enough)


def _with_center(places: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``id``, ``other`` of each document with the one that has the most in common where they meet."""
    spare = F.col("shared") - similarity / (1 + similarity) * F.col("size")
    center = F.max_by(F.struct("id", "component", "size", "shared"), F.struct(spare, "id")).alias("center")
    centers = places.groupBy("hub", "shingle", F.col("theirs").alias("mine"), F.col("mine").alias("theirs")).agg(center)
    others = [F.col(f"center.{name}").alias(f"other_{name}") for name in ("component", "size", "shared")]
    centers = centers.select("hub", "shingle", "mine", "theirs", F.col("center.id").alias("other"), *others)
    met = places.where("mine <= theirs").join(centers, ["hub", "shingle", "mine", "theirs"])
    return met.where(_can_link(similarity)).select("id", "other")


def _apart(places: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``id``, ``other`` that meet and are not in one component yet; the largest one's documents don't meet each other."""
    counts = places.groupBy("hub", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("hub").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    places = places.join(largest, "hub").withColumn("apart", F.col("component") != F.col("largest")).drop("largest")
    theirs = [F.col(name).alias(f"other_{name}") for name in ("id", "component", "size", "shared")]
    others = places.where("apart").select("hub", "shingle", F.col("theirs").alias("mine"), F.col("mine").alias("theirs"), *theirs)
    met = places.join(others, ["hub", "shingle", "mine", "theirs"]).where("NOT apart OR id < other_id")
    return met.where(_can_link(similarity)).select("id", F.col("other_id").alias("other"))


def _shingle_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The packed shingles of the wanted documents: ``id`` and ``shingles``, in a written table.

    The join is a sort-merge join at every size, so that the plan does not change as the input grows.
    """

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_slices(texts):
                shingles, offsets = shingle_sets(texts[part], size)
                packed = [shingles[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pd.DataFrame({"id": batch["id"].iloc[part].to_numpy(), "shingles": packed})

    texts = docs.join(wanted.hint("merge"), "id", "left_semi")
    return cut_lineage(texts.mapInPandas(sets, T.StructType([docs.schema["id"], T.StructField("shingles", T.BinaryType())])))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``id``, ``other`` with what :func:`with_similarity` adds, in a written table."""
    pairs = cut_lineage(pairs.where("id <> other").distinct())
    return cut_lineage(with_similarity(pairs.join(sets, "id").join(sets.toDF("other", "other_shingles"), "other")))


def with_similarity(pairs: DataFrame) -> DataFrame:
    """``id``, ``other`` and the Jaccard similarity of the packed ``shingles`` and ``other_shingles``.

    ``size`` is the number of ``shingles`` and ``shared`` how many of them the other has too.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for one, two in zip(batch["shingles"], batch["other_shingles"], strict=True):
                one, two = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
                union = np.unique(np.concatenate([one, two])).size
                shared = one.size + two.size - union
                found.append((shared / max(union, 1), one.size, shared))
            yield batch[["id", "other"]].join(pd.DataFrame(found, batch.index, ["similarity", "size", "shared"]))

    long = T.LongType()
    added = [T.StructField("similarity", T.DoubleType()), T.StructField("size", long), T.StructField("shared", long)]
    schema = T.StructType([pairs.schema["id"], pairs.schema["other"], *added])
    return pairs.select("id", "other", "shingles", "other_shingles").mapInPandas(compare, schema)
