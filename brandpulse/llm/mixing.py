"""Mixing sources to target weights in fixed-length blocks of words.

The words of each source are laid end to end and cut into blocks.  The mix is a set of
output shards with slots for blocks.  Each source gets as many slots as its target asks for,
dealt to the shards at random, so that a shard's counts by source are a multinomial draw.  A slot
takes its block through a pseudorandom permutation of the source's block numbers, a fresh one for
each pass over the source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.algorithms.lineage import cut_lineage
from brandpulse.llm.hashing import mix
from brandpulse.llm.passages import cut_words


def word_count(text: Column | str) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(text.encode("utf-8", "surrogatepass").split()) if text else 0 for text in texts], dtype="int64")

    return count(text)


def source_targets(sizes: DataFrame, weights: tuple = (5, 2, 1), share: float = 1.5, ceiling: float = 2.0) -> DataFrame:
    """Adds ``source_no`` and ``target`` to ``sizes``, which has one row per ``source`` with its ``source_size``.

    Sources by code point, a null one last, take the weights in turn.  By weight they share
    ``share`` times all sizes, but none gets more than ``ceiling`` times its own; what is over
    goes to the others by weight.  The one task that orders the sources sees a row for each.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    repeating = F.array(*[F.lit(float(weight)) for weight in weights])
    sizes = sizes.withColumn("source_no", F.row_number().over(order) - 1)
    sizes = sizes.withColumn("weight", F.get(repeating, F.col("source_no") % len(weights)))
    # Sources reach their ceiling in the order of size by weight.  The level, words per unit of
    # weight once all before a source are full, rises as long as sources reach their ceiling and
    # falls afterwards, so the right one is the highest.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    rows = filling.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    full = F.coalesce(F.sum("source_size").over(rows), F.lit(0)) * ceiling
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(rows), F.lit(0.0))
    sizes = sizes.withColumn("level", (F.sum("source_size").over(every) * share - full) / open_weight)
    target = F.least(F.col("source_size") * ceiling, F.max("level").over(every) * F.col("weight"))
    return sizes.select("source", "source_no", "source_size", target.alias("target"))


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` takes each index: a four-round Feistel network.

    The network permutes the next power of four; results outside the range are permuted again.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    value = index.astype(np.uint64)
    todo = np.arange(len(value))
    while len(todo):
        left, right = value[todo] >> half, value[todo] & low
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + turn) % 2**64)) & low)
        value[todo] = left << half | right
        todo = todo[value[todo] >= size]
    return value.astype(np.int64)


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple = (5, 2, 1),
    share: float = 1.5,
    ceiling: float = 2.0,
    block_words: int = 128,
    shard_slots: int = 1 << 16,
    seed: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """The place of every document in its source, and the blocks of every output shard.

    The first table has ``id``, ``source``, ``source_no``, ``source_size``, ``target``,
    ``size`` and ``start``, the number of words before the document in its source.  The second has ``shard``, ``source_no``,
    ``block`` and ``turn``, which is 0 in the first pass over the source and 1 in the second.
    The same documents and seed give the same mix on any cluster.

    Sources are put in order in lanes of some ten thousand documents, so one that holds most
    of the rows is spread over many tasks.  Null texts and ids are documents of their own, the
    former of size 0.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"))
    docs, seen = cut_lineage(docs, {"n": F.count(F.lit(1))})
    lanes = docs.withColumn("lane", F.pmod(F.xxhash64("id", "size"), F.lit((seen["n"] or 0) // 10_000 + 8)))
    lane_sizes = lanes.groupBy("source", "lane").agg(F.sum("size").alias("lane_size"))
    before = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lane_sizes = lane_sizes.withColumn("lane_start", F.coalesce(F.sum("lane_size").over(before), F.lit(0)))
    sources = lane_sizes.groupBy("source").agg(F.sum("lane_size").alias("source_size"))
    sources = cut_lineage(source_targets(sources, weights, share, ceiling))

    joined = lane_sizes.alias("l").join(sources.alias("s"), F.expr("l.source <=> s.source")).select("l.*", "source_no", "source_size", "target")
    places = lanes.alias("d").join(joined.alias("l"), F.expr("d.source <=> l.source AND d.lane = l.lane"))
    places = places.select("d.*", "lane_start", "source_no", "source_size", "target")
    inside = Window.partitionBy("source_no", "lane").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("lane_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    places = cut_lineage(places.select("id", "source", "source_no", "source_size", "target", "size", start.alias("start")))

    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.round(F.try_divide(F.col("target") * blocks, F.col("source_size"))).cast("long")
    counts = sources.select("source_no", blocks.alias("blocks"), slots.alias("slots")).where("slots > 0")
    shards = F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_slots)
    counts = counts.withColumn("shards", shards)
    step = 1 << 18
    counts = counts.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(step).cast("long"))))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                slot = np.arange(row.first, min(row.first + step, row.slots))
                turn = slot // row.blocks
                block = np.empty_like(slot)
                for one in np.unique(turn):
                    key = int(mix(np.array([seed, row.source_no, one], dtype=np.uint64)).sum() >> np.uint64(3))
                    block[turn == one] = permuted(slot[turn == one] % row.blocks, row.blocks, key)
                draw = mix(mix(slot.astype(np.uint64) + np.uint64(seed << 32)) + np.uint64(row.source_no))
                shard = (draw % np.uint64(row.shards)).astype(np.int64)
                yield pd.DataFrame({"shard": shard, "source_no": row.source_no, "block": block, "turn": turn})

    counts = counts.select("source_no", "blocks", "slots", "shards", "first").repartition("source_no", "first")
    return places, counts.mapInPandas(fill, "shard long, source_no int, block long, turn int")


def drawn_parts(places: DataFrame, slots: DataFrame, block_words: int = 128) -> DataFrame:
    """The parts of documents that the mix takes: ``source_no``, ``start``, ``id``, ``turn``, ``first_word``, ``last_word``.

    Documents are cut where blocks begin and joined with the slots by block number.  Both sides grow with the
    input, and their written tables are far smaller than their rows in memory, so neither is broadcast.
    """
    numbers = F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))
    parts = places.where("size > 0").select("source_no", "start", "id", "size", F.explode(numbers).alias("block"))
    parts = parts.join(slots.select("source_no", "block", "turn").hint("merge"), ["source_no", "block"])
    first = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    last = F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size")) - 1
    return parts.select("source_no", "start", "id", "turn", first.alias("first_word"), last.alias("last_word"))


def words_taken(docs: DataFrame, id_col: str = "doc_id", block_words: int = 128, **settings) -> DataFrame:
    """How much of every document the mix takes: ``id_col``, ``size``, ``source_size``, ``target`` and ``taken``.

    ``settings`` are those of :func:`plan_mix`.  ``taken`` counts words, repeats included, and is
    never above the ceiling times the size.  A source's sum is within about a block of its target.
    """
    places, slots = plan_mix(docs, id_col=id_col, block_words=block_words, **settings)
    parts = drawn_parts(places, slots, block_words)
    # Where a document begins in its source tells it from any other with words.
    taken = parts.groupBy("source_no", "start").agg(F.sum(F.expr("last_word - first_word + 1")).alias("taken"))
    joined = places.where("size > 0").join(taken.hint("merge"), ["source_no", "start"], "left").unionByName(places.where("size = 0"), True)
    return joined.select(
        F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_words: int = 128, **settings
) -> DataFrame:
    """The documents as the mix holds them, with the columns of ``docs``.

    A document comes once for each pass over its source that draws any of its blocks, with the words of
    the drawn blocks as text.  Documents that no slot draws, and those without words, are not in the mix.
    Ids should be unique: of rows that share one, each takes the parts drawn for all.
    """
    places, slots = plan_mix(docs, id_col=id_col, text_col=text_col, block_words=block_words, **settings)
    span = F.struct("first_word", "last_word")
    drawn = drawn_parts(places, slots, block_words).groupBy(F.col("id").alias("_id"), F.col("turn").alias("_turn"))
    drawn = drawn.agg(F.sort_array(F.collect_set(span)).alias("_spans"))

    @F.pandas_udf("string")
    def only(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_words(text, own, keep=True) for text, own in zip(texts, spans, strict=True)], dtype=object)

    joined = docs.where(F.col(text_col).isNotNull()).join(drawn, F.col(id_col).eqNullSafe(F.col("_id")))
    return joined.withColumn(text_col, only(text_col, "_spans")).select(*docs.columns)
