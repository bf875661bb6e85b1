"""Dropping lines that many documents share, with levelled sorted runs of line hashes.

Documents arrive in batches.  For each batch the documents that hold a line are counted, and the
batch's lines are merge-joined with the runs written so far.  Lines whose fate the runs have
settled already are left out; the others become a sorted run of their own.  As soon as
a level has ``fanout`` runs, they are merged into one run of the next level, so that a store
fed by n batches has about ``fanout * log(n)`` runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.algorithms.lineage import cut_lineage
from brandpulse.session import new_run_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LINE = ["line", "line_too"]
# Lines held by more than this share of all line places are joined by broadcast: there are
# at most as many of them as the share goes into one.
_HOT_SHARE = 1e-4


def text_lines(text: Column | str) -> Column:
    """The parts of a text between line feeds; a null text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column | str) -> Column:
    """What two lines must share to be the same: the text without outer white space, A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), _CAPITALS, _CAPITALS.lower())


class LineRuns:
    """Levelled runs of line hashes under ``folder``, each a table sorted by hash.

    A run has, for each line, the number of documents that hold it and the largest of their ids.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 5, fanout: int = 3):
        self.spark, self.folder, self.min_docs, self.fanout = spark, folder, min_docs, fanout
        self.levels: list[list[str]] = []
        self.written = 0

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``line``, ``line_too`` and ``doc``: both hashes of a line, and a document that holds it.

        A document's lines must all come in one batch.
        """
        held = lines.distinct().groupBy(*_LINE).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc").alias("last_doc"))
        for paths in self.levels:
            if paths:
                # Enough documents and a later one are known: this batch can change neither.
                settled = self.spark.read.parquet(*paths).where(F.col("n_docs") >= self.min_docs)
                settled = settled.select(*_LINE, F.col("last_doc").alias("known")).hint("merge")
                same = [held[name] == settled[name] for name in _LINE]
                held = held.join(settled, [*same, settled["known"] > held["last_doc"]], "left_anti")
        self._write(held, 0)

    def totals(self) -> DataFrame:
        """``n_docs`` and ``last_doc`` of every line; ``n_docs`` is exact below ``min_docs``, else a lower bound."""
        paths = [path for level in self.levels for path in level]
        return self._merged(paths)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = self.spark.read.parquet(*paths)
        return runs.groupBy(*_LINE).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        run.repartition(*_LINE).sortWithinPartitions(*_LINE).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 40,
    min_docs: int = 5,
    batches: int = 6,
) -> DataFrame:
    """The documents without lines that ``min_docs`` of them hold, except in the largest id that holds one.

    Adds ``n_lines``, the lines before dropping, and ``n_dropped``; columns of these names are replaced.
    Lines are compared by :func:`line_key`, and only those whose key has ``min_chars`` characters or more
    are dropped, each time they occur.  Documents with a null text come back with an empty one.
    Rows that share an id count as one document, and a null id is below all others.

    The documents are dealt to the runs in ``batches`` batches by id.
    """
    spark = docs.sparkSession
    text_key = F.xxhash64(text_col)
    places = docs.select(F.col(id_col).alias("doc"), text_key.alias("text_key"), F.posexplode(text_lines(text_col)).alias("place", "text"))
    places = places.withColumn("text", line_key("text")).where(F.length("text") >= min_chars)
    hashes = F.xxhash64("text").alias("line"), F.xxhash64(F.lit(1), "text").alias("line_too")
    batch = F.pmod(F.xxhash64("doc"), F.lit(batches)).cast("int").alias("batch")
    places, seen = cut_lineage(places.select("doc", "text_key", "place", *hashes, batch), {"n": F.count(F.lit(1))})

    runs = LineRuns(spark, new_run_folder(spark, "line-runs"), min_docs)
    for number in range(batches):
        runs.add(places.where(F.col("batch") == number).select(*_LINE, "doc"))
    common = cut_lineage(runs.totals().where(F.col("n_docs") >= min_docs).withColumn("common", F.lit(True)))

    hot = F.col("n_docs") > (seen["n"] or 0) * _HOT_SHARE
    marked = places.join(F.broadcast(common.where(hot).drop("n_docs")), _LINE, "left")
    others = marked.where("common IS NULL").drop("last_doc", "common").join(common.where(~hot).drop("n_docs").hint("merge"), _LINE)
    found = marked.where("common").unionByName(others).where(~F.col("doc").eqNullSafe(F.col("last_doc")))
    # The places before and after each stretch of lines that stays.
    cuts = F.concat(F.array(F.lit(-1)), F.sort_array(F.collect_set("place")))
    found = found.groupBy("doc", "text_key").agg(cuts.alias("cuts")).hint("merge")

    rows = docs.select(F.struct(*docs.columns).alias("row"), text_lines(text_col).alias("lines"), F.col(id_col).alias("id"), text_key.alias("key"))
    rows = rows.join(found, F.col("id").eqNullSafe(F.col("doc")) & (F.col("key") == F.col("text_key")), "left")

    def stretch(i: Column) -> Column:
        before, after = F.get("cuts", i), F.coalesce(F.get("cuts", i + 1), F.size("lines"))
        return F.slice("lines", before + 2, after - before - 1)

    n_dropped = F.coalesce(F.size("cuts") - 1, F.lit(0))
    kept = F.flatten(F.transform(F.sequence(F.lit(0), n_dropped), stretch))
    kept = F.array_join(F.when(F.col("cuts").isNull(), F.col("lines")).otherwise(kept), "\n")
    added = {text_col: kept, "n_lines": F.size("lines").cast("long"), "n_dropped": n_dropped.cast("long")}
    others = [F.col("row")[name].alias(name) for name in docs.columns if name not in added]
    return rows.select(*others, *[column.alias(name) for name, column in added.items()])
