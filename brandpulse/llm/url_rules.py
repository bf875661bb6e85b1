"""Allow and block rules for URLs, looked up through a blocked Bloom filter and an exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.algorithms.lineage import cut_lineage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The host after the first ``://``, with A to Z in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path behind the host, up to a query or fragment; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """A blocked Bloom filter of the column ``key``: at most ``blocks`` rows of ``block`` and 64 bits."""
    return keys.groupBy(_block("key", blocks).alias("block")).agg(F.bit_or(_bits("key")).alias("bits"))


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: str) -> Column:
    """Four of 64 bits, chosen by a second hash of the key."""
    picks = [f"shiftleft(1L, shiftright(hash({key}), {6 * i}) & 63)" for i in range(4)]
    return F.expr(" | ".join(picks))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
    max_blocks: int = 1 << 20,
) -> DataFrame:
    """The rule that holds for every page: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all subdomains
    of it where the page's path starts with the rule's.  The longest fitting rule wins, and
    ``rule`` is its host and path; of equally long ones the last by name.  Without a fitting rule,
    ``rule`` is null and the verdict is ``default``.  If a rule is listed twice, ``block`` wins.

    Each distinct URL is looked up once, under every ending of its host and beginning of its
    path that a rule could have.  The filter has at most ``max_blocks`` rows (16 MB), so it is safe to
    broadcast however long the list; what it lets through is joined with the list itself, which
    removes false hits.  A null URL has an empty host and path and gets the default.  Repeated
    rows each return a row; other columns are ignored.
    """
    pages = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    listed = rules.where("host <> '' AND path IS NOT NULL").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    labels = F.size(F.split("host", r"\."))
    listed = cut_lineage(listed.select(F.concat("host", "path").alias("key"), "verdict", labels.alias("labels"), F.length("path").alias("length")))
    shape = listed.agg(F.count(F.lit(1)).alias("n"), F.max("labels").alias("labels"), F.collect_set("length").alias("lengths")).first()
    if not shape["n"]:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    endings = F.expr(f"transform(sequence(1, least({shape['labels']}, size(split(host, '[.]')))), n -> substring_index(host, '.', -n))")
    lengths = F.array(*[F.lit(length) for length in sorted(shape["lengths"])])
    urls = pages.where("host <> ''").select("host", "path").distinct().withColumn("ending", F.explode(endings))
    urls = urls.withColumn("length", F.explode(F.filter(lengths, lambda n: n <= F.length("path"))))
    urls = urls.withColumn("key", F.concat("ending", F.expr("substring(path, 1, length)")))

    blocks = min(max_blocks, max(64, shape["n"] // 4))
    bloom = bloom_blocks(listed, blocks)
    hits = urls.withColumn("block", _block("key", blocks)).join(F.broadcast(bloom), "block").where(_bits("key").bitwiseAND(F.col("bits")) == _bits("key"))
    hits = hits.select("host", "path", "key").join(listed.select("key", "verdict"), "key")
    best = hits.groupBy("host", "path").agg(F.max(F.struct(F.length("key").alias("size"), "key", "verdict")).alias("best"))
    best = cut_lineage(best.select("host", "path", F.col("best.key").alias("rule"), F.col("best.verdict").alias("verdict")))
    judged = pages.join(best, ["host", "path"], "left")
    return judged.select(id_col, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
