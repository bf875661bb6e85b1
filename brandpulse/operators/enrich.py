"""From posts to mentions: filter, tag companies, score, and project.

All operators here are stateless projections and filters, so each serves batch and
streaming DataFrames alike and none of them shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.functions.rounding import round_dashboard
from brandpulse.functions.sentiment import Lexicon, score_sentiment
from brandpulse.functions.text import date_key, keyword_tokens, post_timestamp, time_key

# A watch list of up to this many names is inlined into the plan; a longer one is joined.
MAX_INLINE_COMPANIES = 10_000


def watch_list(watchlist: DataFrame | list, max_rows: int | None = None) -> list[tuple[int, str]] | None:
    """The ``(position, company)`` pairs of a watch-list table in position order, or None if
    it is too long to inline.  A list of such pairs is returned as it is."""
    if isinstance(watchlist, list):
        return watchlist
    max_rows = MAX_INLINE_COMPANIES if max_rows is None else max_rows
    rows = watchlist.select("position", "company").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return sorted((int(r["position"]), r["company"]) for r in rows if r["company"] is not None)


def track_filter(
    posts: DataFrame,
    keywords: Sequence[str],
    langs: Sequence[str] = ("en",),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Keep posts in ``langs`` that contain a keyword as a whole word, ignoring case.

    Words are the runs of letters, digits and '_' of the lower-cased text, so 'ZENTRO!'
    matches ``zentro`` and 'pixel' does not match ``pix``.  A null language never matches.
    """
    words = F.array(*[F.lit(k.lower()) for k in keywords]) if keywords else F.array().cast("array<string>")
    tracked = F.coalesce(F.arrays_overlap(keyword_tokens(F.col(text_col)), words), F.lit(False))
    return posts.filter(F.col(lang_col).isin(list(langs)) & tracked)


def track_watched(
    posts: DataFrame,
    watchlist: DataFrame,
    key_cols: Sequence[str],
    langs: Sequence[str] = ("en",),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """:func:`track_filter` with the companies of a watch-list table as keywords.

    A list too long to inline is joined with the distinct words of each text instead;
    ``key_cols`` identify a row of ``posts`` for that.
    """
    companies = watch_list(watchlist)
    if companies is not None:
        return track_filter(posts, [name for _, name in companies], langs, text_col, lang_col)
    posts = posts.filter(F.col(lang_col).isin(list(langs)))
    keys = {name: F.col(name).alias(f"_key_{name}") for name in key_cols}
    words = posts.select(*keys.values(), F.explode(F.array_distinct(keyword_tokens(F.col(text_col)))).alias("_word"))
    names = watchlist.select(F.lower("company").alias("_word")).distinct()
    named = words.join(names, "_word", "left_semi").drop("_word").distinct()
    same_row = [F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in key_cols]
    return posts.join(named, same_row, "left_semi")


def _company_structs(companies: Sequence[tuple[int, str]]) -> Column:
    return F.array(
        *[
            F.struct(F.lit(pos).cast("int").alias("company_pos"), F.lit(name).alias("company"))
            for pos, name in companies
        ]
    )


def named_companies(text: Column, companies: Sequence[tuple[int, str]]) -> Column:
    """The watched companies whose name is a case-sensitive substring of ``text``, in watch-list
    order, each at most once, as an array of ``(company_pos, company)`` structs."""
    if not companies:
        return F.array().cast("array<struct<company_pos:int,company:string>>")
    return F.filter(_company_structs(companies), lambda c: F.coalesce(text.contains(c["company"]), F.lit(False)))


def tag_companies(
    posts: DataFrame,
    watchlist: DataFrame,
    text_col: str = "text",
    key_cols: Sequence[str] | None = None,
    max_inline: int | None = None,
) -> DataFrame:
    """One row per post and watched company named in its text: the post's columns plus
    ``company`` and ``company_pos``.

    The match is a case-sensitive substring test, so 'Zentro' does not match ``zentro`` and
    'pixel' matches ``pix``.  Posts naming no company give no row.  A watch list small enough
    to inline is a literal array filtered per row.  A longer one is matched by an equi-join of
    each text's substrings, of the lengths the names have, against the names; that needs
    ``key_cols`` identifying a post row.
    """
    companies = watch_list(watchlist, max_inline)
    if companies is not None:
        return posts.withColumn("_companies", named_companies(F.col(text_col), companies)).select(
            *[c for c in posts.columns],
            F.inline("_companies"),
        )
    if not key_cols:
        raise ValueError("a watch list this long is joined, which needs key_cols naming a row key")
    return _tag_by_substring_join(posts, watchlist, text_col, list(key_cols))


def _substring_at(text: Column, length: int):
    return lambda p: text.substr(p, F.lit(length))


def _tag_by_substring_join(posts: DataFrame, watchlist: DataFrame, text_col: str, key_cols: list[str]) -> DataFrame:
    names = watchlist.select(F.col("position").cast("int").alias("company_pos"), "company").filter(
        F.length("company") > 0
    )
    # The distinct name lengths are bounded by the longest name, so this list stays small.
    lengths = sorted(r[0] for r in names.select(F.length("company")).distinct().collect())
    text = F.col(text_col)
    n = F.length(text)
    pieces = F.flatten(
        F.array(
            *[
                F.when(
                    n >= length,
                    F.transform(F.sequence(F.lit(1), n - length + 1), _substring_at(text, length)),
                ).otherwise(F.array().cast("array<string>"))
                for length in lengths
            ]
        )
    )
    found = (
        posts.select(*key_cols, F.explode(F.array_distinct(pieces)).alias("company"))
        .join(names, "company")
        .select(*key_cols, "company", "company_pos")
    )
    return posts.join(found, key_cols)


def assign_company(posts: DataFrame, company: str, position: int = 0) -> DataFrame:
    """Give every post the one fixed ``company`` without reading its text."""
    return posts.withColumn("company", F.lit(company)).withColumn(
        "company_pos", F.lit(position).cast("int")
    )


def extract_hashtags(posts: DataFrame, entities_col: str = "entities", out_col: str = "hashtags") -> DataFrame:
    """Add ``hashtags``: '#' plus each entity text, in stored order, repeats and case kept.

    Null texts are skipped; null entities or a null list give ``[]``.
    """
    tags = F.coalesce(F.col(entities_col)["hashtags"], F.array())
    return posts.withColumn(
        out_col,
        F.transform(F.filter(tags, lambda h: h["text"].isNotNull()), lambda h: F.concat(F.lit("#"), h["text"])),
    )


def prefix_hashtags(tags: Column) -> Column:
    """'#' plus each of a list of bare hashtag texts."""
    return F.transform(F.coalesce(tags, F.array().cast("array<string>")), lambda t: F.concat(F.lit("#"), t))


def date_time_keys(posts: DataFrame, created_col: str = "created_at") -> DataFrame:
    """Add ``date`` ('02_Mar_2026'), ``time`` ('10:00:01') and the UTC timestamp ``ts``."""
    created = F.col(created_col)
    return (
        posts.withColumn("date", date_key(created))
        .withColumn("time", time_key(created))
        .withColumn("ts", post_timestamp(created))
    )


MENTION_COLUMNS = [
    "id",
    "company",
    "company_pos",
    "sentiment",
    "retweet_count",
    "date",
    "time",
    "ts",
    "hashtags",
]


def to_mentions(
    posts: DataFrame,
    watchlist: DataFrame | list | None,
    lexicon: DataFrame | Lexicon,
    keep: Sequence[str] = (),
    hashtags_col: str | None = None,
    company: str | None = None,
) -> DataFrame:
    """The mention record for every post and company it names.

    ``posts`` has ``id_str, text, created_at, retweet_count`` and either ``entities`` or a
    ready ``hashtags_col`` of bare tag texts.  Each post is tagged first, so that only posts
    naming a company are scored, and scored once however many companies it names.  With a
    fixed ``company`` instead of a watch list, every post gets that company.
    With a watch list or lexicon too long to inline, ``keep`` must identify a post row.  A job that calls
    this many times can pass what :func:`watch_list` and ``Lexicon.from_table`` give instead of the tables.
    Columns: ``keep``, then id, company, company_pos, sentiment, retweet_count, date, time,
    ts and hashtags (with '#').
    """
    keys = list(keep) or None
    if hashtags_col is not None:
        tagged_posts = posts.withColumn("_hashtags", prefix_hashtags(F.col(hashtags_col)))
    else:
        tagged_posts = extract_hashtags(posts, out_col="_hashtags")
    if company is not None:
        with_companies = assign_company(tagged_posts, company)
        exploded = score_sentiment(with_companies, lexicon, "text", "sentiment", key_cols=keys)
    else:
        companies = watch_list(watchlist)
        if companies is None:
            tagged = tag_companies(tagged_posts, watchlist, key_cols=keys)
            row_keys = [*keys, "company_pos"] if keys else None
            exploded = score_sentiment(tagged, lexicon, "text", "sentiment", key_cols=row_keys)
        else:
            named = tagged_posts.withColumn("_companies", named_companies(F.col("text"), companies)).filter(
                F.size("_companies") > 0
            )
            scored = score_sentiment(named, lexicon, "text", "sentiment", key_cols=keys)
            exploded = scored.select("*", F.inline("_companies"))
    keyed = date_time_keys(exploded)
    return keyed.select(
        *keep,
        F.col("id_str").alias("id"),
        "company",
        F.col("company_pos").cast("int").alias("company_pos"),
        "sentiment",
        "retweet_count",
        "date",
        "time",
        "ts",
        F.col("_hashtags").alias("hashtags"),
    )


def with_hashtags(mentions: DataFrame) -> DataFrame:
    """Keep the mentions that carry at least one hashtag."""
    return mentions.filter(F.size("hashtags") > 0)


def non_neutral(mentions: DataFrame, sentiment_col: str = "sentiment") -> DataFrame:
    """Drop the mentions whose unrounded sentiment is exactly zero (negative zero included)."""
    s = F.col(sentiment_col)
    return mentions.filter(s.isNull() | (s != F.lit(0.0)))


def dashboard_columns() -> list[Column]:
    """The two dashboard fields: ``Company`` and ``Sentiment`` rounded to two places."""
    return [F.col("company").alias("Company"), round_dashboard(F.col("sentiment")).alias("Sentiment")]


def dashboard_rows(mentions: DataFrame) -> DataFrame:
    """The dashboard fields of every mention."""
    return mentions.select(*dashboard_columns())


__all__ = [
    "assign_company",
    "dashboard_columns",
    "dashboard_rows",
    "date_time_keys",
    "extract_hashtags",
    "named_companies",
    "non_neutral",
    "tag_companies",
    "to_mentions",
    "track_filter",
    "track_watched",
    "watch_list",
    "with_hashtags",
]
