"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("posts", "feed_lines", "doc_store", "mention_log", "watchlist", "lexicon", "serving_index")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "asDict"):
        return tuple((k, norm(v)) for k, v in value.asDict().items())
    if isinstance(value, dict):
        return tuple((k, norm(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_cols, spark_data, duck_cols, duck_data, ordered_by: list[str] | None = None):
    assert [c.lower() for c in spark_cols] == [c.lower() for c in duck_cols]
    left = Counter(tuple(norm(v) for v in row) for row in spark_data)
    right = Counter(tuple(norm(v) for v in row) for row in duck_data)
    missing = right - left
    extra = left - right
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
    if ordered_by:
        idx = [[c.lower() for c in spark_cols].index(c) for c in ordered_by]
        got = [tuple(norm(row[i]) for i in idx) for row in spark_data]
        want = [tuple(norm(row[i]) for i in idx) for row in duck_data]
        assert got == want
