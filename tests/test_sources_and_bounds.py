"""Tables of several files, watch lists and lexicons too long to inline, and odd feed lines."""

from collections import Counter

import pytest
from brandpulse.plans import feed, posts
from tests.compare import norm


def _rows(df):
    return Counter(tuple(norm(value) for value in row) for row in df.collect())


@pytest.fixture(scope="module")
def split_tables(spark, data_root, tmp_path_factory):
    """The smallest tables, the streamed ones as folders of three files beside a similarly named table."""
    folder = tmp_path_factory.mktemp("tables")
    for name in ("feed_lines", "mention_log"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
        table.write.parquet(f"{folder}/{name}_old.parquet")
    for name in ("watchlist", "lexicon"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_top_posts_count_a_resent_post_once(spark, data_root):
    tables = f"{data_root}/sf0.001"
    top = posts.company_top_posts(spark, tables).toPandas()
    assert not top.duplicated(["company", "id_str"]).any() and top["rank"].max() <= 10
    table = spark.read.parquet(f"{tables}/posts.parquet").toPandas().sort_values("seq")
    once = table.groupby("id_str").agg(text=("text", "first"), n=("retweet_count", "max")).reset_index()
    for company, own in top.groupby("company"):
        want = once[once.text.str.contains(company, regex=False)].sort_values(["n", "id_str"], ascending=[False, True]).head(10)
        assert own.sort_values("rank").id_str.tolist() == want.id_str.tolist()
