"""The nightly report agrees with the jobs that it sums up."""

import pytest

from brandpulse.plans import algorithms, graph


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_agrees_with_single_jobs(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    report = {row["company"]: row for row in algorithms.nightly_brand_report(spark, tables).collect()}
    ranking = {row["company"]: row for row in graph.trending_companies(spark, tables).collect()}
    assert {name: (row["rank"], row["weight"]) for name, row in report.items()} == {
        name: (row["rank"], row["weight"]) for name, row in ranking.items()
    }
    top = graph.top_hashtags_by_company(spark, tables).orderBy("company", "rank").collect()
    scores = {row["vid"]: row["score"] for row in algorithms.pagerank_scores(spark, tables).where("kind = 'company'").collect()}
    paths = graph.hashtag_company_paths(spark, tables).select("company", "hashtag", "sentiment").collect()
    for name, row in report.items():
        own = [path for path in paths if path["company"] == name]
        known = [path["sentiment"] for path in own if path["sentiment"] is not None]
        assert row["weight"] == len(own)
        assert row["top_hashtags"] == [entry["hashtag"] for entry in top if entry["company"] == name]
        assert row["score"] == pytest.approx(scores[f"c:{name}"])
        assert row["avg_sentiment"] == pytest.approx(sum(known) / len(known))
        assert row["n_positive"] + row["n_neutral"] + row["n_negative"] == len({path["hashtag"] for path in own})


def test_pruned_tables_count_posts_in_written_edges(spark, tmp_path):
    """The log is not read again for the edges that decide what is pruned."""
    # Posts made up for the test: two share a hashtag, and one has another to itself.
    columns = ["CAST(id AS string) AS id", "'zentro' AS company", "0 AS company_pos", "0.5D AS sentiment", "id AS retweet_count"]
    tags = "IF(id = 0, array('#a', '#b'), array('#a')) AS hashtags"
    log = spark.range(2).selectExpr(*columns, "timestamp_seconds(id) AS ts", tags)
    log.write.parquet(f"{tmp_path}/mention_log.parquet")
    graph = algorithms.pruned_log_graph(spark, str(tmp_path))
    assert not any("mention_log" in path for path in graph.contains.inputFiles())
    assert sorted(tuple(row) for row in graph.contains.select("post_id", "hashtag").collect()) == [("0", "#a"), ("1", "#a")]
