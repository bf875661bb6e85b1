"""Brand and hashtag analytics on social posts, as Spark DataFrame and Structured Streaming jobs.

The package reads raw post lines from files or streams, tags the watched companies each post
names, scores its sentiment with a lexicon, publishes a sliding-window dashboard snapshot, and
builds a post-hashtag-company graph on which it ranks hashtags and companies, spreads sentiment
labels, finds communities and computes PageRank.  Every function maps DataFrames to DataFrames,
so jobs chain with ``DataFrame.transform`` and can be registered as views for ``spark.sql``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
