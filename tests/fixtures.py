"""Small hand-made inputs whose expected results were worked out by hand.

The posts are made up for the tests; they use the watch list and lexicon below rather than
the production ones.
"""

from pyspark.sql import types as T

WATCH_LIST = ["zentro", "quillo", "vexa", "ardent", "lumo"]

# word, kind, value
LEXICON = [
    ("good", "polarity", 0.5),
    ("great", "polarity", 0.75),
    ("bad", "polarity", -0.5),
    ("awful", "polarity", -1.0),
    ("slow", "polarity", -0.25),
    ("disappointed", "polarity", -0.75),
    ("very", "intensifier", 1.5),
    ("no", "negation", None),
    ("not", "negation", None),
    ("never", "negation", None),
]

# seq, id, time, text, hashtags, lang, retweet_count
GOLDEN_POSTS = [
    (1, "201", "09:00:02", "zentro kettle good", ["Kitchen", "Tea"], "en", 0),
    (2, "202", "09:00:06", "vexa and zentro great!", ["Kitchen", "Steel"], "en", 0),
    (3, "203", "09:01:10", "Vexa is awful", ["Steel"], "en", 0),
    (4, "204", "09:02:20", "lumo lamp very bad", ["Light", "Tea"], "en", 0),
    (5, "205", "09:04:59", "quillo never slow", [], "en", 0),
    (6, "206", "09:05:05", "illumos disk good but awful", ["Disk", "Disk", "Light"], "en", 0),
    (7, "201", "09:00:02", "zentro kettle good", ["Kitchen", "Tea"], "en", 4),
    (8, "207", "09:30:00", "ardent hoy", ["Light", "Disk"], "es", 0),
    (9, "208", "09:30:02", "vexa rail good", ["Rail"], "en", 0),
    (10, "209", "09:30:04", "vexa rail bad", ["Rail", "rail"], "en", 0),
]

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("entities", T.StructType([T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())])))])),
    ]
)


def golden_posts(spark):
    rows = [
        (seq, pid, f"Thu Jun 18 {time} +0000 2020", text, lang, rt, {"hashtags": [{"text": h} for h in tags]})
        for seq, pid, time, text, tags, lang, rt in GOLDEN_POSTS
    ]
    return spark.createDataFrame(rows, POSTS_SCHEMA)


def watchlist(spark):
    return spark.createDataFrame(list(enumerate(WATCH_LIST)), "position int, company string")


def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, kind string, value double")
