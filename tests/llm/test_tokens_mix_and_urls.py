"""Tokenizers against their libraries, mixing targets, and URL rules against a plain search."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brandpulse.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, round_trip
from brandpulse.llm.mixing import mixed_documents, permuted, words_taken
from brandpulse.llm.token_counts import TokenTransducer, token_counts
from brandpulse.llm.url_rules import judge_urls

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", "a", "Hello  world's\n\n  end ", "<|endoftext|>x<|endoftext|>", "naïve 日本語 🙂\u00a0\x1c", "ab" * 4000, " " * 500, "x"]


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(RANKS)


@pytest.fixture(scope="module")
def transducer():
    return TokenTransducer(TOKENIZER)


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60) | st.text("aeinrst 'dl", max_size=80))
def test_tokenizers_equal_their_libraries(bpe, transducer, text):
    ranks = {token: rank for rank, token in enumerate(bpe.tokens)}
    library = test_tokenizers_equal_their_libraries.__dict__.setdefault(
        "libraries",
        (tiktoken.Encoding("test", pat_str=SPLIT_PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"), mergeable_ranks=ranks, special_tokens={}), Tokenizer.from_file(TOKENIZER)),
    )
    ids = bpe.encode(text)
    assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == library[0].encode_ordinary(text)
    assert bpe.decode(ids) == text.encode()
    assert transducer.count([text])[0] == len(library[1].encode(text, add_special_tokens=False).ids)


def test_rank_file_is_read_in_order(bpe):
    with open(RANKS, "rb") as lines:
        assert bpe.tokens[:3] == [base64.b64decode(next(lines).split()[0]) for _ in range(3)]


def test_token_columns_over_odd_texts(spark):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id int, text string, n_tokens string")
    library = Tokenizer.from_file(TOKENIZER)
    for row in token_counts(docs, TOKENIZER, limit=3).collect():
        text = TEXTS[row["doc_id"]] or ""
        count = len(library.encode(text, add_special_tokens=False).ids)
        assert tuple(row)[1:] == (len(text.encode()), count, count > 3)
    coded = docs.select("doc_id", round_trip("text", RANKS).alias("coded")).select("doc_id", F.sha2("coded.decoded", 256))
    assert dict(coded.collect()) == {i: hashlib.sha256((text or "").encode()).hexdigest() for i, text in enumerate(TEXTS)}
    assert token_counts(docs.limit(0), TOKENIZER).count() == 0


def test_permutations_are_complete():
    import numpy as np

    for size in (1, 2, 5, 64, 1000):
        orders = [tuple(permuted(np.arange(size), size, key)) for key in (1, 2)]
        assert all(sorted(order) == list(range(size)) for order in orders)
        assert size < 64 or orders[0] != orders[1]


def test_mix_meets_targets(spark):
    pick = random.Random(5)
    rows = [(i, " ".join(["w"] * pick.randint(1, 400)), pick.choice(["a", "a", "a", "b", "c", "Z", None])) for i in range(600)]
    rows += [(1000, None, "a"), (1001, " \t", "b"), (1002, "one", "tiny"), (1003, " ", "blank")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    got = words_taken(docs, block_words=16).collect()
    source = {row[0]: row[2] for row in rows}
    sizes, taken, target = {}, {}, {}
    for row in got:
        assert row["size"] == len((rows[row["doc_id"]] if row["doc_id"] < 600 else rows[row["doc_id"] - 400])[1].split() if row["doc_id"] != 1000 else [])
        assert 0 <= row["taken"] <= 2 * row["size"]
        own = source[row["doc_id"]]
        sizes[own], taken[own] = sizes.get(own, 0) + row["size"], taken.get(own, 0) + row["taken"]
        target[own] = row["target"]
    # The same targets by sharing out again and again.
    order = sorted((name for name in sizes if name is not None), key=lambda name: name.encode()) + [None]
    weight, want, left = {name: (5, 2, 1)[i % 3] for i, name in enumerate(order)}, {}, 1.5 * sum(sizes.values())
    while over := [n for n in weight if n not in want and left * weight[n] / sum(w for m, w in weight.items() if m not in want) > 2 * sizes[n]]:
        want |= {name: 2.0 * sizes[name] for name in over}
        left = 1.5 * sum(sizes.values()) - sum(want.values())
    rest = sum(w for m, w in weight.items() if m not in want)
    want |= {name: left * weight[name] / rest for name in weight if name not in want}
    assert target == pytest.approx(want)
    assert all(abs(taken[name] - want[name]) <= 32 for name in want)
    assert sorted(map(tuple, words_taken(docs.repartition(7), block_words=16).collect())) == sorted(map(tuple, got))
    mixed = mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(F.size(F.split("text", " ")))).first()[0] == sum(taken.values())
    assert words_taken(docs.limit(0)).count() == 0


def test_url_rules_equal_a_plain_search(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"), ("allow", "a.example.com", "/de/x")]
    hosts = ["net", "Example.NET", "a.example.net", "badexample.com", "a.example.com", "example.com:80", "x.org", "", "a..net", "ünet"]
    urls = [f"https://{host}{path}{tail}" for host in hosts for path in ("", "/", "/en/1", "/de/x/2", "/fr/", "/en") for tail in ("", "?a=/", "#://net/")]
    urls += [None, "", "example.net/en/", "://net/", "x://net/\ny", urls[3], urls[3]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    table = spark.createDataFrame(rules, "verdict string, host string, path string")
    got = {row["page_id"]: tuple(row)[1:] for row in judge_urls(pages, table).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        for end in "?#":
            rest = rest.split(end, 1)[0]
        host, slash, path = rest.partition("/")
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
        path = slash + path
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        assert got[i] == (host, path, best[1], best[2]), url
    assert judge_urls(pages, table.limit(0)).where("verdict = 'allow' AND rule IS NULL").count() == len(urls)
