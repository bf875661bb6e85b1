"""Repeated lines, ranked search and clustering against plain versions of the same rules."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from brandpulse.llm.centroids import cluster_vectors
from brandpulse.llm.ranked_search import ranked_documents
from brandpulse.llm.repeated_lines import drop_repeated_lines

DOCS = "doc_id long, text string, n_lines string, line string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def without_repeated_lines(docs, min_chars, min_docs):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(CAPITALS)

    holders = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    result = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [
            line for line in lines
            if len(key(line)) < min_chars or len(holders[key(line)]) < min_docs or max(holders[key(line)]) == doc
        ]
        result.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result)


@pytest.mark.parametrize("batches", [1, 7])
def test_repeated_lines_equal_a_plain_count(spark, batches):
    draw = random.Random(4)
    lines = ["", " ", "short", "É" * 12, " padded with a no-break space", "same Words here", " SAME words HERE\r", "same words here\t"]
    lines += [f"a line of its own, number {i}" for i in range(30)]
    docs = [(i, "\n".join(draw.choices(lines, k=draw.randint(0, 12)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "\n\n"), (103, "\n".join(["same words here"] * 3000)), (-5, "same words here")]
    frame = spark.createDataFrame([(*doc, "x", "y") for doc in docs], DOCS)
    found = drop_repeated_lines(frame, min_chars=10, min_docs=4, batches=batches)
    assert found.columns == ["doc_id", "line", "text", "n_lines", "n_dropped"]
    found = sorted(tuple(row) for row in found.select("doc_id", "text", "n_lines", "n_dropped").collect())
    assert found == without_repeated_lines(docs, 10, 4)


def test_repeated_lines_of_repeated_rows_and_empty_tables(spark):
    # Three rows share an id, so the line is in three documents, and a null id is the smallest.
    docs = [(1, "line one\na"), (1, "line one\na"), (1, "b\nline one"), (2, "line one"), (None, "line one\nc")]
    frame = spark.createDataFrame([(*doc, "", "") for doc in docs], DOCS)
    kept = drop_repeated_lines(frame, min_chars=5, min_docs=2).collect()
    assert sorted((row["doc_id"] or 0, row["text"]) for row in kept) == [(0, "c"), (1, "a"), (1, "a"), (1, "b"), (2, "line one")]
    assert drop_repeated_lines(frame.where("false")).count() == 0


def plain_ranking(docs, items, k=10):
    counted = [(doc, Counter(TERM.findall((text or "").translate(CAPITALS)))) for doc, text in docs]
    counted = [(doc, terms) for doc, terms in counted if terms]
    n, total = len(counted), sum(sum(terms.values()) for _, terms in counted)
    held = Counter(term for _, terms in counted for term in terms)
    result = []
    for item, text in items:
        scores = []
        for doc, terms in counted:
            m, score = 10 + 90 * sum(terms.values()) * n // total, 0
            for term in set(TERM.findall((text or "").translate(CAPITALS))) & set(terms):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
                score += weight * (10**9 * terms[term] // (1000 * terms[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        result += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(result)


@pytest.mark.parametrize("cells", [1, 1 << 20])
def test_ranking_equals_scoring_every_document(spark, cells):
    draw = random.Random(5)
    words = [f"w{int(draw.paretovariate(0.6)) % 300}" for _ in range(4000)] + ["Éa", "naïve", "A_b", "x y", "日本"]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([3, 40, 200])))) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(15)] + [(2000, None), (2001, ""), (2002, " ._"), (2003, "W1 " * 5000)]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(25)] + [(30, docs[7][1]), (31, None), (32, "unheard of"), (33, "w1 w1")]
    frame = spark.createDataFrame([(*doc, "x") for doc in docs], "doc_id int, text string, score string")
    asked = spark.createDataFrame(items, "item_id int, text string")
    found = ranked_documents(frame, asked, cells=cells, items_at_once=17)
    assert sorted(tuple(row) for row in found.collect()) == plain_ranking(docs, items)


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (None, "one")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert [tuple(row)[:3] for row in ranked_documents(docs, items).collect()] == [("a", 1, 1)]
    assert ranked_documents(docs.where("false"), items).count() == 0
    assert ranked_documents(docs, items.where("false")).count() == 0


def plain_clusters(rows, k, rounds):
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), rows[i][1]))
    whole = [[math.floor(1024 * x) for x in vector] for _, vector in rows]
    centroids = [whole[i] for i in order[:k]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, centre, strict=True)), c) for c, centre in enumerate(centroids))

    for _ in range(rounds):
        chosen = [nearest(vector)[1] for vector in whole]
        for c in set(chosen):
            own = [vector for vector, other in zip(whole, chosen, strict=True) if other == c]
            centroids[c] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = [nearest(vector) for vector in whole]
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centroids]
    return sorted(
        (row[0], c, d, sum(x for x, y in found if y == c), sum(x for x, _ in found), digests[c])
        for row, (d, c) in zip(rows, found, strict=True)
    )


@pytest.mark.parametrize(("columns", "block_rows"), [(3, 40), (16, 4096)])
def test_clusters_equal_a_plain_version(spark, columns, block_rows):
    draw = np.random.default_rng(6)
    points = (draw.normal(size=(6, 10))[draw.integers(6, size=300)] + draw.normal(size=(300, 10)) / 3).astype(np.float32)
    rows = [(i * 7, point.tolist()) for i, point in enumerate(points)] + [(7, points[1].tolist())] * 5
    odd = [(5000, None), (5001, [1.0] * 9), (5002, [None] * 10), (5003, [float("nan")] * 10), (None, [0.0] * 10)]
    frame = spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id long, embedding array<float>, cluster string")
    found = cluster_vectors(frame, width=10, k=7, rounds=4, columns=columns, block_rows=block_rows).collect()
    assert sorted(tuple(row) for row in found) == plain_clusters(rows, 7, 4)


def test_clusters_of_few_or_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    found = cluster_vectors(spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0])], schema), width=2, k=1, rounds=1).collect()
    assert [(row["cluster"], row["distance"]) for row in found] == [(0, 1 << 54)] * 2
