"""Near-duplicates, shared passages, licences and languages on invented texts, odd rows included."""

import random
import time

import numpy as np
import pytest

from brandpulse.llm import near_duplicates
from brandpulse.llm.components import connected_components
from brandpulse.llm.hashing import mix, shingle_hashes, word_hashes
from brandpulse.llm.languages import UNKNOWN, identify_languages, learn_languages
from brandpulse.llm.licenses import TEXTS, find_licenses, known_licenses, license_texts
from brandpulse.llm.near_duplicates import dart_signatures, near_duplicate_classes
from brandpulse.llm.passages import remove_passages, shared_passages

# All texts are random words made up for the tests.
SCHEMA = "doc_id long, text string, id string, digest int"


def words(seed, count):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(count)]


def edited(text, places):
    return [f"new{i}" if i in places else word for i, word in enumerate(text)]


def shingles(text):
    text = text.lower().split()
    return {tuple(text[i : i + 5]) for i in range(max(1, len(text) - 4))} if text else set()


def jaccard(one, two):
    one, two = shingles(one), shingles(two)
    return len(one & two) / len(one | two) if one and two else 0.0


def test_signatures_estimate_weighted_similarity():
    shared, own = np.arange(300, dtype=np.uint64), np.arange(1000, 1100, dtype=np.uint64)
    elements = np.concatenate([shared, shared, own])
    weights = np.concatenate([np.full(300, 1.0), np.full(300, 2.5), np.full(100, 1.0)])
    signatures = dart_signatures(elements, weights, np.array([0, 300, 700, 700]), 2000)
    assert abs((signatures[0] == signatures[1]).mean() - 300 / 850) < 0.05
    assert not signatures[2].any() and signatures[:2].all()


def test_near_duplicates_equal_brute_force(spark):
    base = [words(seed, 120) for seed in range(12)]
    texts = [" ".join(text) for text in base]
    texts += [" ".join(edited(text, {7 * i})) for i, text in enumerate(base)]
    # A copy that is only similar enough to another copy, a weak copy, and a group around one text.
    texts += [" ".join(edited(base[0], {0, 30})), " ".join(edited(base[1], {5, 25, 45, 65, 85})), texts[3].upper(), texts[3]]
    texts += [" ".join(edited(base[5], {i, i + 40})) for i in range(1, 30)]
    # Two families unlike the text they were made from, but alike among themselves: one edited, one shortened.
    family = edited(base[7], {10, 30, 50, 70, 90})
    texts += [" ".join(edited(family, {i})) for i in range(0, 120, 7)] + [" ".join(base[8][:i]) for i in range(70, 119, 4)]
    rows = [(i, text, "x", i) for i, text in enumerate(texts)]
    odd = [(900, None, None, None), (901, "", "", 0), (902, " \n\t ", "", 0), (903, "two words", "", 0), (904, "Two  WORDS", "", 0), (None, texts[3], "", 0)]
    root = list(range(len(texts)))
    links = [(i, j) for i, one in enumerate(texts) for j in range(i) if jaccard(one, texts[j]) >= 0.8]
    while any(root[i] != root[j] for i, j in links):
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    want = {i: root[i] for i in range(len(texts))} | {900: 900, 901: 901, 902: 902, 903: 903, 904: 903, None: root[3]}
    got = near_duplicate_classes(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    assert {row["doc_id"]: row["class_id"] for row in got} == want
    assert all(row["kept"] == (row["doc_id"] == row["class_id"]) for row in got) and len(got) == len(rows) + len(odd)


def test_edited_copies_without_their_original_need_few_comparisons(spark, monkeypatch):
    base, pick, compared = words("lost original", 150), random.Random(5), []
    texts = [" ".join(edited(base, set(pick.sample(range(150), pick.randint(2, 6))))).replace("new", f"v{i}x") for i in range(400)]
    compare = near_duplicates.with_similarity

    def counted(pairs):
        compared.append(pairs.count())
        return compare(pairs)

    monkeypatch.setattr(near_duplicates, "with_similarity", counted)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row["doc_id"]: row["class_id"] for row in near_duplicate_classes(table).collect()}
    sets, root = [shingles(text) for text in texts], list(range(400))
    links = [(i, j) for i in range(400) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    while any(root[i] != root[j] for i, j in links):
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    assert got == dict(enumerate(root)) and 1 < len(set(root)) < 400
    assert sum(compared) < 20 * len(texts)


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3), (301, 300), (300, 301)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {300: 300, 301: 300}


def test_shared_passages_are_found_anywhere_and_cut(spark):
    passage = words("passage", 60)
    docs = [words(f"d{i}", 30 + 11 * i) for i in range(20)]
    placed = {i: docs[i][: 3 * i] + passage + docs[i][3 * i :] for i in range(0, 20, 2)}
    rows = [(i, " ".join(placed.get(i, text)), "x", i) for i, text in enumerate(docs)]
    twice = " ".join(passage[:5] + words("t", 50) + words("t", 50))
    odd = [(50, None, None, None), (51, "", "", 0), (52, " ".join(passage[:20]), "", 0), (53, twice, "", 0), (None, " ".join(passage), "", 0)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = shared_passages(table)
    spans = {row["doc_id"]: row for row in found.collect()}
    assert sorted(spans) == list(range(2, 20, 2))
    for i, span in spans.items():
        # Paragraphs that are nearly alike may reach two words beyond the passage.
        assert span["first_id"] == 0 and 3 * i - 2 <= span["first_word"] and span["last_word"] < 3 * i + 62
    cleaned = {row["doc_id"]: row["text"] for row in remove_passages(table, found).collect()}
    assert len(cleaned) == len(rows) + len(odd)
    for i, text, *_ in rows + odd:
        span = spans.get(i)
        kept = text if span is None else " ".join(text.split()[: span["first_word"]] + text.split()[span["last_word"] + 1 :])
        assert cleaned[i] == kept


def test_removing_passages_cuts_each_text_once(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b"), (3, "a b"), (4, None)], "doc_id long, text string")
    passages = spark.createDataFrame([(1, 1, 2), (2, 0, 1), (4, 0, 1)], "doc_id long, first_word long, last_word long")
    cut = remove_passages(docs, passages)
    assert {tuple(row) for row in cut.collect()} == {(1, "a d"), (3, "a b"), (4, None)}
    # Each evaluation takes a Python worker of its own in every task.
    assert cut._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_removing_passages_shuffles_the_texts_once(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b")], "doc_id long, text string").hint("merge")
    passages = spark.createDataFrame([(1, 1, 2)], "doc_id long, first_word long, last_word long")
    plan = remove_passages(docs, passages)._jdf.queryExecution().executedPlan().toString()
    # One exchange for the texts, and one for the passages.
    assert plan.count("Exchange hashpartitioning") == 2


def test_finding_passages_leaves_no_shuffle_files(spark):
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {path for path in map(str, tracker.getAllFiles().mkString("\n").split("\n")) if "/shuffle_" in path}
    before = shuffled()
    passage = " ".join(words("left", 60))
    docs = spark.createDataFrame([(i, f"{' '.join(words(f'g{i}', 30))} {passage}") for i in range(3)], "doc_id long, text string")
    found = shared_passages(docs)
    until = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not shuffled() - before
    assert {row["doc_id"] for row in found.collect()} == {1, 2}


def test_passages_are_found_beside_a_common_phrase(spark):
    # Of many phrases, the one that is the smallest of nearly every paragraph in both bands.
    text = words("phrases", 300_000)
    phrases, _ = shingle_hashes(*word_hashes([" ".join(text)]))
    at = int(np.maximum(*[mix(phrases ^ mix(np.full(1, band, np.uint64))) for band in range(2)]).argmin())
    phrase = text[at : at + 5]
    rows = [(i, " ".join(words(f"a{i}", 40) + phrase + words(f"b{i}", 40))) for i in range(3)]
    for i in range(20):
        passage = words(f"c{i}", 22) + phrase + words(f"d{i}", 22)
        rows += [(n, " ".join(words(f"e{n}", 30) + passage + words(f"f{n}", 30))) for n in (10 + i, 50 + i)]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["first_id"] for row in found} == {50 + i: 10 + i for i in range(20)}


@pytest.mark.parametrize("operator", [near_duplicate_classes, shared_passages])
def test_empty_tables_and_texts(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    assert operator(spark.createDataFrame([(1, None, None, None)], SCHEMA)).where("doc_id <> 1").count() == 0


def test_licenses_in_whole_texts_and_lines(spark):
    texts = {
        1: "Copyright (c) 2020 Some One\n\n" + TEXTS["MIT"].replace("free of charge", "FREE of charge"),
        2: "A story.\nLicenced under the Apache Licence; version 2.0!".replace("Licenced", "Licensed"),
        3: "released under the mit licence\nreleased under the MIT License.\nMore text",
        4: "This text mentions the MIT License in passing.",
        5: None,
        6: "",
    }
    docs = spark.createDataFrame([(i, text, "x", 0) for i, text in texts.items()], "doc_id long, text string, license string, n int")
    got = sorted(tuple(row) for row in find_licenses(docs, known_licenses(spark)).collect())
    assert got == [(1, "MIT", True), (2, "Apache-2.0", False), (3, "MIT", False)]


def test_whole_licenses_alone_and_inside_longer_texts(spark):
    known = license_texts()
    assert {license for license, _ in known} >= {"MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0"}
    lines = lambda text: text.split("\n")
    rows = []
    for i, (_, text) in enumerate(known):
        commented = "\n".join(f" * {line}" for line in lines(text))
        middle = [line for line in lines(text) if line.strip()]
        broken = "\n".join([*middle[:3], "an added line", *middle[3:]])
        rows += [(4 * i, text.upper().replace("\n", " \n\n")), (4 * i + 1, f"/* made up\n * (c) 2020 Some One\n{commented}\n */\nint x;"), (4 * i + 2, broken), (4 * i + 3, "\n".join(middle[:-1]))]
    got = {(row["doc_id"], row["license"]): row["whole_text"] for row in find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known_licenses(spark)).collect()}
    for i, (license, text) in enumerate(known):
        assert got[4 * i, license] and got[4 * i + 1, license] is False
        if (license, text) in TEXTS.items():
            assert (4 * i + 2, license) not in got and (4 * i + 3, license) not in got
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string"), known_licenses(spark)).count() == 0


def test_languages_of_held_out_texts(spark):
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "αβγδεζηθ"}
    make = lambda lang, seed: " ".join("".join(random.Random(f"{lang}{seed}{i}").choices(alphabets[lang], k=5)) for i in range(30))
    rows = [(lang, make(lang, seed)) for lang in alphabets for seed in range(40)]
    profiles = learn_languages(spark.createDataFrame([*rows, (None, "x"), ("dd", None), ("ee", "1 2")], "lang string, text string"))
    assert sorted(profiles) == sorted(alphabets)
    tests = [(lang, make(lang, seed)) for lang in alphabets for seed in range(100, 120)]
    odd = [(UNKNOWN, None), (UNKNOWN, ""), (UNKNOWN, "12 !? \n")]
    found = identify_languages(spark.createDataFrame(tests + odd, "score string, text string"), profiles).collect()
    assert len(found) == len(tests + odd) and all(0 <= row["score"] <= 1 for row in found)
    assert [row["lang_pred"] for row in found] == [lang for lang, _ in tests + odd]
    assert identify_languages(spark.createDataFrame([("a",)], "text string"), {}).first()["lang_pred"] == UNKNOWN
