"""Exact and edited benchmark items are found; documents without them are left alone."""

import random

import numpy as np
import pyarrow as pa

from riskflow.llm.leaks import align, find_leaks
from riskflow.llm.wordhash import split_words


def plain_alignment(a, b):
    rows, best = [[0] * (len(b) + 1)], 0
    for x in a:
        rows.append([0])
        for j, y in enumerate(b):
            rows[-1].append(max(0, rows[-2][j] + (2 if x == y else -1), rows[-2][j + 1] - 1, rows[-1][j] - 1))
        best = max(best, *rows[-1])
    return best / (2 * len(a))


def test_alignment_matches_the_plain_recursion():
    rng = np.random.default_rng(1)
    pairs = [(rng.integers(2, 6, rng.integers(1, 12)).astype(np.uint64), rng.integers(2, 6, rng.integers(1, 20)).astype(np.uint64)) for _ in range(200)]
    got = align([a for a, _ in pairs], [b for _, b in pairs])
    assert np.allclose(got, [plain_alignment(a.tolist(), b.tolist()) for a, b in pairs])


def test_finds_copies_and_edits_only(spark):
    # Made-up words and items.
    rng = random.Random(2)
    make = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n)]
    items = [make(30) for _ in range(12)]
    docs, expected = [], set()
    for i in range(150):
        words = make(rng.randrange(20, 300))
        if i % 3 == 0:
            item = list(items[i % 12])
            if i % 2:
                for at in rng.sample(range(30), 5):
                    item[at] = "edited"
                del item[7]
            words[9:9] = [w.upper() + "," for w in item]
            expected.add((i, i % 12))
        docs.append((i, " ".join(words)))
    docs += [(200, None), (201, ""), (None, " ".join(items[0]))]
    tests = [(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "two words")]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    tests = spark.createDataFrame(tests, "item_id bigint, text string")
    got = find_leaks(docs, tests).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected
    assert all(r.similarity == 1 for r in got if r.doc_id % 2 == 0)
    assert find_leaks(docs.limit(0), tests).count() == find_leaks(docs, tests.limit(0)).count() == 0


def test_finds_an_edited_copy_beside_exact_ones(spark):
    # Made-up words; every fourth word of the copy's first 31 is changed on purpose.
    item = [f"w{i}" for i in range(38)]
    edited = ["changed" if i in range(2, 31, 4) else w for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item)), (3, " ".join(edited))], "doc_id bigint, text string")
    tests = spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    got = {r.doc_id: r.similarity for r in find_leaks(docs, tests).collect()}
    assert set(got) == {1, 2, 3} and got[1] == got[2] == 1 and 0.5 < got[3] < 0.8


def test_finds_long_items_and_items_between_others(spark):
    # Made-up words: item 1 stands in pieces, each after a piece of item 2.
    name = lambda letter, k, n: [f"{letter}{k}x{i}" for i in range(n)]
    mixed = [w for k in range(5) for w in name("b", k, 3) + name("a", k, 5)]
    long = [f"w{i}" for i in range(2500)]
    items = [[w for k in range(5) for w in name("a", k, 5)], [w for k in range(5) for w in name("b", k, 3)], long]
    docs = [(1, " ".join(mixed)), (2, " ".join(["before"] * 50 + long + ["after"] * 50))]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(docs, 2), "doc_id bigint, text string")
    tests = spark.createDataFrame([(i + 1, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id): r.similarity for r in find_leaks(docs, tests).collect()} == {(1, 1): 0.76, (2, 3): 1}


def test_common_phrases_are_no_seeds_but_copied_leaks_are_found(spark):
    # Made-up words: every item and document holds one phrase; one leak, edited on
    # purpose, stands in many copies of a document.
    rng = random.Random(4)
    make = lambda n: ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]
    phrase = "which of the following is true".split()
    items = [make(8) + phrase + make(12) for _ in range(60)]
    edited = [w if i % 5 else "changed" for i, w in enumerate(items[3])]
    leaky = " ".join(make(30) + edited + make(30))
    docs = [(i, " ".join(make(20) + phrase + make(20))) for i in range(400)] + [(1000 + i, leaky) for i in range(300)]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    tests = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, tests).collect()} == {(1000 + i, 3) for i in range(300)}


def test_finds_what_comparing_all_pairs_finds(spark):
    # Made-up words from a small stock, so that many texts share a few.
    rng = random.Random(5)
    make = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    items = [make(rng.randrange(12, 50)) for _ in range(40)]
    docs = []
    for i in range(120):
        words, item = make(rng.randrange(0, 80)), list(rng.choice(items))
        for at in rng.sample(range(len(item)), rng.randrange(len(item) // 4)):
            item[at] = rng.choice(["other", *make(1)])
        docs.append(words[:20] + item + words[20:] if i % 2 else words)
    tables = [spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], f"{name} bigint, text string") for name, rows in (("doc_id", docs), ("item_id", items))]
    keys = lambda words: split_words(pa.array([" ".join(words)]), lower=True, plain=True).key
    shares = {(d, i): align([keys(item)], [keys(doc)])[0] for d, doc in enumerate(docs) if doc for i, item in enumerate(items)}
    assert {(r.doc_id, r.item_id) for r in find_leaks(*tables).collect()} == {pair for pair, share in shares.items() if share >= 0.5}
