"""Rankings equal a plain scoring of every document."""

import math
import random
import re
from collections import Counter

import pytest

from riskflow.llm import ranking
from riskflow.llm.ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k=10):
    counts = {i: Counter(terms(t)) for i, t in docs if i is not None}
    held = Counter(t for c in counts.values() for t in c)
    n, words = sum(map(bool, counts.values())), sum(sum(c.values()) for c in counts.values())
    out = set()
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 25 + (75 * sum(c.values()) * n) // max(words, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
            score = sum(weight(t) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("shard, block", [(8192, 128), (40, 4)])
def test_ranking_equals_scoring_every_document(spark, shard, block):
    # Made-up words, some in most texts; with small shards and blocks many are passed by.
    rng = random.Random(9)
    common, rare = ["the", "of", "Über", "it's"], [f"w{i}" for i in range(400)]
    make = lambda n: " ".join(rng.choice(common if rng.random() < 0.4 else rare) for _ in range(n))
    docs = [(i * 3, make(rng.choice([1, 5, 60, 300]))) for i in range(600)]
    docs += [(5000 + i, docs[7][1]) for i in range(15)] + [(6000, None), (6001, ""), (6002, "?!"), (None, make(9)), (6003, "the " * 70_000)]
    items = [(i, make(rng.randrange(1, 40))) for i in range(25)] + [(50, docs[7][1]), (51, None), (52, "unseen"), (53, "THE the\x00of")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id int, text string, score string")
    got = [(r.item_id, r["rank"], r.doc_id, r.score) for r in rank_documents(table, asked, shard=shard, block=block).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_ranking(docs, items)


def test_groups_of_queries_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(ranking, "QUERY_TERMS", 3)
    docs = [(1, "red green"), (2, "green blue blue"), (3, "grey")]
    items = [(f"q{i}", text) for i, text in enumerate(["red", "blue green", "grey red", "green"])]
    table, asked = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id string, text string")
    assert {tuple(r) for r in rank_documents(table, asked).collect()} == plain_ranking(docs, items)
    assert rank_documents(table.limit(0), asked).count() == rank_documents(table, asked.limit(0)).count() == 0
