"""Links and classes against a comparison of all pairs."""

import random

from riskflow.llm.components import components
from riskflow.llm.jaccard import near_duplicates


def brute_force(rows, n, threshold):
    sets = {}
    for i, text in rows:
        w = (text or "").split()
        sets[i] = {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    links = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])} for i in sets}
    out = {}
    for i in sorted(sets):
        if i not in out:
            todo, out[i] = [i], i
            while todo:
                for j in links[todo.pop()]:
                    if j not in out:
                        out[j] = i
                        todo.append(j)
    return {i: (out[i], len(links[i])) for i in sets}


def test_matches_all_pairs(spark):
    # Made-up words: copies, edited copies, one large edited group, a shared passage.
    rng = random.Random(4)
    make = lambda n: [rng.choice("abcdefghij") + str(rng.randrange(40)) for _ in range(n)]
    passage, base, texts = make(60), make(120), []
    for i in range(150):
        words = make(rng.randrange(1, 200))
        texts.append(words + passage if i % 2 else words)
        for _ in range(i % 4):
            copy = list(words)
            for at in rng.sample(range(len(copy)), len(copy) // 60):
                copy[at] = "edit"
            texts.append(copy)
    for _ in range(600):
        texts.append(base[: rng.randrange(100, 121)] + make(rng.randrange(3)))
    rows = [(i * 7, " ".join(w)) for i, w in enumerate(texts)] + [(1, None), (2, ""), (3, "  "), (4, "one two"), (5, "one two")]
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == brute_force(rows, 5, 0.8)


def test_components_of_a_long_chain_and_an_empty_graph(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, 400), (400, 450)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(1, 101)}, 450: 400, 500: 400}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []
