"""The clause grammar, and a model learnt from made-up labels."""

import random

import numpy as np
import pyarrow as pa

from riskflow.llm.toxicity import STEM_BYTES, clause_scores, fit_toxicity, score_toxicity
from riskflow.llm.wordhash import span_keys, split_words


def stem(text):
    words = split_words(pa.array([text]))
    assert len(text) in STEM_BYTES
    return span_keys(words.sums, words.start, words.end) ^ np.uint64(len(text))


def test_context_of_an_insult_changes_its_clause():
    # Made-up sentences; "blarg" is the only known insult.
    texts = ["What a blargish day", "You are a blarg", "You are not a blarg", "He said you are a blarg", "I will hurt you", "It may hurt", "", None, "Fine. A blarg! Blarg?"]
    total, most, matched = clause_scores(pa.array(texts), stem("blarg"), np.array([2.0]))
    assert total[1] > total[0] > total[2] > 0 and total[1] > total[3] > 0
    assert total[4] > 0 and total[5] == total[6] == total[7] == 0
    assert matched.tolist() == [1, 1, 1, 1, 1, 0, 0, 0, 2] and most[8] == total[8] / 2


def test_learns_hidden_stems_and_keeps_clean_texts(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows, labels = [], []
    for i in range(600):
        words = [word() for _ in range(60)]
        if i % 4 == 0:
            words[7::20] = ["zorg" + word()[:2] for _ in words[7::20]]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0) if i < 400 else None))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    got = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in got if r.doc_id < 900)
    assert all(r.predicted == 0 and 0 <= r.score <= 1 for r in got if r.doc_id >= 900)
    none = fit_toxicity(docs, labels.where("toxic = 9"))
    assert score_toxicity(docs, none).where("predicted = 1").count() == 0
