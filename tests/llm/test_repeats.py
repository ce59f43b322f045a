"""Repeated passages against a brute-force scan of all windows."""

import random
import re

from riskflow.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        out[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


def test_matches_brute_force_on_copies_and_shared_passages(spark):
    # Made-up words; passages are planted on purpose.
    rng = random.Random(5)
    make = lambda n: [rng.choice("ab cd ef gh é日 ij kl. mn".split()) + str(rng.randrange(9)) for _ in range(n)]
    common, rows = make(30), []
    for i in range(120):
        words = make(rng.randrange(0, 90))
        if i % 3 == 0:
            at = rng.randrange(len(words) + 1)
            words[at:at] = common[: rng.randrange(15, 31)]
        if i % 10 == 0:
            words = words + words[-25:] + ["x y"]
        rows.append((i * 7 % 120, rng.choice([" ", "\n", "\x0b \t"]).join(words)))
    rows += [(200, rows[5][1]), (201, rows[5][1]), (202, None), (203, ""), (204, "same " * 3000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    for length, seed, bits in ((20, 6, 20), (8, 3, 6)):
        got = {r.doc_id: (r.n_words, r.n_removed, " ".join(WORD.findall(r.text or ""))) for r in remove_repeats(df, length=length, seed=seed, filter_bits=bits).collect()}
        assert got == brute_force(rows, length)


def test_partitions_with_one_short_text(spark):
    rows = [(i, " ".join(f"w{j}" for j in range(i))) for i in range(21)] + [(21, " ".join(f"w{j}" for j in range(20)))]
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.n_removed) for r in remove_repeats(df).collect()}
    assert got == {i: (i, 0) for i in range(21)} | {21: (20, 20)}


def test_keeps_other_columns_and_takes_an_empty_table(spark):
    df = spark.createDataFrame([(1, "a b", "old", None), (None, "a b", "x", 3)], "doc_id bigint, text string, n_words string, k int")
    got = remove_repeats(df, length=2, seed=1)
    assert got.columns == ["doc_id", "text", "k", "n_words", "n_removed"]
    assert sorted((r.n_words, r.n_removed, r.text) for r in got.collect()) == [(2, 0, "a b"), (2, 2, "")]
    assert remove_repeats(df.limit(0)).collect() == []
