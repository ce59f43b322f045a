"""Tokens, languages, likelihoods and neighbours on small made-up rows."""

import math
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from riskflow.llm.hidden_markov import MarkovModel, log_likelihood, score_texts
from riskflow.llm.languages import codewords, fit_languages, identify_languages
from riskflow.llm.neighbours import nearest_neighbours, own_pairs, probed
from riskflow.llm.pieces import Normalizer, decode_pieces, encode_pieces, normalize
from riskflow.llm.wordhash import mix

ODD = [(1, None), (2, ""), (3, " "), (4, "a  b\n\tc "), (5, "é日本 ▁x\U0001f600"), (6, "word " * 5000), (6, "word")]


def test_pieces_match_the_library_and_tile_the_text(spark):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    library = SentencePieceProcessor(model_proto=model)
    df = spark.createDataFrame(ODD, "doc_id bigint, text string")
    for r in decode_pieces(encode_pieces(df, model), model).collect():
        text = r.text or ""
        assert r.ids == library.encode(text, add_eos=True) and r.decoded == library.decode(r.ids)
        assert r.piece_start[1:] == r.piece_end[:-1] and r.piece_end[-1] == len(text.encode())
    assert encode_pieces(df.limit(0), model).count() == 0


def test_encoded_corpus_keeps_the_place_of_each_piece(spark):
    df = spark.createDataFrame([(1, "en", "web", "two words")], "doc_id bigint, lang string, source string, text string")
    row = corpus_pipeline.encode(spark, df, "").first()
    assert len(row.piece_start) == len(row.piece_end) == row.n_tokens and row.piece_end[-1] == len("two words")


def test_normalisation_takes_the_longest_prefix_and_keeps_places():
    rules = Normalizer({"a": "x", "ab": "yé", "c": ""}, dummy_prefix=False, trim_spaces=False)
    text, origin = normalize("zabac d", rules, rules.pattern)
    assert text == "zyéx▁d"
    assert origin.tolist() == [0, 1, 1, 1, 3, 5, 5, 5, 6, 7]


def test_languages_and_texts_without_letters(spark):
    rng = random.Random(1)
    words = {"aa": "lorem ipsum dolor".split(), "bb": "zwei drei vier".split(), "cc": "один два три".split()}
    rows = [(i, " ".join(rng.choices(words[k], k=9)), k) for i, k in enumerate(list(words) * 20)]
    df = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 !", None), (92, "", "bb")], "doc_id bigint, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(df, fit_languages(df)).collect()}
    assert all(got[i].lang_pred == k and 0 <= got[i].score <= 1 for i, _, k in rows)
    assert [got[i].lang_pred for i in (90, 91, 92)] == ["und"] * 3
    untrained = identify_languages(df, fit_languages(df.limit(0)))
    assert {r.lang_pred for r in untrained.collect()} == {"und"}


def test_languages_equal_a_plain_decoder(spark):
    # Made-up texts, some very short; each is decoded alone, from its own trigrams.
    rng = random.Random(3)
    words = {k: ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 6))) for _ in range(30)] for k, letters in zip("abcde", ["abcd", "cdef", "efgé", "opqr", "qrst"])}
    rows = [(i, rng.choice(["", " ", "- "]) + " ".join(rng.choices(words[k], k=rng.choice([1, 2, 9]))) + rng.choice(["", ".", "?! "]), k) for i, k in enumerate("abcde" * 60)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_languages(df)
    expected = {}
    for i, text, _ in rows:
        plain = regex.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())
        signs = b" " + plain.lstrip() + b" "
        grams = np.array([signs[j] << 16 | signs[j + 1] << 8 | signs[j + 2] for j in range(len(signs) - 2)], np.uint64)
        cells = (mix(grams) & np.uint64(model.weights.shape[1] - 1)).astype(int)
        margin = model.weights[:, cells].mean(axis=1, dtype=float)
        loss = np.log1p(np.exp(-20 * margin * model.codes)).sum(axis=1)
        expected[i] = (model.languages[loss.argmin()], pytest.approx(1 / np.exp(loss.min() - loss).sum()))
    for parts in (1, 7, 150):
        got = identify_languages(df.repartition(parts), model).collect()
        assert {r.doc_id: (r.lang_pred, r.score) for r in got} == expected


def test_codewords_stay_apart():
    for count in (2, 4, 60, 500):
        codes = codewords(count)
        assert min((codes[i] != codes[j]).sum() for i in range(count) for j in range(i)) >= 3


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(2)
    share = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    model = MarkovModel(share(rng.random(2), 0), share(rng.random((2, 2)), 1), share(rng.random((3, 2)), 0))
    codes = np.array([0, 2, 1, 1])
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        chance = model.start[path[0]] * model.emit[codes[0], path[0]]
        for t in range(1, 4):
            chance *= model.move[path[t - 1], path[t]] * model.emit[codes[t], path[t]]
        total += chance
    got = log_likelihood(model, np.append(codes, 0), np.array([0, 4, 5]))
    assert got[0] == pytest.approx(math.log10(total)) and got[1] == pytest.approx(math.log10(model.start @ model.emit[0]))


def test_unigram_scores_of_odd_texts(spark):
    df = spark.createDataFrame(ODD, "doc_id bigint, text string")
    got = score_texts(df, F.col("doc_id") > 3, head_words=3).collect()
    train = [w for i, t in ODD if i > 3 for w in [*t.encode().lower().split(), None]]
    for r in got:
        assert r.train_tokens == len(train) and r.score < 0
    empty = next(r for r in got if r.doc_id == 1)
    assert (empty.n_tokens, empty.n_known) == (1, 1)
    assert empty.base_score == pytest.approx(math.log10((train.count(None) + 1) / (len(train) + len(set(train)) + 1)))
    assert len(score_texts(df, F.lit(False)).collect()) == len(ODD)


def test_neighbours_match_brute_force_and_skip_unusable_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 8))
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (400, [0.0] * 8), (500, [None] * 8), (600, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    # Every row asks: vectors and queries of a bucket each fill several blocks.
    got = {}
    for r in nearest_neighbours(df, F.lit(True), block_rows=40).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    expected = {}
    for q in range(300):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        expected[q] = [int(i) for i in np.lexsort((np.arange(300), distance)) if i != q][:10]
    assert got == expected


def test_recall_and_work_in_a_large_table(spark):
    # Random directions have no close neighbours, so they are the hardest to find.
    vectors = np.random.default_rng(4).normal(size=(50_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = pa.table([np.arange(len(vectors)), pa.FixedSizeListArray.from_arrays(vectors.ravel(), 64).cast(pa.list_(pa.float64()))], ["vec_id", "embedding"])
    got = {}
    for r in nearest_neighbours(spark.createDataFrame(table), F.col("vec_id") % 1000 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    distance = 2 - 2 * vectors[::1000] @ vectors.T
    nearest = {q * 1000: set(np.argsort(d)[1:11].tolist()) for q, d in enumerate(distance)}
    assert all(len(found) == 10 for found in got.values())
    assert np.mean([len(got[q] & near) / 10 for q, near in nearest.items()]) >= 0.9
    met = np.zeros((20, 5000), bool)
    for t in range(20):
        for row, pairs in enumerate(probed(vectors[-20:], t, 64)):
            met[row] |= np.isin(own_pairs(vectors[:5000], t), pairs)
    assert met.mean() < 0.11


def test_queries_far_from_all_vectors_find_the_nearest(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1, 64)) * np.array([[1.0]] + [[-1.0]] * 100)
    vectors[1:] += rng.normal(size=(100, 64)) / 100
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got = nearest_neighbours(df, F.col("vec_id") == 0, block_rows=40).orderBy("rank").collect()
    distance = np.sqrt(((vectors[1:] - vectors[0]) ** 2).sum(axis=1))
    assert [r.vec_id for r in got] == (np.argsort(distance)[:10] + 1).tolist()
