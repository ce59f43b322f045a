"""Text likelihood under a hidden Markov model of words, and under a unigram model.

Tokens are words (A-Z folded) and one end for each text.  A word is drawn in
two steps: the hidden state emits a symbol, and the symbol emits the word.  The
most frequent words are symbols of their own; all others share a symbol with
the words that end in the same way, which emits them by their counts.

Word counts, and the expected counts of every Baum-Welch step, are taken over
all training texts: each partition adds up its own and one aggregation joins
them.  For training, long texts are cut into stretches; scores come from the
scaled forward recursion over each whole text.

Only the frequent words' counts (at most ``head_words``) go to every task.
Other words are joined to their counts by key; none of them is frequent, so the
join has no hot key.

Defined results: a null text is empty and holds just its end.  Rows with the
same id are scored each by itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from riskflow.llm.stored import stored
from riskflow.llm.wordhash import Words, as_long, slices, split_words

END = np.uint64(0x0E4D0E4D0E4D0E4D)
ENDINGS = 64


class Vocabulary(NamedTuple):
    """What every task knows of the training words."""

    tokens: int  # training tokens
    words: int  # distinct training tokens
    keys: np.ndarray  # frequent words, ascending
    counts: np.ndarray  # their counts
    symbols: np.ndarray  # their symbols, or -1 if they share one
    own: int  # number of words with their own symbol
    spread: np.ndarray  # for each ending, log10 of its tokens, words and one unseen word


class MarkovModel(NamedTuple):
    start: np.ndarray  # states
    move: np.ndarray  # states x states
    emit: np.ndarray  # symbols x states


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and endings of all tokens, each text's end included, and the texts' first tokens."""
    at = words.first[1:]
    last, before = words.end - 1, np.maximum(words.end - 2, words.start)
    ending = (words.data[last].astype(np.int64) * 7 + words.data[before]) % ENDINGS
    return np.insert(words.key, at, END), np.insert(ending, at, 0), words.first + np.arange(len(words.first))


def count_words(texts: DataFrame) -> DataFrame:
    """``key``, ``ending`` and ``n`` of every distinct token in column ``text``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, endings, _ = _tokens(split_words(batch.column("text"), lower=True))
            found, index, n = np.unique(keys, return_index=True, return_counts=True)
            yield pa.record_batch([as_long(found), pa.array(endings[index].astype(np.int32)), pa.array(n)], ["key", "ending", "n"])

    found = texts.select("text").mapInArrow(count, "key bigint, ending int, n bigint")
    return found.groupBy("key").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def read_vocabulary(counts: DataFrame, head_words: int, own_symbols: int) -> tuple[Vocabulary, int]:
    """The vocabulary, and the count from which on words are in it."""
    size = F.floor(F.log2("n") * 16).cast("int")
    tiers = counts.groupBy(size.alias("tier")).agg(F.count("*").alias("words"), F.sum("n").alias("tokens"), F.min("n").alias("least")).collect()
    held, least = 0, (1 << 63) - 1
    for tier in sorted(tiers, key=lambda r: -r.tier):
        held += tier.words
        if held > head_words:
            break
        least = tier.least
    head = counts.where(F.col("n") >= least).toArrow().sort_by([("n", "descending"), ("key", "ascending")])
    keys, n, endings = (head[c].to_numpy() for c in ("key", "n", "ending"))
    keys = keys.view(np.uint64)
    own = min(own_symbols, len(keys))
    symbols = np.where(np.arange(len(keys)) < own, np.arange(len(keys)), -1)
    spread = np.ones(ENDINGS)
    for row in counts.groupBy("ending").agg((F.sum("n") + F.count("*")).alias("n")).collect():
        spread[row.ending] += row.n
    np.subtract.at(spread, endings[:own], n[:own] + 1)
    order = np.argsort(keys)
    totals = sum(t.tokens for t in tiers), sum(t.words for t in tiers)
    return Vocabulary(*totals, keys[order], n[order], symbols[order], own, np.log10(spread)), least


SEQUENCES = "n_tokens bigint, head_known bigint, head_log double, own_log double, spread_log double, symbols binary, rest array<bigint>"


def read_sequences(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Symbols of each text, what its frequent words add to the scores, and the
    keys of the rest, in place of column ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in docs.columns if c != "text"]
    names = [*kept, *(c.split()[0] for c in SEQUENCES.split(", "))]
    schema = StructType([*docs.select(*kept).schema, *StructType.fromDDL(SEQUENCES)])

    def sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches, "text"):
            keys, endings, first = _tokens(split_words(batch.column("text"), lower=True))
            distinct, which = np.unique(keys, return_inverse=True)
            place = np.minimum(np.searchsorted(known.keys, distinct), max(0, len(known.keys) - 1))
            hit = known.keys[place] == distinct if len(known.keys) else np.zeros(len(distinct), bool)
            logs = np.where(hit, np.log10(known.counts[place] + 1.0), 0.0)[which] if len(known.keys) else np.zeros(len(keys))
            symbols = np.where(hit, known.symbols[place], -1)[which] if len(known.keys) else np.full(len(keys), -1)
            hit, own = hit[which], symbols >= 0
            total = lambda values: np.add.reduceat(values, first[:-1])
            rest = np.flatnonzero(~hit)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rest, first).astype(np.int32)), as_long(keys[rest]))
            codes = np.where(own, symbols, known.own + endings).astype(np.uint16)
            yield pa.record_batch(
                [
                    *(batch.column(c) for c in kept),
                    pa.array(np.diff(first)),
                    pa.array(total(hit.astype(np.int64))),
                    pa.array(total(logs)),
                    pa.array(total(np.where(own, logs, 0.0))),
                    pa.array(total(np.where(own, 0.0, known.spread[endings]))),
                    pa.array([codes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()),
                    lists,
                ],
                names,
            )

    return docs.mapInArrow(sequences, schema)


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All symbols of a column of sequences, and where each sequence begins."""
    texts = column.to_pylist()
    first = np.concatenate([[0], np.cumsum([len(t) // 2 for t in texts])]).astype(np.int64)
    return np.frombuffer(b"".join(texts), np.uint16).astype(np.int64), first


def log_likelihood(model: MarkovModel, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 probability of each whole sequence, by the scaled forward recursion."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    total = np.zeros(len(order))
    state = np.broadcast_to(model.start, (len(order), len(model.start)))
    for t in range(int(length[0]) if len(length) else 0):
        live = int(np.searchsorted(-length, -t, "left"))
        state = state[:live] * model.emit[codes[begin[:live] + t]]
        scale = state.sum(axis=1)
        total[:live] += np.log10(scale)
        state = (state / scale[:, None]) @ model.move
    out = np.empty(len(order))
    out[order] = total
    return out


def expected_counts(model: MarkovModel, codes: np.ndarray, first: np.ndarray, stretch: int) -> np.ndarray:
    """Expected starts, moves and emissions over all sequences, one below the other.

    Sequences are cut into stretches, so that all can advance together.
    """
    states = len(model.start)
    begin = np.concatenate([np.arange(a, b, stretch) for a, b in zip(first[:-1], first[1:])])
    length = np.minimum(stretch, first[1:][np.searchsorted(first, begin, "right") - 1] - begin)
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    live = np.searchsorted(-length, -np.arange(length[0]), "left")
    ahead, scales, emits = [], [], []
    state = np.broadcast_to(model.start, (len(begin), states))
    for t, n in enumerate(live):
        emits.append(model.emit[codes[begin[:n] + t]])
        state = state[:n] * emits[t]
        scales.append(state.sum(axis=1, keepdims=True))
        ahead.append(state / scales[t])
        state = ahead[t] @ model.move
    moves, emitted = np.zeros((states, states)), np.zeros((len(model.emit), states))
    back = np.ones((live[-1], states))
    for t in range(len(live) - 1, -1, -1):
        share = ahead[t] * back
        at = codes[begin[: live[t]] + t]
        for s in range(states):
            emitted[:, s] += np.bincount(at, share[:, s], len(emitted))
        if t:
            later = emits[t] * back / scales[t]
            moves += ahead[t - 1][: live[t]].T @ later
            back = np.ones((live[t - 1], states))
            back[: live[t]] = later @ model.move.T
    return np.concatenate([share.sum(axis=0)[None], moves * model.move, emitted])


def train_markov(sequences: DataFrame, symbols: int, states: int = 8, steps: int = 4, stretch: int = 64, seed: int = 3) -> MarkovModel:
    """Baum-Welch over all ``sequences``; each step is one pass and one aggregation."""
    rng = np.random.default_rng(seed)
    share = lambda counts, axis: counts / counts.sum(axis=axis, keepdims=True)
    move = share(np.eye(states) * states * 4 + 1, 1)
    model = MarkovModel(np.full(states, 1 / states), move, share(rng.uniform(0.5, 1.5, (symbols, states)), 0))
    context = sequences.sparkSession.sparkContext
    for _ in range(steps):
        shared = context.broadcast(model)

        def expect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((1 + states + symbols, states))
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    codes, first = _codes(batch.column("symbols").slice(at, 1000))
                    total += expected_counts(shared.value, codes, first, stretch)
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "n"])

        # The table has as many rows as the model has numbers.
        table = sequences.select("symbols").mapInArrow(expect, "cell bigint, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros((1 + states + symbols, states))
        total.ravel()[table["cell"].to_numpy()] = table["n"].to_numpy()
        total += 1e-2
        model = MarkovModel(share(total[0], 0), share(total[1 : 1 + states], 1), share(total[1 + states :], 0))
    return model


def score_sequences(sequences: DataFrame, model: MarkovModel) -> DataFrame:
    """Add ``chain``, the log10 probability of each row's symbols, in place of them."""
    shared = sequences.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in sequences.columns if c != "symbols"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chain = log_likelihood(shared.value, *_codes(batch.column("symbols")))
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(chain)], [*kept, "chain"])

    return sequences.mapInArrow(score, StructType([*sequences.select(*kept).schema, StructField("chain", DoubleType())]))


def score_texts(
    docs: DataFrame,
    training: Column,
    text_col: str = "text",
    states: int = 8,
    steps: int = 4,
    head_words: int = 1 << 19,
    own_symbols: int = 1000,
) -> DataFrame:
    """Score every row by models learnt from the rows where ``training`` is true.

    Adds ``n_tokens``, ``n_known`` (tokens that training texts hold),
    ``train_tokens``, ``base_score`` (log10 probability under add-one unigram
    counts) and ``score`` (under the hidden Markov model); drops the text.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c not in (*added, text_col)]
    counts = stored(count_words(docs.where(training).select(F.col(text_col).alias("text"))), "word-counts")
    vocabulary, least = read_vocabulary(counts, head_words, own_symbols)
    marked = docs.select(
        F.struct(*kept).alias("kept"),
        F.coalesce(training, F.lit(False)).alias("training"),
        F.col(text_col).alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    sequences = stored(read_sequences(marked, vocabulary), "word-sequences")
    model = train_markov(sequences.where("training"), vocabulary.own + ENDINGS, states, steps)
    rare = (
        sequences.select("row", F.explode("rest").alias("key"))
        .join(counts.where(F.col("n") < least), "key")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("n") + 1.0)).alias("rare_log"), F.count("*").alias("rare_known"))
    )
    logs = F.col("head_log") + F.coalesce("rare_log", F.lit(0.0))
    base = float(np.log10(vocabulary.tokens + vocabulary.words + 1))
    return (
        score_sequences(sequences.drop("training", "rest"), model)
        .join(rare, "row", "left")
        .select(
            "kept.*",
            "n_tokens",
            (F.col("head_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
            (logs - F.col("n_tokens") * F.lit(base)).alias("base_score"),
            (F.col("chain") + logs - F.col("own_log") - F.col("spread_log")).alias("score"),
        )
    )
