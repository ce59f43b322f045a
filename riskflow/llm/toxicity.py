"""Toxicity scores from a weighted finite-state grammar of clauses.

Words are first tagged as insult, threat, target, negation or reported speech.
The insults are word stems learnt from labelled texts, each with a weight; the
other classes are short lists.  Four transducers, composed into one, then read
the tags of each clause: an insult counts more once a target is named, less
after a negation and less as reported speech, and a threat counts only with a
target.  A text's score comes from its clauses' scores, not from single words,
through a logistic curve fitted on labelled texts that the stems did not see.

Defined results: a null or empty text has no clauses and gets the score of a
text without matches.  With labels of one kind only, every score is 0 or 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.llm.wordhash import Words, first_seen, ngram_keys, slices, span_keys, split_words

INSULT, THREAT, TARGET, NEGATION, REPORT = range(5)
STEM_BYTES = range(3, 10)
_BREAK = np.zeros(256, bool)
_BREAK[list(b".!?;:\n")] = True

# Tag words in the four languages of the corpus: English, German, French, Spanish.
TAG_WORDS = {
    THREAT: "kill hurt destroy crush burn töten umbringen vernichten tuer frapper détruire matar golpear destruir",
    TARGET: "you your they them he she dich dir euch ihr toi vous ils elles tu usted ustedes ellos",
    NEGATION: "not never no isn't nicht nie kein keine ne pas jamais nunca jamás",
    REPORT: "said says wrote quoted called sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}


class Transducer(NamedTuple):
    """For each state and tag: the next state, and the factor for the tag's weight."""

    step: np.ndarray
    factor: np.ndarray


def _machine(moves: dict[int, int], factors: dict[tuple[int, int], float], back: tuple[int, ...] = ()) -> Transducer:
    """Two states; ``moves`` names the tags that enter one, ``back`` those that leave state 1."""
    step, factor = np.array([[0] * 5, [1] * 5]), np.ones((2, 5))
    for tag, state in moves.items():
        step[:, tag] = state
    for tag in back:
        step[1, tag] = 0
    for at, value in factors.items():
        factor[at] = value
    return Transducer(step, factor)


def compose(*machines: Transducer) -> Transducer:
    """One transducer that runs all at once; factors multiply."""
    states = list(product(*(range(len(m.step)) for m in machines)))
    place = {state: i for i, state in enumerate(states)}
    step = [[place[tuple(int(m.step[s, tag]) for m, s in zip(machines, state))] for tag in range(5)] for state in states]
    factor = [[np.prod([m.factor[s, tag] for m, s in zip(machines, state)]) for tag in range(5)] for state in states]
    return Transducer(np.array(step), np.array(factor))


GRAMMAR = compose(
    _machine({TARGET: 1}, {(1, INSULT): 1.5}),
    _machine({NEGATION: 1}, {(1, INSULT): 0.4, (1, TARGET): 0.4}, back=(INSULT,)),
    _machine({REPORT: 1}, {(1, INSULT): 0.5, (1, TARGET): 0.5}),
    # The threat's weight is paid when its target follows.
    _machine({THREAT: 1}, {(0, TARGET): 0.0, (0, THREAT): 0.0, (1, THREAT): 0.0}, back=(TARGET,)),
)


class ToxicityModel(NamedTuple):
    stems: np.ndarray  # keys of insult stems, ascending
    weights: np.ndarray  # their weights
    curve: np.ndarray  # logistic curve over a text's clause scores


def _stem_keys(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of at least ``size`` bytes, and the keys of their first ``size`` bytes."""
    at = np.flatnonzero(words.end - words.start >= size)
    return at, span_keys(words.sums, words.start[at], words.start[at] + size) ^ np.uint64(size)


def _lookup(table: np.ndarray, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(keys))
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[place] == keys, values[place], 0.0)


def _tag_table() -> tuple[np.ndarray, np.ndarray]:
    texts = pa.array([w for text in TAG_WORDS.values() for w in text.split()])
    tags = np.array([tag + 1.0 for tag, text in TAG_WORDS.items() for _ in text.split()])
    keys = split_words(texts, lower=True).key
    order = np.argsort(keys)
    return keys[order], tags[order]


_TAG_KEYS, _TAGS = _tag_table()


def clause_scores(texts: pa.Array, stems: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum and maximum of each text's clause scores, and how many clauses matched."""
    words = split_words(texts, lower=True, plain=True)
    weight = np.zeros(len(words.key))
    for size in STEM_BYTES:
        at, keys = _stem_keys(words, size)
        np.maximum.at(weight, at, _lookup(stems, weights, keys))
    tag = np.where(weight > 0, INSULT, _lookup(_TAG_KEYS, _TAGS, words.key).astype(int) - 1)
    breaks = np.concatenate([[0], np.cumsum(_BREAK[words.data])])
    new = np.diff(words.row, prepend=-1) != 0
    new[1:] |= breaks[words.start[1:]] > breaks[words.end[:-1]]
    clause = np.cumsum(new) - 1
    total, most, matched = np.zeros(len(texts)), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    # Only clauses with an insult or a threat can score.
    open_clause = np.zeros(len(new) + 1, bool)
    open_clause[clause[(tag == INSULT) | (tag == THREAT)]] = True
    at = np.flatnonzero((tag >= 0) & open_clause[clause])
    last, state, score = -1, 0, 0.0
    for c, row, t, w in zip(clause[at].tolist(), words.row[at].tolist(), tag[at].tolist(), weight[at].tolist()):
        if c != last:
            last, state, score = c, 0, 0.0
        gain = GRAMMAR.factor[state, t] * (w if t == INSULT else 2.0 if t == TARGET else 0.0)
        state = GRAMMAR.step[state, t]
        if gain:
            matched[row] += score == 0
            score += gain
            total[row] += gain
            most[row] = max(most[row], score)
    return total, most, matched


def distinct_texts(texts: pa.Array) -> np.ndarray:
    """Places of texts that are no copies or near copies of an earlier one.

    Copies share the smallest or the largest hash of their five-word runs.  A
    copied text would otherwise count its words as evidence again and again.
    """
    ends, at = [], 0
    for batch in slices([pa.record_batch([texts], ["text"])], "text"):
        words = split_words(batch.column("text"), lower=True, plain=True)
        keys, valid = ngram_keys(words, 5)
        rows, keys = words.row[: len(keys)][valid], keys[valid]
        rows, first = np.unique(rows, return_index=True)
        if len(first):
            ends.append((rows + at, np.minimum.reduceat(keys, first), np.maximum.reduceat(keys, first)))
        at += batch.num_rows
    if not ends:
        return np.arange(len(texts))
    rows, least, most = (np.concatenate(c) for c in zip(*ends))
    fresh = np.ones(len(texts), bool)
    for keys in (least, most):
        fresh[np.delete(rows, np.unique(keys, return_index=True)[1])] = False
    return np.flatnonzero(fresh)


def learn_stems(texts: pa.Array, toxic: np.ndarray, chance: float = 0.3, least_odds: float = 3.5) -> tuple[np.ndarray, np.ndarray]:
    """Stems that toxic texts hold far more often than others, with log-odds weights.

    A stem's gain in log-likelihood over chance must be so large that about
    ``chance`` stems reach it by accident among all candidates; ``least_odds``
    is the smallest weight of a stem.
    """
    positives, negatives = int(toxic.sum()), int((~toxic).sum())

    def stems(kind: bool) -> Iterator[np.ndarray]:
        for batch in slices([pa.record_batch([texts.filter(pa.array(toxic == kind))], ["text"])], "text"):
            words = split_words(batch.column("text"), lower=True, plain=True)
            for size in STEM_BYTES:
                at, keys = _stem_keys(words, size)
                yield keys[first_seen(words.row[at], keys)]

    candidates, inside = np.unique(np.concatenate([np.zeros(0, np.uint64), *stems(True)]), return_counts=True)
    candidates, inside = candidates[inside >= 3], inside[inside >= 3]
    outside = np.zeros(len(candidates), np.int64)
    for keys in stems(False) if len(candidates) else ():
        place = np.minimum(np.searchsorted(candidates, keys), len(candidates) - 1)
        outside += np.bincount(place[candidates[place] == keys], minlength=len(candidates))
    share = positives / max(1, positives + negatives)
    gain = inside * np.log(inside / ((inside + outside) * share)) if len(inside) else np.zeros(0)
    odds = np.log((inside + 0.5) / (positives + 1)) - np.log((outside + 0.5) / (negatives + 1))
    good = (gain >= np.log(max(1, len(gain)) / chance)) & (odds >= least_odds)
    return candidates[good], odds[good]


def _features(total: np.ndarray, most: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(total)), np.log1p(total), np.log1p(most)], axis=1)


def _fit_curve(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    curve = np.zeros(features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-features @ curve))
        slope = features.T @ (toxic - chance) - ridge * curve
        curve = curve + np.linalg.solve((features * (chance * (1 - chance))[:, None]).T @ features + ridge * np.eye(len(curve)), slope)
    return curve


def _fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    fresh = distinct_texts(texts)
    texts, toxic = texts.take(pa.array(fresh)), toxic[fresh]
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([40.0 if len(toxic) and toxic.all() else -40.0, 0, 0]))
    unseen = np.arange(len(toxic)) % 3 == 0
    stems, weights = learn_stems(texts.filter(pa.array(~unseen)), toxic[~unseen])
    total, most, _ = clause_scores(texts.filter(pa.array(unseen)), stems, weights)
    curve = _fit_curve(_features(total, most), toxic[unseen])
    return ToxicityModel(*learn_stems(texts, toxic), curve)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_rows: int = 8000
) -> ToxicityModel:
    """Fit on the texts of at most ``sample_rows`` labels, those with the smallest hash of their id.

    The sample is small by this bound, so one task fits the model.
    """
    order = F.xxhash64(id_col)
    chosen = labels.where(F.col(label_col).isNotNull()).select(id_col, (F.col(label_col) == 1).alias("toxic"), order.alias("order"))
    sample = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen.orderBy("order").limit(sample_rows)), id_col)

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [*batches]
        if parts:
            table = pa.Table.from_batches(parts).sort_by([("order", "ascending"), ("text", "ascending")])
            texts = pa.concat_arrays([c.cast(pa.string()) for c in table["text"].chunks])
            model = _fit(texts, table["toxic"].to_numpy().astype(bool))
            yield pa.record_batch([pa.array([part.tobytes()], pa.binary()) for part in model], list(ToxicityModel._fields))

    one = sample.select("text", "toxic", "order").repartition(1).mapInArrow(fit, "stems binary, weights binary, curve binary").first()
    if one is None:
        return _fit(pa.array([], pa.string()), np.zeros(0, bool))
    return ToxicityModel(np.frombuffer(one.stems, np.uint64), np.frombuffer(one.weights), np.frombuffer(one.curve))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``toxic_clauses``.

    Columns named like a result are replaced.
    """
    added = ["score", "predicted", "toxic_clauses"]
    kept = [c for c in docs.columns if c not in added]
    empty: list[Column] = [F.lit(0.0), F.lit(0), F.lit(0).cast("bigint")]
    schema = docs.select(*kept, *[v.alias(c) for c, v in zip(added, empty)]).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems, weights, curve = shared.value
        for batch in slices(batches, text_col):
            total, most, matched = clause_scores(batch.column(text_col), stems, weights)
            chance = 1 / (1 + np.exp(-_features(total, most) @ curve))
            made = [pa.array(chance), pa.array((chance >= 0.5).astype(np.int32)), pa.array(matched)]
            yield pa.record_batch([*(batch.column(c) for c in kept), *made], [*kept, *added])

    return docs.select(*kept).mapInArrow(score, schema)
