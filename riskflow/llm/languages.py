"""Language identification with error-correcting output codes.

Each language gets a codeword of bits, and for each bit a binary classifier over
byte trigrams learns the languages that have the bit from those that do not.  A
text is decoded to the codeword with the smallest loss over all bits, so a few
wrong bits do not change the answer.  A small lead over the next codeword marks
the text as ambiguous.

The classifiers' weights are log ratios of trigram counts, so training is one
aggregation over all labelled texts, of fixed size for each language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.wordhash import mix, slices, text_bytes

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, +1 or -1
    weights: np.ndarray  # bits x trigram cells


def trigram_cells(texts: pa.Array, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of each text and where each text's begin.

    A-Z is folded, runs of other signs count as one gap, and every text starts
    and ends with a gap.  No trigram reaches into another text.
    """
    data, at = text_bytes(texts, lower=True)
    letter = _IS_LETTER[data]
    follows = np.concatenate([[False], letter[:-1]])[: len(data)]
    follows[at[:-1][at[:-1] < len(data)]] = False
    keep = letter | follows
    first = np.concatenate([[0], np.cumsum(keep)])[at]
    # One more gap on each side of a text, so that it has a trigram for each sign kept.
    codes = np.full(first[-1] + 2 * len(texts), 32, np.uint64)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    place = np.arange(first[-1]) + 2 * row
    codes[place + 1] = np.where(letter, data, 32)[keep]
    grams = codes[place] << np.uint64(16) | codes[place + 1] << np.uint64(8) | codes[place + 2]
    return (mix(grams) & np.uint64(cells - 1)).astype(np.int64), first


def codewords(count: int, least_bits: int = 12, seed: int = 7) -> np.ndarray:
    """Random codewords in which every bit splits the languages, as far apart as found.

    Any two differ in three bits at least, so one wrong bit changes no answer; many
    languages get longer codewords than ``least_bits``.
    """
    if count < 2:
        return np.ones((count, least_bits))
    rng, bits = np.random.default_rng(seed), least_bits
    while True:
        best, apart = None, -1
        for _ in range(200 if count < 50 else 5):
            codes = rng.choice([-1.0, 1.0], (count, bits))
            codes[:, np.abs(codes.sum(axis=0)) == count] = 0
            differ = ((codes != 0).sum(axis=1)[0] - codes @ codes.T) / 2 + bits * np.eye(count)
            if differ.min() > apart:
                best, apart = codes, differ.min()
        if apart >= 3:
            return best
        bits += 4


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", bits: int = 12, cells: int = 1 << 16) -> LanguageModel:
    """Learn from all rows with a text and a language.

    The number of languages bounds what reaches the driver: ``cells`` counts each.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            grams, first = trigram_cells(batch.column("text"), cells)
            langs, which = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            owner = np.repeat(which, np.diff(first))
            for i, lang in enumerate(langs):
                totals[lang] = totals.get(lang, 0) + np.bincount(grams[owner == i], minlength=cells)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], ["lang", "cell", "n"])

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    table = rows.mapInArrow(count, "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    names, which = np.unique(np.array(table["lang"].to_pylist(), object).astype(str), return_inverse=True)
    counts = np.zeros((len(names), cells))
    counts[which, table["cell"].to_numpy()] = table["n"].to_numpy()
    # Every language weighs the same, however many texts it has.
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True) if len(names) else counts
    codes = codewords(len(names), bits)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = lambda sign: ((codes == sign).T @ shares) / (codes == sign).sum(axis=0)[:, None]
        ratio = np.log(mean(1)) - np.log(mean(-1))
    return LanguageModel(names.tolist(), codes, np.nan_to_num(ratio, posinf=0, neginf=0).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", lead: float = 0.1) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to each row.

    A null text, or one without a letter, is ``und`` with score 0.  ``ambiguous``
    is true if the best two codewords' scores differ by less than ``lead``.
    Columns named like a result are replaced.
    """
    added = ["lang_pred", "score", "ambiguous"]
    kept = [c for c in docs.columns if c not in added]
    empty = [F.lit("").cast("string"), F.lit(0.0), F.lit(False)]
    schema = docs.select(*kept, *[v.alias(k) for k, v in zip(added, empty)]).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, codes, weights = shared.value
        for batch in slices(batches, text_col, 1 << 20):
            grams, first = trigram_cells(batch.column(text_col), weights.shape[1])
            n = np.diff(first)
            margins = np.zeros((batch.num_rows, codes.shape[1]))
            full = np.flatnonzero(n)
            if len(full) and len(names):
                for bit, weight in enumerate(weights):
                    margins[full, bit] = np.add.reduceat(weight[grams], first[full], dtype=np.float64) / n[full]
            # Logistic loss of each codeword; the scale makes a typical sentence decisive.
            with np.errstate(over="ignore"):
                loss = np.logaddexp(0, -20 * margins[:, None, :] * codes[None]).sum(axis=2)
            share = np.exp(loss.min(axis=1, keepdims=True) - loss) if len(names) else loss
            share = share / share.sum(axis=1, keepdims=True) if len(names) else loss
            best = share.argmax(axis=1) if len(names) else np.zeros(batch.num_rows, int)
            top = np.sort(share, axis=1)[:, ::-1]
            close = (top[:, 0] - top[:, 1] < lead) if len(names) > 1 else np.zeros(batch.num_rows, bool)
            known = np.array([bool(names) and t is not None and bool(_LETTER.search(t)) for t in batch.column(text_col).to_pylist()], bool)
            made = [
                pa.array([names[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string()),
                pa.array(np.where(known, top[:, 0] if len(names) else 0.0, 0.0)),
                pa.array(close & known),
            ]
            yield pa.record_batch([*(batch.column(c) for c in kept), *made], [*kept, *added])

    return docs.select(*kept).mapInArrow(identify, schema)
