"""SentencePiece encoding and decoding with the place of every piece in its text.

:func:`encode_pieces` gives the ids that the sentencepiece library gives and,
for each, the span of source bytes it stands for.  Normalisation replaces the
longest matching source prefix by the model's compiled character map and notes
which source bytes each normalised byte came from.  The pieces tile the
normalised text, so their running lengths, read through that alignment, give
every piece's place in the source.

A null text counts as empty.  An end id has an empty span at the text's end.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskflow.llm.wordhash import slices

SPACE = "▁"


class Normalizer(NamedTuple):
    """The part of a model file that rewrites text before segmentation."""

    rules: dict[str, str]  # source text: replacement
    dummy_prefix: bool = True
    trim_spaces: bool = True

    @property
    def pattern(self) -> re.Pattern | None:
        """Longest rule first, so the first match is the longest prefix."""
        if not self.rules:
            return None
        return re.compile("|".join(map(re.escape, sorted(self.rules, key=len, reverse=True))))


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[at] & 127) << shift
        shift, at = shift + 7, at + 1
        if data[at - 1] < 128:
            return value, at


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a serialized protocol buffer message."""
    at = 0
    while at < len(data):
        tag, at = _varint(data, at)
        if tag & 7 == 0:
            value, at = _varint(data, at)
        else:
            size, at = {1: (8, at), 5: (4, at)}.get(tag & 7) or _varint(data, at)
            value, at = data[at : at + size], at + size
        yield tag >> 3, value


def character_map(compiled: bytes) -> dict[str, str]:
    """The rules of a compiled character map: a double-array trie of source
    prefixes, then the replacements, each ended by a zero byte."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size :]
    children = np.arange(1, 256)
    below = lambda at: at ^ ((units[at] >> 10) << ((units[at] & 512) >> 6))
    rules, nodes = {}, [(int(below(0)), b"")]
    while nodes:
        base, prefix = nodes.pop()
        slots = base ^ children
        inside = slots < len(units)
        for label in children[inside][(units[slots[inside]] & 0x800000FF) == children[inside]]:
            slot, source = base ^ int(label), prefix + bytes([label])
            if units[slot] >> 8 & 1:
                start = int(units[below(slot)] & 0x7FFFFFFF)
                rules[source.decode()] = texts[start : texts.index(b"\0", start)].decode()
            nodes.append((int(below(slot)), source))
    return rules


def read_normalizer(model: bytes) -> Normalizer:
    """The normalisation rules stored in a model file."""
    spec = dict(_fields(next((v for k, v in _fields(model) if k == 3), b"")))
    return Normalizer(character_map(spec.get(2, b"")), bool(spec.get(3, 1)), bool(spec.get(4, 1)))


def normalize(text: str, rules: Normalizer, pattern: re.Pattern | None) -> tuple[str, np.ndarray]:
    """Normalised text, and for each of its bytes and its end the source byte it came from."""
    source = text.encode()
    if pattern is None:
        out, origin = source, np.arange(len(source) + 1)
    else:
        parts, places, done, at = [], [], 0, 0
        for match in pattern.finditer(text):
            plain, new = text[done : match.start()].encode(), rules.rules[match[0]].encode()
            parts += [plain, new]
            places += [np.arange(at, at + len(plain)), np.full(len(new), at + len(plain))]
            done, at = match.end(), at + len(plain) + len(match[0].encode())
        parts.append(text[done:].encode())
        places.append(np.arange(at, len(source) + 1))
        out, origin = b"".join(parts), np.concatenate(places)
    if rules.trim_spaces:
        raw = np.frombuffer(out, np.uint8)
        keep = (raw != 32) | np.concatenate([[False], raw[:-1] != 32])
        keep &= np.arange(len(raw)) < len(out.rstrip(b" "))
        out, origin = raw[keep].tobytes(), origin[np.concatenate([keep, [True]])]
    raw = np.frombuffer(out, np.uint8)
    origin = np.repeat(origin, np.concatenate([np.where(raw == 32, 3, 1), [1]]))
    shown = out.decode().replace(" ", SPACE)
    if rules.dummy_prefix and shown:
        return SPACE + shown, np.concatenate([np.full(3, origin[0]), origin])
    return shown, origin


class Encoder:
    """A model's segmentation, with the source span of every piece."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        self.rules = read_normalizer(model)
        self.pattern = self.rules.pattern
        self.unknown = self.library.unk_id()
        pieces = (self.library.id_to_piece(i) for i in range(self.library.get_piece_size()))
        self.size = np.array([1 if self.library.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        return [np.array(ids, np.int32) for ids in self.library.encode(texts, num_threads=1)]

    def bounds(self, text: str, ids: np.ndarray) -> np.ndarray:
        """The source byte at which each piece of a text begins, and the last one's end."""
        size = self.size[ids]
        if (ids == self.unknown).any():
            shown = self.library.encode(text, out_type=str)
            size = np.array([len(p.encode()) if i == self.unknown else n for i, n, p in zip(ids, size, shown)])
        return normalize(text, self.rules, self.pattern)[1][np.concatenate([[0], np.cumsum(size)])]


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text", end_id: bool = True, spans: bool = True) -> DataFrame:
    """Add ``ids`` and, with ``spans``, ``piece_start`` and ``piece_end`` (source bytes).

    ``model`` is the content of a SentencePiece model file.  The text column and
    all others stay; columns named like a result are replaced.
    """
    added = ["ids", "piece_start", "piece_end"] if spans else ["ids"]
    kept = [c for c in docs.columns if c not in added]
    numbers = F.array().cast("array<int>")
    schema = docs.select(*kept, *[numbers.alias(c) for c in added]).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        end = np.array([encoder.library.eos_id()] * end_id, np.int32)
        for batch in slices(batches, text_col):
            texts = batch.column(text_col).fill_null("").to_pylist()
            ids = encoder.encode(texts)
            at = np.concatenate([[0], np.cumsum([len(i) + end_id for i in ids])]).astype(np.int32)
            lists = [np.concatenate([x for i in ids for x in (i, end)])]
            if spans:
                bounds = [encoder.bounds(t, i) for t, i in zip(texts, ids)]
                last = slice(-1, None) if end_id else slice(0, 0)
                lists.append(np.concatenate([x for b in bounds for x in (b[:-1], b[last])]))
                lists.append(np.concatenate([x for b in bounds for x in (b[1:], b[last])]))
            made = [pa.ListArray.from_arrays(pa.array(at), pa.array(x.astype(np.int32))) for x in lists]
            yield pa.record_batch([*(batch.column(c) for c in kept), *made], [*kept, *added])

    return docs.select(*kept).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``: the text of each row's ids; null ids give null."""
    kept = [c for c in encoded.columns if c != text_col]
    schema = encoded.select(*kept, F.lit("").cast("string").alias(text_col)).schema
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _encoder(shared.value).library
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = part.column(ids_col)
                texts = library.decode(ids.fill_null([]).to_pylist(), num_threads=1)
                texts = [t if known else None for t, known in zip(texts, ids.is_valid().to_pylist())]
                yield pa.record_batch([*(part.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, text_col])

    return encoded.select(*kept).mapInArrow(decode, schema)
