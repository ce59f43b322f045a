"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

1. Each text gets a 64-bit fingerprint: a bit is set if it is set in over half of
   the hashes of the text's ``n``-word runs, repeats included.
2. Two fingerprints that differ in at most ``radius`` bits agree in two of
   ``radius + 2`` groups of bits.  Each pair of groups therefore deals the
   distinct fingerprints into shards, and every link lies within a shard.
3. Each shard has a BK-tree: a node's children are keyed by their Hamming distance
   to it.  A search follows only the edges that can lead to fingerprints within
   the radius, and passes by a subtree already known to be linked to the one it
   looks for.  A shard too large for one tree is cut into blocks; each block's tree
   meets the fingerprints of each other block.
4. Linked fingerprints form components.

Trees never leave the task of their shard: they grow with the corpus, so they are
not broadcast.  Tasks return one link for each fingerprint and tree, not all pairs.

Defined results: a text with fewer than ``n`` words is one run of all its words.  A
text without words, null texts included, has fingerprint zero and is linked like
any other.  Rows with a null id are left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.blocks import in_blocks, whole_groups
from riskflow.llm.components import components
from riskflow.llm.stored import stored
from riskflow.operators.groups import join_to_groups

BITS = 64
SEED = 42
TREE = 20_000  # fingerprints in one tree
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, n: int = 3) -> int:
    """SimHash of a text, as an unsigned number."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(n))) if len(words) > n else [words]
    total, counts, hashes = max(1, len(words) - n + 1), np.zeros(BITS, np.int64), []
    for run in runs:
        hashes.append(xxhash.xxh64_intdigest(b" ".join(run), SEED))
        if len(hashes) == 1 << 14:
            counts += _bit_counts(hashes)
            hashes = []
    if hashes:
        counts += _bit_counts(hashes)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def _bit_counts(hashes: list[int]) -> np.ndarray:
    rows = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed number) of each row with an id."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            marks = np.fromiter((fingerprint(t.as_py() or b"", n) for t in texts), np.uint64, len(texts))
            yield pa.record_batch([batch.column("id"), pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(compute, "id bigint, fingerprint bigint")


class BKTree:
    """Distinct fingerprints by Hamming distance, and which of them are linked."""

    def __init__(self, radius: int):
        self.radius = radius
        self.marks: list[int] = []
        self.children: list[dict[int, int]] = []
        self.split: list[bool] = []  # whether a subtree holds more than one component
        self.parent: list[int] = []

    def root(self, node: int) -> int:
        """The first node of a node's component."""
        parent = self.parent
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    def add(self, mark: int, insert: bool = True) -> int:
        """Link a fingerprint to those within the radius; keep it in the tree if ``insert``."""
        new = len(self.marks)
        self.marks.append(mark)
        self.children.append({})
        self.split.append(False)
        self.parent.append(new)
        waiting = [0] if new else []
        while waiting:
            node = waiting.pop()
            distance = (mark ^ self.marks[node]).bit_count()
            if distance <= self.radius:
                a, b = self.root(node), self.root(new)
                self.parent[max(a, b)] = min(a, b)
            for edge, child in self.children[node].items():
                if abs(edge - distance) <= self.radius and (self.split[child] or self.root(child) != self.root(new)):
                    waiting.append(child)
        if new and insert:
            self._place(new)
        return new

    def _place(self, new: int) -> None:
        node, own = 0, self.root(new)
        while True:
            self.split[node] = self.split[node] or self.root(node) != own
            edge = (self.marks[new] ^ self.marks[node]).bit_count()
            if edge not in self.children[node]:
                self.children[node][edge] = new
                return
            node = self.children[node][edge]


def linked(marks: list[int], sides: list[int], radius: int) -> list[int]:
    """For each fingerprint, the place of the first one it is connected to.

    Those of side 0 form the tree and those of side 1 are searched in it; those of
    side 2 are compared with each other.
    """
    order = sorted(range(len(marks)), key=lambda i: sides[i] == 1)
    tree = BKTree(radius)
    for i in order:
        if sides[i] == 0 and tree.marks:
            # Links within a block are found where it meets itself.
            tree.marks.append(marks[i])
            tree.children.append({})
            tree.split.append(False)
            tree.parent.append(len(tree.parent))
            tree._place(len(tree.marks) - 1)
        else:
            tree.add(marks[i], insert=sides[i] != 1)
    roots = [0] * len(marks)
    for place, i in enumerate(order):
        roots[i] = order[tree.root(place)]
    return roots


def shard_keys(mark: str, radius: int) -> list[tuple[int, str]]:
    """A number and an SQL expression for each way to deal fingerprints into shards."""
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    masks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges[:-1], edges[1:])]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    return [(k, f"{mark} & {signed(a | b)}L") for k, (a, b) in enumerate(combinations(masks, 2))]


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 3, radius: int = 3
) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id that a document is connected to, for each document."""
    every = stored(fingerprints(docs, id_col, text_col, n), "fingerprints")
    distinct = stored(every.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-fingerprints")
    shards = ", ".join(f"xxhash64({k}, {key})" for k, key in shard_keys("fingerprint", radius))
    dealt = distinct.selectExpr("id", "fingerprint", f"explode(array({shards})) AS shard")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["shard", "cell"]):
            ids, marks, sides = (table[c].to_numpy() for c in ("id", "fingerprint", "side"))
            a, b = [], []
            for shard in np.flatnonzero(np.diff(starts) > 1):
                part = slice(starts[shard], starts[shard + 1])
                roots = np.array(linked(marks[part].view(np.uint64).tolist(), sides[part].tolist(), radius))
                moved = np.flatnonzero(roots != np.arange(len(roots)))
                a.append(ids[part][moved])
                b.append(ids[part][roots[moved]])
            if a:
                yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    links = in_blocks(dealt, "shard", TREE).mapInArrow(search, "a bigint, b bigint")
    classes = components(links)
    named = distinct.join(classes.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("fingerprint", "copies", F.coalesce("root", "id").alias("component_id"))
    return join_to_groups(every, named, ["fingerprint"], "copies", ["id"]).select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
