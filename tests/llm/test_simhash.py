"""Fingerprints and components equal a plain comparison of all pairs."""

import random
import re

import xxhash

from riskflow.llm.simhash import fingerprint, linked, simhash_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(marks, radius=3):
    """Smallest id reachable from each id."""
    root = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            for j in marks:
                if (marks[i] ^ marks[j]).bit_count() <= radius and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_linked_equals_all_pairs():
    rng = random.Random(4)
    for size in (1, 2, 40, 150):
        centres = [rng.getrandbits(64) for _ in range(6)]
        marks = list({rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(size)})
        got = linked(marks, [2] * len(marks), 3)
        want = plain_components(dict(enumerate(marks)))
        assert [want[i] for i in range(len(marks))] == got
        # Two blocks: only links between them count.
        sides = [i % 2 for i in range(len(marks))]
        pairs = linked(marks, sides, 3)
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                if sides[i] != sides[j] and (a ^ b).bit_count() <= 3:
                    assert pairs[i] == pairs[j]
                if pairs[i] == pairs[j]:
                    assert want[i] == want[j]


def test_components_equal_all_pairs(spark):
    # Made-up words; some texts are copies with a few words changed.
    rng = random.Random(5)
    words = ["Straße", "wait", "EDGE", "é", "x y", "stone", "river", "Lamp", "seven", "a.b"] + [f"w{i}" for i in range(300)]
    texts = []
    for i in range(160):
        text = [rng.choice(words) for _ in range(rng.choice([1, 2, 3, 4, 60, 400]))]
        texts.append(text)
        for _ in range(i % 3):
            copy = list(text)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(copy)
    rows = [(1000 - i, "\t \n".join(t)) for i, t in enumerate(texts)]
    rows += [(2001, None), (2002, ""), (2003, " \n"), (2004, "word " * 50_000), (2005, "word " * 50_001), (2006, rows[0][1])]
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows] + [(None, "no id", "x")], "doc_id bigint, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_components(docs.repartition(5)).collect()}
    marks = {i: plain_fingerprint(t) for i, t in rows}
    roots = plain_components(marks)
    assert got == {i: (f"{marks[i]:016x}", roots[i]) for i in marks}
    assert len({r for r in roots.values()}) < len(roots) - 20
    assert got[2001][0] == "0" * 16 and got[2002][1] == 2001


def test_empty_table(spark):
    assert simhash_components(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_half_is_not_over_half():
    a, b = xxhash.xxh64_intdigest(b"a b c", 42), xxhash.xxh64_intdigest(b"b c d", 42)
    assert fingerprint(b"A b c d") == a & b
