"""Repairs equal the best of all edit sequences, also for chats cut into stretches."""

import hashlib
import heapq
import itertools
import random
import re

from riskflow.llm import dialogues
from riskflow.llm.dialogues import dialogue_digests, repair_dialogues, search


def plain_repair(turns):
    """Least (cost, initials, turns) by a queue over all edits, in order of cost and initials."""
    seen, marks = set(), []
    for role, text in turns:
        words = re.findall(r"[^\x20\x09-\x0D]", text or "")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        marks.append(fault)
        seen.add((role, text))
    queue, done, n = [(0, "", 0, "")], set(), len(turns)
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == n and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, marks
        state = (at, roles[-1:])
        if state in done:
            continue
        done.add(state)
        following = "a" if roles[-1:] == "u" else "u"
        steps = [(3, "I", at, following)]
        if at < n:
            steps.append((4, "D", at + 1, ""))
            if marks[at] not in ("blank", "duplicate"):
                extra, own = 3 * (marks[at] == "truncated"), (turns[at][0] or "")[:1]
                if own == following or own == "s" and not roles:
                    steps.append((extra, "K", at + 1, own))
                steps.append((3 + extra, "R", at + 1, following))
        for more, initial, place, role in steps:
            heapq.heappush(queue, (cost + more, audit + initial, place, roles + role))


def test_search_finds_the_cheapest_edits_first_in_order():
    rng = random.Random(6)
    texts = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}
    for size in range(9):
        for _ in range(60):
            kinds = "".join(rng.choice("ssuuuuaaaaoSUAOd") for _ in range(size))
            turns = [(texts.get(k.lower(), "user"), "" if k == "d" else f"{i}" + "." * k.islower()) for i, k in enumerate(kinds)]
            cost, audit, _ = plain_repair(turns)
            assert search(kinds)[:2] == (cost, audit), kinds


def make_chats(rng, sizes):
    """Made-up chats with faults of every kind."""
    rows = []
    for chat, size in enumerate(sizes):
        for turn in range(size):
            role = rng.choice(["user", "assistant", "assistant", "system", "tool", None]) if rng.random() < 0.2 else ("user", "assistant")[turn % 2]
            text = rng.choice(["", " \n", None, "Yes.", "No", f"{turn} é?", f"{turn} "]) if rng.random() < 0.3 else f"Turn {turn}. "
            number = None if rng.random() < 0.02 else turn * rng.choice([1, 1, 1, 2])
            rows += [(chat, number, role, text, "clash")] * rng.choice([1, 1, 1, 1, 2])
    return rows


def check(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string, cost string"
    table = spark.createDataFrame(rows, schema).repartition(7)
    got = {r.id: r for r in dialogue_digests(repair_dialogues(table)).collect()}
    order = lambda v: (v is not None, v if v is not None else 0)
    chats = itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0])
    expected = {}
    for chat, members in chats:
        members = sorted(members, key=lambda r: (order(r[1]), (r[2] is not None, r[2] or ""), (r[3] is not None, (r[3] or "").encode())))
        turns = [(r[2], r[3]) for r in members]
        expected[chat] = (members, plain_repair(turns))
    assert set(got) == set(expected)
    for chat, (members, (cost, audit, marks)) in expected.items():
        row, numbers = got[chat], [r[1] for r in members if r[1] is not None]
        assert (row.cost, row.audit) == (cost, audit)
        assert [row.blank, row.duplicate, row.truncated] == [marks.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        initials = [(r[2] or "o")[:1] for r in members]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        lines, rest, last = [], iter(members), ""
        for initial in audit:
            turn = (None, None, "", "") if initial == "I" else next(rest)
            if initial != "D":
                role = turn[2] if initial == "K" else "assistant" if last == "u" else "user"
                lines.append(f"{role}:{turn[3]}")
                last = role[0]
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return got


def test_chats_of_all_lengths(spark):
    rng = random.Random(7)
    check(spark, make_chats(rng, [1, 2, 3, 5, 8, 64, 65, 400] + [rng.randrange(1, 12) for _ in range(60)]))


def test_short_stretches_give_the_same_repairs():
    # Stretches of every length fit together as one search does.
    rng = random.Random(8)
    import pyarrow as pa

    for _ in range(150):
        kinds = "".join(rng.choice("suuuaaaaoSUAOdd") for _ in range(rng.randrange(1, 14)))
        rows, at = [], 0
        while at < len(kinds):
            size = rng.randrange(1, 5)
            piece = kinds[at : at + size]
            counts = dict.fromkeys(dialogues.COUNTS, 0)
            rows.append(counts | {"place": at, "kinds": piece, "ends": "ua", "first_turn": at, "last_turn": at, "costs": dialogues.crossing_costs(piece)})
            at += size
        parts = dialogues._fit_together(pa.Table.from_pylist(rows)).to_pylist()
        cost, audit, _ = search(kinds)
        assert (sum(p["cost"] for p in parts), "".join(p["audit"] for p in parts)) == (cost, audit), kinds


def test_empty_table_and_null_ids(spark):
    schema = "conv_id string, turn int, role string, text string"
    assert dialogue_digests(repair_dialogues(spark.createDataFrame([], schema))).count() == 0
    assert dialogue_digests(repair_dialogues(spark.createDataFrame([(None, 1, "user", "Hi.")], schema))).count() == 0
