"""Repair the structure of chats, so that every one reads system?, user, assistant, ...

A chat ends up empty, or as an optional system turn and then pairs of a user and an
assistant turn.  Edits are written by their initials:

* ``K`` keeps a turn, at no cost;
* ``R`` gives a turn the role user or assistant, at cost 3;
* ``D`` deletes a turn, at cost 4; blank turns and repeated ones have to go;
* ``I`` inserts an empty user or assistant turn anywhere, at cost 3.

A turn that stays although it breaks off costs 3 more.  The cheapest edits win, and
of equally cheap ones those whose initials come first in ASCII order.

The edits are found by iterative-deepening A*: a depth-first search tries them in
ASCII order and turns back where the cost so far and the least cost of the rest
exceed a bound; the bound grows until a path gets through.  States that failed are
remembered with the budget they had.  The least cost of the rest comes from a simpler
problem, in which system turns may stand between any two pairs.

Turns are sorted over all tasks, so a long chat may span several.  It is then cut
into stretches of up to 64 turns.  Each stretch yields the least cost from every role
before it to every role after it; one short row for each stretch decides how they fit
together, and each stretch gets its part of the answer.

Defined results: turns go by number, null first, then by role and text.  A null role
is an unknown role, and a null text is blank.  Turns with a null chat id are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.stored import stored

STRETCH = 64  # turns searched at once
STRETCH_CHARS = 8 << 20
WHITE = " \t\n\x0b\x0c\r"
INFINITE = float("inf")
# The last turn kept: none yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (0, INFINITE, INFINITE, 0)

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
TURNS = "array<struct<role:string,text:string>>"


def kind(role: str | None, text: str | None) -> str:
    """A turn's role as s, u, a or o (other), in capitals if it breaks off; d if blank."""
    end = (text or "").rstrip(WHITE)[-1:]
    if not end:
        return "d"
    initial = (role or "")[:1]
    letter = initial if initial in ("s", "u", "a") else "o"
    return letter if end in ".!?" else letter.upper()


def _needed(state: int) -> int:
    """The role that an inserted or changed turn takes."""
    return ASSISTANT if state == USER else USER


def _kept(letter: str, state: int) -> int | None:
    """The state after keeping a turn, or None if its role does not fit."""
    if letter in "sS":
        return SYSTEM if state == START else None
    needed = _needed(state)
    return needed if letter in ("aA" if needed == ASSISTANT else "uU") else None


def least_costs(kinds: str, exits: tuple, end: bool) -> list[tuple[float, float]]:
    """The least cost from each turn on, before a user turn and before an assistant turn,
    if system turns may stand wherever a user turn may follow."""
    user, assistant = min(exits[START], exits[SYSTEM], exits[ASSISTANT]), exits[USER]
    if end:
        user, assistant = min(user, assistant + 3), min(assistant, user + 3)
    out = [(user, assistant)]
    for letter in reversed(kinds):
        after_user, after_assistant = assistant, user
        if letter == "d":
            user, assistant = user + 4, assistant + 4
        else:
            extra = 3 if letter.isupper() else 0
            stay = extra + (0 if letter in "uU" else 3) + after_user
            if letter in "sS":
                stay = min(stay, extra + user)
            answer = extra + (0 if letter in "aA" else 3) + after_assistant
            user, assistant = min(user + 4, stay), min(assistant + 4, answer)
        user, assistant = min(user, assistant + 3), min(assistant, user + 3)
        out.append((user, assistant))
    return out[::-1]


@lru_cache(1 << 16)
def search(kinds: str, start: int = START, exits: tuple = COMPLETE, end: bool = True) -> tuple[int, str, int]:
    """Cost and initials of the best edits, and the state they lead to.

    ``exits`` is the cost of what follows each state.  Turns are inserted after the
    last one only at the ``end`` of a chat; otherwise they belong to the next stretch.
    """
    rest = least_costs(kinds, exits, end)
    least = lambda place, state: rest[place][state == USER]
    failed: dict[tuple[int, int], float] = {}
    bound = least(0, start)
    while True:
        path = [(0, start, bound, "", _edits(kinds, 0, start, end))]
        while path:
            place, state, left, _, edits = path[-1]
            if place == len(kinds) and exits[state] <= left:
                return bound - left, "".join(step[3] for step in path), state
            for initial, cost, next_place, next_state in edits:
                budget = left - cost
                if least(next_place, next_state) <= budget and failed.get((next_place, next_state), -1) < budget:
                    path.append((next_place, next_state, budget, initial, _edits(kinds, next_place, next_state, end)))
                    break
            else:
                failed[place, state] = left
                path.pop()
        bound += 1


def _edits(kinds: str, place: int, state: int, end: bool) -> Iterator[tuple[str, int, int, int]]:
    """Possible edits in ASCII order: initial, cost, next turn and next state."""
    inside = place < len(kinds)
    if inside:
        yield "D", 4, place + 1, state
    if inside or end:
        yield "I", 3, place, _needed(state)
    if inside and kinds[place] != "d":
        extra, kept = 3 if kinds[place].isupper() else 0, _kept(kinds[place], state)
        if kept is not None:
            yield "K", extra, place + 1, kept
        yield "R", 3 + extra, place + 1, _needed(state)


@lru_cache(1 << 16)
def crossing_costs(kinds: str) -> list[float]:
    """The least cost of a stretch from each state (rows) to each state (columns)."""
    out = []
    for start in range(4):
        all_gone = 4 * len(kinds)
        system = min((3 if k == "S" else 0 for k in kinds if k in "sS"), default=INFINITE)
        # The first two states last only while every other turn is deleted.
        out.append(all_gone if start == START else INFINITE)
        out.append({START: all_gone - 4 + system, SYSTEM: all_gone}.get(start, INFINITE))
        for goal in (USER, ASSISTANT):
            exits = tuple(0 if state == goal else INFINITE for state in range(4))
            out.append(search(kinds, start, exits, False)[0])
    return out


def edited(turns: list[dict], initials: str, state: int) -> list[dict]:
    """The turns after the edits."""
    out, rest = [], iter(turns)
    for initial in initials:
        turn = {"role": None, "text": ""} if initial == "I" else next(rest)
        if initial == "D":
            continue
        if initial == "K":
            state = _kept(kind(turn["role"], "."), state)
        else:
            state = _needed(state)
            turn = {"role": "user" if state == USER else "assistant", "text": turn["text"]}
        out.append(turn)
    return out


def _without_repeats(kinds: str, first: set[int]) -> tuple[str, dict[str, int]]:
    """Mark repeated turns for deletion, and count each turn's first fault."""
    marked = "".join(k if i in first else "d" for i, k in enumerate(kinds))
    blank = kinds.count("d")
    truncated = sum(map(str.isupper, marked))
    return marked, {"blank": blank, "duplicate": marked.count("d") - blank, "truncated": truncated}


def _illegal(initials: str) -> int:
    """Neighbours whose roles do not follow each other."""
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def _stretches(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Sorted turns as stretches.  Chats that lie whole within the task are repaired."""
    task, made, out, size = TaskContext.get().partitionId(), 0, [], 0

    def stretch(chat, turns: list[tuple], cut: bool) -> dict:
        nonlocal made
        made += 1
        numbers = [n for n, _, _ in turns if n is not None]
        initials = "".join((r or "")[:1] or "o" for _, r, _ in turns)
        row = {
            "id": chat,
            "place": task << 40 | made,
            "whole": not cut,
            "kinds": "".join(kind(r, t) for _, r, t in turns),
            "ends": initials[0] + initials[-1],
            "first_turn": numbers[0] if numbers else None,
            "last_turn": numbers[-1] if numbers else None,
            "gaps": numbers[-1] - numbers[0] + 1 - len(set(numbers)) if numbers else 0,
            "illegal": _illegal(initials),
            "turns": [{"role": r, "text": t} for _, r, t in turns],
        }
        if not cut:
            seen: dict[tuple, int] = {}
            for i, (_, role, text) in enumerate(turns):
                seen.setdefault((role, text), i)
            kinds, counts = _without_repeats(row["kinds"], set(seen.values()))
            cost, audit, _ = search(kinds)
            row |= counts | {"cost": cost, "audit": audit, "turns": edited(row["turns"], audit, START)}
        return row

    chat, turns, chars, cut = None, [], 0, True  # the first chat may begin in an earlier task
    for batch in batches:
        for new, number, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "turn", "role", "text"))):
            full = len(turns) == STRETCH or chars > STRETCH_CHARS
            if turns and (new != chat or full):
                cut = cut or new == chat
                out.append(stretch(chat, turns, cut))
                cut, turns, chars = cut and new == chat, [], 0
            chat = new
            turns.append((number, role, text))
            chars += len(text or "")
            size += len(text or "")
            if size > STRETCH_CHARS:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, size = [], chars
    if turns:
        out.append(stretch(chat, turns, True))  # and the last may go on in a later one
    yield pa.RecordBatch.from_pylist(out, schema)


def _fit_together(stretches: pa.Table) -> pa.Table:
    """The edits of each stretch of one chat, and what its counts gain from the one before."""
    rows = stretches.sort_by("place").to_pylist()
    ahead = [COMPLETE]
    for row in reversed(rows):
        if len(ahead) == 1:
            costs = tuple(search(row["kinds"], state)[0] for state in range(4))
        else:
            costs = tuple(min(row["costs"][4 * p + q] + ahead[-1][q] for q in range(4)) for p in range(4))
        ahead.append(costs)
    ahead = ahead[-2::-1]  # the cost of what follows each stretch
    state, turn, role = START, None, ""
    out = []
    for row, exits in zip(rows, ahead):
        cost, audit, after = search(row["kinds"], state, exits, row is rows[-1])
        between = 0
        if turn is not None and row["first_turn"] is not None:
            between = max(0, row["first_turn"] - turn - 1)
        out.append(
            {"place": row["place"], "state": state, "cost": cost, "audit": audit}
            | {"gaps": row["gaps"] + between, "illegal": row["illegal"] + _illegal(role + row["ends"][0])}
            | {c: row[c] for c in ("blank", "duplicate", "truncated")}
        )
        state, role = after, row["ends"][1]
        turn = row["last_turn"] if row["last_turn"] is not None else turn
    return pa.Table.from_pylist(out, pa.schema([(c, pa.string() if c == "audit" else pa.int64()) for c in _FITTED]))


_FITTED = ["place", "state", "audit", *COUNTS]


def repair_dialogues(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The repaired chats, as one row for each stretch of a chat.

    Columns: ``id``; ``place``, the order of a chat's stretches; ``whole``, true if the
    row surely holds the whole chat; counts that add up over a chat; ``audit``, the edits'
    initials; and ``turns``, the repaired turns.  Counts: ``gaps``, missing turn numbers;
    ``blank``, ``duplicate`` and ``truncated`` turns, each by its first fault; ``illegal``,
    neighbours whose roles do not follow each other; and ``cost``.
    """
    spark = turns.sparkSession
    columns = {"id": id_col, "turn": turn_col, "role": role_col, "text": text_col}
    rows = turns.where(F.col(id_col).isNotNull()).select(*[F.col(c).alias(k) for k, c in columns.items()])
    rows = rows.withColumn("turn", F.col("turn").cast("bigint"))
    kind_of_id = rows.schema["id"].dataType.simpleString()
    longs = ", ".join(f"{c} bigint" for c in ("first_turn", "last_turn", *COUNTS))
    schema = f"id {kind_of_id}, place bigint, whole boolean, kinds string, ends string, {longs}, audit string, turns {TURNS}"
    arrow = _arrow_schema(spark, schema)
    ordered = rows.repartitionByRange("id", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions("id", "turn", "role", "text")
    pieces = stored(ordered.mapInArrow(lambda batches: _stretches(batches, arrow), schema), "dialogues")
    result = ["id", "place", "whole", *COUNTS, "audit", "turns"]

    cut = pieces.where("not whole")
    # A repeated turn may stand in another stretch than the one it repeats.
    said = cut.select("id", "place", F.posexplode("turns").alias("pos", "said"))
    first = said.groupBy("id", "said").agg(F.min(F.struct("place", "pos")).alias("at"))
    first = first.groupBy("at.place").agg(F.collect_list("at.pos").alias("first"))
    compact = cut.select("id", "place", "kinds", "ends", "first_turn", "last_turn", "gaps", "illegal").join(first, "place", "left")
    judged = f"id {kind_of_id}, place bigint, kinds string, ends string, {longs}, costs array<double>"
    judged_arrow = _arrow_schema(spark, judged)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                kinds, counts = _without_repeats(row["kinds"], set(row.pop("first") or ()))
                out.append(row | counts | {"kinds": kinds, "costs": crossing_costs(kinds)})
            yield pa.RecordBatch.from_pylist(out, judged_arrow)

    fitted = ", ".join(f"{c} {'string' if c == 'audit' else 'bigint'}" for c in _FITTED)
    answers = compact.mapInArrow(judge, judged).groupBy("id").applyInArrow(_fit_together, fitted)
    parts = f"id {kind_of_id}, place bigint, whole boolean, {', '.join(f'{c} bigint' for c in COUNTS)}, audit string, turns {TURNS}"
    parts_arrow = _arrow_schema(spark, parts)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [row | {"turns": edited(row["turns"], row["audit"], row["state"])} for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(out, parts_arrow)

    joined = cut.select("id", "place", "whole", "turns").join(answers, "place")
    return pieces.where("whole").select(*result).unionByName(joined.mapInArrow(apply, parts))


def _arrow_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    return spark.createDataFrame([], ddl).toArrow().schema


def dialogue_digests(repaired: DataFrame) -> DataFrame:
    """One row for each chat: its counts, its edits, and the SHA-256 of its repaired
    turns as lines ``role:text``.

    A chat in several stretches is read in order by one task, which keeps only the
    running digest and the edits' initials.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    rows = repaired.withColumn("lines", F.when(F.size("turns") > 0, lines))
    whole = rows.where("whole").select("id", *COUNTS, "audit", F.sha2(F.coalesce("lines", F.lit("")), 256).alias("repaired_sha256"))
    arrow = _arrow_schema(repaired.sparkSession, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in whole.schema))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sums, audit, running, begun = None, {}, [], None, False
        finished = lambda: [sums | {"id": now, "audit": "".join(audit), "repaired_sha256": running.hexdigest()}] if running else []
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if running is None or row["id"] != now:
                    out += finished()
                    now, sums, audit, running, begun = row["id"], dict.fromkeys(COUNTS, 0), [], hashlib.sha256(), False
                sums = {c: sums[c] + row[c] for c in COUNTS}
                audit.append(row["audit"])
                if row["lines"] is not None:
                    running.update(("\n" * begun + row["lines"]).encode())
                    begun = True
            yield pa.RecordBatch.from_pylist(out, arrow)
        yield pa.RecordBatch.from_pylist(finished(), arrow)

    parts = rows.where("not whole").select("id", "place", *COUNTS, "audit", "lines")
    parts = parts.repartition("id").sortWithinPartitions("id", "place")
    return whole.unionByName(parts.mapInArrow(digest, whole.schema))
