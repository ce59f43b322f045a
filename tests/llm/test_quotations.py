"""Nested quotations lead to the messages they quote."""

import random

from riskflow.llm.quotations import reply_conversations


def test_replies_follow_quotations(spark):
    # Made-up messages.
    rows = [
        (1, "Shall we meet?\nOn Monday."),
        (2, "> shall we  MEET?\n> On Monday.\nYes."),
        (3, "> > Shall we meet?\n> > On Monday.\n>Yes.\nGood.\n> Yes.\nSee you."),
        (4, "> never said\nHello"),
        (5, None),
        (6, ""),
        (7, "> Hello\n"),
        (7, "> Hello\n"),
    ]
    df = spark.createDataFrame(rows, "message_id bigint, text string")
    got = {r.message_id: tuple(r)[1:] for r in reply_conversations(df).collect()}
    assert got == {
        1: (None, 1, 0, 0, "Shall we meet?\nOn Monday."),
        2: (1, 1, 1, 1, "Yes."),
        3: (2, 1, 2, 2, "Good.\nSee you."),
        4: (None, 4, 0, 1, "Hello"),
        5: (None, 5, 0, 0, ""),
        6: (None, 6, 0, 0, ""),
        7: (4, 4, 1, 1, ""),
    }
    assert reply_conversations(df.limit(0)).collect() == []


def test_parts_and_deeper_levels_lead_to_their_messages(spark):
    # Made-up messages.
    rows = [
        (1, "Hi all,\nShall we meet?\n\nBring the\nold maps."),
        (2, "Hi all,\nThe printer is broken."),
        (3, "> Shall we meet?\nYes.\n> old maps.\nWhich?"),
        (4, "> Bring the old\n> maps.\nI will."),
        (5, "> Hi all,\n> The printer is broken.\nAgain?"),
        (6, "> > Hi all,\n> > The printer is broken.\n> [cut]\nFixed."),
        (7, "> Hi all,\n> The printer is broken now.\n> > Which?\nThese."),
    ]
    df = spark.createDataFrame(rows, "message_id bigint, text string")
    got = {r.message_id: (r.parent, r.conversation) for r in reply_conversations(df).collect()}
    assert got == {1: (None, 1), 2: (None, 2), 3: (1, 1), 4: (1, 1), 5: (2, 2), 6: (2, 2), 7: (3, 1)}


def test_later_messages_change_no_parent(spark):
    # Made-up messages of few lines, so that many say and quote the same.
    rng = random.Random(2)
    rows = []
    for i in range(60):
        lines = [rng.choice(["yes", "no", "why?", "see you", "line " + str(rng.randrange(40))]) for _ in range(rng.randrange(1, 5))]
        rows.append((i, "\n".join("> " * rng.randrange(3) + line for line in lines)))
    parents = lambda n: {r.message_id: r.parent for r in reply_conversations(spark.createDataFrame(rows[:n], "message_id bigint, text string")).collect()}
    whole = parents(60)
    assert any(p is not None for p in whole.values())
    for n in (20, 45):
        assert parents(n) == {i: whole[i] for i in range(n)}
