"""Conversations rebuilt from the quotations in their messages.

A quoted line starts with one ``>`` for each level.  Consecutive lines of one
level form a passage.  Passages, their paragraphs and their lines are compared by
a hash of their text without case and with single spaces, so a message may quote
any part of another.  Each leads to the first message in the same scope that says
it in its own words.  Of these messages the parent is one that alone said what is
quoted before the reply, if there is any, then the one quoted at the lowest level, then the one
with the most quoted text.  Following these links gives each message its
conversation and its place in reply order.  Own words are kept, quotations are
not.

Only DataFrame operations are used.  Defined results: a null text has no lines;
a message whose quotations lead nowhere, or only to itself or a later message,
starts a conversation; rows with the same id count as one message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.llm.stored import stored


def passages(messages: DataFrame) -> DataFrame:
    """``scope``, ``id``, ``at`` (first line), ``level`` and ``words`` of each passage."""
    lines = messages.select("scope", "id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    marks = F.regexp_extract("line", r"^((?:\s*>)*)\s?(.*)$", 1)
    lines = lines.select(
        "scope",
        "id",
        "at",
        F.length(F.regexp_replace(marks, r"\s", "")).alias("level"),
        F.regexp_extract("line", r"^((?:\s*>)*)\s?(.*)$", 2).alias("words"),
    )
    # A message's lines of one level that follow each other share this difference.
    run = F.col("at") - F.row_number().over(Window.partitionBy("id", "level").orderBy("at"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "words"))), lambda x: x["words"]), "\n")
    found = lines.withColumn("run", run).groupBy("scope", "id", "level", "run").agg(F.min("at").alias("at"), joined.alias("words"))
    return found.drop("run").where("trim(words) != ''")


def _meaning(words: str) -> Column:
    return F.sha2(F.trim(F.regexp_replace(F.lower(words), r"\s+", " ")), 256)


def _statements(parts: DataFrame) -> DataFrame:
    """``scope``, ``id``, ``level``, ``meaning`` and ``size`` of each passage, paragraph and line."""
    pieces = F.array_distinct(F.concat(F.array("words"), F.split("words", r"\n\s*\n"), F.split("words", "\n")))
    found = parts.select("scope", "id", "level", F.explode(pieces).alias("words")).where("trim(words) != ''")
    return found.select("scope", "id", "level", _meaning("words").alias("meaning"), F.length("words").alias("size"))


def _follow(replies: DataFrame) -> DataFrame:
    """``root`` and ``depth`` of each message, by doubling the length of links.

    Only messages whose links have not yet reached a first message take part in
    the next round.
    """
    linked = F.col("parent").isNotNull()
    reached = stored(replies.select("id", F.coalesce("parent", "id").alias("root"), linked.cast("int").alias("depth"), linked.alias("open")), "replies")
    while not reached.where("open").isEmpty():
        beyond = reached.select(F.col("id").alias("root"), F.col("root").alias("further"), F.col("depth").alias("more"))
        moved = reached.where("open").join(beyond, "root")
        moved = moved.select("id", F.col("further").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") > 0).alias("open"))
        reached = stored(moved.union(reached.where("not open")), "replies")
    return reached.drop("open")


def reply_conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text", scope_col: str | None = None) -> DataFrame:
    """``id_col``, ``parent``, ``conversation`` (its first message), ``depth``,
    ``quoted_levels`` and ``own_text`` of each message.

    Ids must grow with time.  ``scope_col`` names a column, such as a mailing
    list, within which messages quote each other.
    """
    scope = F.col(scope_col) if scope_col else F.lit(0)
    rows = messages.where(F.col(id_col).isNotNull()).select(scope.alias("scope"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.dropDuplicates(["id"])
    parts = stored(passages(rows), "passages")
    said = _statements(parts)
    # The first two messages that say it; each task keeps no more before the shuffle.
    first = F.dense_rank().over(Window.partitionBy("scope", "meaning").orderBy("id"))
    own = said.where("level = 0").select("scope", "meaning", "id", first.alias("nth")).where("nth <= 2")
    own = own.groupBy("scope", "meaning").agg(F.min("id").alias("said_in"), F.min(F.when(F.col("nth") == 2, F.col("id"))).alias("said_again_in"))
    quoted = said.where("level > 0").join(own, ["scope", "meaning"]).where("said_in < id")
    matches = quoted.groupBy("id", "level", "said_in").agg(F.max(F.expr("coalesce(said_again_in >= id, true)")).alias("alone"), F.sum("size").alias("size"))
    best = F.max(F.struct("alone", -F.col("level"), "size", "said_in"))
    parents = matches.groupBy("id").agg(best["said_in"].alias("parent"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("level") == 0, F.struct("at", "words")))), lambda x: x["words"]), "\n")
    texts = parts.groupBy("id").agg(text.alias("own_text"), F.max("level").alias("quoted_levels"))
    replies = stored(rows.select("id").join(parents, "id", "left"), "parents")
    return (
        replies.join(_follow(replies), "id")
        .join(texts, "id", "left")
        .select(
            F.col("id").alias(id_col),
            "parent",
            F.col("root").alias("conversation"),
            "depth",
            F.coalesce("quoted_levels", F.lit(0)).alias("quoted_levels"),
            F.coalesce("own_text", F.lit("")).alias("own_text"),
        )
    )
