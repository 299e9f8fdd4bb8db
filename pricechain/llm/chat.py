"""Conversations from reply trees, formatted for training with a loss mask.

Messages name the message they reply to. Every way from a first message to one
without replies is a possible conversation. The best ways by score are written
with marks around each turn. Strings inside a text that a chat template could
take for a mark are escaped so that they can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricechain.llm.store import written

OPEN, BODY, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
# What may follow the opening bracket of a control string of common chat templates: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """Puts a backslash after the opening bracket of each control string, and of each that has backslashes there already."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """Undoes `escape`."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """The best ways through each reply tree: one row per message on them: tree, path, rank, place, and the message's columns.

    `messages` has tree, message, parent (none for a first message) and score,
    and may have more columns. `message` is unique in its tree. A parent that
    isn't there counts as none. Messages that reply to one another in a circle
    are on no path. Ways rank by their mean score (a missing one counts as 0), then by
    their last message.

    Each round of self-joins doubles how far back every way is known, so that the
    number of rounds grows with the logarithm of the longest conversation.
    """
    known = messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    there = known.select("tree", F.col("message").alias("parent"))
    up = known.where("parent is not null").join(there, ["tree", "parent"]).select("tree", "message", "parent")
    jumps = written(up, "jumps")
    ends = known.join(jumps.select("tree", F.col("parent").alias("message")).distinct(), ["tree", "message"], "left_anti")
    ways = ends.select("tree", F.col("message").alias("path"), "message", F.lit(0).cast("long").alias("back"))
    distance, most = 1, known.count()
    while distance <= most and not jumps.isEmpty():
        further = ways.join(jumps, ["tree", "message"]).select("tree", "path", F.col("parent").alias("message"), (F.col("back") + distance).alias("back"))
        ways = written(ways.unionByName(further), "ways")
        jumps = written(jumps.join(jumps.select("tree", F.col("message").alias("parent"), F.col("parent").alias("further")), ["tree", "parent"])
                        .select("tree", "message", F.col("further").alias("parent")), "jumps")
        distance *= 2
    if distance > most:  # only a circle leads on that far
        endless = jumps.select("tree", F.col("message").alias("path"))
        ways = ways.join(endless, ["tree", "path"], "left_anti")
    scored = ways.join(known.select("tree", "message", "score"), ["tree", "message"])
    ranked = scored.groupBy("tree", "path").agg(F.avg("score").alias("mean"), F.max("back").alias("length")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "path"))).where(F.col("rank") <= best)
    return ways.join(ranked, ["tree", "path"]).select("tree", "path", "rank", (F.col("length") - F.col("back")).alias("place"), "message").join(
        messages.drop("parent", "score"), ["tree", "message"])


def format_paths(turns: DataFrame) -> DataFrame:
    """One formatted conversation per tree and rank: tree, rank, formatted, and loss.

    `turns` has tree, rank, place, role and text; a missing role or text is
    empty. `loss` lists what a model is trained to write, the assistant's texts:
    number of the turn, start within that turn (code points, from 0) and length.
    """
    role, text = (escape(F.coalesce(F.col(name), F.lit(""))) for name in ("role", "text"))
    listed = turns.select("tree", "rank", F.struct("place", role.alias("role"), text.alias("text")).alias("turn")).groupBy("tree", "rank").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))
    loss = F.transform("turns", lambda turn, number: F.struct(
        number.alias("turn"), (F.lit(len(OPEN) + len(BODY)) + F.length(turn["role"])).alias("start"), F.length(turn["text"]).alias("length"),
        (turn["role"] == "assistant").alias("trained")))
    return listed.select(
        "tree", "rank", F.array_join(F.transform("turns", lambda turn: F.concat(F.lit(OPEN), turn["role"], F.lit(BODY), turn["text"], F.lit(CLOSE))), "").alias("formatted"),
        F.transform(F.filter(loss, lambda part: part["trained"]), lambda part: part.dropFields("trained")).alias("loss"))


def read_back(conversations: DataFrame) -> DataFrame:
    """Adds to formatted conversations the turns read from them (role, text), and trained: the texts under the loss mask."""
    parts = F.filter(F.split("formatted", r"<\|end\|>", -1), lambda part: part != "")
    body = conversations.withColumn("parts", parts)
    return body.withColumns({
        "turns": F.transform("parts", lambda part: F.struct(
            unescape(F.substring_index(F.substring(part, len(OPEN) + 1, 1 << 30), BODY, 1)).alias("role"),
            unescape(F.substring_index(part, BODY, -1)).alias("text"))),
        "trained": F.transform("loss", lambda mask: unescape(F.get("parts", mask["turn"]).substr(mask["start"] + 1, mask["length"]))),
    }).drop("parts")


def linear_trees(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees: each message replies to the one before.

    Messages that repeat a turn follow one another, ordered by role and text.
    Those without a conv_id belong to none and are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.where("conv_id is not null").select(F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("message"), "role", "text").withColumn(
        "parent", F.when(F.col("message") > 1, F.col("message") - 1)).withColumn("score", F.lit(0.0))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Formats each conversation (conv_id, turn, role, text) and describes what was read back from the result.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for
    each turn), loss_chars and loss_sha256 (of the texts to train on, in order),
    and formatted_chars.
    """
    trees = written(linear_trees(conversations), "trees")
    formatted = read_back(format_paths(paths(trees)))
    turns = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return formatted.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
