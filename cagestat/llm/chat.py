"""Chat formatting: the best branches of reply trees as training conversations.

Messages reply to messages.  Iterated self-joins follow the replies in steps
of one, two, four ... messages, so a thread of a thousand turns takes ten
joins; they give every branch its score, and then list the messages of the
chosen branches only.  A message is joined on its tree and id, so a tree with
a third of all messages is spread like any other rows.

A turn reads ``<|start|>role<|message|>text<|end|>``.  Control strings inside
roles and texts get a backslash after their first character (or one more), so
no text can end its own turn and reading back gives every text unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cagestat.session import stored

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: What may follow the first character of a control string, here or in other common templates.
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"(<|\[)(\\*){CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(<|\[)\\(\\*){CONTROL}", "$1$2$3")


def linear_replies(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """Messages of conversations without branches: each turn replies to the one before.

    Rows of equal or null turns follow each other by role and text, null first.
    """
    order = Window.partitionBy(conversation).orderBy(turn, role, text)
    place = F.row_number().over(order).cast("long")
    return turns.select(F.col(conversation).alias("tree_id"), place.alias("message_id"), F.col(role).alias("role"),
                        F.col(text).alias("text")).withColumn(
        "parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))


def format_branches(messages: DataFrame, branches: int = 1, score: str | None = None,
                    learn_from: str = "assistant") -> DataFrame:
    """Each tree's ``branches`` best root-to-leaf branches as one conversation each.

    ``messages`` has tree_id, message_id, parent_id, role and text; other
    columns are ignored, except ``score``: a branch ranks by its messages'
    mean score (null counts as 0), then by its last message's id.  A message
    whose parent is null or missing starts a branch.  Repeated ids of a tree
    count once; messages without tree or id, or in a circle, are in no branch.
    Null roles and texts are empty.

    Returns tree_id, leaf_id, score, n_turns, text and ``loss_spans``: the
    places in the text, in characters, of what ``learn_from`` says.
    """
    value = F.coalesce(F.col(score).cast("double"), F.lit(0.0)) if score else F.lit(0.0)
    messages = stored(messages.filter("tree_id is not null and message_id is not null").select(
        "tree_id", "message_id", "parent_id", "role", "text", value.alias("score")).dropDuplicates(
        ["tree_id", "message_id"]), "messages")
    leaves, steps = _branches(messages)
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    chosen = stored(leaves.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= branches).select(
        "tree_id", "leaf_id", "score", F.col("leaf_id").alias("message_id"), (F.col("n_turns") - 1).alias("place")), "chosen")
    for k, step in reversed(list(enumerate(steps))):
        above = chosen.join(step, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", "score", F.col("up").alias("message_id"), (F.col("place") - 2 ** k).alias("place"))
        chosen = stored(chosen.union(above), "chosen")

    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE))
    said = escape(F.col("text"))
    turns = chosen.join(messages.drop("score"), ["tree_id", "message_id"]).select(
        "tree_id", "leaf_id", "score", "place", F.coalesce(F.col("role") == learn_from, F.lit(False)).alias("learn"),
        head.alias("head"), said.alias("said"))
    length = F.length("head") + F.length("said") + len(END)
    until = F.sum(length).over(Window.partitionBy("tree_id", "leaf_id").orderBy("place")) - len(END)
    parts = F.array_sort(F.collect_list(F.struct("place", "learn", "start", "end", "turn")))
    return turns.withColumn("end", until).select(
        "tree_id", "leaf_id", "score", "place", "learn", (F.col("end") - F.length("said")).alias("start"), "end",
        F.concat("head", "said", F.lit(END)).alias("turn")).groupBy("tree_id", "leaf_id", "score").agg(
        F.count("*").alias("n_turns"), parts.alias("parts")).select(
        "tree_id", "leaf_id", "score", "n_turns", F.array_join("parts.turn", "").alias("text"),
        F.transform(F.filter("parts", lambda p: p["learn"]), lambda p: F.struct(p["start"], p["end"])).alias("loss_spans"))


def _branches(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Leaves with score and length of their branch; the joins' steps of 1, 2, 4 ... replies."""
    own = messages.select("tree_id", F.col("message_id").alias("up"), F.lit(True).alias("known"))
    at = stored(messages.withColumn("up", F.col("parent_id")).join(own, ["tree_id", "up"], "left").select(
        "tree_id", "message_id", F.when(F.col("known"), F.col("up")).alias("up"),
        F.col("score").alias("total"), F.lit(1).cast("long").alias("n_turns")), "replies")
    parents = at.filter("up is not null").select("tree_id", F.col("up").alias("message_id")).distinct()
    leaves = at.select("tree_id", "message_id").join(parents, ["tree_id", "message_id"], "left_anti")
    most, steps = messages.count(), []
    while 2 ** len(steps) <= most and at.filter("up is not null").head(1):
        steps.append(at.filter("up is not null").select("tree_id", "message_id", "up"))
        above = at.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"),
                          F.col("total").alias("more"), F.col("n_turns").alias("turns"))
        at = stored(at.join(above, ["tree_id", "up"], "left").select(
            "tree_id", "message_id", F.col("next").alias("up"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("n_turns") + F.coalesce("turns", F.lit(0))).alias("n_turns")), "replies")
    return at.filter("up is null").join(leaves, ["tree_id", "message_id"]).select(
        "tree_id", F.col("message_id").alias("leaf_id"), (F.col("total") / F.col("n_turns")).alias("score"), "n_turns"), steps


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    turns = F.split(text, END.replace("|", r"\|"))
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda turn: F.struct(
        unescape(F.substr(F.substring_index(turn, MESSAGE, 1), F.lit(len(START) + 1))).alias("role"),
        unescape(F.substring_index(turn, MESSAGE, -1)).alias("text")))


def read_learned(text: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(
        text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return digests of what reading them back gives."""
    done = format_branches(linear_replies(turns)).select(
        "tree_id", "text", read_turns(F.col("text")).alias("turns"), read_learned(F.col("text"), F.col("loss_spans")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"))
