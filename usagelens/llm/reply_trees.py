"""Turn trees of replies into chat-formatted conversations.

Every message names the message it answers. Repeated self-joins double the stretch of the
path each message knows towards its root, so a thread of n messages takes about log2(n)
joins. The branches of a tree are ranked by the scores of their messages, and each chosen
path from root to leaf becomes one conversation text.

The template marks turns with ``<|im_start|>role`` and ``<|im_end|>``. Inside a message
``<|`` is written ``<\\|`` (and ``<\\|`` as ``<\\\\|``, and so on), so no text can forge a marker and every
text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.workspace import stage

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """A text in which no control string can appear."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def as_reply_chain(conversations: DataFrame) -> DataFrame:
    """Plain conversations as trees of one branch: every row answers the one before it.

    Rows go by turn; rows of the same turn follow each other by role and text. NULL roles
    and texts are empty.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("node", F.row_number().over(order).cast("long"))
            .select(F.col("conv_id").alias("tree"), "node", F.nullif(F.col("node") - 1, F.lit(0)).alias("parent"),
                    "role", "text", F.lit(0.0).alias("score")))


def branches(messages: DataFrame) -> DataFrame:
    """All paths from a root to a leaf: tree, leaf, path (nodes from the root) and score, the
    mean score of its messages.

    ``messages`` has tree, node, parent and score; a node is unique in its tree. A message
    whose parent is missing is a root. Messages that answer each other in a circle have no
    root and are left out. NULL scores count as 0.
    """
    nodes = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select(F.col("tree").alias("_tree"), F.col("node").alias("_node"))
    above = F.col("_node").alias("above")
    paths = stage(nodes.join(known, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("parent") == F.col("_node")), "left")
                  .select("tree", "node", above, F.array("node").alias("path"), "score"), "reply_paths")
    done, rest = paths.where("above IS NULL"), paths.where("above IS NOT NULL")
    unfinished, before = rest.count(), None
    while unfinished and unfinished != before:  # only paths that miss their root go on
        upper = done.unionByName(rest).select(
            F.col("tree").alias("_tree"), F.col("node").alias("_node"), F.col("above").alias("_above"),
            F.col("path").alias("_path"), F.col("score").alias("_score"))
        longer = stage(rest.join(upper, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("above") == F.col("_node"))).select(
            "tree", "node", F.col("_above").alias("above"), F.concat("_path", "path").alias("path"),
            (F.col("score") + F.col("_score")).alias("score")), "reply_paths")
        done, rest = done.unionByName(longer.where("above IS NULL")), longer.where("above IS NOT NULL")
        unfinished, before = rest.count(), unfinished
    answered = nodes.select(F.col("tree").alias("_tree"), F.col("parent").alias("_parent")).distinct()
    return (done.join(answered, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("node") == F.col("_parent")), "left_anti")
            .select("tree", F.col("node").alias("leaf"), "path", (F.col("score") / F.size("path")).alias("score")))


def best_branches(paths: DataFrame, most: int = 1) -> DataFrame:
    """The ``most`` best paths of each tree by score, then length, then the smaller leaf."""
    order = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc(F.size("path")), "leaf")
    return paths.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= most)


def format_branches(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """One conversation for each path: tree, branch, formatted, and loss, the spans
    (first character from 1, length) of the texts a model should learn to write."""
    steps = paths.select("tree", "branch", F.posexplode("path").alias("place", "node"))
    spoken = messages.select(F.col("tree").alias("_tree"), F.col("node").alias("_node"), "role", "text")
    turn = F.struct("place", F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n")).alias("head"),
                    escape(F.coalesce("text", F.lit(""))).alias("body"),
                    F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned"))
    turns = (steps.join(spoken, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("node") == F.col("_node")))
             .groupBy("tree", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns")))
    empty = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<first:int,length:int>>").alias("spans"))

    def add(done: Column, one: Column) -> Column:
        first, length = done["at"] + F.length(one["head"]), F.length(one["body"])
        span = F.array(F.struct(first.alias("first"), length.alias("length")))
        return F.struct((first + length + len(END)).alias("at"),
                        F.when(one["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return turns.select("tree", "branch", text.alias("formatted"), F.aggregate("turns", empty, add)["spans"].alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, exactly as they were."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))
    return F.transform(parts, turn)


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order and unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(formatted, s["first"], s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats every conversation and sums up what can be read back from the result: turns,
    the text under the loss mask and the length of the whole, with SHA-256 digests."""
    messages = stage(as_reply_chain(conversations), "reply_messages")
    chats = format_branches(best_branches(branches(messages)), messages)
    read = chats.select("tree", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
