"""Conversations for chat training from trees of replies.

Messages point to the message they answer. Branches, the paths from a tree's root to its leaves, are
enumerated by self-joins that double their reach each time, so a branch of n messages takes about log2(n)
joins. Branches are ranked within their tree by the sum of their messages' scores, and each chosen one
becomes one text with marked turns and a loss mask over what the assistant says.
"""

from __future__ import annotations

import re
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskscope.session import checkpoint_dir

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that this template or other common chat templates read as control marks begin like this.
CONTROL = r"(?=\||/?s>|<SYS>>|</SYS>>|/?INST\])"
ESCAPE = re.compile(r"([<\[])(\\*)" + CONTROL)
UNESCAPE = re.compile(r"([<\[])\\(\\*)" + CONTROL)
TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEPARATOR) + "(.*?)" + re.escape(END), re.DOTALL)
FORMATTED = "formatted string, loss array<struct<start:long,end:long>>"


def escape(text: str) -> str:
    """Put a backslash into every control string, one more where there are some already."""
    return ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


def format_turns(turns) -> tuple[str, list[tuple[int, int]]]:
    """One text for (role, text) turns, and where in it, in characters, the assistant's texts are."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role or "") + SEPARATOR, escape(text or "")
        if role == "assistant":
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), loss


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text as they were before formatting; null roles and texts come back empty."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _up(messages: DataFrame) -> list[DataFrame]:
    """Per round r the pointers (tree_id, node_id, up, points): ``up`` is 2**r messages above, null beyond the root.

    ``points`` sums the scores from the message to below ``up``. A parent that isn't there counts as none.
    Messages in or below a circle of replies never reach a root; the rounds end once all others have.
    """
    parents = messages.select("tree_id", F.col("node_id").alias("up")).distinct().withColumn("known", F.lit(True))
    linked = messages.select("tree_id", "node_id", F.col("parent_id").alias("up"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("points"))
    orphans = linked.where("up is null")
    known = linked.where("up is not null").join(parents, ["tree_id", "up"], "left").withColumn("up", F.expr("if(known, up, null)"))
    rounds = [orphans.unionByName(known.drop("known")).checkpoint()]
    count = rounds[0].count()
    while (1 << len(rounds)) <= 2 * count and not (pending := rounds[-1].where("up is not null")).isEmpty():
        above = rounds[-1].select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("next"), F.col("points").alias("more"))
        joined = pending.join(above, ["tree_id", "up"]).select("tree_id", "node_id", F.col("next").alias("up"), (F.col("points") + F.col("more")).alias("points"))
        rounds.append(rounds[-1].where("up is null").unionByName(joined).checkpoint())
    return rounds


def branch_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the ``branches`` best branches of every tree: (tree_id, leaf_id, turns, formatted, loss).

    ``messages`` has tree_id, node_id, parent_id, role, text and score; other columns are ignored. (tree_id,
    node_id) is unique. Branches with equal scores rank by leaf_id. Rows without tree_id or node_id, and
    those in or below a circle of replies, are left out. ``loss`` holds the spans of assistant texts.
    """
    checkpoint_dir(messages.sparkSession)
    messages = messages.where("tree_id is not null and node_id is not null")
    rounds = _up(messages)
    answered = rounds[0].where("up is not null").select("tree_id", F.col("up").alias("node_id")).distinct()
    leaves = rounds[-1].where("up is null").join(answered, ["tree_id", "node_id"], "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.desc("points"), "node_id")
    leaves = leaves.withColumn("place", F.row_number().over(best)).where(F.col("place") <= branches)
    paths = leaves.select("tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).cast("long").alias("height"))
    for number in reversed(range(len(rounds) - 1)):  # distances from the leaf are sums of powers of two
        jumps = rounds[number].where("up is not null").select("tree_id", "node_id", "up")
        higher = paths.join(jumps, ["tree_id", "node_id"]).select("tree_id", "leaf_id", F.col("up").alias("node_id"), (F.col("height") + (1 << number)).alias("height"))
        paths = paths.unionByName(higher).checkpoint()
    turn = F.struct((-F.col("height")).alias("place"), "role", "text")
    turns = paths.join(messages.select("tree_id", "node_id", "role", "text"), ["tree_id", "node_id"])
    turns = turns.groupBy("tree_id", "leaf_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def formatted(turns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([format_turns((t["role"], t["text"]) for t in row) for row in turns], columns=["formatted", "loss"])

    chat = F.pandas_udf(formatted, FORMATTED)("turns")
    return turns.withColumn("chat", chat).select("tree_id", "leaf_id", F.transform("turns", lambda t: t.dropFields("place")).alias("turns"), "chat.*")


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees in which each row answers the one before.

    Rows are ordered by turn, nulls first; equal turns by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = conversations.select(F.col("conv_id").alias("tree_id"), place.alias("node_id"), "role", "text")
    return rows.withColumns({"parent_id": F.expr("nullif(node_id - 1, 0)"), "score": F.lit(1)})


def _read_back(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
    rows = []
    for text, spans in zip(formatted, loss):
        turns = read_turns(text)
        learned = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
        everything = "".join(f"{role}\n{said}\n" for role, said in turns)
        rows.append((len(turns), sha256(everything.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(text)))
    return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_report(conversations: DataFrame) -> DataFrame:
    """Format every conversation and report what can be read back from the formatted text and its loss mask."""
    chats = branch_conversations(reply_chains(conversations))
    kinds = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    read = chats.select(F.col("tree_id").alias("conv_id"), F.pandas_udf(_read_back, kinds)("formatted", "loss").alias("read"))
    return read.select("conv_id", "read.*")
