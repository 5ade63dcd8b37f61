"""Prefix trees of conversations, which show how much of them a model would read more than once.

A node stands for a sequence of first turns; its members are the conversations that start with it. The tree is
built as a burst trie. All conversations start in one container under the root. A container with more than
``CONTAINER`` different conversations bursts: its head becomes a node of the upper tree, and its conversations
move on to containers by their next turn. When none is too large, each container is sorted, and one sweep over
neighbours yields its nodes. The nodes above are summed up from the containers below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.session import checkpoint_dir

#: Different conversations that one container holds at most, unless they share all turns of the shortest.
CONTAINER = 10_000
#: Parts in which the conversations of a container look up whether it bursts.
PARTS = 32
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ended_conv_id long"
COLUMNS = [kind.split()[0] for kind in NODE.split(", ")]
SWEPT = pa.schema([(name, pa.int64()) for name in COLUMNS] + [("head", pa.list_(pa.binary())), ("chars", pa.list_(pa.int64()))])


def conversation_paths(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, chars): per conversation the ids of its turns in order, and how long their texts are.

    ``turns`` has conv_id, turn, role and text; ``others`` may list conversations (conv_id) that have no turns.
    Turns come by ``turn``, null first; equal ones by role and then by id. Null roles and texts count as empty.
    Equal turns have equal ids, 128 bits of a SHA-256. Rows without conv_id are left out. A conversation
    takes about 50 bytes of memory for each turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    number = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), number.alias("id"), F.length(text).cast("long").alias("chars")).alias("said"))
    if others is not None:
        rows = rows.unionByName(others.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    paths = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("said")).alias("said"))
    return paths.select("conv_id", F.col("said.id").alias("path"), F.col("said.chars").alias("chars"))


@dataclass
class _Node:
    depth: int
    chars: int
    n_convs: int = 0
    least: int | None = None
    leaves: int = 0
    saved: int = 0
    ended: int | None = None
    children: list[list] = field(default_factory=list)

    def take(self, n_convs: int, least: int) -> None:
        self.n_convs += n_convs
        self.least = least if self.least is None else min(self.least, least)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted containers; the top node of each has its path as ``head``, and its parent is still open."""
    rows: list[list] = []
    branch: list[_Node] = []
    path, chars, top = [], [], 0

    def close() -> None:
        node = branch.pop()
        for child in node.children:
            child[2] = node.least
            rows.append([*child, None, None])
        leaves, saved = node.leaves or 1, node.saved + (node.n_convs - 1) * node.chars
        row = [node.least, node.depth, None, node.n_convs, len(node.children), leaves, saved, node.ended]
        if branch:
            branch[-1].take(node.n_convs, node.least)
            branch[-1].leaves += leaves
            branch[-1].saved += saved
            branch[-1].children.append(row)
        else:
            rows.append([*row, path[:top], chars[:top]])

    def ready() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(SWEPT)
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, SWEPT.types)], schema=SWEPT)

    for batch in batches:
        for row in batch.to_pylist():
            shared = next((n for n, (a, b) in enumerate(zip(path, row["path"])) if a != b), min(len(path), len(row["path"])))
            other = top != row["taken"] or shared < top
            while branch and (other or branch[-1].depth > shared):
                close()
            path, chars, top = row["path"], row["chars"], row["taken"]
            for depth in range(branch[-1].depth + 1 if branch else top, len(path) + 1):
                branch.append(_Node(depth, chars[depth - 1] if depth else 0))
            branch[-1].take(row["n"], row["first"])
            branch[-1].ended = row["first"]
        yield ready()
    while branch:
        close()
    yield ready()


def _start(path: Column | str, length: Column | int) -> Column:
    return F.slice(path, F.lit(1), length if isinstance(length, Column) else F.lit(length))


def _burst(kinds: DataFrame) -> DataFrame:
    """Add ``taken``: how many turns of each path lead to its container, one more than it has if it ends above."""
    kinds = kinds.withColumn("taken", F.lit(0)).checkpoint()
    while True:
        held = kinds.where("taken <= size(path)").select(_start("path", F.col("taken")).alias("head"))
        large = held.groupBy("head").count().where(F.col("count") > CONTAINER).select("head").checkpoint()
        if large.isEmpty():
            return kinds
        large = large.select("head", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"), F.lit(1).alias("more"))
        placed = kinds.withColumns({"head": F.when(F.expr("taken <= size(path)"), _start("path", F.col("taken"))), "part": F.pmod(F.xxhash64("first"), F.lit(PARTS)).cast("int")})
        moved = placed.join(large, ["head", "part"], "left").withColumn("taken", F.col("taken") + F.coalesce("more", F.lit(0)))
        kinds = moved.select(kinds.columns).checkpoint()


def prefix_trie(paths: DataFrame) -> DataFrame:
    """All nodes of the prefix tree of ``conversation_paths``, with the root, which has depth 0 and no parent.

    A node's ``conv_id`` is its smallest member, so conv_id and depth identify it. ``n_convs`` counts members,
    ``n_children`` the nodes right below and ``n_leaves`` the childless nodes in its subtree, itself included.
    ``saved_tokens`` sums, over its subtree, the characters of each node's last text times its members but
    one: what needn't be read again. ``ended_conv_id`` is the smallest conversation that ends at the node, if any
    does. Without conversations there are no nodes.
    """
    checkpoint_dir(paths.sparkSession)
    kinds = _burst(paths.groupBy("path", "chars").agg(F.count("*").alias("n"), F.min("conv_id").alias("first")))
    held = kinds.where("taken <= size(path)").repartition(_start("path", F.col("taken"))).sortWithinPartitions("path")
    swept = held.mapInArrow(_sweep, NODE + ", head array<binary>, chars array<long>").checkpoint()
    tops = swept.where("head is not null")

    # What containers, and conversations that end above them, add to each node on the way from the root.
    ended = kinds.where("taken > size(path)").select(F.col("path").alias("head"), "chars", F.col("n").alias("n_convs"), F.col("first").alias("conv_id"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"), F.col("first").alias("ended"))
    parts = tops.where("depth > 0").select("head", "chars", "n_convs", "conv_id", "n_leaves", "saved_tokens", F.lit(None).cast("long").alias("ended")).unionByName(ended)
    last = F.size("head") - F.col("ended").isNull().cast("int")
    parts = parts.withColumn("depth", F.explode(F.sequence(F.lit(0), last)))
    below = F.when(F.col("depth") < F.size("head"), _start("head", F.col("depth") + 1))
    upper = parts.withColumns({"below": below, "ended": F.when(below.isNull(), F.col("ended")), "chars": F.coalesce(F.get("chars", F.col("depth") - 1), F.lit(0)), "head": _start("head", F.col("depth"))})
    upper = upper.groupBy("head", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count_distinct("below").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("lower"), F.max("ended").alias("ended_conv_id"), F.max("chars").alias("chars"),
    ).checkpoint()
    own = upper.select((F.col("chars") * (F.col("n_convs") - 1)).alias("own"), F.explode(F.transform(F.sequence(F.lit(0), "depth"), lambda n: _start("head", n))).alias("head"))
    upper = upper.join(own.groupBy("head").agg(F.sum("own").alias("own")), "head").withColumn("saved_tokens", F.col("lower") + F.col("own"))

    known = [c for c in COLUMNS if c != "parent_conv_id"]
    open_ends = tops.select("head", *known).unionByName(upper.select("head", *known)).withColumn("above", F.when(F.col("depth") > 0, _start("head", F.size("head") - 1)))
    parents = upper.select(F.col("head").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    linked = open_ends.join(parents, "above", "left").select(COLUMNS)
    return swept.where("head is null").select(COLUMNS).unionByName(linked.select(*(F.col(c).cast("long") for c in COLUMNS)))


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for the rows of each path, which lie behind one another."""
    path, first, digest = None, None, sha256()
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["path"] != path:
                done += [(first, digest.hexdigest())] if path is not None else []
                path, first, digest = row["path"], row["first"], sha256()
            else:
                digest.update(b",")
            digest.update(row["ids"].encode())
        yield pa.RecordBatch.from_pylist([{"ended_conv_id": a, "ends_sha256": b} for a, b in done], pa.schema([("ended_conv_id", pa.int64()), ("ends_sha256", pa.string())]))
    if path is not None:
        yield pa.RecordBatch.from_pylist([{"ended_conv_id": first, "ends_sha256": digest.hexdigest()}])


def trie_report(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree, each with a digest of the conversations that end there.

    The list behind a digest is put together in blocks of neighbouring ids, so that however many conversations
    are equal, one task reads no more than a row for each block, and none holds the list.
    """
    checkpoint_dir(turns.sparkSession)
    paths = conversation_paths(turns, others).checkpoint()
    block = F.shiftright("conv_id", 10).alias("block")
    blocks = paths.groupBy("path", block).agg(F.min("conv_id").alias("first"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    digests = blocks.repartition("path").sortWithinPartitions("path", "block").mapInArrow(_list_digests, "ended_conv_id long, ends_sha256 string")
    nodes = prefix_trie(paths).join(digests, "ended_conv_id", "left")
    return nodes.select(*COLUMNS[:-1], F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
