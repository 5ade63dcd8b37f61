"""The prefix tree against one built in plain Python, with containers of all sizes."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from riskscope.llm import prefix_trie


def tree(conversations):
    """Every node as the tuple that the report gives."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)

    def below(path):
        counts = [below(child) for child in children.get(path, [])]
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        return sum(leaves for leaves, _ in counts) or 1, own + sum(saved for _, saved in counts)

    rows = set()
    for path, convs in members.items():
        ends = ",".join(str(conv) for conv in sorted(convs) if len(conversations[conv]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        rows.add((min(convs), len(path), parent, len(convs), len(children.get(path, [])), *below(path), sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("container", [1, 4, 10_000])
def test_nodes(spark, monkeypatch, container):
    """Made-up chats: shared starts, copies, prefixes of others, nulls, equal turn numbers, one without turns."""
    monkeypatch.setattr(prefix_trie, "CONTAINER", container)
    choose, conversations = random.Random(6), {-7: [("user", "only one")], 3000: []}
    for conv in range(60):
        conversations[conv * 37] = [(choose.choice(["user", ""]), "é" * choose.randint(0, 2)) for _ in range(choose.randint(0, 5))]
    conversations |= {5000 + n: conversations[37] for n in range(40)}
    rows = [(conv, n if n else None, role or None, text or None, 1) for conv, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", 1))
    choose.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path int")
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    found = prefix_trie.trie_report(turns, ids).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == tree(conversations)


def test_repeated_rows_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    nodes = prefix_trie.prefix_trie(prefix_trie.conversation_paths(turns)).collect()
    assert (1, 0, None, 2) in {tuple(r)[:4] for r in nodes} and max(r.depth for r in nodes) == 3
    assert prefix_trie.trie_report(turns.where("false")).count() == 0
