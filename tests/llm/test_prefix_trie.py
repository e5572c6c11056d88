"""Prefix trie of conversations, against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantline.llm import prefix_trie


def expected(rows: list[tuple], lender=lambda c: c, lent=lambda c: 0) -> set[tuple]:
    """All nodes, from the whole turns themselves."""
    said = defaultdict(list)
    for conv, turn, role, text in rows:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(turns)] for c, turns in said.items()}
    whole = {c: tuple(said.get(lender(c), [])[:lent(c)] + turns[lent(c):]) for c, turns in said.items()}
    members, children, below, nodes = defaultdict(list), defaultdict(int), defaultdict(lambda: [0, 0]), set()
    for c, turns in whole.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves = below[node][0] or 1
        saved = below[node][1] + (len(members[node]) - 1) * words
        if node:
            below[node[:-1]][0] += leaves
            below[node[:-1]][1] += saved
        ends = ",".join(str(c) for c in sorted(members[node]) if whole[c] == node)
        nodes.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), children[node],
                   leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.fixture()
def turns() -> list[tuple]:
    """Made-up chat turns: shared openings, one very long conversation, nulls, and equal conversations."""
    draw = random.Random(8)
    rows = [(c, t, draw.choice(["user", "bot"]), draw.choice(["hi", "how are you", ""])) for c in range(40)
            for t in range(draw.randrange(1, 7))]
    rows += [(c, t, "user", f"line {t}") for c in (50, 51) for t in range(90 - c)]
    return [*rows, (60, None, None, None), (60, 2, "user", "one\ttwo three"), (61, None, "", ""), (70, 1, "bot", "wörd " * 5000)]


@pytest.mark.parametrize("piece,shard_rows", [(4096, 1 << 15), (3, 20)])
def test_nodes_equal_brute_force(spark, turns, piece, shard_rows):
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, depth int")
    nodes = prefix_trie.prefix_nodes(prefix_trie.numbered_turns(table), piece, shard_rows)
    assert {tuple(r) for r in nodes.collect()} == expected(turns)


def test_borrowed_openings(spark, turns):
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    borrowed = prefix_trie.with_shared_openings(
        prefix_trie.numbered_turns(table), F.col("conv_id") - F.col("conv_id") % 7, F.col("conv_id") % 4)
    assert {tuple(r) for r in prefix_trie.prefix_nodes(borrowed).collect()} == expected(
        turns, lambda c: c - c % 7, lambda c: c % 4)


def test_without_conversations(spark):
    rows = spark.createDataFrame([(None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    for table in (rows, rows.limit(0)):
        assert prefix_trie.prefix_nodes(prefix_trie.numbered_turns(table)).count() == 0


def test_slots_are_perfect_and_checked():
    draw = np.random.default_rng(1)
    low, high = draw.integers(-2**62, 2**62, (2, 5000))
    slots = prefix_trie.SlotTable(low, high)
    assert sorted(slots.find(low, high)) == list(range(5000))
    assert (slots.find(low, high + 1) == -1).all()
