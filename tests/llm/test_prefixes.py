"""Shared beginnings of conversations, against a dictionary of all prefixes. The chats are made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tally.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_nodes(talks):
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p] for p in members}
    out = set()
    for p, convs in members.items():
        below = [q for q in members if q[: len(p)] == p]
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(p))
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q)
        parent = min(members[p[:-1]]) if p else None
        out.add((min(convs), len(p), parent, len(convs), len(children[p]), sum(not children[q] for q in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("rows_per_chunk", [20_000, 3])
def test_nodes_equal_all_prefixes(spark, monkeypatch, rows_per_chunk):
    monkeypatch.setattr(prefixes, "CHUNK_ROWS", rows_per_chunk)
    rng = np.random.default_rng(1)
    words = ["hé", "", "a", "bb", "x" * 300]
    talks = {int(c): [("user" if i % 2 else "bot", words[w]) for i, w in enumerate(rng.zipf(1.6, rng.integers(0, 7)) % 5)] for c in range(-3, 160)}
    talks[500] = [("user", str(i)) for i in range(400)]
    talks[501], talks[502] = talks[500][:200], talks[500][:399] + [("user", "other")]
    rows = [(c, i if i else None, r if r != "bot" else None, t or None, "kept") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    talks = {c: [(r if r != "bot" else "", t) for r, t in turns] for c, turns in talks.items()}
    table = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = [tuple(r) for r in prefixes.prefix_nodes(table, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_nodes(talks)
    assert prefixes.prefix_nodes(table.where("false")).count() == 0


def test_branches_keep_every_node_through_all_layouts():
    rng = np.random.default_rng(3)
    branches, nodes, rooms = prefixes.Branches(), {}, set()
    for byte in rng.permutation(256).tolist():
        nodes[byte] = prefixes.Node(bytes([byte]))
        branches = branches.put(byte, nodes[byte])
        rooms.add(branches.room)
        assert all(branches.get(b) is nodes.get(b) for b in range(256))
    assert rooms == {4, 16, 48, 256}
