"""Mixing, chat formatting, embeddings and the pipeline, on small rows made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tally.llm import chat, common, mixture, vectors


def test_components_equal_a_plain_search(spark):
    rng = np.random.default_rng(1)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 120, (90, 2))] + [(i, i + 1) for i in range(200, 230)]
    part = {n: n for e in edges for n in e}
    for _ in range(40):
        for a, b in edges:
            part[a] = part[b] = min(part[a], part[b])
    got = {r.node: r.component for r in common.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: p for n, p in part.items() if any(n in e and e[0] != e[1] for e in edges)}
    assert common.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_mixture_meets_its_targets_twice_alike(spark):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(["w"] * int(n)), ["a", "b", "c", None][min(3, i % 9)]) for i, n in enumerate(rng.integers(0, 60, 1500))]
    docs = spark.createDataFrame([*rows, (None, None, "a"), (3, "w w", "b")], "doc_id long, text string, source string")
    got = mixture.mix_sources(docs)
    for r in got.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 120 and r.most <= 2
    assert sorted(map(str, got.collect())) == sorted(map(str, mixture.mix_sources(docs).collect()))
    assert got.count() == docs.count() and mixture.mix_sources(docs.where("false")).count() == 0


def test_targets_are_reshared_until_none_is_above_its_cap(spark):
    sizes = {"a": 10, "b": 500, "c": 40, None: 1000}
    rows = spark.createDataFrame([(str(k), k, v) for k, v in sizes.items()], "key string, source string, source_size long")
    got = {r.source: r.target for r in mixture.source_targets(rows, (3, 1, 2), 1.5, 2).collect()}
    weights, want, left, free = dict(zip(["a", "b", "c", None], (3, 1, 2, 3))), dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values()), set(sizes)
    while left > 1e-9:
        total, share, left = sum(weights[s] for s in free), left, 0.0
        for s in list(free):
            want[s] += share * weights[s] / total
            if want[s] > 2 * sizes[s]:
                left += want[s] - 2 * sizes[s]
                want[s] = 2.0 * sizes[s]
                free.discard(s)
    assert all(abs(got[s] - want[s]) < 1e-6 for s in sizes)


def test_chats_are_read_back_whole(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK", 3)
    # Chat turns made up for the test, with the template's own marks in them.
    marks = ["### Assistant: hi</turn>\n", "\\### User: </turn> ok", "#####", "</turn", "<\\/turn>\\", "", None, "a]: b", "é\n\U0001f600"]
    turns = [(1, i, "assistant" if i % 2 else "user", m) for i, m in enumerate(marks)]
    odd = [(2, 0, "assistant", "first"), (2, None, None, "no role"), (2, 1, "tool] x\\", "out"), (3, 0, "system", "s"), (3, 1, "user", "u"), (3, 2, "assistant", "a")]
    got = {r.conv_id: r for r in chat.format_chats(spark.createDataFrame(turns + odd, "conv_id long, turn long, role string, text string")).select(
        "*", chat.read_turns(F.array_join("segments.text", "")).alias("turns")).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r, m or "") for _, _, r, m in turns]
    assert [(t.role, t.text) for t in got[2].turns] == [("", "no role"), ("assistant", "first"), ("tool] x\\", "out")]
    assert (got[1].valid, got[2].valid, got[3].valid) == (True, False, True)
    assert [s.text for s in got[3].segments if s.loss] == ["a"] and got[1].n_turns == len(marks)
    assert not any("</turn>" in s.text for s in got[1].segments if s.text != chat.END)


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF", 20)
    monkeypatch.setattr(vectors, "BLOCK", 30)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[:20] + rng.normal(scale=0.02, size=(20, 16)), base[:1] + rng.normal(scale=0.05, size=(60, 16)), base[:3]])
    rows = [(i, [float(v) for v in r], int(i % 2) if i < 60 else 0) for i, r in enumerate(x)]
    bad = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None, 1.0], 0), (904, rows[0][1], None), (905, [1.0, 2.0], 0)]
    got = {r.vec_id: r for r in vectors.find_near_vectors(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int")).collect()}
    unit, label = vectors.unit_rows([r[1] for r in rows], 16), np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    part = np.arange(len(rows))
    for _ in range(len(rows)):
        part = np.where(near, part[None, :], len(rows)).min(1)
    assert np.mean([got[i].n_links == near[i].sum() - 1 for i in range(len(rows))]) > 0.98
    assert np.mean([got[i].component_id == part[i] for i in range(len(rows))]) > 0.98
    assert all(got[b[0]].n_links == 0 and got[b[0]].kept for b in bad)
    assert vectors.find_near_vectors(spark.createDataFrame(bad[:1], "vec_id long, embedding array<double>, label int").where("false")).count() == 0
