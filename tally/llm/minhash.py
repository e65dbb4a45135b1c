"""Near-duplicate texts by MinHash sketches, banding and exact comparison.

A text's set holds its distinct shingles of neighbouring words. Sketches are filled by rounds of
hashed bin placement: each round hashes every shingle to a bin and a value, and an empty bin takes
the smallest value that reaches it. From the round numbered like the sketch size on, shingles go
to one given bin each round, so every bin gets filled after at most twice that many rounds; for
most texts two or three are enough. Two sketches agree in a bin with the probability of the sets'
Jaccard similarity.

Texts that agree in a whole band of bins are candidates. Candidates are gathered into groups,
groups into blocks of a bounded number of texts and shingles, and the full sets are compared inside
the blocks. A few texts of the group, its anchors, are in each of its blocks, so that near copies of
different blocks are linked through them.

Texts that are still not linked to the main part of their group can only have links to texts that
share one of their rare shingles: if the shingles are put into any fixed order, two sets of similarity
0.8 have one in common among the first fifth of each. Shingles that no anchor has come first. Texts
with such a shingle in common form smaller groups, in which those outside the main part are compared
with all others, two blocks at a time. So no pair of candidates is left out and no list of pairs is
ever made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.common import Cache, components
from tally.operators.joins import stored
from tally.sources.tables import read_table

# 36 bands of 5 bins miss a pair of similarity 0.8 with a probability below one in a million.
BANDS, ROWS = 36, 5
BINS = BANDS * ROWS
# A block has about this many texts or shingles at most.
BLOCK, BLOCK_SHINGLES = 2000, 2_000_000
ANCHORS = 16
MULTIPLY = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray, seed: int) -> np.ndarray:
    x = (x ^ np.uint64(seed * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF)) * MULTIPLY
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def word_hashes() -> Cache:
    return Cache(xxhash.xxh3_64_intdigest)


def shingles(text: str | None, words: int, cache: Cache) -> np.ndarray:
    """Ascending 64-bit hashes of the text's distinct shingles of ``words`` words.

    A to Z are lower-cased and ASCII white space separates words. A text with fewer words has its
    whole sequence as its only shingle; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    ids = np.array([cache[w] for w in found], np.uint64)
    width = min(words, len(ids))
    out = np.full(len(ids) - width + 1, width, np.uint64)
    for k in range(width):
        out = _mix(out * MULTIPLY + ids[k : len(ids) - width + 1 + k], k + 1)
    return np.unique(out)


def sketch(items: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The set's sketch: one 64-bit value for each bin, all filled."""
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(bins, none, np.uint64)
    empty = np.ones(bins, bool)
    for turn in range(2 * bins):
        hashed = _mix(items, turn + 11)
        best = np.full(bins, none, np.uint64)
        if turn < bins:
            np.minimum.at(best, ((hashed >> np.uint64(32)) % np.uint64(bins)).astype(np.int64), hashed)
        else:
            best[turn - bins] = hashed.min()
        new = empty & (best != none)
        out[new] = best[new] ^ np.uint64(turn)
        empty &= ~new
        if not empty.any():
            break
    return out


def band_keys(values: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key for each band of the sketch."""
    parts = values.reshape(bands, -1)
    out = np.arange(1, bands + 1, dtype=np.uint64) * MULTIPLY
    for k in range(parts.shape[1]):
        out = _mix(out + parts[:, k], k + 1)
    return out


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_hashes()
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch["text"].to_pylist():
                items = shingles(text, words, cache)
                sizes.append(len(items))
                digests.append(xxhash.xxh3_128_digest(items.tobytes()) if len(items) else None)
                keys.append(band_keys(sketch(items)).view(np.int64) if len(items) else [])
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])

    return run


def linked(sets: list[np.ndarray], queries: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query number, the numbers of the sets whose Jaccard similarity reaches ``percent``."""
    sizes = np.array([len(s) for s in sets], np.int64)
    items = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(items, kind="stable")
    items, owners = items[order], owners[order]
    for q in queries:
        first, last = np.searchsorted(items, sets[q], "left"), np.searchsorted(items, sets[q], "right")
        length = last - first
        at = np.repeat(first - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
        both = np.bincount(owners[at], minlength=len(sets))
        yield q, np.flatnonzero(100 * both >= percent * (sizes + sizes[q] - both))


def _compare(percent: int):
    """Edges that join the linked texts of one block; ``asked`` marks those to compare with all."""

    def run(table: pa.Table) -> pa.Table:
        ids, asked = table["doc_id"].to_pylist(), np.flatnonzero(np.array(table["asked"].to_pylist(), bool))
        sets = [np.frombuffer(s, np.uint64) for s in table["items"].to_pylist()]
        root = list(range(len(ids)))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        edges = []
        for q, near in linked(sets, asked, percent):
            for other in near:
                a, b = top(int(q)), top(int(other))
                if a != b:
                    root[a] = b
                    edges.append((ids[q], ids[other]))
        return pa.table({"a": pa.array([e[0] for e in edges], pa.int64()), "b": pa.array([e[1] for e in edges], pa.int64())})

    return run


def _sets(words: int):
    """The shingle sets of texts, only where the text is the one that the digest stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_hashes()
        for batch in batches:
            sets = [shingles(t, words, cache).tobytes() for t in batch["text"].to_pylist()]
            right = pa.array([xxhash.xxh3_128_digest(s) == d for s, d in zip(sets, batch["digest"].to_pylist(), strict=True)])
            kept = ["doc_id", "pool", "blocks", "anchor", "n_shingles"]
            out = pa.record_batch([*(batch[name] for name in kept), pa.array(sets, pa.binary())], [*kept, "items"])
            yield out.filter(right)

    return run


def _rare_first(percent: int):
    """Of each text at home in the block, as many shingles as near copies must share one of, the rarest first."""

    def run(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in table["items"].to_pylist()]
        anchors = [s for s, anchor in zip(sets, table["anchor"].to_pylist(), strict=True) if anchor]
        common, count = np.unique(np.concatenate([*anchors, np.empty(0, np.uint64)]), return_counts=True)
        keys = []
        for items in sets:
            at = np.searchsorted(common, items)
            at[at == len(common)] = 0
            often = np.where(common[at] == items, count[at], 0) if len(common) else np.zeros(len(items), np.int64)
            keys.append(items[np.lexsort((items, often))[: len(items) - -(-percent * len(items) // 100) + 1]].view(np.int64))
        out = pa.table({"doc_id": table["doc_id"], "pool": table["pool"], "keys": pa.array(keys, pa.list_(pa.int64()))})
        return out.filter(table["home"])

    return run


def _blocks(rows: Column) -> Column:
    """How many blocks are needed for the texts among ``rows``."""
    shingles_held = F.coalesce(F.sum(F.when(rows, F.col("n_shingles"))), F.lit(0))
    return F.ceil(F.greatest(F.count_if(rows) / BLOCK, shingles_held / BLOCK_SHINGLES)).cast("int")


def _meetings(members: DataFrame) -> DataFrame:
    """Which texts meet: (group, low, high, doc_id, asked), from (doc_id, group, asked, n_shingles).

    The asked texts of a group and its others are dealt into blocks. Each block of asked texts meets
    every other block once.
    """
    sizes = members.groupBy("group").agg(_blocks(F.col("asked")).alias("askers"), _blocks(~F.col("asked")).alias("others"))
    hashed, every = F.xxhash64("doc_id"), F.col("askers") + F.col("others")
    own = F.when(F.col("asked"), F.pmod(hashed, "askers")).otherwise(F.col("askers") + F.pmod(hashed, F.greatest("others", F.lit(1))))
    partners = F.sequence(F.lit(0), F.when(F.col("asked"), every).otherwise(F.col("askers")) - 1)
    dealt = members.join(sizes.where("askers > 0"), "group").select("group", "doc_id", "asked", own.alias("own"), every.alias("every"), F.explode(partners).alias("partner"))
    return dealt.where("partner != own or every = 1").select("group", F.least("own", "partner").alias("low"), F.greatest("own", "partner").alias("high"), "doc_id", "asked")


def _outside_links(sets: DataFrame, links: DataFrame, percent: int) -> DataFrame | None:
    """Links of the texts that ``links`` leave outside the main part of a group of several blocks."""
    split = sets.where("blocks > 1")
    parts = components(links)
    placed = split.join(parts, split.doc_id == parts.node, "left").select("doc_id", "pool", "n_shingles", F.coalesce("component", "doc_id").alias("part")).distinct()
    main = placed.groupBy("pool", "part").agg(F.count("*").alias("n")).groupBy("pool").agg(F.max_by("part", F.struct("n", "part")).alias("main"))
    known = stored(placed.join(main, "pool").select("doc_id", "pool", "n_shingles", (F.col("part") != F.col("main")).alias("asked")))
    outside = known.where("asked")
    if outside.isEmpty():
        return None
    rare = _in_blocks(split.join(outside.select("pool").distinct(), "pool")).groupBy("pool", "block").applyInArrow(_rare_first(percent), "doc_id long, pool long, keys array<long>")
    keyed = stored(rare.join(known.select("doc_id", "asked"), "doc_id")).select("pool", "doc_id", "asked", F.explode("keys").alias("key"))
    shared = keyed.groupBy("pool", "key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"), F.max("asked").alias("wanted")).where("n > 1 AND wanted")
    groups = components(keyed.join(shared, ["pool", "key"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    members = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group")).join(known, "doc_id")
    met = _meetings(members).join(split.select("doc_id", "items"), "doc_id")
    return met.groupBy("group", "low", "high").applyInArrow(_compare(percent), "a long, b long")


def _in_blocks(sets: DataFrame) -> DataFrame:
    """Each text in its own block, where it is at home, and the anchors in all blocks of their group."""
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    blocks = F.when(F.col("anchor"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    return sets.select("pool", "doc_id", "items", "anchor", own.alias("own"), F.explode(blocks).alias("block")).withColumn("home", F.col("own") == F.col("block"))


def find_near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of (doc_id, text).

    Texts are linked when the Jaccard similarity of their sets of ``words``-word shingles is at
    least ``percent`` / 100. ``component_id`` is the smallest id reachable by links. Texts without
    words are linked with nothing. Rows with the same id and the same text share a row's result.
    A row without an id takes the component of its text, and is kept only if no row with an id has
    that text.
    """
    source = documents.select(F.col("doc_id").cast("long"), "text")
    described = stored(source.mapInArrow(_describe(words), "doc_id long, n_shingles long, digest binary, bands array<long>"))
    # Texts with equal sets form a class, and only its smallest id takes part in the search.
    classes = stored(
        described.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("owner"), F.max("n_shingles").alias("n_shingles")).where("owner is not null")
    )
    owners = described.join(classes.select("digest", "owner"), "digest").where("doc_id = owner").select("doc_id", F.explode("bands").alias("band")).distinct()
    shared = owners.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    pools = stored(components(owners.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    candidates = classes.join(pools, F.col("owner") == F.col("node")).select("digest", F.col("owner").alias("doc_id"), F.col("component").alias("pool"), "n_shingles")
    sizes = candidates.groupBy("pool").agg(_blocks(F.lit(True)).alias("blocks"), F.count("*").alias("texts"))
    anchor = F.pmod(F.xxhash64("doc_id", F.lit("anchor")), F.greatest(F.floor(F.col("texts") / ANCHORS), F.lit(1))) == 0
    wanted = candidates.join(sizes, "pool").select("doc_id", "digest", "pool", "blocks", "n_shingles", anchor.alias("anchor"))
    sets = source.join(wanted, "doc_id").mapInArrow(_sets(words), "doc_id long, pool long, blocks int, anchor boolean, n_shingles long, items binary")
    sets = stored(sets)

    inside = _in_blocks(sets).select("pool", "block", "doc_id", "items", F.lit(True).alias("asked"))
    links = stored(inside.groupBy("pool", "block").applyInArrow(_compare(percent), "a long, b long"))
    if not sets.where("blocks > 1").isEmpty() and (more := _outside_links(sets, links, percent)) is not None:
        links = stored(links.unionByName(more))
    found = classes.join(components(links), F.col("owner") == F.col("node"), "left").select("digest", F.coalesce("component", "owner").alias("component_id"))
    own = F.coalesce("component_id", "doc_id")
    return described.select("doc_id", "n_shingles", "digest").join(found, "digest", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(F.col("doc_id") == own, own.isNull()).alias("kept")
    )


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents by the shingles of two words."""
    return find_near_copies(read_table(spark, tables_dir, "documents"), words=2)
