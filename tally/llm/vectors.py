"""Near-duplicate embeddings with a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction, at a point taken from a sample.
Vectors close to a split go to both sides, so near pairs rarely part. Every vector is compared with
those in its leaves, with the exact cosine. A pair that meets in several leaves counts in the
first one only, which gives each vector's number of links without a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.common import components
from tally.operators.joins import join_small, stored
from tally.sources.tables import read_table

TREES = 5
# Vectors that the split points are taken from, at most; each leaf should get SAMPLED_LEAF of them.
SAMPLE = 50_000
SAMPLED_LEAF = 12
LEAF = 250
# Leaves with more vectors of one label are compared block by block.
BLOCK = 3000


@dataclass
class Forest:
    """Per tree and level a direction, per tree and node a split point; children of node i are 2i+1 and 2i+2."""

    directions: np.ndarray  # (trees, depth, width)
    splits: np.ndarray  # (trees, 2 ** depth - 1)
    margin: float

    @classmethod
    def fit(cls, sample: np.ndarray, width: int, depth: int, cosine: float, trees: int = TREES, seed: int = 5) -> Forest:
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(trees, depth, width))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        splits = np.zeros((trees, 2**depth - 1))
        for tree in range(trees):
            node = np.zeros(len(sample), np.int64)
            for level in range(depth):
                along = sample @ directions[tree, level]
                for own in range(2**level - 1, 2 ** (level + 1) - 1):
                    inside = along[node == own]
                    if len(inside):
                        splits[tree, own] = np.quantile(inside, rng.uniform(0.4, 0.6))
                node = 2 * node + 1 + (along >= splits[tree, node])
        # Half the typical distance, along a random direction, of two vectors that just link.
        return cls(directions, splits, 0.5 * ((2 - 2 * cosine) / max(1, width)) ** 0.5)

    def leaves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row numbers, leaf numbers) of unit vectors; leaf numbers differ between trees."""
        rows, leaves = [], []
        trees, depth = self.directions.shape[:2]
        for tree in range(trees):
            row, node = np.arange(len(x)), np.zeros(len(x), np.int64)
            for level in range(depth):
                beyond = (x @ self.directions[tree, level])[row] - self.splits[tree, node]
                left, right = beyond < self.margin, beyond >= -self.margin
                row = np.concatenate([row[left], row[right]])
                node = np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
            rows.append(row)
            leaves.append(node + tree * 2 ** (depth + 1))
        return np.concatenate(rows), np.concatenate(leaves)


def unit_rows(vectors: list, width: int) -> np.ndarray:
    """The vectors in double precision, scaled to length 1 and filled up with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    out /= np.abs(out).max(1, keepdims=True, initial=1e-300)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def _first_meetings(leaves: np.ndarray, a: np.ndarray, b: np.ndarray, leaf: int) -> np.ndarray:
    """Whether ``leaf`` is the lowest leaf that the rows a[i] and b[i] share."""
    out = np.empty(len(a), bool)
    for start in range(0, len(a), 50_000):
        x, y = leaves[a[start : start + 50_000]], leaves[b[start : start + 50_000]]
        earlier = (x[:, :, None] == y[:, None, :]) & (x[:, :, None] >= 0) & (x[:, :, None] < leaf)
        out[start : start + 50_000] = ~earlier.any((1, 2))
    return out


def _compare(cosine: float):
    def run(table: pa.Table) -> pa.Table:
        """Links and local components of one leaf and label, or of two blocks of it."""
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        block, leaf = table["block"].to_numpy(), table["leaf"][0].as_py()
        one, other = table["one"][0].as_py(), table["other"][0].as_py()
        vectors = table["embedding"].to_pylist()
        x = unit_rows(vectors, len(vectors[0]))
        lists = table["leaves"].to_pylist()
        leaves = np.full((len(ids), max(map(len, lists))), -1, np.int64)
        for i, own in enumerate(lists):
            leaves[i, : len(own)] = own
        links, part = np.zeros(len(ids), np.int64), np.arange(len(ids))
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == other)
        for start in range(0, len(left), 256):
            rows = left[start : start + 256]
            near = x[rows] @ x[right].T >= cosine
            a, b = np.nonzero(near)
            a, b = rows[a], right[b]
            keep = a < b if one == other else np.ones(len(a), bool)
            a, b = a[keep], b[keep]
            first = _first_meetings(leaves, a, b, leaf)
            np.add.at(links, a[first], copies[b[first]])
            np.add.at(links, b[first], copies[a[first]])
            for i, row in enumerate(rows):
                parts = np.unique(part[np.append(right[near[i]], row)])
                if len(parts) > 1:
                    part[np.isin(part, parts)] = parts[0]
        lowest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(lowest, part, ids)
        return pa.table({"vec_id": ids, "links": links, "near": lowest[part]})

    return run


def find_near_vectors(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Vectors are linked when their labels are equal and their cosine is at least ``cosine``; each
    link found is exact. Null labels, vectors that are null or zero or hold a null or a non-finite
    component, and vectors of different length are linked with nothing. Rows with equal vectors and
    labels are links of each other. A row without an id has no component of its own and is kept
    only when no row with an id has the same vector.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding", "label", usable.alias("usable"), F.xxhash64("embedding", "label").alias("key"))
    classes = stored(
        rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    owned = classes.where("vec_id is not null")
    width, most = owned.groupBy("label").agg(F.max(F.size("embedding")).alias("w"), F.count("*").alias("n")).agg(F.max("w"), F.max("n")).first()
    spark = embeddings.sparkSession
    if not width:
        found = spark.createDataFrame([], "vec_id long, links long, component long")
    else:
        sample = owned.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()["embedding"].to_pylist()
        depth = int(max(0, min(np.ceil(np.log2(most / LEAF)), np.floor(np.log2(len(sample) / SAMPLED_LEAF)))))
        forest = spark.sparkContext.broadcast(Forest.fit(unit_rows(sample, width), width, depth, cosine))

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, whole.num_rows, 2000):
                    batch = whole.slice(start, 2000)
                    row, leaf = forest.value.leaves(unit_rows(batch["embedding"].to_pylist(), width))
                    order = np.lexsort((leaf, row))
                    own = np.split(leaf[order], np.cumsum(np.bincount(row, minlength=batch.num_rows))[:-1])
                    copied = batch.take(pa.array(row))
                    yield pa.record_batch([*copied.columns, pa.array(leaf), pa.array([own[r] for r in row], pa.list_(pa.int64()))], [*copied.schema.names, "leaf", "leaves"])

        kept = owned.select("vec_id", "label", "embedding", "copies")
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema.fields)
        placed = stored(kept.mapInArrow(place, f"{fields}, leaf long, leaves array<long>").withColumn("size", F.size("embedding")))
        group = ["leaf", "label", "size"]
        large = placed.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
        dealt = join_small(placed, large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        dealt = dealt.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        pairs = dealt.withColumn("one", F.least("block", "with")).withColumn("other", F.greatest("block", "with")).drop("with", "blocks")
        met = stored(pairs.groupBy(*group, "one", "other").applyInArrow(_compare(cosine), "vec_id long, links long, near long"))
        parts = components(met.where("vec_id != near"), "vec_id", "near")
        found = met.groupBy("vec_id").agg(F.sum("links").alias("links")).join(parts, F.col("vec_id") == F.col("node"), "left").select("vec_id", "links", "component")
    by_class = classes.join(found, "vec_id", "left").select(
        F.xxhash64("embedding", "label").alias("key"), F.col("embedding").alias("e"), F.col("label").alias("l"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"),
    )
    same = (rows.key == by_class.key) & rows.usable & (rows.embedding == F.col("e")) & (rows.label == F.col("l"))
    own = F.coalesce("component", "vec_id")
    return rows.join(by_class, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), F.coalesce(F.col("vec_id") == own, own.isNull()).alias("kept")
    )


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors among all embeddings of a label."""
    return find_near_vectors(read_table(spark, tables_dir, "embeddings"))
