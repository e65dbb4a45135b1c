"""Pieces shared by several operators: folds, labelled samples, word caches and graph components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.joins import stored


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; null without an id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, in_training: Column, max_rows: int) -> DataFrame:
    """Texts with a 0/1 ``label`` for fitting a classifier: (doc_id, text, label), stored once.

    ``in_training`` selects the ids that may be learned from. At most ``max_rows`` ids are taken,
    by the order of a hash of the id, so the sample is the same in every run. An id that is
    labelled more than once counts as 1 if any of its labels is 1.
    """
    chosen = (
        labels.where(in_training & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # The id list has at most max_rows rows, which bounds the broadcast.
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return stored(texts.join(F.broadcast(chosen), "doc_id"))


EDGES_PER_TASK = 200_000


class Cache(dict):
    """A dict that computes missing values with ``make`` and starts again when it gets too large."""

    def __init__(self, make: Callable, max_size: int = 400_000):
        super().__init__()
        self.make = make
        self.max_size = max_size

    def __missing__(self, key):
        if len(self) >= self.max_size:
            self.clear()
        value = self[key] = self.make(key)
        return value


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of an undirected graph: (node, component), for every node with an edge.

    ``component`` is the smallest node id that is reachable. Each round hangs the neighbours of
    every node on its smallest neighbour, first those above the node, then those below it, so the
    number of rounds grows with the logarithm of the longest path. All rounds are shuffles by
    node with map-side minima; adaptive execution splits the joins of nodes with many edges.
    """
    x, y = F.col(a).cast("long"), F.col(b).cast("long")
    stars = stored(edges.where(x != y).select(F.greatest(x, y).alias("hi"), F.least(x, y).alias("lo")).distinct())
    signature = F.struct(F.count("*").alias("n"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")))
    before = None
    while (now := stars.agg(signature).first()[0]) != before:
        before = now
        ends = F.array(F.struct(F.col("hi").alias("u"), F.col("lo").alias("v")), F.struct(F.col("lo").alias("u"), F.col("hi").alias("v")))
        both = stars.select(F.inline(ends))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        above = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        lowest = above.groupBy("hi").agg(F.min("lo").alias("m"))
        # Each node hangs on its lowest neighbour, and so do its other lower neighbours.
        hung = F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))
        after = above.join(lowest, "hi").select(F.inline(hung)).where("hi != lo").distinct()
        # As many tasks as the edges need, however many the session's shuffles have.
        stars = stored(after.coalesce(1 + now["n"] // EDGES_PER_TASK))
    return stars.select(F.inline(F.array(F.struct(F.col("hi").alias("node"), F.col("lo").alias("component")), F.struct(F.col("lo").alias("node"), F.col("lo").alias("component"))))).distinct()
