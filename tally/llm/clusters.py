"""Clustering of vectors around centres, with a vector approximation file (VA-file).

Every dimension is cut into 16 cells, so a vector is stored a second time in half a byte per
component. For each round, tables list the smallest and largest squared distance between a cell and
each centre; adding them up over the dimensions gives an interval for the vector's distance to every
centre. Only where the intervals of several centres overlap is the full vector fetched and compared
exactly. New centres come from sums that every task adds up for its own vectors.

All numbers are integers, so results do not depend on how the rows are dealt into tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.joins import stored
from tally.sources.tables import read_table

CELLS = 16
# Vectors that the cell edges are taken from. They decide how narrow the intervals are, never a result.
SAMPLE = 2_000
ROWS = 1_024
# Scaled components beyond this would take squared distances out of 64 bits.
LARGEST = 2**27


def whole_vectors(embeddings: DataFrame, width: int, scale: int) -> DataFrame:
    """``vec_id, vector`` of the usable rows, each component as the integer floor(scale * x).

    Usable vectors have exactly ``width`` components, none null or non-finite.
    """
    usable = (F.size("embedding") == width) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = embeddings.where(F.coalesce(usable, F.lit(False))).select("vec_id", scaled.alias("vector"))
    fits = F.forall("vector", lambda x: F.abs(x) <= LARGEST)
    return rows.select("vec_id", F.when(fits, F.col("vector")).otherwise(F.raise_error(F.lit("a component is too large for 64-bit distances"))).alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def cell_edges(sample: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
    """Edges of each dimension's cells, (CELLS + 1) x width: about equally many sampled values lie between two."""
    inner = np.quantile(sample, np.arange(1, CELLS) / CELLS, axis=0, method="nearest") if len(sample) else np.zeros((CELLS - 1, len(lowest)))
    return np.vstack([lowest, np.clip(inner.astype(np.int64), lowest, highest), highest])


def approximate(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The cell of every component, two to a byte. Cell i reaches from edge i to edge i + 1."""
    cells = np.stack([np.searchsorted(edges[1:-1, d], vectors[:, d], "right") for d in range(vectors.shape[1])], axis=1)
    if cells.shape[1] % 2:
        cells = np.hstack([cells, np.zeros((len(cells), 1), cells.dtype)])
    return (cells[:, ::2] * CELLS + cells[:, 1::2]).astype(np.uint8)


def distance_tables(centres: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Smallest and largest squared distances by byte of the approximation: (bytes, 256, 2 * centres)."""
    low, high = edges[:-1, :, None], edges[1:, :, None]
    c = centres.T[None]
    least = np.maximum(np.maximum(low - c, c - high), 0) ** 2
    most = np.maximum(np.abs(c - low), np.abs(high - c)) ** 2
    both = np.concatenate([least, most], axis=2).transpose(1, 0, 2)
    if len(both) % 2:
        both = np.concatenate([both, np.zeros_like(both[:1])])
    return (both[::2, :, None] + both[1::2, None, :]).reshape(len(both) // 2, CELLS * CELLS, -1)


def nearest(codes: np.ndarray, fetch, centres: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """The number of the nearest centre for every approximated vector, the smaller one on a tie.

    ``fetch`` returns the full vectors at given places; it is asked only for those in doubt.
    """
    bounds = np.zeros((len(codes), tables.shape[2]), np.int64)
    for i, table in enumerate(tables):
        bounds += table[codes[:, i]]
    least, most = bounds[:, : len(centres)], bounds[:, len(centres) :]
    possible = least <= most.min(axis=1, keepdims=True)
    found = possible.argmax(axis=1)
    doubt = np.flatnonzero(possible.sum(axis=1) > 1)
    if len(doubt):
        row, centre = np.nonzero(possible[doubt])
        exact = np.full((len(doubt), len(centres)), np.iinfo(np.int64).max)
        exact[row, centre] = ((fetch(doubt)[row] - centres[centre]) ** 2).sum(axis=1)
        found[doubt] = exact.argmin(axis=1)
    return found


def _parts(batches: Iterator[pa.RecordBatch], width: int):
    """Slices of bounded size: ids, codes and a column of full vectors."""
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS):
            batch = whole.slice(start, ROWS)
            codes = np.frombuffer(b"".join(batch["cells"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            yield batch["vec_id"], codes, lambda at, column=batch["vector"]: matrix(column.take(pa.array(at)), width)


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: str = "2:") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every usable vector.

    See :func:`whole_vectors` for which vectors take part and in what form. The first centres are
    the vectors with the smallest SHA-256 of ``seed`` and id; fewer vectors make fewer clusters. Each
    round moves every centre to the rounded-down mean of its vectors, and one without vectors
    stays. Distances are squared. Rows with the same id are clustered one by one; those without an id
    start no cluster. The digest is that of the centre's components, comma-joined.
    """
    spark = embeddings.sparkSession
    rows = stored(whole_vectors(embeddings, width, scale))
    # A bounded number of rows: the first centres, and those that the cell edges are taken from.
    drawn = rows.where("vec_id IS NOT NULL").select(F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")).cast("binary"), 256).alias("h"), "vector")
    sample = np.array([r.vector for r in drawn.orderBy("h", "vector").limit(max(SAMPLE, clusters)).collect()], np.int64).reshape(-1, width)
    centres = sample[:clusters]
    result = "vec_id {}, cluster int, distance long".format(rows.schema["vec_id"].dataType.simpleString())
    if not len(centres):
        empty = spark.createDataFrame([], result)
        return empty.select("*", F.lit(0).cast("long").alias("cluster_inertia"), F.lit(0).cast("long").alias("inertia"), F.lit("").alias("centroid_sha256"))

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = [(m.min(axis=0), m.max(axis=0)) for m in (matrix(b["vector"], width) for b in batches) if len(m)]
        if ends:
            low, high = np.min([e[0] for e in ends], axis=0), np.max([e[1] for e in ends], axis=0)
            yield pa.record_batch([pa.array(range(width), pa.int32()), pa.array(low), pa.array(high)], ["d", "low", "high"])

    reach = rows.select("vector").mapInArrow(extremes, "d int, low long, high long").groupBy("d").agg(F.min("low"), F.max("high")).orderBy("d").collect()
    edges = cell_edges(sample, np.array([r[1] for r in reach]), np.array([r[2] for r in reach]))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = approximate(matrix(batch["vector"], width), edges)
            yield pa.record_batch([*batch.columns, pa.array([c.tobytes() for c in cells], pa.binary())], ["vec_id", "vector", "cells"])

    file = stored(rows.mapInArrow(compress, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, vector array<long>, cells binary"))

    def sums(centres: np.ndarray):
        tables = distance_tables(centres, edges)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(len(centres), np.int64), np.zeros((len(centres), width), np.int64)
            for _, codes, fetch in _parts(batches, width):
                own = nearest(codes, fetch, centres, tables)
                count += np.bincount(own, minlength=len(centres))
                np.add.at(total, own, fetch(np.arange(len(codes))))
            used = np.flatnonzero(count)
            cluster, d = np.repeat(used, width), np.tile(np.arange(width), len(used))
            yield pa.record_batch([pa.array(cluster, pa.int32()), pa.array(d, pa.int32()), pa.array(np.repeat(count[used], width)), pa.array(total[used].ravel())], ["cluster", "d", "n", "total"])

        return run

    for _ in range(rounds):
        # One number per centre and component comes back, however many vectors there are.
        moved = file.mapInArrow(sums(centres), "cluster int, d int, n long, total long").groupBy("cluster", "d").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        centres = centres.copy()
        for r in moved.collect():
            centres[r.cluster, r.d] = r.total // r.n

    tables = distance_tables(centres, edges)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, codes, fetch in _parts(batches, width):
            own = nearest(codes, fetch, centres, tables)
            distance = ((fetch(np.arange(len(codes))) - centres[own]) ** 2).sum(axis=1)
            yield pa.record_batch([ids, pa.array(own, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(file.mapInArrow(assign, result))
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    facts = [(c, i, sum(inertia.values()), digests[c]) for c, i in inertia.items()]
    return assigned.join(F.broadcast(spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
