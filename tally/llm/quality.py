"""A quality classifier: random-indexing word vectors, pooled per text, and a small neural network.

Every token has a fixed sparse random vector. A token's word vector is the sum of the random
vectors of its neighbours in the training sample, so tokens used alike get similar vectors. A text
is described by the mean of its word vectors and the mean product of neighbouring ones, which tells
repetitive text from varied text. A two-layer network turns that into a probability, calibrated
with one temperature on training texts that the network has not seen.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.common import Cache, fold, labelled_sample
from tally.sources.tables import read_table

TOKEN = regex.compile(r"[\p{L}\p{M}]+|\d+|\n|[^\w\s]+")
BUCKETS = 1 << 15
WIDTH = 64
WINDOW = 2
SLICES = 32
# Tokens handled at once, which bounds the memory of a task for texts of any length.
CHUNK = 50_000
# Labelled texts that the word vectors and the network are fitted on, at most.
MAX_LABELLED = 12_000


def _bucket(token: str) -> int:
    return zlib.crc32(token.encode("utf-8", "replace")) % BUCKETS


def token_buckets(text: str | None, cache: Cache) -> np.ndarray:
    """Hash buckets of the text's tokens: words, numbers, line breaks and runs of symbols."""
    return np.array([cache[t] for t in TOKEN.findall(text or "")], np.int64)


def random_vectors(seed: int = 7) -> np.ndarray:
    """A sparse vector of eight +1 and -1 entries for every token bucket."""
    rng = np.random.default_rng(seed)
    out = np.zeros((BUCKETS, WIDTH), np.float32)
    np.put_along_axis(out, rng.integers(0, WIDTH, (BUCKETS, 8)), rng.choice([-1.0, 1.0], (BUCKETS, 8)).astype(np.float32), 1)
    return out


def neighbour_sums(buckets: np.ndarray, index: np.ndarray, sums: np.ndarray) -> None:
    """Add to each token's row of ``sums`` the random vectors of the tokens around it."""
    for start in range(0, len(buckets), CHUNK):
        part = buckets[start : start + CHUNK + WINDOW]
        for step in range(1, WINDOW + 1):
            for here, there in ((part[:-step], part[step:]), (part[step:], part[:-step])):
                if len(here):
                    order = np.argsort(here, kind="stable")
                    token, first = np.unique(here[order], return_index=True)
                    sums[token] += np.add.reduceat(index[there[order]], first, axis=0)


def pooled(buckets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector and mean product of neighbouring word vectors; zeros for an empty text."""
    total = np.zeros(2 * WIDTH)
    for start in range(0, len(buckets), CHUNK):
        part = vectors[buckets[start : start + CHUNK + 1]]
        own = part[:CHUNK]
        total[:WIDTH] += own.sum(0)
        total[WIDTH:] += (part[:-1] * part[1:]).sum(0)
    return total / max(1, len(buckets))


@dataclass
class Network:
    """Standardised inputs, one hidden tanh layer, a sigmoid output and a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.centre) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def _log_loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 400, decay: float = 1e-3) -> Network:
    """Adam on the log loss over four fifths of the rows; the rest sets the temperature.

    With no rows, or rows of one class only, the network returns that class's smoothed share.
    """
    prior = (y.sum() + 1) / (len(y) + 2)
    width = x.shape[1]
    rng = np.random.default_rng(3)
    net = Network(np.zeros(width), np.ones(width), np.zeros((width, hidden)), np.zeros(hidden), np.zeros(hidden), float(np.log(prior / (1 - prior))))
    if len(np.unique(y)) < 2:
        return net
    held = np.arange(len(y)) % 5 == 4
    if len(np.unique(y[held])) < 2:
        held[:] = False
    a, t = x[~held], y[~held]
    net.centre, net.scale = a.mean(0), a.std(0) + 1e-6
    a = (a - net.centre) / net.scale
    weights = [rng.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.array(net.b2)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        h = np.tanh(a @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3], -50, 50))) - t) / len(t)
        back = np.outer(error, weights[2]) * (1 - h * h)
        slopes = [a.T @ back + decay * weights[0] / width, back.sum(0), h.T @ error + decay * weights[2], error.sum()]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            weights[i] = weights[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    net.w1, net.b1, net.w2, net.b2 = weights[0], weights[1], weights[2], float(weights[3])
    if held.any():
        logits = net.logits(x[held])
        net.temperature = min(np.geomspace(0.25, 8, 41), key=lambda k: _log_loss(logits / k, y[held]))
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network


def _partial_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache, index, sums = Cache(_bucket), random_vectors(), np.zeros((BUCKETS, WIDTH), np.float32)
    for batch in batches:
        for text in batch["text"].to_pylist():
            neighbour_sums(token_buckets(text, cache), index, sums)
    parts = sums.reshape(SLICES, -1)
    yield pa.record_batch([pa.array(range(SLICES), pa.int32()), pa.array([p.tobytes() for p in parts])], ["slice", "sums"])


def _add_slices(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x, np.float32) for x in table["sums"].to_pylist())
    return pa.table({"slice": pa.array([table["slice"][0].as_py()], pa.int32()), "sums": pa.array([total.astype(np.float32).tobytes()])})


def fit_quality(sample: DataFrame) -> QualityModel:
    """Fit on a bounded sample of (text, label).

    Spark sums the word vectors and pools the texts; the driver gets one table of fixed size and
    one short vector for each text of the sample.
    """
    few = sample.select("text", "label").coalesce(16)
    schema = "slice int, sums binary"
    slices = few.mapInArrow(_partial_vectors, schema).groupBy("slice").applyInArrow(_add_slices, schema).collect()
    sums = np.zeros((SLICES, BUCKETS * WIDTH // SLICES), np.float32)
    for row in slices:
        sums[row["slice"]] = np.frombuffer(row["sums"], np.float32)
    vectors = sums.reshape(BUCKETS, WIDTH)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
    shared = sample.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = Cache(_bucket)
        for batch in batches:
            rows = [pooled(token_buckets(text, cache), shared.value) for text in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array([list(r) for r in rows], pa.list_(pa.float64())), batch["label"]], ["doc_id", "x", "label"])

    found = sample.select("doc_id", "text", "label").mapInArrow(pool, "doc_id long, x array<double>, label int").collect()
    found.sort(key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), r["doc_id"], r["x"]))
    x = np.array([r["x"] for r in found]).reshape(-1, 2 * WIDTH)
    return QualityModel(vectors, fit_network(x, np.array([r["label"] for r in found], np.float64)))


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) for every row: the probability of good quality, and 1 from ``threshold`` on.

    A null text counts as empty. Empty texts are scored like any other, by a vector of zeros.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = Cache(_bucket)
        for batch in batches:
            x = np.array([pooled(token_buckets(t, cache), shared.value.vectors) for t in batch["text"].to_pylist()])
            p = shared.value.network.probability(x.reshape(-1, 2 * WIDTH))
            yield pa.record_batch([batch["doc_id"], pa.array(p), pa.array((p >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four fifths of the ids."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = fit_quality(labelled_sample(documents, labels, "quality", fold("doc_id", 5) != 0, MAX_LABELLED))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(True))
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
