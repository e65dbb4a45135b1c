"""Exact deduplication with Patricia tries over whole texts.

Texts are equal when they are identical after lower-casing A to Z. Tasks insert the full byte
strings into compressed radix tries whose terminal nodes hold the id that stays and the number of
rows. The first tries run where the rows are read, so a text goes to the shuffle once from each
input partition however often it is copied. The texts are then partitioned by length and content
hash, and a second trie in each partition finds the owner of every text. When a trie holds more
than a set number of bytes, its largest subtree is sent on to the next step and dropped from memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Bytes of text that one trie holds before it gives up a subtree.
MAX_TRIE_BYTES = 48 << 20


class Node:
    """An edge label, the branches below it by their first byte, and the owner if a text ends here."""

    __slots__ = ("branches", "label", "owner", "rows")

    def __init__(self, label: bytes):
        self.label = label
        self.branches: dict[int, Node] = {}
        self.owner: int | None = None
        self.rows = 0


def _common(a: bytes, b: bytes) -> int:
    """Length of the common beginning, by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Owners of byte strings: ``pick`` (min or max) chooses among the ids of equal strings."""

    def __init__(self, pick: Callable = min):
        self.root = Node(b"")
        self.pick = pick
        self.size = 0

    def insert(self, text: bytes, owner: int | None, rows: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.branches.get(text[at])
            if child is None:
                child = node.branches[text[at]] = Node(text[at:])
                self.size += len(text) - at + 200
                node = child
                break
            label = child.label
            if text.startswith(label, at):
                at += len(label)
            else:
                shared = _common(label, text[at : at + len(label)])
                upper = node.branches[text[at]] = Node(label[:shared])
                child.label = label[shared:]
                upper.branches[child.label[0]] = child
                child = upper
                at += shared
                self.size += 200
            node = child
        if owner is not None:
            node.owner = owner if node.owner is None else self.pick(node.owner, owner)
        node.rows += rows

    def take(self, branch: int | None = None) -> Iterator[tuple[bytes, int | None, int]]:
        """(text, owner, rows) of every string, or of those that begin with ``branch``, in byte order."""
        waiting = [(self.root, b"")] if branch is None else [(self.root.branches[branch], b"")]
        while waiting:
            node, before = waiting.pop()
            text = before + node.label
            if node.rows:
                yield text, node.owner, node.rows
            waiting.extend((node.branches[k], text) for k in sorted(node.branches, reverse=True))

    def spill(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Give up the largest subtree below the root."""
        sizes = {}
        for first in self.root.branches:
            sizes[first] = sum(len(text) for text, _, _ in self.take(first))
        largest = max(sizes, key=lambda k: (sizes[k], k))
        yield from self.take(largest)
        del self.root.branches[largest]
        self.size = sum(len(t) + 200 for t, _, _ in self.take())


def _insert_all(pick: Callable, keep_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batched(found: Iterator[tuple[bytes, int | None, int]]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for text, owner, n in found:
            rows.append((hashlib.sha256(text).digest(), text if keep_text else None, owner, n))
            size += len(text) if keep_text else 50
            if size > 4 << 20:
                yield emit(rows)
                rows, size = [], 0
        yield emit(rows)

    def emit(rows: list) -> pa.RecordBatch:
        kinds = (pa.binary(), pa.binary(), pa.int64(), pa.int64())
        return pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["digest", "bytes", "owner", "rows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(pick)
        for batch in batches:
            for text, owner, n in zip(*(batch[c].to_pylist() for c in ("bytes", "owner", "rows")), strict=True):
                trie.insert(text, owner, n)
                while trie.size > MAX_TRIE_BYTES and len(trie.root.branches) > 1:
                    yield from batched(trie.spill())
                if trie.size > MAX_TRIE_BYTES:
                    yield from batched(trie.take())
                    trie = PatriciaTrie(pick)
        yield from batched(trie.take())

    return run


def normalised(text: str = "text") -> Column:
    """The text as it is compared: A to Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def text_key(text: str = "text") -> Column:
    return F.sha2(F.encode(normalised(text), "UTF-8"), 256)


def text_owners(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """(text_sha256, keep_id, group_size) for every distinct text of (doc_id, text)."""
    pick = {"smallest": min, "largest": max}[keep]
    rows = documents.select(F.encode(normalised(), "UTF-8").alias("bytes"), F.col("doc_id").cast("long").alias("owner"), F.lit(1).cast("long").alias("rows"))
    schema = "digest binary, bytes binary, owner long, rows long"
    once = rows.mapInArrow(_insert_all(pick, True), schema)
    placed = once.select("bytes", "owner", "rows", F.length("bytes").alias("n"), F.xxhash64("digest").alias("h")).repartition("n", "h")
    best = F.min("owner") if keep == "smallest" else F.max("owner")
    # A text given up by a full trie comes in parts, which are added up here.
    return (
        placed.select("bytes", "owner", "rows").mapInArrow(_insert_all(pick, False), schema)
        .groupBy(F.lower(F.hex("digest")).alias("text_sha256"))
        .agg(best.alias("keep_id"), F.sum("rows").alias("group_size"))
    )


def find_exact_copies(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of (doc_id, text).

    Null texts count as empty. ``keep`` says which id of equal texts stays, the smallest or the
    largest; rows that repeat that id are all marked as kept. Rows without an id never own a group:
    they are kept only when no row of their group has an id, and ``keep_id`` is null then.
    """
    rows = documents.select(F.col("doc_id").cast("long"), text_key().alias("text_sha256"))
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return rows.join(text_owners(documents, keep), "text_sha256").select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_exact_copies(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """One whole row of ``documents`` for each distinct text, with all its columns.

    The join goes by text and id together, so the copies of one text are spread over all tasks.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), text_key().alias("key"))
    owners = text_owners(documents, keep).select(F.col("text_sha256").alias("owned"), "keep_id")
    found = rows.join(owners, (rows.key == owners.owned) & rows.id.eqNullSafe(owners.keep_id))
    return found.select("row", "key", "id").dropDuplicates(["key", "id"]).select("row.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents; the row with the largest id stays."""
    return find_exact_copies(read_table(spark, tables_dir, "documents"), keep="largest")
