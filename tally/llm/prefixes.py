"""Shared beginnings of conversations, as the nodes of a trie.

Every turn becomes an id of 16 bytes, most significant byte first, so a conversation is a byte string
and conversations that begin alike share a prefix. Equal conversations are put together first. The
different ones are sorted by their bytes and dealt into ranges; each task reads its range in chunks
and puts a chunk into an adaptive radix tree, whose nodes change their layout as they grow and whose
edges hold whole runs of bytes. Only places where a turn ends become nodes of the result.

In sorted order, a chunk shares nodes with its neighbours only along its first and its last
conversation. All other nodes are complete within the chunk. The shared ones carry sums that are
added up afterwards, so neither a common first turn nor a long conversation gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.joins import join_small, stored

WIDTH = 16
# A chunk ends at so many conversations or bytes of turn ids.
CHUNK_ROWS, CHUNK_BYTES = 20_000, 16 * 2**20
EMPTY = hashlib.sha256().hexdigest()


class Branches:
    """The nodes below a node by their first byte, with room for 4, 16, 48 or 256.

    The two small layouts list the bytes in use, the third looks up a node's place in a table of 256
    bytes, and the largest has a place for every byte.
    """

    __slots__ = ("room", "index", "nodes")

    def __init__(self, room: int = 4):
        self.room = room
        self.index = bytearray(256 if room == 48 else 0)
        self.nodes: list = [None] * 256 if room == 256 else []

    def place(self, byte: int) -> int:
        if self.room <= 16:
            return self.index.find(byte)
        if self.room == 48:
            return self.index[byte] - 1
        return byte if self.nodes[byte] is not None else -1

    def get(self, byte: int) -> Node | None:
        at = self.place(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> Branches:
        """Set the node for ``byte``; returns the branches to use from now on, larger ones if these are full."""
        at = self.place(byte)
        if at >= 0 or self.room == 256:
            self.nodes[at if at >= 0 else byte] = node
            return self
        if len(self.nodes) == self.room:
            larger = Branches({4: 16, 16: 48, 48: 256}[self.room])
            for each in self.nodes:
                larger.put(each.label[0], each)
            return larger.put(byte, node)
        self.nodes.append(node)
        if self.room == 48:
            self.index[byte] = len(self.nodes)
        else:
            self.index.append(byte)
        return self


class Node:
    """A run of bytes, the entry that ends after it (or -1), and what follows."""

    __slots__ = ("label", "entry", "branches")

    def __init__(self, label: bytes, entry: int = -1):
        self.label = label
        self.entry = entry
        self.branches: Branches | None = None

    def below(self) -> list[Node]:
        return [n for n in self.branches.nodes if n is not None] if self.branches else []

    def attach(self, node: Node) -> None:
        self.branches = (self.branches or Branches()).put(node.label[0], node)


def shared_bytes(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common at the start."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def insert(root: Node, key: bytes, entry: int) -> None:
    node, at = root, 0
    while at < len(key):
        child = node.branches.get(key[at]) if node.branches else None
        if child is None:
            node.attach(Node(key[at:], entry))
            return
        same = len(child.label) if key.startswith(child.label, at) else shared_bytes(child.label, key[at : at + len(child.label)])
        if same < len(child.label):
            upper = Node(child.label[:same])
            child.label = child.label[same:]
            upper.attach(child)
            node.attach(upper)
            child = upper
        node, at = child, at + same
    node.entry = entry


class Below:
    """What is known about the conversations under a place in the tree."""

    __slots__ = ("convs", "first", "low", "high", "new", "leaves", "saved", "waiting")

    def __init__(self):
        self.convs, self.first, self.low, self.high = 0, None, None, -1
        self.new = self.leaves = self.saved = 0
        # Rows whose parent is the next node upwards.
        self.waiting: list[dict] = []

    def add(self, convs: int, first: int, low: int, high: int) -> None:
        self.convs += convs
        self.first = first if self.first is None else min(self.first, first)
        self.low = low if self.low is None else min(self.low, low)
        self.high = max(self.high, high)


def path_ids(key: bytes, turns: int) -> list[bytes]:
    """An id for each of the first ``turns`` + 1 nodes on the way to ``key``."""
    digest, out = hashlib.sha256(), []
    for d in range(turns + 1):
        digest.update(key[(d - 1) * WIDTH : d * WIDTH] if d else b"")
        out.append(digest.digest())
    return out


def chunk_nodes(entries: list[dict], before: bytes | None, after: bytes | None) -> list[dict]:
    """The trie nodes of a chunk of different conversations, sorted by key.

    ``before`` and ``after`` are the keys next to the chunk. Nodes that lie on the way to one of them
    get a ``path`` id, and so does the root; their numbers are only this chunk's share.
    """
    root = Node(b"")
    for i, entry in enumerate(entries):
        insert(root, entry["key"], i)
    last = len(entries) - 1
    left = shared_bytes(entries[0]["key"], before) // WIDTH if before is not None else -1
    right = shared_bytes(entries[last]["key"], after) // WIDTH if after is not None else -1
    left_ids, right_ids = path_ids(entries[0]["key"], max(left, 0)), path_ids(entries[last]["key"], max(right, 0))

    order, stack = [], [(root, 0, Below(), None)]
    while stack:
        visit = node, start, own, _ = stack.pop()
        order.append(visit)
        stack += [(child, start + len(node.label), Below(), own) for child in node.below()]

    rows = []
    for node, start, own, above in reversed(order):
        end = start + len(node.label)
        if node.entry >= 0:
            entry = entries[node.entry]
            own.add(entry["n_convs"], entry["first"], node.entry, node.entry)
        for depth in range(end // WIDTH, start // WIDTH if above else -1, -1):
            seen, goes_on = own.low == 0 and depth <= left, own.high == last and depth <= right
            size = entries[own.low]["bytes"][depth - 1] if depth else 0
            if not own.waiting:
                own.leaves = int(not goes_on)
            # A node that an earlier chunk has too counts once, there.
            own.saved += own.convs * size - (0 if seen else size)
            path = left_ids[depth] if seen or depth == 0 else right_ids[depth] if goes_on else None
            ends = entries[node.entry]["ends"] if node.entry >= 0 and depth * WIDTH == end else None
            row = {
                "path": path, "above": None, "conv_id": own.first, "depth": depth, "parent_conv_id": None, "n_convs": own.convs,
                "n_children": own.new, "n_leaves": own.leaves, "saved_tokens": own.saved, "ends_sha256": ends,
            }
            for child in own.waiting:
                child["above" if path else "parent_conv_id"] = path or own.first
            rows.append(row)
            own.waiting, own.new = [row], int(not seen)
        if above:
            above.add(own.convs, own.first, own.low, own.high)
            above.new += own.new
            above.leaves += own.leaves
            above.saved += own.saved
            above.waiting += own.waiting
    return rows


NODE = (
    "path binary, above binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)
NODE_TYPES = pa.schema([(name, {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[kind]) for name, kind in map(str.split, NODE.split(", "))])


def chunks(batches: Iterator[pa.RecordBatch], before: bytes | None, after: bytes | None):
    """Sorted rows in chunks of bounded size, each with the keys on both sides."""
    held, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            for entry in batch.slice(start, 1000).to_pylist():
                if held and (len(held) >= CHUNK_ROWS or size >= CHUNK_BYTES):
                    yield held, before, entry["key"]
                    before, held, size = held[-1]["key"], [], 0
                held.append(entry)
                size += len(entry["key"])
    if held:
        yield held, before, after


def joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (talk, conv_id) rows as comma-joined runs of ids: talk, first, n, ids."""
    for batch in batches:
        runs: list[tuple] = []
        for talk, conv in zip(batch["talk"].to_pylist(), batch["conv_id"].to_pylist()):
            if not runs or runs[-1][0] != talk:
                runs.append((talk, conv, []))
            runs[-1][2].append(str(conv))
        columns = zip(*((talk, first, len(ids), ",".join(ids)) for talk, first, ids in runs)) if runs else [[]] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.string()))], ["talk", "first", "n", "ids"])


def hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each talk from its runs in order: talk, first, n_convs, ends. Holds one run at a time."""
    names, types = ["talk", "first", "n_convs", "ends"], (pa.binary(), pa.int64(), pa.int64(), pa.string())
    talk, first, n, digest = None, None, 0, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["talk"] != talk:
                if digest:
                    done.append((talk, first, n, digest.hexdigest()))
                talk, first, n, digest = row["talk"], row["first"], 0, hashlib.sha256()
            digest.update(("," if n else "").encode() + row["ids"].encode())
            n += row["n"]
        if done:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
    if digest:
        yield pa.record_batch([pa.array([v], t) for v, t in zip((talk, first, n, digest.hexdigest()), types)], names)


def different_talks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every different sequence of turns once: ``key, bytes, first, n_convs, ends``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 2 * WIDTH)
    turn = F.struct("turn", turn_id.alias("id"), F.octet_length(text).cast("long").alias("bytes"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("t"))
    if conversations is not None:
        # A missing turn adds nothing to a conversation but makes sure that there is one.
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    talks = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    keyed = talks.select("conv_id", F.unhex(F.array_join("t.id", "")).alias("key"), F.col("t.bytes").alias("bytes"))
    keyed = stored(keyed.withColumn("talk", F.unhex(F.sha2("key", 256))))
    ids = keyed.select("talk", "conv_id").repartitionByRange("talk", "conv_id").sortWithinPartitions("talk", "conv_id")
    runs = ids.mapInArrow(joined_ids, "talk binary, first long, n long, ids string").repartition("talk").sortWithinPartitions("talk", "first")
    members = runs.mapInArrow(hashed_ids, "talk binary, first long, n_convs long, ends string")
    return keyed.select("talk", "key", "bytes").dropDuplicates(["talk"]).join(members, "talk").drop("talk")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different beginning of the conversations in (conv_id, turn, role, text).

    A node stands for its first ``depth`` turns; all conversations that begin with them are its
    members, and the root with depth 0 has all. Columns: ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    from here on), ``saved_tokens`` (bytes of text that need no second reading when shared beginnings
    are kept, from here on) and ``ends_sha256`` (digest of the members that end here, comma-joined).

    Turns are ordered by ``turn``, null first, then by content; null roles and texts count as empty.
    ``conversations`` may list further ids, of conversations without any turn. Rows without an id
    belong to no conversation. One conversation's turn ids have to fit into a task.
    """
    spark = turns.sparkSession
    talks = stored(different_talks(turns, conversations).repartitionByRange("key").sortWithinPartitions("key"))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first, last = first if first is not None else batch["key"][0].as_py(), batch["key"][-1].as_py()
        if first is not None:
            yield pa.record_batch([pa.array([TaskContext.get().partitionId()]), pa.array([first], pa.binary()), pa.array([last], pa.binary())], ["part", "first", "last"])

    # Two keys for each task.
    ends = talks.select("key").mapInArrow(edges, "part long, first binary, last binary").orderBy("part").collect()
    around = {r.part: (bytes(ends[i - 1].last) if i else None, bytes(ends[i + 1].first) if i + 1 < len(ends) else None) for i, r in enumerate(ends)}
    neighbours = spark.sparkContext.broadcast(around)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = neighbours.value.get(TaskContext.get().partitionId(), (None, None))
        for chunk in chunks(batches, before, after):
            rows = chunk_nodes(*chunk)
            for start in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_pylist(rows[start : start + 10_000], NODE_TYPES)

    nodes = stored(talks.mapInArrow(build, NODE))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where("path IS NOT NULL").groupBy("path").agg(
        F.max("above").alias("above"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256")
    )
    shared = stored(shared.withColumn("parent_conv_id", F.lit(None).cast("long")))
    every = nodes.where("path IS NULL").unionByName(shared)
    parents = shared.select(F.col("path").alias("above"), F.col("conv_id").alias("parent"))
    asked = join_small(every.where("above IS NOT NULL").drop("parent_conv_id"), parents, "above", store=False).withColumnRenamed("parent", "parent_conv_id")
    told = every.where("above IS NULL").unionByName(asked)
    return told.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(EMPTY)).alias("ends_sha256")
    )
