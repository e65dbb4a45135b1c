"""Byte-level BPE encoding and decoding with a transducer for frequent words.

No token crosses a single space between two other characters, so texts are cut there first. The
short pieces that make up at least ``1 / FREQUENT`` of all short ones are compiled, with their token
ids, into a minimal acyclic transducer: pieces share beginnings and endings, and adding up the numbers along a
piece's path gives its row in the table of ids. The driver writes it as one array file, Spark hands
the file to every executor, and tasks map it into memory. All other pieces are cut into words by the
tokenizer's own pattern, and the words are merged exactly, pair by pair.
"""

from __future__ import annotations

import atexit
import heapq
import json
import os
import re
import shutil
import tempfile
import unicodedata
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.operators.joins import stored
from tally.sources.tables import read_table

# The word pattern of byte-level BPE vocabularies.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for texts of Latin-1 characters only, where the standard library's faster engine can be used.
LATIN_WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_²³¹¼½¾]+| ?[\d²³¹¼½¾]+| ?(?:[^\w\s]|[_\x1c-\x1f])+|[ \t-\r\x85\xa0]+(?![^ \t-\r\x85\xa0])|[ \t-\r\x85\xa0]+"
# Pieces with this share of all pieces or more enter the transducer, so it has at most this many.
FREQUENT = 1 << 18
# Bytes of the longest piece that may enter it. A text without spaces is one piece, of any length.
LONGEST = 64
MAX_CACHED = 400_000
# More than any token id, so that one number holds a merge's rank and its token.
TOKENS = 1 << 20
NO_MERGE = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable characters that vocabulary files write for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _newer_letters() -> str:
    """Letters and digits that the pattern engine knows and the tokenizer's Unicode version does not."""
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    return "".join(c for c in regex.findall(r"[\p{L}\p{N}]", everything) if unicodedata.category(c) == "Cn")


@dataclass
class Vocabulary:
    """Merges and tokens of a byte-level BPE file, by token id."""

    first: list[int]  # token id of each byte
    merges: dict[tuple[int, int], int]  # pair -> rank * TOKENS + merged token
    tokens: dict[int, bytes]
    added: dict[str, int]
    newer: str = field(default_factory=_newer_letters)
    pairs: tuple[np.ndarray, np.ndarray] | None = None  # the merges as ascending arrays

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        ids, letters = data["model"]["vocab"], byte_letters()
        first = [0] * 256
        for letter, byte in letters.items():
            first[byte] = ids[letter]
        merges = {}
        for rank, pair in enumerate(data["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            merges[ids[a], ids[b]] = rank * TOKENS + ids[a + b]
        tokens = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        added = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        return cls(first, merges, tokens | {i: t.encode() for t, i in added.items()}, added)

    def merge(self, word: bytes) -> tuple[int, ...]:
        """The word's tokens: the pair of lowest rank is merged first, the leftmost among equals."""
        ids = [self.first[b] for b in word]
        if len(ids) > 500:
            return self._merge_long(ids)
        get = self.merges.get
        ranks = [get(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) is not NO_MERGE:
            i = ranks.index(best)
            ids[i : i + 2] = [best % TOKENS]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = get((ids[i], ids[i + 1]), NO_MERGE)
            if i:
                ranks[i - 1] = get((ids[i - 1], ids[i]), NO_MERGE)
        return tuple(ids)

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """:meth:`merge` for many words, as packed 32-bit ids.

        Words of similar length are merged together, one pair of each at a time.
        """
        out: list = [None] * len(words)
        size = np.array([len(w) for w in words])
        for low, high in ((0, 4), (4, 8), (8, 12), (12, 18), (18, 32)):
            rows = np.flatnonzero((size > low) & (size <= high))
            if not len(rows):
                continue
            raw = np.frombuffer(b"".join(words[r].ljust(high, b"\0") for r in rows), np.uint8).reshape(-1, high)
            ids = np.where(np.arange(high) < size[rows, None], np.array(self.first)[raw], -1)
            ids = np.column_stack([ids, np.full(len(rows), -1)])
            ranks = self._ranks(ids[:, :-1], ids[:, 1:])
            busy, columns = np.arange(len(rows)), np.arange(high + 1)
            while True:
                at = ranks[busy].argmin(1)
                best = ranks[busy, at]
                on = best < NO_MERGE
                busy, at, best = busy[on], at[on], best[on]
                if not len(busy):
                    break
                part = np.take_along_axis(ids[busy], np.minimum(columns + (columns > at[:, None]), high), 1)
                line = np.arange(len(busy))
                part[line, at] = best % TOKENS
                moved = np.take_along_axis(ranks[busy], np.minimum(columns[:-1] + (columns[:-1] > at[:, None]), high - 1), 1)
                moved[line, at] = self._ranks(part[line, at], part[line, at + 1])
                left = np.maximum(at - 1, 0)
                moved[line, left] = np.where(at > 0, self._ranks(part[line, left], part[line, at]), moved[line, left])
                ids[busy], ranks[busy] = part, moved
            packed, width = ids.astype(np.int32).tobytes(), 4 * (high + 1)
            for i, (row, n) in enumerate(zip(rows.tolist(), (ids >= 0).sum(1).tolist(), strict=True)):
                out[row] = packed[i * width : i * width + 4 * n]
        return [np.array(self.merge(w), np.int32).tobytes() if ids is None else ids for w, ids in zip(words, out, strict=True)]

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if self.pairs is None:
            pairs = np.array([x * TOKENS + y for x, y in self.merges], np.int64)
            order = np.argsort(pairs)
            self.pairs = pairs[order], np.fromiter(self.merges.values(), np.int64)[order]
        keys, ranks = self.pairs
        wanted = a * TOKENS + b
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where((keys[at] == wanted) & (a >= 0) & (b >= 0), ranks[at], NO_MERGE)

    def _merge_long(self, ids: list[int]) -> tuple[int, ...]:
        """The same with a heap of pairs and a linked list, for words of any length."""
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]

        def push(i: int) -> None:
            if i >= 0 and after[i] >= 0 and (pair := (ids[i], ids[after[i]])) in self.merges:
                heapq.heappush(heap, (self.merges[pair], i, pair))

        heap: list = []
        for i in range(len(ids)):
            push(i)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if ids[i] != pair[0] or j < 0 or ids[j] != pair[1]:
                continue
            ids[i], ids[j], after[i] = self.merges[pair] % TOKENS, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            push(i)
            push(before[i])
        return tuple(i for i in ids if i >= 0)


class Transducer:
    """A minimal acyclic automaton over byte strings that gives each its row of token ids.

    Transitions are kept by (state, byte) in ascending order, each with its target and the number
    of strings that come before those behind it.
    """

    NAMES = ("keys", "targets", "skips", "final", "offsets", "ids")

    def __init__(self, arrays: Iterable[np.ndarray]):
        self.keys, self.targets, self.skips, self.final, self.offsets, self.ids = arrays

    @classmethod
    def build(cls, words: dict[bytes, bytes]) -> Transducer:
        """From strings with their packed 32-bit ids."""
        known: dict[tuple, int] = {}
        states: list[tuple[bool, tuple]] = []
        below: list[int] = []  # strings accepted from each state
        path: list[list] = [[False, []]]  # [final, [(byte, state)]] along the last word

        def close(depth: int, last: bytes) -> None:
            """Give the states below ``depth`` their final number; equal ones become one."""
            while len(path) > depth + 1:
                final, out = path.pop()
                state = (final, tuple(out))
                if state not in known:
                    known[state] = len(states)
                    states.append(state)
                    below.append(final + sum(below[t] for _, t in out))
                path[-1][1].append((last[len(path) - 1], known[state]))

        last = b""
        ordered = sorted(words)
        for word in ordered:
            shared = len(os.path.commonprefix([last, word]))
            close(shared, last)
            path.extend([False, []] for _ in word[shared:])
            path[-1][0] = True
            last = word
        close(0, last)
        states.append((path[0][0], tuple(path[0][1])))
        rows = []
        for number, (final, out) in enumerate(states):
            skip = int(final)
            for byte, target in out:
                rows.append((number * 256 + byte, target, skip))
                skip += below[target]
        table = np.array(rows or [(-1, 0, 0)], np.int64)
        ids = [words[w] for w in ordered]
        return cls([*table.T, np.array([f for f, _ in states], np.int64), np.cumsum([0, *(len(i) // 4 for i in ids)]), np.frombuffer(b"".join(ids), np.int32).astype(np.int64)])

    def save(self, path: str) -> None:
        arrays = [getattr(self, n) for n in self.NAMES]
        np.save(path, np.concatenate([[len(a) for a in arrays], *arrays]).astype(np.int64))

    @classmethod
    def open(cls, path: str) -> Transducer:
        """Map a saved transducer into memory; tasks of one machine share its pages."""
        data = np.load(path, mmap_mode="r")
        ends = len(cls.NAMES) + np.cumsum(data[: len(cls.NAMES)])
        return cls(np.split(data, [len(cls.NAMES), *ends])[1:-1])

    def find(self, words: list[bytes]) -> np.ndarray:
        """The row of each word, -1 for those that are not in it; all words advance together."""
        size = np.array([len(w) for w in words], np.int64)
        start = np.concatenate([[0], np.cumsum(size)[:-1]]) if words else size
        letters = np.frombuffer(b"".join(words), np.uint8)
        state = np.full(len(words), len(self.final) - 1, np.int64)
        row = np.zeros(len(words), np.int64)
        alive = np.arange(len(words))
        step = 0
        while True:
            done = alive[size[alive] == step]
            row[done] = np.where(self.final[state[done]] == 1, row[done], -1)
            alive = alive[size[alive] > step]
            if not len(alive):
                return row
            wanted = state[alive] * 256 + letters[start[alive] + step]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            right = self.keys[at] == wanted
            row[alive[~right]] = -1
            alive, at = alive[right], at[right]
            state[alive] = self.targets[at]
            row[alive] += self.skips[at]
            step += 1

    def tokens(self, row: int) -> bytes:
        return self.ids[self.offsets[row] : self.offsets[row + 1]].astype(np.int32).tobytes()


class Splitter:
    """Cuts texts into added tokens and words."""

    def __init__(self, vocabulary: Vocabulary):
        self.word, self.latin = regex.compile(WORD), re.compile(LATIN_WORD)
        self.added = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.added, key=len, reverse=True))) + ")") if vocabulary.added else None
        self.meeting = re.compile(r"\s |^ | $")
        # An unassigned character stands in for letters that the tokenizer does not know as such.
        self.newer = dict.fromkeys(map(ord, vocabulary.newer), "͸")

    def words(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
            return self.latin.findall(text)
        except UnicodeEncodeError:
            plain = text.translate(self.newer)
            return self.word.findall(text) if plain == text else [text[m.start() : m.end()] for m in self.word.finditer(plain)]

    def pieces(self, text: str) -> list[str]:
        """The text cut at single spaces; each but the first stands for itself with a space before it.

        A piece that begins with a space stands for the rest of itself. Where white space meets a
        space, tokens can cross it, and the words of the pattern are the pieces.
        """
        if self.meeting.search(text):
            return [" " + word for word in self.words(text)]
        first, *rest = text.split(" ")
        return [" " + first, *rest] if first else rest

    def parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """(text, whether it is an added token)."""
        for i, part in enumerate(self.added.split(text) if self.added else [text]):
            if part:
                yield part, i % 2 == 1


class Encoder:
    """Turns texts into token ids, through a transducer and exact merges."""

    def __init__(self, vocabulary: Vocabulary, transducer: Transducer):
        self.vocabulary, self.transducer = vocabulary, transducer
        self.splitter = Splitter(vocabulary)
        self.cache: dict[str, bytes] = {}  # packed ids, which join quickly

    def learn(self, pieces: set[str]) -> None:
        """Put the pieces' tokens into the cache."""
        new = [p for p in pieces if p not in self.cache]
        if len(self.cache) + len(new) > MAX_CACHED:
            self.cache.clear()
            new = list(pieces)
        rows = self.transducer.find([p.encode("utf-8", "replace") for p in new]).tolist()
        unseen = []
        for piece, row in zip(new, rows, strict=True):
            if row >= 0:
                self.cache[piece] = self.transducer.tokens(row)
            else:
                unseen.append(piece)
        self.cache.update(zip(unseen, self.merged(unseen), strict=True))

    def merged(self, pieces: list[str]) -> list[bytes]:
        """The pieces' tokens without the transducer."""
        cut = [self.splitter.words(p[1:] if p[:1] == " " else " " + p) for p in pieces]
        words = list(set(chain.from_iterable(cut)))
        tokens = dict(zip(words, self.vocabulary.merge_all([w.encode("utf-8", "replace") for w in words]), strict=True))
        return [b"".join(map(tokens.__getitem__, c)) for c in cut]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        cut = [[([part] if is_added else self.splitter.pieces(part), is_added) for part, is_added in self.splitter.parts(t or "")] for t in texts]
        self.learn(set(chain.from_iterable(pieces for parts in cut for pieces, is_added in parts if not is_added)))
        added = {text: np.array([i], np.int32).tobytes() for text, i in self.vocabulary.added.items()}
        packed = (b"".join(added[pieces[0]] if is_added else b"".join(map(self.cache.__getitem__, pieces)) for pieces, is_added in parts) for parts in cut)
        return [np.frombuffer(ids, np.int32) for ids in packed]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids)).decode("utf-8", "replace")


def frequent_pieces(texts: DataFrame) -> list[str]:
    """Pieces of at most ``LONGEST`` bytes with a share of at least ``1 / FREQUENT`` of all such pieces."""
    pieces = texts.select(F.explode(F.split("text", " ")).alias("piece")).where(F.octet_length("piece") <= LONGEST)
    counts = stored(pieces.groupBy("piece").count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    return [r["piece"] for r in counts.where(F.col("count") * FREQUENT >= total).select("piece").collect()]


def share_transducer(spark: SparkSession, transducer: Transducer) -> str:
    """Hand the transducer's file to all executors; returns the name it has there."""
    folder = tempfile.mkdtemp(prefix="transducer-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    name = f"words-{uuid.uuid4().hex}.npy"
    transducer.save(os.path.join(folder, name))
    spark.sparkContext.addFile(os.path.join(folder, name))
    return name


def encode_texts(documents: DataFrame, tokenizer_file: str, decode: bool = False) -> DataFrame:
    """``documents`` plus ``ids``, the token ids of ``text``, and with ``decode`` the text they stand for.

    A null text counts as empty and has no ids. The string of an added token becomes that token.
    Columns that share a name with an added one are replaced. ``tokenizer_file`` is read by the driver.
    """
    spark = documents.sparkSession
    vocabulary = Vocabulary.load(tokenizer_file)
    pieces = frequent_pieces(documents)
    tokens = Encoder(vocabulary, Transducer.build({})).merged(pieces)
    name = share_transducer(spark, Transducer.build({p.encode("utf-8", "replace"): t for p, t in zip(pieces, tokens, strict=True)}))
    shared = spark.sparkContext.broadcast(vocabulary)
    added = ["ids", "decoded"] if decode else ["ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, Transducer.open(SparkFiles.get(name)))
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                ids = encoder.encode(batch["text"].to_pylist())
                out = [pa.array(ids, pa.list_(pa.int32()))]
                if decode:
                    out.append(pa.array([encoder.decode(x.tolist()) for x in ids], pa.string()))
                yield pa.record_batch([*batch.columns, *out], [*batch.schema.names, *added])

    kept = documents.select([c for c in documents.columns if c not in added])
    new = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return kept.mapInArrow(encode, T.StructType([*kept.schema.fields, *new[: len(added)]]))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and the decoded text, for every document.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; by default it is the folder in ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path, decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
