"""Language identification with interpolated Kneser-Ney character models.

One character 4-gram model per language is estimated from the texts whose language is known, with
every gram that they hold. Spark counts the grams; the driver writes the sorted counts to one array
file, piece by piece, and tasks map that file into memory, so a model may be larger than either's
memory. A text gets the language whose model gives it the lowest cross-entropy per character.
"""

from __future__ import annotations

import atexit
import functools
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.common import fold
from tally.operators.joins import stored
from tally.sources.tables import read_table

ORDER = 4
DISCOUNT = 0.75
# Grams with this share of their language's grams or more have their scores worked out beforehand.
FREQUENT = 1 << 18
# Marks the models of all texts; those of either half of the texts have 1 and 2.
WHOLE = 0
UNDETERMINED = "und"
LETTERS = regex.compile(r"[\p{L}\p{M}]+")
# Characters scored at once, which bounds the memory of a task for texts of any length.
SLICE = 1 << 19
# Grams without a stored score that wait to be scored together.
RARE = 1 << 16
# Grams that a task holds before it counts some of them.
HELD = 1 << 23


@functools.cache
def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter or a combining mark."""
    table = np.zeros(0x110000, bool)
    for run in LETTERS.finditer("".join(map(chr, range(len(table))))):
        table[run.start() : run.end()] = True
    return table


def letters(text: str | None) -> np.ndarray:
    """The text's lower-case letters as 16-bit codes, with one space between runs and at both ends."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    kept = _is_letter()[codes]
    codes = np.where(kept, codes, ord(" "))
    # Of other characters, the one that starts the text stays and those right after a letter.
    kept[1:] |= kept[:-1]
    kept[0] = True
    codes = codes[kept]
    if not any(chr(code).isalpha() for code in codes):
        return np.empty(0, np.uint64)
    return np.where(codes > 0xFFFF, codes % 0xFFFF, codes).astype(np.uint64)


def grams(codes: np.ndarray) -> np.ndarray:
    """Every run of ``ORDER`` codes packed in 64 bits, the first code highest."""
    n = len(codes) - ORDER + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = codes[:n].copy()
    for k in range(1, ORDER):
        out = (out << np.uint64(16)) | codes[k : k + n]
    return out


@dataclass
class CharacterModel:
    """Kneser-Ney counts of one language.

    ``tables`` holds two tables for each n-gram length, the longest first: the grams with their
    counts, and their contexts with the sum of those counts and the number of different grams. Each
    has the rows key, count and number, in the order of the keys as signed numbers.
    """

    tables: list[np.ndarray]

    @classmethod
    def fit(cls, keys: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """From the distinct longest grams and how often each occurs."""
        tables = []
        for n in range(ORDER, 0, -1):
            contexts, at = np.unique(keys >> np.uint64(16), return_inverse=True)
            for table in ((keys, counts, np.zeros(len(keys))), (contexts, np.bincount(at, counts), np.bincount(at))):
                table = np.stack([table[0].view(np.int64), *(x.astype(np.int64) for x in table[1:])])
                tables.append(table[:, np.argsort(table[0])])
            # A shorter gram counts by the number of different characters seen before it.
            keys, counts = np.unique(keys & _last(n - 1), return_counts=True)
        return cls(tables)

    def log_probability(self, grams: np.ndarray, without: np.ndarray | None = None) -> np.ndarray:
        """Natural log of P(last character | the ones before) for packed grams.

        ``without`` tells how often each of the grams, then all different, is taken out of the counts
        first. So a text that was counted can be scored as if it had not been.
        """
        p, weight = np.zeros(len(grams)), np.ones(len(grams))
        keys, at, less = grams, np.arange(len(grams)), without
        for level, n in enumerate(range(ORDER, 0, -1)):
            count = _found(self.tables[2 * level], keys)[0]
            total, kinds = _found(self.tables[2 * level + 1], keys >> np.uint64(16))
            if less is not None:
                gone = (less > 0) & (count <= less)
                _, to = np.unique(keys >> np.uint64(16), return_inverse=True)
                count, total, kinds = count - less, total - np.bincount(to, less)[to], kinds - np.bincount(to, gone)[to]
            known = np.maximum(total, 1)
            p += weight * (np.maximum(count - DISCOUNT, 0) / known)[at]
            weight *= np.where(total > 0, DISCOUNT * kinds / known, 1.0)[at]
            if less is None:
                keys = keys & _last(n - 1)
            else:
                keys, down = np.unique(keys & _last(n - 1), return_inverse=True)
                at, less = down[at], np.bincount(down, gone)
        return np.log(p + weight / 0xFFFF)


def _last(n: int) -> np.uint64:
    """The bits of a packed gram's last ``n`` characters."""
    return np.uint64((1 << (16 * n)) - 1)


def _found(table: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Count and number of each wanted key, 0 where the table does not have it."""
    wanted = wanted.view(np.int64)
    at = np.minimum(np.searchsorted(table[0], wanted), table.shape[1] - 1)
    return np.where(table[0][at] == wanted, table[1:, at], 0)


@dataclass
class LanguageModels:
    """The models of all languages and, for quick scoring, one table of the frequent grams' scores.

    ``table`` has a row for each gram in ``keys`` and, last, a row of zeros for all others.
    ``mean`` and ``spread`` are the mean and standard deviation per character of the log-probability
    that all texts of a language get from models that they were not counted in; they calibrate the
    rejection. Models in a ``file`` are opened again wherever this object is sent.
    """

    languages: list[str]
    models: list[CharacterModel]
    keys: np.ndarray
    table: np.ndarray
    mean: np.ndarray = field(default_factory=lambda: np.empty(0))
    spread: np.ndarray = field(default_factory=lambda: np.empty(0))
    file: str = ""
    ends: list[int] = field(default_factory=list)  # where each table ends in the file

    @classmethod
    def fit(cls, models: dict[str, CharacterModel], frequent: np.ndarray | None = None, **others) -> LanguageModels:
        """From each language's model and the grams whose scores are worked out beforehand."""
        languages = sorted(models)
        keys = np.unique(np.empty(0, np.uint64) if frequent is None else frequent)
        table = np.stack([np.append(models[x].log_probability(keys), 0) for x in languages], 1).astype(np.float32) if models else np.empty((0, 0))
        return cls(languages, [models[x] for x in languages], keys, table, **others)

    def __getstate__(self) -> dict:
        return self.__dict__ | ({"models": []} if self.file else {})

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        if self.file:
            self.models = open_models(SparkFiles.get(self.file), self.ends)

    def totals(self, texts: Iterable[str | None]) -> list[tuple[np.ndarray, int]]:
        """Each text's log-probability under each language, and its number of grams.

        Most texts have few grams without a stored score, so those of many texts are scored together.
        """
        done, rare, waiting = [], [], 0
        for codes in map(letters, texts):
            if 0 < len(codes) < ORDER:  # a single letter: pad it, so that it makes one gram
                codes = np.concatenate([np.full(ORDER - len(codes), 32, np.uint64), codes])
            n, total = max(0, len(codes) - ORDER + 1), np.zeros(len(self.languages))
            for start in range(0, n, SLICE):
                # Each different gram is looked up once; the scores are added in the order of the text.
                wanted, places = np.unique(grams(codes[start : start + SLICE + ORDER - 1]), return_inverse=True)
                at = np.searchsorted(self.keys, wanted)
                known = self.keys.take(at, mode="clip") == wanted
                total += self.table.take(np.where(known, at, len(self.keys))[places], 0).sum(0, dtype=np.float64)
                if not known.all():
                    rare.append((total, wanted[~known], np.bincount(places)[~known]))
                    waiting += len(rare[-1][1])
                if rare and (waiting >= RARE or n > SLICE):
                    self._add_rare(rare)
                    rare, waiting = [], 0
            done.append((total, n))
        if rare:
            self._add_rare(rare)
        return done

    def _add_rare(self, rare: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        """Add to each text's total the scores of its grams, given as (total, grams, times)."""
        wanted, at = np.unique(np.concatenate([found for _, found, _ in rare]), return_inverse=True)
        scores = np.stack([m.log_probability(wanted) for m in self.models])
        end = 0
        for total, found, times in rare:
            start, end = end, end + len(found)
            total += (scores.take(at[start:end], 1) * times).sum(1)

    def predict(self, texts: Iterable[str | None], margin: float) -> list[tuple[str, float, float | None, bool]]:
        """(language, confidence from 0 to 1, cross-entropy per character, rejected) of each text."""
        nothing = (UNDETERMINED, 0.0, None, True)
        if not self.languages:
            return [nothing for _ in texts]
        return [self._judge(total / n, n, margin) if n else nothing for total, n in self.totals(texts)]

    def _judge(self, rate: np.ndarray, n: int, margin: float) -> tuple[str, float, float, bool]:
        best = int(rate.argmax())
        confidence = 1 / np.exp((rate - rate[best]) * min(n, 50)).sum()
        limit = self.mean[best] - margin - 4 * self.spread[best] / n**0.5
        return self.languages[best], float(confidence), float(-rate[best]), bool(rate[best] < limit)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of each model's grams; the model with the most is given out when ``HELD`` are waiting."""
    waiting: dict[tuple[int, str], list[np.ndarray]] = {}
    sizes: dict[tuple[int, str], int] = {}

    def count(model: tuple[int, str]) -> pa.RecordBatch:
        del sizes[model]
        keys, counts = np.unique(np.concatenate(waiting.pop(model)), return_counts=True)
        half, lang = (pa.array([x] * len(keys), kind) for x, kind in zip(model, (pa.int32(), pa.string()), strict=True))
        return pa.record_batch([half, lang, pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))], ["half", "lang", "gram", "n"])

    for batch in batches:
        for half, lang, text in zip(*(batch[c] for c in ("half", "lang", "text")), strict=True):
            found, model = grams(letters(text.as_py())), (half.as_py(), lang.as_py())
            waiting.setdefault(model, []).append(found)
            sizes[model] = sizes.get(model, 0) + len(found)
            if sum(sizes.values()) >= HELD:
                yield count(max(sizes, key=sizes.get))
    for model in list(sizes):
        yield count(model)


def open_models(path: str, ends: list[int]) -> list[CharacterModel]:
    """Map saved models into memory, as many as ``ends`` tells of; tasks of one machine share their pages."""
    tables = np.split(np.asarray(np.load(path, mmap_mode="r")), ends, axis=1)[:-1]
    return [CharacterModel(tables[i : i + 2 * ORDER]) for i in range(0, len(tables), 2 * ORDER)]


def _all_tables(counts: DataFrame) -> DataFrame:
    """The tables of :class:`CharacterModel` as rows of (half, lang, part, gram, n, kinds)."""
    tables = []
    for n in range(ORDER, 0, -1):
        contexts = counts.groupBy("half", "lang", F.shiftrightunsigned("gram", 16).alias("gram")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
        for table in (counts.withColumn("kinds", F.lit(0).cast("long")), contexts):
            tables.append(table.select("half", "lang", F.lit(len(tables)).alias("part"), "gram", "n", "kinds"))
        counts = counts.groupBy("half", "lang", F.col("gram").bitwiseAND(F.lit(int(_last(n - 1))).cast("long")).alias("gram")).agg(F.count("*").alias("n"))
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block = np.stack([batch[c].to_numpy() for c in ("gram", "n", "kinds")])
        yield pa.record_batch([pa.array([block.tobytes()], pa.binary())], ["block"])


def _measure(counts: DataFrame, models: LanguageModels, names: list[tuple[int, str]], ends: list[int]) -> None:
    """Set ``mean`` and ``spread`` from all counted texts, each half of them scored by the other half's model."""
    file = models.file

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        saved = dict(zip(names, open_models(SparkFiles.get(file), ends), strict=True))
        for batch in batches:
            halves, langs = batch["half"].to_numpy(), batch["lang"].dictionary_encode()
            grams, times = batch["gram"].to_numpy().view(np.uint64), batch["n"].to_numpy().astype(np.float64)
            rows = []
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                for half in (1, 2):
                    own = (langs.indices.to_numpy() == i) & (halves == half)
                    other = saved.get((3 - half, lang))
                    # Without a text in the other half, every character is equally likely.
                    p = other.log_probability(grams[own]) if other else np.full(own.sum(), -np.log(0xFFFF))
                    rows.append((lang, float(times[own].sum()), float(times[own] @ p), float(times[own] @ p**2)))
            yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate([pa.string()] + [pa.float64()] * 3)], ["lang", "n", "p", "squares"])

    scored = counts.select("half", "lang", "gram", "n").mapInArrow(score, "lang string, n double, p double, squares double")
    sums = {r["lang"]: r for r in scored.groupBy("lang").agg(*(F.sum(c).alias(c) for c in ("n", "p", "squares"))).collect()}
    n, p, squares = (np.array([sums[x][c] for x in models.languages]) for c in ("n", "p", "squares"))
    models.mean = p / n
    models.spread = np.maximum(squares / n - models.mean**2, 0) ** 0.5


def fit_languages(texts: DataFrame) -> LanguageModels:
    """Models from all rows of (text, lang) that have a language, with all their grams.

    The texts are also counted in two halves, for the rejection limits. Copies of a text are in the same half.
    """
    known = texts.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    known = known.select("text", "lang", (F.pmod(F.xxhash64("text"), F.lit(2)) + 1).cast("int").alias("half"))
    counts = stored(
        known.mapInArrow(_count_grams, "half int, lang string, gram long, n long").groupBy("half", "lang", "gram").agg(F.sum("n").alias("n"))
    )
    whole = counts.groupBy(F.lit(WHOLE).alias("half"), "lang", "gram").agg(F.sum("n").alias("n"))
    tables = stored(_all_tables(whole.unionByName(counts)))
    order = ["half", "lang", "part"]
    sizes = tables.groupBy(order).agg(F.count("*").alias("rows"), F.sum("n").alias("total")).orderBy(order).collect()
    if not sizes:
        return LanguageModels.fit({})
    ends = np.cumsum([r["rows"] for r in sizes]).tolist()
    folder = tempfile.mkdtemp(prefix="languages-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    name = f"grams-{uuid.uuid4().hex}.npy"
    path = os.path.join(folder, name)
    data = np.lib.format.open_memmap(path, "w+", np.int64, (3, ends[-1]))
    at = 0
    for row in tables.orderBy(*order, "gram").select("gram", "n", "kinds").mapInArrow(_pack, "block binary").toLocalIterator():
        block = np.frombuffer(row["block"], np.int64).reshape(3, -1)
        data[:, at : at + block.shape[1]] = block
        at += block.shape[1]
    data.flush()
    texts.sparkSession.sparkContext.addFile(path)
    longest = [r for r in sizes if r["part"] == 0]
    least = {r["lang"]: r["total"] / FREQUENT for r in longest if r["half"] == WHOLE}
    models = dict(zip(least, open_models(path, ends[: len(least) * 2 * ORDER]), strict=True))
    frequent = [m.tables[0][0][m.tables[0][1] >= least[x]].view(np.uint64) for x, m in models.items()]
    fitted = LanguageModels.fit(models, np.concatenate(frequent), file=name, ends=ends[: len(least) * 2 * ORDER])
    _measure(counts, fitted, [(r["half"], r["lang"]) for r in longest], ends)
    return fitted


def identify_languages(documents: DataFrame, models: LanguageModels, margin: float = 2.0) -> DataFrame:
    """``documents`` plus ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``rejected``.

    A text is rejected when its log-probability per character is more than ``margin`` nats, plus
    four standard errors for its length, below what other texts of the language get. Texts
    that are null or have no letter get ``und``, score 0, and are rejected. Columns that share a
    name with an added one are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.predict((text.as_py() for text in batch["text"]), margin)
            kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
            added = [pa.array([x[i] for x in found], kind) for i, kind in enumerate(kinds)]
            yield pa.record_batch([*batch.columns, *added], [*batch.schema.names, *ADDED])

    kept = documents.select([c for c in documents.columns if c not in ADDED])
    schema = T.StructType([*kept.schema.fields, *ADDED_FIELDS])
    return kept.mapInArrow(predict, schema)


ADDED = ("lang_pred", "score", "cross_entropy", "rejected")
ADDED_FIELDS = [T.StructField(n, t) for n, t in zip(ADDED, (T.StringType(), T.DoubleType(), T.DoubleType(), T.BooleanType()), strict=True)]


def training_rows(doc_id: str = "doc_id") -> Column:
    """Two of three folds; rows without an id are never learned from."""
    return F.coalesce(fold(doc_id, 3) != 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from models that two thirds of the labelled ones give."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    models = fit_languages(documents.where(training_rows()))
    return identify_languages(documents.select("doc_id", "text"), models).select(
        "doc_id", (~training_rows()).alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected"
    )
