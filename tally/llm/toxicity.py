"""Toxicity scores from a learned lexicon that also matches misspelled terms.

The lexicon holds word beginnings that toxic training texts use far more often than others, whole
words of three letters and, for scripts that put no spaces between words, strings of two to four
characters from anywhere in a run; these two kinds are matched exactly. The beginnings are kept as a trie, and a Levenshtein automaton runs over all its terms at once: a state is a set of
(trie node, edits so far), and states are worked out when a word first needs them. Each hit is
weighed by the words around it, so that a quoted or reported term counts less than one aimed at a
reader. A logistic model turns the weighted hits into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.common import Cache, fold, labelled_sample
from tally.operators.joins import stored
from tally.sources.tables import read_table

WORD = regex.compile(r"[\p{L}\p{M}]+")
# Words with the digits and signs that stand in for letters.
DISGUISED = regex.compile(r"[@$]*[\p{L}\p{M}\p{N}]+(?:[@$*!|+#]+[\p{L}\p{M}\p{N}]+)*")
# Thai and Lao, Burmese, Khmer, Japanese, Chinese and Korean: words are not, or not always, set apart.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\U00020000-\U0003ffff]")
UNSPACED_RUN = re.compile(UNSPACED.pattern + "+")
# Characters of a term in such a script, at least and at most.
FEWEST, MOST = 2, 4
# Terms with fewer letters are matched with edits only against whole words, as too many words begin like them.
WHOLE = 6
END = "\0"
SHORTEST, LONGEST = 4, 12
# Labelled texts that the lexicon and the weights are fitted on, at most.
MAX_LABELLED = 12_000
# Words and marks around a term that tell reported speech from abuse of a reader.
REPORTING = {"said", "says", "called", "quote", "quoted", "wrote", "word", "term", "insult", "slur"}
ADDRESSING = {"you", "your", "youre", "u"}
CONTEXT_CHARACTERS = 60


def allowed_edits(term: str) -> int:
    """One edit from four letters on, two from ten; none where words are not set apart."""
    return 0 if UNSPACED.match(term) else (len(term) >= 4) + (len(term) >= 10)


def by_script(low: str) -> tuple[str, list[tuple[int, int]]]:
    """The text with a space for each character of an unspaced script, and where runs of these are."""
    if not UNSPACED.search(low):
        return low, []
    return UNSPACED.sub(" ", low), [m.span() for m in UNSPACED_RUN.finditer(low)]


def term_parts(word: str) -> set[str]:
    """The terms that a word, or a run of an unspaced script, could be found by."""
    if UNSPACED.match(word):
        return {word[i : i + k] for k in range(FEWEST, MOST + 1) for i in range(len(word) - k + 1)}
    if len(word) == SHORTEST - 1:
        return {word}
    return {word[:k] for k in range(SHORTEST, min(len(word), LONGEST) + 1)}


class State(dict):
    """The next state and the closest term that ends there, by letter; a letter is worked out when first met."""

    def __init__(self, automaton: Automaton, nodes: tuple):
        super().__init__()
        self.automaton = automaton
        self.nodes = nodes

    def __missing__(self, letter: str) -> tuple[State, tuple[int, int] | None]:
        found = self[letter] = self.automaton.follow(self, letter)
        return found


class Automaton:
    """Matches the beginning of a word against all terms within their allowed edits.

    ``match`` returns (term number, edits) of the closest term, or None. A term whose ``edits``
    entry is 0 is matched exactly.
    """

    def __init__(self, terms: list[str], edits: list[int]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int | None] = [None]
        self.most: list[int] = [0]  # edits that some term below the node allows
        self.edits = edits
        for number, term in enumerate(terms):
            node = 0
            self.most[0] = max(self.most[0], edits[number])
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                    self.most.append(0)
                node = self.children[node][letter]
                self.most[node] = max(self.most[node], edits[number])
            self.ends[node] = number
        self.first = self._closed({0: 0})
        self.forget()

    def forget(self) -> None:
        """Start again without states."""
        self.steps = 0
        self.states: dict[tuple, State] = {}
        self.start = self.state(self.first)

    def state(self, nodes: tuple) -> State:
        if nodes not in self.states:
            self.states[nodes] = State(self, nodes)
        return self.states[nodes]

    def _closed(self, nodes: dict[int, int]) -> tuple:
        """The state after skipping letters of terms, as far as the edits reach."""
        queue = list(nodes.items())
        while queue:
            node, spent = queue.pop()
            if nodes[node] < spent:
                continue
            for child in self.children[node].values():
                if spent + 1 <= self.most[child] and nodes.get(child, 99) > spent + 1:
                    nodes[child] = spent + 1
                    queue.append((child, spent + 1))
        return tuple(sorted(nodes.items()))

    def _step(self, state: tuple, letter: str) -> tuple:
        after: dict[int, int] = {}
        for node, spent in state:
            if spent + 1 <= self.most[node]:  # a letter too many
                after[node] = min(after.get(node, 99), spent + 1)
            for own, child in self.children[node].items():
                cost = spent + (own != letter)
                if cost <= self.most[child]:
                    after[child] = min(after.get(child, 99), cost)
        return self._closed(after)

    def follow(self, state: State, letter: str) -> tuple[State, tuple[int, int] | None]:
        """The state after a letter, and (edits, term number) of the closest term that ends there."""
        if self.steps >= 200_000:
            self.forget()
        self.steps += 1
        # All letters that no term has here lead to the same state.
        if letter and not any(letter in self.children[node] for node, _ in state.nodes):
            return state[""]
        after = self._step(state.nodes, letter)
        hits = [(spent, self.ends[n]) for n, spent in after if self.ends[n] is not None and spent <= self.edits[self.ends[n]]]
        return self.state(after), min(hits, default=None)

    def match(self, word: str) -> tuple[int, int] | None:
        state, best = self.start, None
        for letter in word:
            state, hit = state[letter]
            if hit and (best is None or hit[0] <= best[0]):
                best = hit
            if not state.nodes:
                break
        return best and (best[1], best[0])


def context_weight(text: str, start: int, end: int) -> float:
    """How much a hit counts, by the text around it: quoted or reported less, addressed to a reader more."""
    before, after = text[max(0, start - CONTEXT_CHARACTERS) : start], text[end : end + CONTEXT_CHARACTERS]
    near = set(WORD.findall(before)[-5:]) | set(WORD.findall(after)[:5])
    weight = 1.0
    if any(before.count(a) % 2 == 1 and b in after for a, b in (('"', '"'), ("“", "”"), ("«", "»"))):
        weight *= 0.4
    if near & REPORTING:
        weight *= 0.6
    if near & ADDRESSING:
        weight *= 1.5
    return weight


@dataclass
class ToxicityModel:
    """Terms with their log-odds, and the logistic weights over :meth:`features`.

    ``ordinary`` holds words of clean texts that only look like misspelled terms.
    """

    terms: list[str]
    odds: list[float]
    edits: list[int]
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(7))
    intercept: float = 0.0
    ordinary: frozenset[str] = frozenset()

    def matcher(self) -> Cache:
        """(term number, edits) by word, or None; two neighbouring letters that changed places are one edit."""
        short = [n for n, t in enumerate(self.terms) if len(t) < WHOLE and self.edits[n]]
        # Terms that are no beginnings are looked up, and cannot be reached in the automata.
        looked_up = {t: n for n, t in enumerate(self.terms) if len(t) < SHORTEST or UNSPACED.match(t)}
        terms = [t + END if t in looked_up else t for t in self.terms]
        exact = Automaton(terms, [0] * len(terms))
        beginnings = Automaton(terms, [0 if len(t) < WHOLE else k for t, k in zip(self.terms, self.edits, strict=True)])
        starts = {t[:SHORTEST] for t in terms}
        whole = Automaton([self.terms[n] + END for n in short], [self.edits[n] for n in short])

        def match(word: str) -> tuple[int, int] | None:
            if UNSPACED.match(word):
                number = next((looked_up[word[:k]] for k in range(MOST, FEWEST - 1, -1) if word[:k] in looked_up), None)
                return None if number is None else (number, 0)
            if word in looked_up:
                return looked_up[word], 0
            if word in self.ordinary:
                return exact.match(word)
            if found := beginnings.match(word):
                return found
            if found := whole.match(word + END):
                return short[found[0]], max(1, found[1])
            for i in range(min(len(word), LONGEST) - 1):
                swapped = word[:i] + word[i + 1] + word[i] + word[i + 2 :]
                found = exact.match(swapped) if swapped[:SHORTEST] in starts else None
                if found and self.edits[found[0]]:
                    return found[0], 1
            return None

        return Cache(match)

    def features(self, text: str | None, matcher: Cache) -> tuple[list[float], list[tuple[int, int, str, int]]]:
        """Seven numbers that describe the hits of a text, and the hits: (start, end, term, edits)."""
        low = (text or "").lower()
        spaced, runs = by_script(low)
        words = WORD.findall(spaced)
        plain = set(words)
        terms = {word: found for word in plain.union(DISGUISED.findall(spaced)) if (found := matcher[word])}
        hits = []
        if terms:
            for m in DISGUISED.finditer(spaced):
                if m[0] in terms:
                    hits.append((m.start(), m.end(), *terms[m[0]]))
                elif m[0] not in plain:  # its runs of letters may be terms
                    hits.extend((part.start(), part.end(), *terms[part[0]]) for part in WORD.finditer(spaced, m.start(), m.end()) if part[0] in terms)
        for at, end in runs:
            while at < end:
                found = matcher[low[at : min(at + MOST, end)]]
                size = len(self.terms[found[0]]) if found else 1
                if found:
                    hits.append((at, at + size, *found))
                at += size
        exact, fuzzy, distinct = 0.0, 0.0, {}
        for start, end, term, edits in hits:
            value = self.odds[term] * context_weight(low, start, end)
            exact, fuzzy = (exact + value, fuzzy) if not edits else (exact, fuzzy + value)
            distinct[low[start:end]] = max(value if not edits else value / 2, distinct.get(low[start:end], 0))
        strongest = sorted(distinct.values(), reverse=True)
        # A character of an unspaced script counts as half a word.
        n_words = len(words) + sum(end - start for start, end in runs) / 2
        size = np.log1p(n_words)
        row = [np.log1p(exact), np.log1p(fuzzy), *(strongest + [0, 0])[:2], np.log1p(len(distinct)), 100 * sum(distinct.values()) / (n_words + 20), size if distinct else 0.0]
        return [float(x) for x in row], [(s, e, self.terms[t], k) for s, e, t, k in sorted(hits)]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.coefficients + self.intercept, -50, 50)))


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush():
        keys = list(counts)
        return pa.record_batch([pa.array([k[0] for k in keys]), pa.array([k[1] for k in keys], pa.int32()), pa.array([docs[k] for k in keys], pa.int64()), pa.array([counts[k] for k in keys], pa.int64())], ["term", "label", "docs", "words"])

    docs, counts = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
            low = text.lower()
            spaced, runs = by_script(low)
            own = Counter((part, label) for w in set(WORD.findall(spaced)) for part in term_parts(w))
            own.update(dict.fromkeys(((part, label) for start, end in runs for part in term_parts(low[start:end])), 1))
            docs.update(own.keys())
            counts.update(own)
            if len(counts) > 500_000:
                yield flush()
                docs, counts = Counter(), Counter()
    yield flush()


def learn_terms(sample: DataFrame) -> tuple[list[str], list[float]]:
    """Terms that tell toxic texts, with the log-odds of meeting one in a toxic text.

    Candidates are ranked by their log-likelihood ratio, and stay when it is so high that among all
    of them chance would reach it in one of twenty samples. So a language with few toxic texts gets
    terms too. Of terms that contain each other, only the best one stays, the longest among equals.
    """
    totals = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return [], []
    counts = sample.select("text", "label").mapInArrow(_count_beginnings, "term string, label int, docs long, words long")
    by_label = [F.sum(F.when(F.col("label") == v, F.col(c)).otherwise(0)).alias(f"{c}{v}") for v in (0, 1) for c in ("docs", "words")]
    t, c = F.col("words1") + 0.5, F.col("words0") + 0.5
    share = toxic / (toxic + clean)
    odds = F.log(t / c) - F.lit(float(np.log(toxic / clean)))
    ratio = t * F.log(t / (share * (t + c))) + c * F.log(c / ((1 - share) * (t + c)))
    candidates = stored(counts.groupBy("term").agg(*by_label).where("docs1 >= 3"))
    least = float(np.log(20 * max(1, candidates.count())))
    best = (
        candidates.where(odds >= 1.5)
        .select("term", odds.alias("odds"), (ratio * F.col("docs1") / F.col("words1")).alias("ratio"))
        .where(F.col("ratio") >= least)
        .orderBy(F.desc("ratio"), F.desc(F.length("term")), "term")
        .collect()
    )
    chosen: dict[str, float] = {}
    inside: set[str] = set()
    for row in best:
        own = term_parts(row["term"])
        if row["term"] not in inside and chosen.keys().isdisjoint(own):
            chosen[row["term"]] = row["odds"]
            inside |= own
    return list(chosen), list(chosen.values())


def _rows(sample: DataFrame, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, Counter]:
    """Features and labels of the sample, and how many clean texts hold each (term, misspelled form)."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = shared.value.matcher()
        for batch in batches:
            found = [shared.value.features(t, matcher) for t in batch["text"].to_pylist()]
            near = [sorted({f"{term} {(text or '').lower()[start:end]}" for start, end, term, edits in hits if edits}) for text, (_, hits) in zip(batch["text"].to_pylist(), found, strict=True)]
            yield pa.record_batch([pa.array([x for x, _ in found], pa.list_(pa.float64())), pa.array(near, pa.list_(pa.string())), batch["label"]], ["x", "near", "label"])

    found = sample.select("text", "label").mapInArrow(describe, "x array<double>, near array<string>, label int").collect()
    found.sort(key=lambda r: (r["label"], r["x"]))
    near = Counter(tuple(pair.split(" ")) for r in found if not r["label"] for pair in r["near"])
    return np.array([r["x"] for r in found]).reshape(-1, 7), np.array([r["label"] for r in found], np.float64), near


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit the lexicon and the weights on a bounded sample of (text, label).

    Misspelled forms that turn up in several clean texts are ordinary words, and no longer count as
    the term. Terms whose other forms still turn up in more than one of 500 clean texts are matched
    exactly.
    """
    terms, odds = learn_terms(sample)
    model = ToxicityModel(terms, odds, [allowed_edits(t) for t in terms])
    _, y, near = _rows(sample, model)
    clean = max(1, int((y == 0).sum()))
    model.ordinary = frozenset(word for (_, word), n in near.items() if n > 1)
    others = Counter(term for term, word in near if word not in model.ordinary)
    model.edits = [0 if others[t] > max(1, clean / 500) else k for t, k in zip(terms, model.edits, strict=True)]
    x, y, _ = _rows(sample, model)
    prior = (y.sum() + 0.5) / (len(y) + 1)
    model.intercept = float(np.log(prior / (1 - prior)))
    if len(np.unique(y)) == 2:
        # Ridge logistic regression by Newton steps.
        scale = x.std(0) + 1e-6
        a = np.column_stack([x / scale, np.ones(len(x))])
        penalty = np.diag([1.0] * x.shape[1] + [1e-6])
        w = np.zeros(a.shape[1])
        w[-1] = model.intercept
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
            step = np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + penalty, a.T @ (y - p) - penalty @ w)
            w += step * min(1.0, 4 / (np.abs(step).max() + 1e-12))
            if np.abs(step).max() < 1e-8:
                break
        model.coefficients, model.intercept = w[:-1] / scale, float(w[-1])
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted, terms) for every row.

    ``terms`` lists what was found: start and end in the lower-case text, term and edits. A null
    text counts as empty; a text without hits gets the score that the model gives to no hits.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    hit = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("term", pa.string()), ("edits", pa.int32())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = shared.value.matcher()
        for batch in batches:
            found = [shared.value.features(t, matcher) for t in batch["text"].to_pylist()]
            p = shared.value.probability(np.array([x for x, _ in found]).reshape(-1, 7))
            terms = [[dict(zip(("start", "end", "term", "edits"), h, strict=True)) for h in hits] for _, hits in found]
            yield pa.record_batch([batch["doc_id"], pa.array(p), pa.array((p >= threshold).astype(np.int32)), pa.array(terms, pa.list_(hit))], ["doc_id", "score", "predicted", "terms"])

    schema = "doc_id long, score double, predicted int, terms array<struct<start: int, end: int, term: string, edits: int>>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of two thirds of the ids."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = fit_toxicity(labelled_sample(documents, labels, "toxic", fold("doc_id", 3) != 1, MAX_LABELLED))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(True))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "terms")
