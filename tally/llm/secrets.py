"""Secrets in texts: known patterns, and strings that look random.

Everything here is built from Spark's own functions. Beside the patterns for assignments, access
keys and long hexadecimal strings, every unbroken run of key characters is a candidate. A window
slides over it, and the Shannon entropy of the window follows from two character counts that change
with each step. A candidate is reported when some window exceeds the limit of its character class
and no allow-listed pattern matches it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KEY_CHARACTERS = "A-Za-z0-9+/_=-"
# A whole run of key characters.
CANDIDATE = rf"(?<![{KEY_CHARACTERS}])[{KEY_CHARACTERS}]{{20,}}+"
WINDOW = 20
# Patterns for character classes and the entropy in bits that random text exceeds; the first one found in a candidate counts.
WITH_DIGITS = {"^[0-9]+$": None, "^[0-9a-fA-F]+$": 3.0, "^[0-9A-Z]+$": 3.5, "^[0-9a-z]+$": 3.5, ".": 3.7}
# Long words and paths reach 4.0 bits. Random letters often change case, or lack vowels, as words do not.
WITHOUT_DIGITS = {"[A-Z][a-z][A-Z].*[A-Z][a-z][A-Z]": 3.6, "(?i)[b-df-hj-np-tv-xz]{8}": 3.5, ".": 4.05}
# Unique identifiers, and strings that say they are no secrets.
ALLOWED = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|example|sample|dummy|placeholder|changeme|x{6}"
KINDS = ("assign", "access", "hex", "entropy")


# Matches that are put together in one step; lists of them are joined afterwards.
STEP = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, pattern: str, kind: str, keep=lambda found, at: F.lit(True), group: int = 0) -> Column:
    """Matches of ``pattern`` as an array of (start, rank, kind, end), in code points, end exclusive.

    The pieces between the matches give the positions. ``keep`` gets the match and what ``group``
    matched, and decides whether it counts.
    """
    pattern_column = F.lit(pattern)
    pairs = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda x: F.length(x)).alias("gap"),
        F.regexp_extract_all(text, pattern_column, F.lit(0)).alias("found"),
        F.regexp_extract_all(text, pattern_column, F.lit(group)).alias("part"),
    )
    empty = F.array().cast("array<struct<start: int, rank: int, kind: string, end: int>>")

    def length(pair: Column) -> Column:
        return pair["gap"] + F.coalesce(F.length(pair["found"]), F.lit(0))

    def add(state: Column, pair: Column) -> Column:
        start, end = state["at"] + pair["gap"], state["at"] + length(pair)
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), end.alias("end")))
        wanted = pair["found"].isNotNull() & keep(pair["found"], pair["part"])
        return F.struct(end.alias("at"), F.when(wanted, F.concat(state["out"], span)).otherwise(state["out"]).alias("out"))

    def placed(steps: Column) -> Column:
        sizes = F.transform(steps, lambda step: F.aggregate(step, F.lit(0), lambda at, pair: at + length(pair)))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda all, size: F.concat(all, F.array(F.element_at(all, -1) + size)))

        def one(step: Column, start: Column) -> Column:
            return F.aggregate(step, F.struct(start.alias("at"), empty.alias("out")), add, lambda s: s["out"])

        return bound(starts, lambda at: F.flatten(F.transform(steps, lambda step, i: one(step, at[i]))))

    steps = bound(pairs, lambda all: F.transform(F.sequence(F.lit(1), F.size(all), F.lit(STEP)), lambda first: F.slice(all, first, STEP)))
    return F.when(text.rlike(pattern), bound(steps, placed)).otherwise(empty)


def highest_entropy(run: Column, enough: Column) -> Column:
    """The highest Shannon entropy, in bits, of any ``WINDOW`` neighbouring characters of ``run``.

    The window stops at the first place that reaches ``enough``.
    """

    def part(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(count)).otherwise(0.0)

    def count(character: Column, within: Column) -> Column:
        return F.size(F.filter(within, lambda c: c == character))

    def over(characters: Column) -> Column:
        def slide(state: Column, i: Column) -> Column:
            first = F.greatest(i - WINDOW + 1, F.lit(1))
            stay = F.slice(characters, first, i - first)
            left, new = count(F.get(characters, i - WINDOW - 1), stay), count(F.get(characters, i - 1), stay)
            total = state["sum"] - F.when(i > WINDOW, part(left + 1) - part(left)).otherwise(0.0) + part(new + 1) - part(new)
            bits = F.when(i >= WINDOW, F.log2(F.lit(float(WINDOW))) - total / WINDOW).otherwise(0.0)
            moved = F.struct(total.alias("sum"), F.greatest(state["best"], bits).alias("best"))
            return F.when(state["best"] >= enough, state).otherwise(moved)

        start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(1), F.size(characters)), start, slide, lambda s: s["best"])

    return bound(F.split(run, ""), over)


def looks_random(run: Column) -> Column:
    """Whether the run exceeds the entropy limit of its character class and is not allow-listed."""

    def limit(classes: dict[str, float | None]) -> Column:
        out = F.lit(None).cast("double")
        for pattern, bits in reversed(classes.items()):
            out = F.when(run.rlike(pattern), F.lit(bits).cast("double")).otherwise(out)
        return out

    least = F.when(run.rlike("[0-9]"), limit(WITH_DIGITS)).otherwise(limit(WITHOUT_DIGITS))
    return F.coalesce(~run.rlike(ALLOWED) & least.isNotNull() & bound(least, lambda bits: highest_entropy(run, bits) >= bits), F.lit(False))


def find_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, base, found) for every row: the spans of the patterns, and all spans.

    Both are arrays of (start, rank, kind, end) by start and kind. Spans of random-looking strings
    are left out where a pattern's span covers them. A null text counts as empty and has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    # Matches are whole runs, so a minimum length in the pattern equals a check of the length afterwards;
    # only an assignment can end early in a longer value, and has its value's length checked.
    base = F.concat(
        spans(text, ASSIGN, "assign", lambda found, value: F.length(value) >= 6, group=2),
        spans(text, ACCESS, "access"),
        spans(text, HEX, "hex"),
    )
    random = spans(text, CANDIDATE, "entropy", lambda found, _: looks_random(found))
    with_base = documents.select("doc_id", F.array_sort(base).alias("base"), random.alias("random"))
    extra = F.filter("random", lambda r: ~F.exists("base", lambda b: (b["start"] <= r["start"]) & (b["end"] >= r["end"])))
    return with_base.select("doc_id", "base", F.array_sort(F.concat("base", extra)).alias("found"))


def span_text(column: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the patterns' spans, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(span_text("base").cast("binary"), 256).alias("base_sha256"), span_text("found").alias("spans"))
