"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers, also disguised ones.

A text is first searched as it stands. Then two transducers rewrite it: the first turns look-alike
characters into plain ones and drops invisible ones, the second turns spelled digits into digits and
"at" and "dot" into their signs. Both keep track of where each piece comes from. What is found in the
rewritten text is mapped back to the characters of the original, so a disguised address gets the
span that it has in the text as given.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so the look-behind only saves trying.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left; the part before the @ reaches back as far as its characters allow."""
    last = 0
    for m in DOMAIN.finditer(text):
        # No part of an address but its @ holds that sign, so each stretch of text is looked at once.
        before = text[max(last, text.rfind("@", last, m.start()) + 1) : m.start()]
        name = len(before) - len(before.rstrip(LOCAL))
        if name:
            yield m.start() - name, m.end()
            last = m.end()


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then start: matches of each kind from the left, without overlap."""
    found = [("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


# Cyrillic, then Greek letters, each above the Latin one that it looks like.
ALIKE = str.maketrans(
    "АВЕКМНОРСТХасеорхуіјѕԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοιν",
    "ABEKMHOPCTXaceopxyijsdhqwABEZHIKMNOPTYXoiv",
)
# Code points of hyphens, minus signs and dots that are not those of ASCII.
SIGNS = dict.fromkeys((0x2010, 0x2011, 0x2012, 0x2013, 0x2212), "-") | dict.fromkeys((0x00B7, 0x2024, 0x3002), ".")
# Soft hyphen, zero-width characters and direction marks.
INVISIBLE = {0x00AD, *range(0x200B, 0x2010), *range(0x2060, 0x2065), 0xFEFF}
# Blocks with characters that the first transducer may change: the above, other spaces and digits, compatibility forms.
BLOCKS = (
    (0x00A0, 0x00A0), (0x00AD, 0x00AD), (0x00B7, 0x00B7), (0x0391, 0x03C9), (0x0400, 0x052F), (0x0660, 0x0669), (0x06F0, 0x06F9), (0x0966, 0x096F),
    (0x2000, 0x2013), (0x2024, 0x2024), (0x202F, 0x202F), (0x205F, 0x2099), (0x2212, 0x2212), (0x2460, 0x24FF), (0x3000, 0x3002), (0xFE50, 0xFE6B),
    (0xFEFF, 0xFEFF), (0xFF01, 0xFF5E), (0x1D400, 0x1D7FF),
)
ODD = re.compile("[" + "".join(f"{chr(first)}-{chr(last)}" for first, last in BLOCKS) + "]")


def plain_character(found: re.Match) -> str | None:
    """The ASCII character that a character stands for, or nothing for an invisible one; None to keep it."""
    c = found[0]
    if ord(c) in INVISIBLE:
        return ""
    if unicodedata.category(c) == "Zs":
        return " "
    digit = unicodedata.digit(c, None)
    if digit is not None:
        return str(digit)
    plain = SIGNS.get(ord(c)) or unicodedata.normalize("NFKC", c).translate(ALIKE)
    return plain if len(plain) == 1 and plain.isascii() else None


# Digits as words in English, German, French and Spanish.
DIGIT_WORDS = {
    "0": "zero oh null zéro cero", "1": "one eins un uno", "2": "two zwei zwo deux dos", "3": "three drei trois tres", "4": "four vier quatre cuatro",
    "5": "five fünf cinq cinco", "6": "six sechs seis", "7": "seven sieben sept siete", "8": "eight acht huit ocho", "9": "nine neun neuf nueve",
}
DIGITS = {word: digit for digit, words in DIGIT_WORDS.items() for word in words.split()}
ONE_WORD = "(?:" + "|".join(sorted(DIGITS, key=len, reverse=True)) + ")"
SPELLED = re.compile(rf"(?i)\b{ONE_WORD}(?:[ -]{ONE_WORD})+\b|(?<=[0-9][ -]){ONE_WORD}\b|\b{ONE_WORD}(?=[ -][0-9])")
AT, DOT = "at|arroba|klammeraffe|arobase", "dot|punkt|point|punto"
LABEL = "[A-Za-z0-9-]{1,63}"
DISGUISED = re.compile(
    # In brackets either word counts. Left bare, "at" needs a spelled dot after the next word, as in "jo at site dot org".
    rf"(?i)(?P<at>[ ]?[\[({{<][ ]?(?:{AT}|@)[ ]?[\])}}>][ ]?|(?<=[a-z0-9])[ ](?:{AT})[ ](?={LABEL}[ ]?[\[({{<]?[ ]?(?:{DOT})\b))"
    rf"|(?P<dot>[ ]?[\[({{<][ ]?(?:{DOT}|\.)[ ]?[\])}}>][ ]?|(?<=[a-z0-9])[ ](?:{DOT})[ ](?=[a-z0-9]))"
    rf"|(?P<plus>\bplus[ ](?=[0-9]|{ONE_WORD}\b))"
)


def plain_digits(found: re.Match) -> str:
    return "".join(DIGITS[word] for word in re.split("[ -]", found[0].lower()))


def plain_signs(found: re.Match) -> str:
    return {"at": "@", "dot": ".", "plus": "+"}[found.lastgroup]


class Rewritten:
    """A text with some pieces replaced, and the way back to the text before."""

    def __init__(self, text: str, pattern: re.Pattern, replace: Callable[[re.Match], str | None]):
        out, length, last = [], 0, 0
        # For each changed piece: where its replacement starts and ends, and where the piece ended before.
        self.starts, self.ends, self.before = [], [], []
        self.origins = []
        for m in pattern.finditer(text):
            new = replace(m)
            if new is None:
                continue
            out += [text[last : m.start()], new]
            length += m.start() - last
            self.starts.append(length)
            length += len(new)
            self.ends.append(length)
            self.origins.append(m.start())
            last = m.end()
            self.before.append(last)
        self.text = "".join([*out, text[last:]]) if self.starts else text

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The span in the text before that became ``start`` to ``end``; changed pieces count as a whole."""
        i, j = bisect_right(self.ends, start) - 1, bisect_right(self.starts, end - 1) - 1
        first = start - self.ends[i] + self.before[i] if i >= 0 else start
        if i + 1 < len(self.starts) and self.starts[i + 1] <= start < self.ends[i + 1]:
            first = self.origins[i + 1]
        if j < 0:
            return first, end
        return first, self.before[j] if end <= self.ends[j] else end - self.ends[j] + self.before[j]


def word_triggers() -> ahocorasick.Automaton:
    """Finds, in lower case, any text that the patterns for spelled digits and signs could match."""
    found = ahocorasick.Automaton()
    neighbours = [*DIGITS, *"0123456789"]
    for word in DIGITS:
        for text in (t for n in neighbours for gap in " -" for t in (word + gap + n, n + gap + word)):
            found.add_word(text, True)
    for text in [f"plus {n}" for n in neighbours] + [f" {word} " for word in DOT.split("|")]:
        found.add_word(text, True)
    for text in (opened + gap + word for opened in "[({<" for gap in ("", " ") for word in (*AT.split("|"), *DOT.split("|"), "@", ".")):
        found.add_word(text, True)
    found.make_automaton()
    return found


class Search:
    """Finds personal data in one text after the other."""

    def __init__(self):
        self.triggers = word_triggers()

    def disguised(self, text: str) -> list[tuple[str, int, int]]:
        """Identifiers that only show once the text is rewritten, with their spans in ``text``."""
        layers = [Rewritten(text, ODD, plain_character)]
        if next(self.triggers.iter(layers[0].text.lower()), None):
            layers.append(Rewritten(layers[-1].text, SPELLED, plain_digits))
            layers.append(Rewritten(layers[-1].text, DISGUISED, plain_signs))
        found = []
        for kind, start, end in identifiers(layers[-1].text) if any(layer.starts for layer in layers) else ():
            for layer in reversed(layers):
                start, end = layer.origin(start, end)
            found.append((kind, start, end))
        return found

    def spans(self, text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
        """The identifiers in plain sight, and those together with the disguised ones, by kind and start."""
        base = identifiers(text or "")
        taken = {kind: [s for s in base if s[0] == kind] for kind in KINDS}
        more = []
        for kind, start, end in self.disguised(text or ""):
            # Spans of a kind do not overlap, so only the last one that starts early enough can cover this one.
            at = bisect_left(taken[kind], (kind, start + 1, 0)) - 1
            if at < 0 or taken[kind][at][2] < end:
                more.append((kind, start, end))
        return base, sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1]))

    def mask(self, text: str | None) -> str | None:
        """The text with every identifier replaced by its kind in brackets; overlapping ones become one."""
        if text is None:
            return None
        out, last = [], 0
        for kind, start, end in sorted(self.spans(text)[1], key=lambda s: (s[1], -s[2])):
            if start >= last:
                out += [text[last:start], f"[{kind}]"]
            last = max(last, end)
        return "".join([*out, text[last:]])


SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, base, found, masked) for every row of (doc_id, text): spans in plain sight, all spans, and the text without them.

    Spans are (kind, start, end) in code points, end exclusive, by kind and start. A disguised
    identifier inside a plain one of its kind is left out. A null text has no spans. In ``masked`` each identifier is replaced by its kind in brackets.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Search()
        for batch in batches:
            texts = [text.as_py() for text in batch["text"]]
            both = [finder.spans(text) for text in texts]
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in b[i]] for b in both], spans) for i in (0, 1)]
            masked = [finder.mask(text) if b[1] else text for text, b in zip(texts, both)]
            yield pa.record_batch([batch["doc_id"], *columns, pa.array(masked, pa.string())], ["doc_id", "base", "found", "masked"])

    return documents.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, base {SPANS}, found {SPANS}, masked string")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans in plain sight, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))

    def told(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(told("base").cast("binary"), 256).alias("base_sha256"), told("found").alias("spans"))
