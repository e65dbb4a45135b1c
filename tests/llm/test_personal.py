"""Personal data in texts, against plain patterns. All names, addresses and numbers are made up for the test."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tally.llm import personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


def plain_search(text):
    keep = {
        "email": lambda found, digits: True,
        "ip": lambda found, digits: all(int(part) <= 255 for part in found.split(".")),
        "card": lambda found, digits: 16 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda found, digits: 8 <= len(digits) <= 15,
    }
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if keep[k](m[0], re.sub("[^0-9]", "", m[0]))]


def test_plain_identifiers_equal_the_patterns():
    rng = np.random.default_rng(1)
    pieces = ["a", "b.c", "@", "@x.y", "-", " ", ".", "1", "25", "256", "0", "+4", "(", ")", "4111111111111111", "10.0.0.1", "é", "\n", "+49 30 12345", "%"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces, rng.integers(1, 25)))
        assert personal.identifiers(text) == plain_search(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "1." * 100_000, "+1 " * 100_000, "+1" + " " * 300_000, "one " * 50_000):
        personal.Search().spans(text)


@pytest.mark.parametrize("text, found", [
    ("mail jo.doe (at) site (dot) org now", "jo.doe (at) site (dot) org"),
    ("jo at site dot org", "jo at site dot org"),
    ("é ｊｏ＠ｓｉｔｅ．ｏｒｇ é", "ｊｏ＠ｓｉｔｅ．ｏｒｇ"),
    # A Cyrillic letter in the name, and an invisible character.
    ("x jо@site.org", "jо@site.org"),
    ("x j​o@site.org", "j​o@site.org"),
    ("at 192 dot 168 dot 1 dot 20.", "192 dot 168 dot 1 dot 20"),
    ("call +49 one five five 123 4567!", "+49 one five five 123 4567"),
    ("call plus vier neun 30 123456", "plus vier neun 30 123456"),
    ("4111 1111‑1111 1111", "4111 1111‑1111 1111"),
    ("look at example.com at noon dot. One of two plus three", None),
    ("²³ · the dot on the i, at least (at first)", None),
])
def test_disguised_identifiers_have_their_place_in_the_text(text, found):
    base, spans = personal.Search().spans(text)
    assert [text[s:e] for k, s, e in spans if (k, s, e) not in base] == ([found] if found else [])


def test_rewriting_leads_back_to_every_character():
    rng = np.random.default_rng(2)
    for _ in range(500):
        text = "".join(rng.choice(["a", "bc", "XX", "Y", " "], rng.integers(1, 12)))
        layer = personal.Rewritten(text, re.compile("XX|Y"), lambda m: {"XX": "x", "Y": "yyy"}[m[0]])
        for i, c in enumerate(layer.text):
            start, end = layer.origin(i, i + 1)
            assert text[start:end] == {"x": "XX", "y": "Y"}.get(c, c)
        assert layer.origin(0, len(layer.text)) == (0, len(text))


def test_every_document_has_a_row(spark, tmp_path):
    texts = [None, "", "no data", "a@b.cd and 10.0.0.1", "a@b.cd, jo (at) site.org", "w " * 20000 + "+49 30 1234567"]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, "a@b.cd", "kept")]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in personal.find_personal_data(table).collect()}
    assert len(got) == len(rows) and got[0].masked is None and got[3].masked == "[email] and [ip]" and got[4].masked == "[email], [email]"
    table.write.parquet(str(tmp_path / "documents.parquet"))
    told = {r.doc_id: r for r in personal.document_personal_data(spark, str(tmp_path)).collect()}
    assert told[4].spans == "email:0:6,email:8:24" and told[4].n_email == 1 and told[5].n_phone == 1 and told[0].spans == ""
    assert personal.find_personal_data(table.where("false")).count() == 0
