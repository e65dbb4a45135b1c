"""Property tests: tokeniser and band against plain-Python versions on generated input."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.functions.scores import bucket
from tally.functions.tokens import split_lines, split_tokens

# Characters that matter to the tokenising rules: space, tab, no-break space, CR, LF, letters.
ALPHABET = [" ", "\t", "\u00a0", "\r", "\n", "a", "b", "\u00e9", "e\u0301"]
LINE = st.lists(st.sampled_from(ALPHABET), max_size=12).map("".join)


def java_split(line: str) -> list[str]:
    """Java's String.split(" "): trailing empty tokens removed, all-empty result empty."""
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    if not parts and line == "":
        return [""]
    return parts


@settings(max_examples=5, deadline=None)
@given(st.lists(LINE, min_size=50, max_size=200))
def test_split_tokens_equals_java_split(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = {r.i: r.t for r in df.select("i", split_tokens(F.col("value")).alias("t")).collect()}
    assert got == {i: java_split(v) for i, v in enumerate(lines)}


@settings(max_examples=5, deadline=None)
@given(st.lists(LINE, min_size=50, max_size=200))
def test_split_lines_equals_python_rule(spark, texts):
    import re

    df = spark.createDataFrame([(i, v) for i, v in enumerate(texts)], "i int, text string")
    got = {r.i: r.l for r in df.select("i", split_lines(F.col("text")).alias("l")).collect()}
    assert got == {i: re.split(r"\r\n|\r|\n", v) for i, v in enumerate(texts)}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**9, 10**9)), min_size=50, max_size=200))
def test_bucket_equals_integer_floor(spark, pairs):
    df = spark.createDataFrame([(i, x, m) for i, (x, m) in enumerate(pairs)], "i int, x bigint, m bigint")
    got = {r.i: r.b for r in df.select("i", bucket(F.col("x"), F.col("m")).alias("b")).collect()}
    assert got == {i: (None if m == 0 else (10 * x) // m) for i, (x, m) in enumerate(pairs)}


# --- export loading against a plain-Python model ------------------------------------------------

import datetime
import re

from tally.sources import exports as ex
from tally.sources.schema import SALES_FIELDS

# Field texts to draw from, valid and invalid ones per declared type (made up for the test).
TEXTS = {
    "int": ["1", "-5", "+3", "007", "x", " 4", "3.0", "2147483648", ""],
    "double": ["1.5", "-0.25", "1e3", "2.5E-2", ".5", "5.", "1,234.50", "x", ""],
    "date": ["1/5/2016", "01/05/2016", "2/29/2016", "2/30/2016", "13/1/2015", "2016-03-04", "1/5/16", ""],
    "string": ["a", " padded ", "Straße", "", 'q"uote'],
}


def model_value(text, kind):
    if text is None or text == "":
        return None
    if kind == "int":
        ok = re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        return int(text) if ok else None
    if kind == "double":
        return float(text) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text) else None
    if kind == "date":
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
        if not m:
            return None
        try:
            return datetime.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        except ValueError:
            return None
    return text


@st.composite
def export_file(draw):
    order = draw(st.permutations(range(len(SALES_FIELDS))))
    upper = draw(st.booleans())
    extra = draw(st.booleans())
    names = [SALES_FIELDS[i][0].upper() if upper else SALES_FIELDS[i][0] for i in order] + (["note"] if extra else [])
    records = []
    for _ in range(draw(st.integers(1, 8))):
        values = {name: draw(st.sampled_from(TEXTS[kind])) for name, kind in SALES_FIELDS}
        fields = [values[SALES_FIELDS[i][0]] for i in order] + (["free text"] if extra else [])
        cut = draw(st.integers(1, len(fields)))
        records.append((values, fields[:cut], [SALES_FIELDS[i][0] for i in order][:cut]))
    return names, records


@settings(max_examples=8, deadline=None)
@given(st.lists(export_file(), min_size=1, max_size=4))
def test_export_loading_matches_model(spark, files):
    rows, want = [], []
    for f, (names, records) in enumerate(files):
        name = f"f{f}.tsv"
        rows.append((name, 1, "\t".join(names), datetime.datetime(2016, 1, 1)))
        for r, (values, fields, present) in enumerate(records, start=2):
            rows.append((name, r, "\t".join(fields), datetime.datetime(2016, 1, 1)))
            if "\t".join(fields) == "":
                continue  # an empty line is not a record
            kept = {n: (values[n] if n in present else None) for n, _ in SALES_FIELDS}
            want.append(tuple(model_value(kept[n], k) for n, k in SALES_FIELDS) + (name, r))
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string, arrived_at timestamp")
    typed, _ = ex.ingest_table(df, store=False)
    got = [tuple(r) for r in typed.collect()]
    key = lambda t: (t[-2], t[-1])
    assert sorted(got, key=key) == sorted(want, key=key)


# --- scoring against a plain-Python model -------------------------------------------------------

import math

from tally.operators.scoring import score_groups

SCORE_ROW = st.tuples(
    st.sampled_from(["A", "B", "a", None]),
    st.sampled_from(["s", "t", None]),
    st.sampled_from(["x", "y", "X", None]),
    st.one_of(st.none(), st.integers(-5, 60)),
)


def model_scores(rows):
    totals = {}
    for country, state, city, q in rows:
        if country is None:
            continue
        key = (country, state, city)
        prev = totals.get(key, None)
        totals[key] = prev if q is None else (q if prev is None else prev + q)
        totals.setdefault(key, None)
    peaks = {}
    for (country, _, _), orders in totals.items():
        if orders is not None:
            peaks[country] = max(peaks.get(country, orders), orders)
    out = {}
    for (country, state, city), orders in totals.items():
        peak = peaks.get(country)
        squash = None if orders is None else 2 / (1 + math.exp(-orders)) - 1
        score = None if orders is None or not peak else (10 * orders) // peak
        out[(country, state, city)] = (orders, squash, peak, score)
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(SCORE_ROW, min_size=1, max_size=60))
def test_score_groups_equals_model(spark, rows):
    df = spark.createDataFrame(rows, "country string, state string, city string, quantity int")
    scored = score_groups(df.where("country IS NOT NULL"), ["state", "city"], within=["country"])
    got = {(r.country, r.state, r.city): (r.orders, r.squash_score_orders, r.max_orders, r.score_orders) for r in scored.collect()}
    want = model_scores(rows)
    assert got.keys() == want.keys()
    for key, (orders, squash, peak, score) in want.items():
        g = got[key]
        assert (g[0], g[2], g[3]) == (orders, peak, score), key
        assert (g[1] is None and squash is None) or math.isclose(g[1], squash, abs_tol=1e-12), key


# --- keyword counting forms against a plain-Python model -----------------------------------------

from tally.operators import keywords as kw

WORDS = ["Humpty", "humpty", "Humpty,", "Dumpty", "the", "", "\t", " "]
TEXT_LINE = st.lists(st.sampled_from(WORDS + [" ", "  "]), max_size=10).map(" ".join)


def model_keyword_counts(lines, keywords):
    counts = {}
    for line in lines:
        if line != "" and line.strip(" ") == "":
            continue
        for token in line.rstrip(" ").split(" "):
            if token in keywords:
                counts[token] = counts.get(token, 0) + 1
    return counts


@settings(max_examples=6, deadline=None)
@given(st.lists(TEXT_LINE, min_size=1, max_size=60), st.lists(st.sampled_from(WORDS), min_size=1, max_size=3))
def test_keyword_forms_equal_model(spark, lines, keywords):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    want = model_keyword_counts(lines, set(keywords))
    for form in (kw.keyword_count, kw.keyword_count_reduce, kw.keyword_count_typed, kw.keyword_count_column):
        assert {r.word: r["count"] for r in form(df, keywords).collect()} == want, form.__name__
    assert {r.word: r["count"] for r in kw.keyword_count_sql(spark, df, keywords).collect()} == want
    assert {r.word: r["count"] for r in kw.keyword_count_sql_parameterised(spark, df, keywords).collect()} == want
