"""Keyword counting: the five forms, exact matching, lists, documents and word counts."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from tally.operators import keywords as kw
from tally.plans.text import run_all_forms

RHYME = [
    "Humpty Dumpty sat on a wall,",
    "Humpty Dumpty had a great fall.",
    "All the king's horses and all the king's men",
    "Couldn't put Humpty together again.",
]

# Lines built for the test, with the awkward cases a real text input holds.
ODD_LINES = RHYME + [
    "",
    "   ",
    "Humpty  Humpty ",
    "humpty HUMPTY Humpty, Humpty's Dumpty.",
    "Humpty\tDumpty",
    "Humpty\u00a0Dumpty",  # a no-break space, which does not split
    " Dumpty",
    "don't stop",
    "Humpty Humpty",
]


def brute_force_counts(lines, keywords):
    """Plain-Python tokeniser following Java's String.split(" ") rules."""
    counts = collections.Counter()
    for line in lines:
        if line is None:
            continue
        if line != "" and line.strip(" ") == "":
            continue
        for token in line.rstrip(" ").split(" "):
            if token in keywords:
                counts[token] += 1
    return dict(counts)


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(ODD_LINES)], "line_no long, value string")


def _counts(df):
    return {r.word: r["count"] for r in df.collect()}


def test_rhyme_gives_recorded_counts(spark):
    df = spark.createDataFrame([(v,) for v in RHYME], "value string")
    assert _counts(kw.keyword_count(df)) == {"Humpty": 3, "Dumpty": 2}


@pytest.mark.parametrize("keywords", [("Humpty", "Dumpty"), ("Humpty", "Humpty"), ("", "Dumpty."), ("don't",), ("absent",), ("a b",)])
def test_all_five_forms_agree_with_brute_force(spark, lines, keywords):
    want = brute_force_counts(ODD_LINES, set(keywords))
    assert _counts(kw.keyword_count(lines, keywords)) == want
    assert _counts(kw.keyword_count_reduce(lines, keywords)) == want
    assert _counts(kw.keyword_count_sql(spark, lines, keywords)) == want
    assert _counts(kw.keyword_count_sql_parameterised(spark, lines, keywords)) == want
    assert _counts(kw.keyword_count_typed(lines, keywords)) == want
    assert _counts(kw.keyword_count_column(lines, keywords)) == want


def test_count_schema_is_word_and_bigint(spark, lines):
    for df in (kw.keyword_count(lines), kw.keyword_count_reduce(lines), kw.keyword_count_sql(spark, lines)):
        assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [("word", "string"), ("count", "bigint")]


def test_run_all_forms_side_by_side(spark, lines):
    rows = {(r.form, r.word, r["count"]) for r in run_all_forms(spark, lines).collect()}
    want = brute_force_counts(ODD_LINES, {"Humpty", "Dumpty"})
    assert rows == {(f, w, c) for f in ("reduce", "dataset", "sql", "typed", "column") for w, c in want.items()}


def test_counts_do_not_depend_on_partitioning(lines):
    base = _counts(kw.keyword_count(lines))
    assert _counts(kw.keyword_count(lines.repartition(5))) == base
    assert _counts(kw.keyword_count(lines.coalesce(1))) == base


def test_positions_and_hits(lines):
    hits = {(r.line_no, r.pos, r.word) for r in kw.matching_token_positions(lines, ["Humpty"], keep=["line_no"]).collect()}
    assert (6, 1, "Humpty") in hits and (6, 3, "Humpty") in hits and (6, 2, "Humpty") not in hits
    per_line = {r.line_no: r.h for r in lines.select("line_no", kw.keyword_hits(F.col("value"), ["Humpty"]).alias("h")).collect()}
    assert (per_line[6], per_line[4], per_line[7], per_line[8], per_line[9], per_line[12]) == (2, 0, 0, 0, 0, 2)


def test_word_count_counts_empty_tokens(spark):
    df = spark.createDataFrame([("a  b",), ("",), ("   ",), ("The the",)], "value string")
    assert _counts(kw.word_count(df)) == {"a": 1, "": 2, "b": 1, "The": 1, "the": 1}
    assert _counts(kw.word_count_reduce(df)) == {"a": 1, "": 2, "b": 1, "The": 1, "the": 1}


def test_top_words_ties_break_by_word(spark):
    df = spark.createDataFrame([("b a c b a d",)], "value string")
    got = [(r["rank"], r.word, r["count"]) for r in kw.top_words(df, 3).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_keyword_lists_count_each_list(spark, lines):
    lists = spark.createDataFrame(
        [(1, "rhyme", 1, "Humpty"), (1, "rhyme", 2, "Dumpty"), (2, "dup", 1, "Humpty"), (2, "dup", 2, "Humpty"),
         (3, "odd", 1, None), (3, "odd", 2, ""), (3, "odd", 3, "a b"), (3, "odd", 4, "HUMPTY")],
        "list_id long, list_name string, pos int, keyword string",
    )
    got = {(r.list_id, r.word, r["count"]) for r in kw.keyword_count_lists(lines, lists).collect()}
    want_h = brute_force_counts(ODD_LINES, {"Humpty"})["Humpty"]
    want = {(1, "Humpty", want_h), (1, "Dumpty", brute_force_counts(ODD_LINES, {"Dumpty"})["Dumpty"]), (2, "Humpty", want_h),
            (3, "", brute_force_counts(ODD_LINES, {""})[""]), (3, "HUMPTY", 1)}
    assert got == want
    # The shuffle path, used when the distinct keywords are too many to broadcast, agrees.
    assert {(r.list_id, r.word, r["count"]) for r in kw.keyword_count_lists(lines, lists, broadcast_max_rows=1).collect()} == want


def test_document_lines_split_every_break(spark):
    docs = spark.createDataFrame([(1, "the and\r\nthe\rThe\n\nthe  "), (2, None)], "doc_id long, text string")
    lines = kw.document_lines(docs)
    assert [r.value for r in lines.collect()] == ["the and", "the", "The", "", "the  "]
    assert _counts(kw.keyword_count(lines, ["the", "and"])) == {"the": 3, "and": 1}


def test_long_keyword_lists_skip_the_substring_test(spark, lines):
    many = ["Humpty", "Dumpty"] + [f"w{i}" for i in range(100)]
    assert _counts(kw.keyword_count(lines, many)) == brute_force_counts(ODD_LINES, set(many))
    assert _counts(kw.keyword_count_sql(spark, lines, many)) == brute_force_counts(ODD_LINES, set(many))
