"""Tokenising: Java-style split on single spaces, line splitting, final carriage returns."""

from __future__ import annotations

from pyspark.sql import functions as F

from tally.functions.tokens import drop_final_cr, split_lines, split_tokens

SPLIT_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a\t ", ["a\t"]),
    ("A a a,", ["A", "a", "a,"]),
    ("x y z", ["x y", "z"]),
    (" ", []),
    ("  a", ["", "", "a"]),
    ("café café", ["café", "café"]),
    (None, None),
]


def test_split_matches_java_rules(spark):
    df = spark.createDataFrame([(line,) for line, _ in SPLIT_CASES], "value string")
    got = [r.t for r in df.select(split_tokens(F.col("value")).alias("t")).collect()]
    assert got == [want for _, want in SPLIT_CASES]


def test_split_lines_counts_every_break(spark):
    df = spark.createDataFrame([("a\r\nb\rc\nd",), ("",), ("x\n",), ("\r\n\r\n",), (None,)], "text string")
    got = [r.l for r in df.select(split_lines(F.col("text")).alias("l")).collect()]
    assert got == [["a", "b", "c", "d"], [""], ["x", ""], ["", "", ""], None]


def test_drop_final_cr_only_drops_one(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("\r",), ("a",), ("a\rb",), ("",)], "line string")
    got = [r.t for r in df.select(drop_final_cr(F.col("line")).alias("t")).collect()]
    assert got == ["a", "a\r", "", "a", "a\rb", ""]
