"""Score curves and the exact ten-step band."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tally.functions.scores import bucket, bucket_fraction, squash, tanh_score


def test_squash_is_tanh_of_half(spark):
    xs = [-40, -5, -1, 0, 1, 2, 5, 19, 20, 36, 37, 1000, None]
    df = spark.createDataFrame([(x,) for x in xs], "x bigint")
    for row in df.select("x", squash(F.col("x")).alias("s"), tanh_score(F.col("x")).alias("t")).collect():
        if row.x is None:
            assert row.s is None and row.t is None
            continue
        assert math.isclose(row.s, math.tanh(row.x / 2), abs_tol=1e-12)
        assert row.t == math.tanh(row.x)
    assert df.where("x = 37").select(squash(F.col("x"))).first()[0] == 1.0
    assert df.where("x = 20").select(tanh_score(F.col("x"))).first()[0] == 1.0
    assert df.where("x = 0").select(squash(F.col("x"))).first()[0] == 0.0


def test_bucket_is_exact_floor(spark):
    xs = [-7, -1, 0, 1, 4, 29, 39, 40, 49, 50, 10**15 + 3, None]
    ms = [40, 50, 7, -3, 0, None, 10**15]
    df = spark.createDataFrame([(x, m) for x in xs for m in ms], "x bigint, m bigint")
    for row in df.select("x", "m", bucket(F.col("x"), F.col("m")).alias("b")).collect():
        want = None if row.x is None or row.m in (None, 0) else (10 * row.x) // row.m
        assert row.b == want, row


def test_bucket_edges_where_doubles_would_round(spark):
    # 29/50 * 100 is 57.999... in doubles; the exact band at a hundred steps is 58.
    df = spark.createDataFrame([(29, 50)], "x bigint, m bigint")
    assert df.select(bucket(F.col("x"), F.col("m"), bands=100)).first()[0] == 58


def test_bucket_fraction_for_doubles(spark):
    df = spark.createDataFrame([(2.5, 10.0), (10.0, 10.0), (-1.0, 10.0), (1.0, 0.0), (None, 1.0)], "x double, m double")
    got = [r[0] for r in df.select(bucket_fraction(F.col("x"), F.col("m"))).collect()]
    assert got == [2, 10, -1, None, None]
