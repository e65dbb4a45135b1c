"""City score semantics on a small built sales table."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tally.operators.scoring import city_score, score_groups, with_global_max

SALES_ROWS = [
    ("United States", "California", "Los Angeles", 25),
    ("United States", "California", "Los Angeles", 15),
    ("United States", "California", "San Diego", 39),
    ("United States", "Illinois", "Springfield", 1),
    ("United States", "Ohio", "Springfield", 4),
    ("United States", "Ohio", "Springfield", None),
    ("United States", "Texas", "Austin", 0),
    ("United States", "Texas", "Dallas", None),
    ("United States", "Texas", "Waco", -1),
    ("United States", None, "Nowhere", 2),
    ("Canada", "Ontario", "Toronto", 500),
    ("united states", "Utah", "Provo", 7),
    ("United States ", "Utah", "Provo", 7),
    (None, "Utah", "Provo", 7),
]

EXPECTED = [
    (None, "Nowhere", 2, 0.761594156, 0.96402758, 40, 0),
    ("California", "Los Angeles", 40, 1.0, 1.0, 40, 10),
    ("California", "San Diego", 39, 1.0, 1.0, 40, 9),
    ("Illinois", "Springfield", 1, 0.462117157, 0.761594156, 40, 0),
    ("Ohio", "Springfield", 4, 0.96402758, 0.9993293, 40, 1),
    ("Texas", "Austin", 0, 0.0, 0.0, 40, 0),
    ("Texas", "Dallas", None, None, None, 40, None),
    ("Texas", "Waco", -1, -0.462117157, -0.761594156, 40, -1),
]


@pytest.fixture()
def sales(spark):
    return spark.createDataFrame(SALES_ROWS, "country string, state string, city string, quantity int")


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, abs_tol=1e-9)
    return a == b


def test_city_score_matches_hand_worked_table(sales):
    got = [tuple(r) for r in city_score(sales, "United States").collect()]
    assert len(got) == len(EXPECTED)
    for g, e in zip(got, EXPECTED):
        assert all(_close(x, y) for x, y in zip(g, e)), (g, e)


def test_city_score_schema(sales):
    df = city_score(sales, "United States")
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("state", "string"), ("city", "string"), ("orders", "bigint"), ("squash_score_orders", "double"),
        ("tanh_score_orders", "double"), ("max_orders", "bigint"), ("score_orders", "bigint"),
    ]


def test_country_matches_exactly_and_absent_country_is_empty(sales):
    assert city_score(sales, "Nowhere Land").count() == 0
    assert [tuple(r)[:3] for r in city_score(sales, "united states").collect()] == [("Utah", "Provo", 7)]
    assert city_score(sales, "O'Hara").count() == 0


def test_ties_at_the_maximum_all_score_ten(spark):
    df = spark.createDataFrame([("C", "S", "a", 5), ("C", "S", "b", 5), ("C", "S", "c", 1)], "country string, state string, city string, quantity int")
    assert [r.score_orders for r in city_score(df, "C").collect()] == [10, 10, 2]


def test_zero_maximum_gives_null_score(spark):
    df = spark.createDataFrame([("C", "S", "a", 0), ("C", "S", "b", 0)], "country string, state string, city string, quantity int")
    assert [r.score_orders for r in city_score(df, "C").collect()] == [None, None]


def test_totals_add_up_and_do_not_depend_on_partitioning(sales):
    base = {tuple(r) for r in city_score(sales, "United States").collect()}
    for n in (1, 3, 7):
        assert {tuple(r) for r in city_score(sales.repartition(n), "United States").collect()} == base
    kept = sales.where(F.col("country") == "United States")
    assert sum(r.orders or 0 for r in city_score(sales, "United States").collect()) == kept.agg(F.sum("quantity")).first()[0]


def test_group_maximum_is_per_group(spark):
    df = spark.createDataFrame(
        [("A", "s", "x", 10), ("A", "s", "y", 5), ("B", "s", "x", 2), ("B", None, "z", 1)],
        "country string, state string, city string, quantity int",
    )
    got = [tuple(r) for r in score_groups(df, ["state", "city"], within=["country"]).select("country", "state", "city", "max_orders", "score_orders").collect()]
    assert got == [("A", "s", "x", 10, 10), ("A", "s", "y", 10, 5), ("B", None, "z", 2, 5), ("B", "s", "x", 2, 10)]


def test_global_max_on_empty_input_is_empty(spark):
    df = spark.createDataFrame([], "state string, orders bigint")
    assert with_global_max(df, "orders", "m").count() == 0
