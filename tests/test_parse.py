"""Strict text parsing and binding by name."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tally.functions.parse import is_bad_value, parse_date, parse_double, parse_int
from tally.sources.schema import SALES_FIELDS, SALES_NAMES, MissingFieldError, bind_schema


def test_dates_accept_both_paddings_only(spark):
    cases = {
        "1/5/2016": datetime.date(2016, 1, 5),
        "01/05/2016": datetime.date(2016, 1, 5),
        "2/29/2016": datetime.date(2016, 2, 29),
        "12/31/2015": datetime.date(2015, 12, 31),
        "2/30/2016": None,
        "2/29/2015": None,
        "13/1/2015": None,
        "2016-03-04": None,
        "001/5/2016": None,
        "1/5/16": None,
        " 1/5/2016": None,
        "1/5/2016 ": None,
        "1/5/2016 10:00": None,
        "1/5/2016\n": None,
        "1/5/2016\r": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", parse_date(F.col("t")).alias("d")).collect()}
    assert got == cases


def test_numbers_are_strict(spark):
    ints = {"7": 7, "-5": -5, "+3": 3, "007": 7, "2147483647": 2147483647, "2147483648": None, "12\r": None, "12\n": None,
            " 4": None, "3.0": None, "x": None, "1,234": None, "": None}
    doubles = {"3.0": 3.0, "-0.5": -0.5, "1e3": 1000.0, "2.5E-2": 0.025, "5": 5.0, ".5": 0.5,
               " 4": None, "1,234.50": None, "x": None, "NaN": None, "": None, "2.5\n": None}
    df = spark.createDataFrame([(k,) for k in ints], "t string")
    assert {r.t: r.v for r in df.select("t", parse_int(F.col("t")).alias("v")).collect()} == ints
    df = spark.createDataFrame([(k,) for k in doubles], "t string")
    assert {r.t: r.v for r in df.select("t", parse_double(F.col("t")).alias("v")).collect()} == doubles


def test_bad_value_flags_only_non_empty_invalid_text(spark):
    df = spark.createDataFrame([("x",), ("",), (None,), ("4",)], "t string")
    got = [r[0] for r in df.select(is_bad_value(F.col("t"), "int")).collect()]
    assert got == [True, False, False, False]


def _text_row(**values):
    return {name.upper(): values.get(name) for name in SALES_NAMES}


def test_bind_schema_by_name_ignoring_case_and_order(spark):
    cols = [n.upper() for n in reversed(SALES_NAMES)] + ["NOTE"]
    row = {n.upper(): None for n in SALES_NAMES}
    row.update({"ROW_ID": "12", "POSTAL_CODE": "02134", "ORDER_DATE": "1/5/2016", "QUANTITY": "x",
                "SALES": "10.5", "CITY": " Waco ", "ORDER_ID": "O-1"})
    row["NOTE"] = "made up for the test"
    df = spark.createDataFrame([tuple(row[c] for c in cols)], ", ".join(f"`{c}` string" for c in cols))
    bound = bind_schema(df)
    assert bound.columns == SALES_NAMES
    assert [f.dataType.simpleString() for f in bound.schema.fields] == [k for _, k in SALES_FIELDS]
    r = bound.first()
    assert (r.row_id, r.postal_code, r.order_date, r.quantity, r.sales, r.city) == (
        12, "02134", datetime.date(2016, 1, 5), None, 10.5, " Waco ")


def test_bind_schema_names_missing_field(spark):
    df = spark.createDataFrame([("1",)], "row_id string")
    with pytest.raises(MissingFieldError) as err:
        bind_schema(df)
    assert "quantity" in str(err.value) and "order_id" in str(err.value)


def test_bind_schema_strict_raises_on_bad_text(spark):
    df = spark.createDataFrame([("x",)], "quantity string")
    with pytest.raises(Exception):
        bind_schema(df, [("quantity", "int")], strict=True).collect()
    assert bind_schema(df, [("quantity", "int")]).first()[0] is None
