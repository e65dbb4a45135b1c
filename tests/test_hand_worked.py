"""Small tables made up for the tests, with totals worked out by hand."""

from __future__ import annotations

import datetime

from tally.plans import exports, sales, text
from tally.sources.schema import SALES_NAMES


def test_sales_totals_and_null_counts(spark, tmp_path):
    typed = {"quantity": "int"}
    schema = ", ".join(f"{name} {typed.get(name, 'string')}" for name in SALES_NAMES)
    # A repeated line, a return, a missing quantity and a customer without any quantity.
    lines = [("A", "o1", 2), ("A", "o1", 2), ("A", "o2", -1), ("A", "o3", None), ("B", "o4", None)]
    rows = [tuple({"customer_id": c, "order_id": o, "quantity": q}.get(n) for n in SALES_NAMES) for c, o, q in lines]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "store_orders.parquet"))
    totals = sales.customer_quantity_totals(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in totals) == [("A", 4, 3, 3), ("B", 1, None, 1)]
    nulls = {r.column_name: (r.n_rows, r.n_null) for r in sales.column_null_counts(spark, str(tmp_path)).collect()}
    assert nulls == {n: (5, {"customer_id": 0, "order_id": 0, "quantity": 2}.get(n, 5)) for n in SALES_NAMES}


def test_export_line_counts(spark, tmp_path):
    t = datetime.datetime(2016, 2, 1)
    # The second file ends its lines in carriage returns and has an empty last line.
    lines = [("a", 1, "row_id", t), ("a", 2, "1", t), ("a", 3, " ", t), ("b", 1, "row_id\r", t), ("b", 2, "1\r", t), ("b", 3, "\r", t)]
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string, arrived_at timestamp")
    table.write.parquet(str(tmp_path / "export_lines.parquet"))
    got = exports.export_line_counts(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == [("a", t, 3, 2), ("b", t, 3, 1)]


def test_scores_by_year_and_per_band(spark, tmp_path):
    # Two cities over two years, a return, a country without quantities and a record without a country.
    lines = [("United States", "A", 2015, 10), ("United States", "B", 2015, 5), ("United States", "B", 2015, -1), ("United States", "B", 2016, 3), ("Chad", "C", 2016, None), (None, "D", 2016, 9)]
    rows = [(c, "S", city, datetime.date(y, 12, 31), q) for c, city, y, q in lines]
    spark.createDataFrame(rows, "country string, state string, city string, order_date date, quantity int").write.parquet(str(tmp_path / "store_orders.parquet"))
    by_year = {(r.year, r.city): (r.orders, r.max_orders, r.score_orders) for r in sales.city_score_by_year(spark, str(tmp_path)).collect()}
    assert by_year == {(2015, "A"): (10, 10, 10), (2015, "B"): (4, 10, 4), (2016, "B"): (3, 3, 10)}
    bands = {tuple(r) for r in sales.score_histogram(spark, str(tmp_path)).collect()}
    assert bands == {("United States", 10, 1), ("United States", 7, 1), ("Chad", None, 1)}


def test_token_stats_by_file(spark, tmp_path):
    # Inner empty tokens count, trailing ones do not; an empty line has one token, one of spaces none.
    lines = [("a", "x  y "), ("a", "   "), ("a", ""), ("b", "  ")]
    spark.createDataFrame(lines, "file_name string, value string").write.parquet(str(tmp_path / "text_lines.parquet"))
    got = sorted((r.file_name, r.n_lines, r.n_tokens, r.n_empty_tokens, r.n_distinct_tokens) for r in text.token_stats_by_file(spark, str(tmp_path)).collect())
    assert got == [("a", 3, 4, 2, 3), ("b", 1, 0, 0, 0)]
