"""Every job written also in DuckDB SQL gives the rows DuckDB gives over the same tables."""

from __future__ import annotations

import os

import pytest

from tally.plans import  orders, sales, text


@pytest.fixture(scope="module")
def odd_tables(data_dir):
    import duckdb

    folder = os.path.join(data_dir, "odd")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ["store_orders", "text_lines", "export_lines", "keyword_lists", "documents"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return folder, con


def test_sql_parameter_with_quote_matches_literally(spark, sf01):
    assert sales.city_score_sql(spark, sf01, country="O'Hara").count() == 0
    assert sales.sql_parameterised(spark, sf01, country="O'Hara").count() == 0


def test_five_forms_agree_on_tables(spark, sf01):
    forms = {}
    for row in text.word_count_examples(spark, sf01).collect():
        forms.setdefault(row.form, set()).add((row.word, row["count"]))
    assert len(forms) == 5 and len({frozenset(v) for v in forms.values()}) == 1


def test_approximate_answers_are_within_bounds(spark, sf01, duck):
    est = text.distinct_words_approx(spark, sf01).first().n_distinct
    exact = duck.execute(f"SELECT count(DISTINCT word) FROM ({text.TOKENS_SQL})").fetchone()[0]
    assert abs(est - exact) <= 0.05 * exact
    q = {r.country: r for r in sales.city_orders_quantiles_approx(spark, sf01).collect()}
    totals = duck.execute(
        "SELECT country, list(orders ORDER BY orders) FROM (SELECT country, state, city, sum(quantity) AS orders "
        "FROM store_orders WHERE country IS NOT NULL GROUP BY 1, 2, 3) WHERE orders IS NOT NULL GROUP BY 1"
    ).fetchall()
    import math

    for country, values in totals:
        n = len(values)
        assert q[country].n_cities == n
        for p, got in ((0.5, q[country].p50), (0.9, q[country].p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(r - target) <= max(1, 0.01 * n) for r in ranks), (country, p)


def test_limit_rows_takes_input_rows(spark, sf01):
    from collections import Counter

    rows = Counter(tuple(r) for r in sales.limit_rows(spark, sf01, n=50).collect())
    assert sum(rows.values()) == 50
    table = Counter(tuple(r) for r in spark.read.parquet(f"{sf01}/store_orders.parquet").collect())
    assert all(table[r] >= c for r, c in rows.items())
    assert sales.limit_rows(spark, sf01, n=0).count() == 0
    assert sales.limit_rows(spark, sf01).count() == 20


def test_keyword_list_laws(spark, sf01):
    per_list = {}
    for r in text.keyword_count_lists(spark, sf01).collect():
        per_list.setdefault(r.list_id, {})[r.word] = r["count"]
    words = {}
    for counts in per_list.values():
        for w, c in counts.items():
            words.setdefault(w, set()).add(c)
    assert all(len(cs) == 1 for cs in words.values())
    rhyme = {r.word: r["count"] for r in text.keyword_count(spark, sf01).collect()}
    assert per_list.get(1, {}) == rhyme
