"""Jobs on orders, customers, names and months, on small tables made up for the test."""

from __future__ import annotations

import datetime
import itertools
import math
from collections import Counter

import numpy as np
import pytest

from tally.operators.index import index_words, look_up, write_index
from tally.operators.keywords import file_relevance
from tally.operators.pairs import pair_counts
from tally.operators.ranks import cut_points
from tally.plans import cleaning, forecast, orders
from tally.sources.schema import SALES_NAMES, SALES_SCHEMA


def day(text):
    return datetime.date.fromisoformat(text)


def sales_folder(spark, tmp_path, rows):
    """A folder with a sales table, from one dict per record."""
    table = spark.createDataFrame([tuple(r.get(n) for n in SALES_NAMES) for r in rows], SALES_SCHEMA)
    table.write.parquet(str(tmp_path / "store_orders.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("block", [128, 3])
def test_pair_counts_equal_all_pairs(spark, block):
    rng = np.random.default_rng(1)
    rows = [(int(g), f"p{i}") for g, i in zip(rng.zipf(1.5, 300) % 40, rng.integers(0, 30, 300))]
    got = pair_counts(spark.createDataFrame([*rows, *rows[:50], (None, "p1"), (3, None)], "o long, p string"), "o", "p", block=block).collect()
    groups = {}
    for g, i in rows:
        groups.setdefault(g, set()).add(i)
    one = Counter(i for items in groups.values() for i in items)
    two = Counter(p for items in groups.values() for p in itertools.combinations(sorted(items), 2))
    want = {(a, b): (n, one[a], one[b], round(n * len(groups) / one[a] / one[b], 9)) for (a, b), n in two.items()}
    assert {(r.a, r.b): (*tuple(r)[2:5], round(r.lift, 9)) for r in got} == want and len(got) == len(want)


def test_retention_by_hand(spark, tmp_path):
    dates = {"a": ["2015-01-31", "2015-01-02", "2016-02-01"], "b": ["2015-01-05"], "c": ["2015-03-01", "2015-04-30", "2015-04-30"]}
    folder = sales_folder(spark, tmp_path, [{"customer_id": c, "order_date": day(d)} for c, ds in dates.items() for d in ds])
    got = sorted(tuple(r) for r in orders.customer_retention(spark, folder).collect())
    january, march = day("2015-01-01"), day("2015-03-01")
    assert got == [(january, 0, 2, 2, 1.0), (january, 13, 2, 1, 0.5), (march, 0, 1, 1, 1.0), (march, 1, 1, 1, 1.0)]


def test_monthly_report_skips_no_month(spark, tmp_path):
    rows = [(None, "2015-02-03", 2, 10.0), (None, "2016-02-28", None, 5.0), (None, "2016-01-01", 1, None), ("EU", "2016-02-01", -1, 0.0), ("EU", "2017-02-01", 1, 4.0)]
    folder = sales_folder(spark, tmp_path, [{"market": m, "order_date": day(d), "quantity": q, "sales": s} for m, d, q, s in rows])
    got = {(r.market, str(r.month)): (r.orders, r.sales, r.sales_year_before, r.sales_ratio) for r in orders.monthly_sales_report(spark, folder).collect()}
    assert got == {
        (None, "2015-02-01"): (2, 10.0, None, None), (None, "2016-01-01"): (1, None, None, None), (None, "2016-02-01"): (None, 5.0, 10.0, 0.5),
        ("EU", "2016-02-01"): (-1, 0.0, None, None), ("EU", "2017-02-01"): (1, 4.0, 0.0, None),
    }


def test_cleaning_settles_spellings_and_drops_repeats(spark, tmp_path):
    # The composed and decomposed forms of one letter, a tie between two spellings, and inner spaces that matter.
    cities = ["Québec", "Québec", "Québec", "york", "York", "New York", "New  York", None, None]
    folder = sales_folder(spark, tmp_path, [{"row_id": i // 2, "city": c, "country": " Chad" if i else "Chad"} for i, c in enumerate(cities)])
    once = cleaning.sales_cleanup(spark, folder)
    # The two rows without a city differ in their number; those of the first city do too.
    assert Counter((r.row_id, r.city) for r in once.collect()) == Counter(
        [(0, "Québec"), (1, "Québec"), (1, "York"), (2, "York"), (2, "New York"), (3, "New  York"), (3, None), (4, None)]
    )
    assert {r.country for r in once.collect()} == {" Chad"}
    again = cleaning.one_spelling(once).distinct()
    assert sorted(map(repr, again.collect())) == sorted(map(repr, once.collect()))


def test_file_relevance_by_hand(spark):
    lines = spark.createDataFrame([("a", "x y x"), ("a", "z"), ("b", "x"), ("b", "   "), ("c", "q")], "file_name string, value string")
    lists = spark.createDataFrame([(1, "x"), (1, "x"), (1, "y"), (2, "y"), (2, None), (3, "none")], "list_id long, keyword string")
    got = {(r.list_id, r.file_name): (r.n_hits, r.n_keywords, r.score) for r in file_relevance(lines, lists).collect()}
    x, y = math.log(1 + 3 / 2), math.log(1 + 3 / 1)
    assert {k: v[:2] for k, v in got.items()} == {(1, "a"): (3, 2), (1, "b"): (1, 1), (2, "a"): (1, 1)}
    assert [got[k][2] for k in [(1, "a"), (1, "b"), (2, "a")]] == pytest.approx([2 / 4 * x + 1 / 4 * y, x, 1 / 4 * y])


def test_forecast_follows_trend_and_season(spark):
    """Steady growth with a doubled December is continued; a missing month counts as one without sales."""
    months = [(y, m) for y in range(2012, 2017) for m in range(1, 13)]
    rows = [("grows", datetime.date(y, m, 9), round(100 * 1.01**t) * (2 if m == 12 else 1)) for t, (y, m) in enumerate(months)]
    rows += [(None, datetime.date(2014, 5, 1), 7), ("one", datetime.date(2016, 12, 31), None)]
    table = spark.createDataFrame(rows, "kind string, order_date date, quantity int")
    got = {(r.kind, str(r.month)): r for r in forecast.forecast_units(table, ["kind"], ahead=12).collect()}
    assert len(got) == 36 and all(r.units >= 0 for r in got.values())
    december, june = got["grows", "2017-12-01"], got["grows", "2017-06-01"]
    assert december.units == pytest.approx(2 * 100 * 1.01**71, rel=0.35) and june.units == pytest.approx(100 * 1.01**65, rel=0.15)
    assert december.units > 1.4 * june.units and december.year_before == round(100 * 1.01**59) * 2
    assert got["one", "2017-01-01"].units == 0 and got["one", "2017-01-01"].error is None
    assert forecast.forecast_units(table.where("false"), ["kind"]).count() == 0


def test_cut_points_equal_a_sorted_list(spark):
    rng = np.random.default_rng(4)
    for values in (rng.integers(0, 9, 400), rng.integers(0, 10**6, 3000), [5, 5, 5], [7]):
        table = spark.createDataFrame([(int(v),) for v in values] + [(None,)], "v long")
        ordered = sorted(map(int, values))
        assert cut_points(table, "v", 5, slices=16) == [ordered[math.ceil(k * len(ordered) / 5) - 1] for k in range(1, 5)]
    assert cut_points(table.where("v < 0"), "v", 5) == []


def test_customers_are_rated_by_fifths(spark, tmp_path):
    # Customer i has i + 1 orders, but the last two are equal in all ways; one has no known sales.
    rows = [{"customer_id": f"c{i}", "order_id": f"{i}-{k}", "order_date": day(f"2015-01-{min(i, 4) + 1:02}"), "sales": None if i == 0 else 1.0} for i in range(6) for k in range(min(i, 4) + 1)]
    got = {r.customer_id: tuple(r)[2:] for r in orders.customer_rfm_scores(spark, sales_folder(spark, tmp_path, rows + rows[-1:])).collect()}
    assert got == {"c0": (1, 0.0, 1, 1, 1), "c1": (2, 2.0, 1, 1, 1), "c2": (3, 3.0, 2, 2, 2), "c3": (4, 4.0, 3, 3, 3), "c4": (5, 5.0, 4, 4, 4), "c5": (5, 6.0, 4, 4, 5)}


def test_returns_find_their_latest_purchase(spark, tmp_path):
    lines = [
        ("b1", "2015-01-01", "p", 2), ("b3", "2015-02-01", "p", 1), ("b2", "2015-02-01", "p", 1), ("b2", "2015-02-01", "p", 1), ("b4", "2015-04-01", "p", 1), ("b5", "2015-01-01", None, 1),
        ("r1", "2015-02-01", "p", -1), ("r2", "2015-01-31", "p", -9), ("r2", "2015-01-31", "p", -9), ("r3", "2014-12-31", "p", -1), ("r4", "2015-03-01", None, -1), ("r5", "2015-03-01", "P", -1), ("n", "2015-03-01", "p", 0),
    ]
    folder = sales_folder(spark, tmp_path, [{"customer_id": "c", "order_id": o, "order_date": day(d), "product_id": p, "quantity": q} for o, d, p, q in lines])
    got = sorted((r.order_id, r.purchase_order_id, r.days_since) for r in orders.returns_to_purchases(spark, folder).collect())
    assert got == [("r1", "b2", 0), ("r2", "b1", 30), ("r2", "b1", 30), ("r3", None, None), ("r4", None, None), ("r5", None, None)]


def test_unusual_quantities_by_hand(spark, tmp_path):
    # Quartiles 2 and 3 of the first kind, so that its limits are -1 and 6; 4 and 5 of the other.
    sold = [("a", q) for q in (1, 2, 2, 3, 3, 3, 6, 7, -2, None)] + [(None, q) for q in (4, 4, 4, 4, 5, 5)]
    folder = sales_folder(spark, tmp_path, [{"row_id": i, "sub_category": k, "quantity": q} for i, (k, q) in enumerate(sold)])
    got = {(r.sub_category, r.quantity, r.lower_limit, r.upper_limit) for r in orders.unusual_quantities(spark, folder).collect()}
    assert got == {("a", 7, -1, 6), ("a", -2, -1, 6)}
    assert {r.quantity for r in orders.unusual_quantities(spark, folder, width=0).collect()} == {1, 6, 7, -2}
    with pytest.raises(ValueError):
        orders.unusual_quantities(spark, folder, width=-1)


def test_missing_fields_are_filled_from_agreeing_records(spark, tmp_path):
    places = [("York", "B", "UK"), ("York", "B", "UK"), ("Bath", "A", "UK"), ("Bath", "A", "UK"), ("Lyon", "C", "FR"), (None, None, "FR"), (None, None, "UK"), ("York", None, None), ("Rome", None, None), (None, None, None)]
    rows = [{"row_id": i, "customer_id": "c", "city": a, "state": b, "country": c, "region": "r", "market": "m"} for i, (a, b, c) in enumerate(places)]
    rows += [{"row_id": 20, "customer_id": "d", "product_id": "p", "postal_code": None}, {"row_id": 21, "product_id": None, "category": None}]
    once = cleaning.sales_fill_missing(spark, sales_folder(spark, tmp_path, rows))
    got = {r.row_id: (r.city, r.state, r.country) for r in once.collect()}
    # Two combinations are equally frequent where only the country is known; the first by code point fills it.
    want = {5: ("Lyon", "C", "FR"), 6: ("Bath", "A", "UK"), 7: ("York", "B", "UK"), 8: ("Rome", None, None), 9: ("Bath", "A", "UK"), 20: (None, None, None), 21: (None, None, None)}
    assert got == {**dict(enumerate(places)), **want}


def test_a_word_is_looked_up_in_one_folder(spark, tmp_path):
    lines = spark.createDataFrame([("a", 2, "x y x"), ("a", 1, "x"), ("a", 3, ""), ("b", 1, " x"), ("b", 2, "  ")], "file_name string, line_no long, value string")
    write_index(index_words(lines), str(tmp_path / "index"))
    found = look_up(spark, str(tmp_path / "index"), "x")
    assert sorted(tuple(r) for r in found.collect()) == [("x", "a", 3, [1, 2]), ("x", "b", 1, [1])]
    assert sorted(tuple(r) for r in look_up(spark, str(tmp_path / "index"), "").collect()) == [("", "a", 1, [3]), ("", "b", 1, [1])]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(word,x)" in plan and "PartitionFilters: [isnotnull(folder" in plan
    assert look_up(spark, str(tmp_path / "index"), "none").count() == 0
