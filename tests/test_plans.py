"""Physical plans: pushed filters, pruned columns, no Python evaluation, no global window."""

from __future__ import annotations

import pytest

from tally.plans import exports, sales, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [sales.city_score, sales.city_score_all_countries, sales.customer_quantity_totals, text.keyword_count,
        text.word_count_documents, text.top_words, exports.export_records, exports.export_header_check]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_city_score_pushes_country_and_prunes_columns(spark, sf001):
    df = sales.city_score(spark, sf001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,United States)]" in plan
    assert "ReadSchema: struct<city:string,state:string,country:string,quantity:int>" in plan
    assert "Window" not in plan


def test_city_score_scans_once_after_execution(spark, sf001):
    df = sales.city_score(spark, sf001)
    df.collect()
    final = _plan(df)
    assert final.count("ReusedExchange") >= 1


def test_keyword_count_filters_before_shuffle(spark, sf001):
    plan = _plan(text.keyword_count(spark, sf001))
    assert "Generate explode(filter(" in plan
    assert "partial_count" in plan


def test_export_records_are_bound_by_broadcast(spark, sf001):
    plan = exports.export_records(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Exchange hashpartitioning" not in plan


def test_sql_keyword_form_broadcasts_its_keywords(spark, sf001):
    plan = text.keyword_count_sql(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan


def test_distinct_count_aggregates_customer_and_order_first(spark, sf001):
    plan = _plan(sales.customer_quantity_totals(spark, sf001))
    assert "hashpartitioning(customer_id" in plan and "order_id" in plan
    assert "partial_count(distinct order_id" in plan
