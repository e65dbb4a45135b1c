"""Empty inputs give empty results with the full schema (and a zero count where one row is due)."""

from __future__ import annotations

from pyspark.sql import functions as F

from tally.operators import keywords as kw
from tally.operators.scoring import city_score, score_groups
from tally.sources.schema import SALES_FIELDS, struct_type


def test_empty_sales(spark):
    empty = spark.createDataFrame([], struct_type(SALES_FIELDS))
    scores = city_score(empty, "United States")
    assert scores.count() == 0
    assert scores.columns == ["state", "city", "orders", "squash_score_orders", "tanh_score_orders", "max_orders", "score_orders"]
    assert score_groups(empty, ["state", "city"], within=["country"]).count() == 0
    assert empty.agg(F.count(F.lit(1)).alias("n_rows")).first().n_rows == 0


def test_empty_lines(spark):
    empty = spark.createDataFrame([], "file_name string, line_no long, value string")
    assert kw.keyword_count(empty).count() == 0
    assert kw.word_count(empty).count() == 0
    assert kw.top_words(empty, 5).count() == 0
    assert kw.keyword_count_sql(spark, empty).count() == 0
    assert kw.keyword_count(empty, []).count() == 0
