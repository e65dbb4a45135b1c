"""Jobs over the typed sales records (``store_orders``): city scores and their parts.

All jobs take ``(spark, tables_dir, **parameters)`` and return a lazy DataFrame. Country
filters compare text exactly (case, outer spaces and Unicode form all matter) and are pushed
into the Parquet scan; only the columns a job uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tally.functions.scores import squash as squash_curve
from tally.functions.scores import tanh_score as tanh_curve
from tally.operators.scoring import (
    filter_equals,
    score_groups,
    sum_by_keys as _sum_by_keys,
    with_global_max,
)
from tally.operators.scoring import city_score as _city_score
from tally.sources.schema import SALES_NAMES
from tally.sources.tables import read_table

DEFAULT_COUNTRY = "United States"


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_orders")


def _city_totals(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    kept = filter_equals(_sales(spark, tables_dir), "country", country)
    return _sum_by_keys(kept, ["state", "city"], "quantity", "orders")


# --- the flagship job and its variants -------------------------------------------------------


def city_score(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Units sold per (state, city) of one country with squash, tanh and ten-step scores."""
    return _city_score(_sales(spark, tables_dir), country)


CITY_SCORE_SQL = """
WITH t AS (
  SELECT state, city, CAST(sum(quantity) AS BIGINT) AS orders
  FROM store_orders WHERE country = 'United States'
  GROUP BY state, city
), m AS (SELECT max(orders) AS max_orders FROM t)
SELECT t.state, t.city, t.orders,
       2 / (1 + exp(-t.orders)) - 1 AS squash_score_orders,
       tanh(t.orders) AS tanh_score_orders,
       m.max_orders,
       CAST(floor(10 * t.orders / nullif(m.max_orders, 0)) AS BIGINT) AS score_orders
FROM t, m
ORDER BY t.state NULLS FIRST, t.city NULLS FIRST
"""

# The city score as Spark SQL over a named view; the country is a bound parameter (:country).
CITY_SCORE_SPARK_SQL = """
SELECT t.state, t.city, t.orders,
       2 / (1 + exp(-t.orders)) - 1 AS squash_score_orders,
       tanh(t.orders) AS tanh_score_orders,
       (SELECT max(orders) FROM tally_city_totals) AS max_orders,
       CAST(floor(CAST(10 * t.orders AS DECIMAL(20, 0))
                  / CAST(nullif((SELECT max(orders) FROM tally_city_totals), 0) AS DECIMAL(20, 0))) AS BIGINT)
         AS score_orders
FROM tally_city_totals t
ORDER BY t.state, t.city
"""

CITY_TOTALS_SPARK_SQL = """
SELECT state, city, sum(quantity) AS orders
FROM tally_sales_records
WHERE country = :country
GROUP BY state, city
"""


def city_score_sql(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The city score written in SQL over a temporary view, with the country bound as a value.

    The band divides in DECIMAL, so the floor is that of the exact ratio, as in :func:`city_score`.
    """
    _sales(spark, tables_dir).createOrReplaceTempView("tally_sales_records")
    spark.sql(CITY_TOTALS_SPARK_SQL, args={"country": country}).createOrReplaceTempView("tally_city_totals")
    return spark.sql(CITY_SCORE_SPARK_SQL)


def city_score_all_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City scores of every non-null country, each against its own largest city total."""
    sales = _sales(spark, tables_dir).select("country", "state", "city", "quantity")
    kept = sales.where(F.col("country").isNotNull())
    return score_groups(kept, ["state", "city"], within=["country"])


CITY_SCORE_ALL_COUNTRIES_SQL = """
WITH t AS (
  SELECT country, state, city, CAST(sum(quantity) AS BIGINT) AS orders
  FROM store_orders WHERE country IS NOT NULL
  GROUP BY country, state, city
), m AS (SELECT country, max(orders) AS max_orders FROM t GROUP BY country)
SELECT t.country, t.state, t.city, t.orders,
       2 / (1 + exp(-t.orders)) - 1 AS squash_score_orders,
       tanh(t.orders) AS tanh_score_orders,
       m.max_orders,
       CAST(floor(10 * t.orders / nullif(m.max_orders, 0)) AS BIGINT) AS score_orders
FROM t JOIN m USING (country)
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
"""


def city_score_by_year(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """City scores of one country per calendar year of the order date, each year on its own peak."""
    kept = filter_equals(_sales(spark, tables_dir), "country", country)
    yearly = kept.select(F.year("order_date").alias("year"), "state", "city", "quantity")
    return score_groups(yearly, ["state", "city"], within=["year"])


CITY_SCORE_BY_YEAR_SQL = """
WITH t AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, state, city, CAST(sum(quantity) AS BIGINT) AS orders
  FROM store_orders WHERE country = 'United States'
  GROUP BY 1, 2, 3
), m AS (SELECT year, max(orders) AS max_orders FROM t GROUP BY year)
SELECT t.year, t.state, t.city, t.orders,
       2 / (1 + exp(-t.orders)) - 1 AS squash_score_orders,
       tanh(t.orders) AS tanh_score_orders,
       m.max_orders,
       CAST(floor(10 * t.orders / nullif(m.max_orders, 0)) AS BIGINT) AS score_orders
FROM t JOIN m ON t.year IS NOT DISTINCT FROM m.year
"""


def _city_totals_frame(spark: SparkSession, tables_dir: str, country: str) -> DataFrame:
    """One country's rows, reduced to the three columns the city totals need."""
    return filter_equals(_sales(spark, tables_dir), "country", country).select("state", "city", "quantity")


def city_score_top_cities(
    spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY, k: int = 10
) -> DataFrame:
    """The k cities with the most units sold, ranked, with their ten-step score.

    Ties on units are broken by state, then city, ascending with nulls first. The top k come
    from ``orderBy(...).limit(k)``, which Spark runs as a per-task top-k merged once, so no task
    ever holds more than k candidate rows per input partition; ranks are then numbered over
    those k rows only.
    """
    scored = score_groups(_city_totals_frame(spark, tables_dir, country), ["state", "city"], order=False)
    order = [F.col("orders").desc(), F.col("state").asc_nulls_first(), F.col("city").asc_nulls_first()]
    top = scored.where(F.col("orders").isNotNull()).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "state", "city", "orders", "score_orders")


CITY_SCORE_TOP_CITIES_SQL = """
WITH t AS (
  SELECT state, city, CAST(sum(quantity) AS BIGINT) AS orders
  FROM store_orders WHERE country = 'United States'
  GROUP BY state, city
), m AS (SELECT max(orders) AS max_orders FROM t)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, state NULLS FIRST, city NULLS FIRST) AS INTEGER) AS rank,
       state, city, orders,
       CAST(floor(10 * orders / nullif(max_orders, 0)) AS BIGINT) AS score_orders
FROM t, m WHERE orders IS NOT NULL
ORDER BY rank LIMIT 10
"""


def state_score(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Units sold per state of one country, with the city score's three scores."""
    kept = filter_equals(_sales(spark, tables_dir), "country", country).select("state", "quantity")
    return score_groups(kept, ["state"])


STATE_SCORE_SQL = """
WITH t AS (
  SELECT state, CAST(sum(quantity) AS BIGINT) AS orders
  FROM store_orders WHERE country = 'United States' GROUP BY state
), m AS (SELECT max(orders) AS max_orders FROM t)
SELECT t.state, t.orders, 2 / (1 + exp(-t.orders)) - 1 AS squash_score_orders,
       tanh(t.orders) AS tanh_score_orders, m.max_orders,
       CAST(floor(10 * t.orders / nullif(m.max_orders, 0)) AS BIGINT) AS score_orders
FROM t, m
"""


def category_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per (category, sub_category) over all countries, with the three scores."""
    sales = _sales(spark, tables_dir).select("category", "sub_category", "quantity")
    return score_groups(sales, ["category", "sub_category"])


CATEGORY_SCORE_SQL = """
WITH t AS (
  SELECT category, sub_category, CAST(sum(quantity) AS BIGINT) AS orders
  FROM store_orders GROUP BY category, sub_category
), m AS (SELECT max(orders) AS max_orders FROM t)
SELECT t.category, t.sub_category, t.orders, 2 / (1 + exp(-t.orders)) - 1 AS squash_score_orders,
       tanh(t.orders) AS tanh_score_orders, m.max_orders,
       CAST(floor(10 * t.orders / nullif(m.max_orders, 0)) AS BIGINT) AS score_orders
FROM t, m
"""


def city_sales_score(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Revenue per (state, city) of one country, scored with the city score's formulas."""
    kept = filter_equals(_sales(spark, tables_dir), "country", country).select("state", "city", "sales")
    return score_groups(
        kept,
        ["state", "city"],
        measure="sales",
        name="total_sales",
        suffix="sales",
        peak_name="max_sales",
        score_name="score_sales",
        whole=False,
    )


CITY_SALES_SCORE_SQL = """
WITH t AS (
  SELECT state, city, sum(sales) AS total_sales
  FROM store_orders WHERE country = 'United States' GROUP BY state, city
), m AS (SELECT max(total_sales) AS max_sales FROM t)
SELECT t.state, t.city, t.total_sales, 2 / (1 + exp(-t.total_sales)) - 1 AS squash_score_sales,
       tanh(t.total_sales) AS tanh_score_sales, m.max_sales,
       CAST(floor(10 * t.total_sales / nullif(m.max_sales, 0)) AS BIGINT) AS score_sales
FROM t, m
"""


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of (state, city) groups per ten-step score band, per country."""
    scored = city_score_all_countries(spark, tables_dir).select("country", "score_orders")
    return scored.groupBy("country", "score_orders").agg(F.count(F.lit(1)).alias("n_cities"))


SCORE_HISTOGRAM_SQL = """
WITH t AS (
  SELECT country, state, city, CAST(sum(quantity) AS BIGINT) AS orders
  FROM store_orders WHERE country IS NOT NULL GROUP BY 1, 2, 3
), m AS (SELECT country, max(orders) AS max_orders FROM t GROUP BY country)
SELECT t.country, CAST(floor(10 * t.orders / nullif(m.max_orders, 0)) AS BIGINT) AS score_orders,
       count(*) AS n_cities
FROM t JOIN m USING (country) GROUP BY 1, 2
"""


# --- the parts of the city score, one operator each --------------------------------------------


def sum_by_keys(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Units sold per (state, city) of one country."""
    return _city_totals(spark, tables_dir, country)


SUM_BY_KEYS_SQL = """
SELECT state, city, CAST(sum(quantity) AS BIGINT) AS orders
FROM store_orders WHERE country = 'United States' GROUP BY state, city
"""


def global_max(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Each city total beside the largest city total."""
    return with_global_max(_city_totals(spark, tables_dir, country), "orders", "max_orders")


GLOBAL_MAX_SQL = """
WITH t AS (
  SELECT state, city, CAST(sum(quantity) AS BIGINT) AS orders
  FROM store_orders WHERE country = 'United States' GROUP BY state, city
)
SELECT state, city, orders, (SELECT max(orders) FROM t) AS max_orders FROM t
"""


def project_computed(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The three scores as named computed columns over the city totals (row order not kept)."""
    kept = _city_totals_frame(spark, tables_dir, country)
    return score_groups(kept, ["state", "city"], order=False)


PROJECT_COMPUTED_SQL = CITY_SCORE_SQL


def bucket_score(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Ten-step share of the largest city total: floor(10 * orders / max_orders)."""
    return project_computed(spark, tables_dir, country).select("state", "city", "orders", "max_orders", "score_orders")


BUCKET_SCORE_SQL = """
WITH t AS (
  SELECT state, city, CAST(sum(quantity) AS BIGINT) AS orders
  FROM store_orders WHERE country = 'United States' GROUP BY state, city
), m AS (SELECT max(orders) AS max_orders FROM t)
SELECT state, city, orders, max_orders,
       CAST(floor(10 * orders / nullif(max_orders, 0)) AS BIGINT) AS score_orders
FROM t, m
"""


def squash_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rescaled logistic curve at each distinct non-null quantity."""
    q = _sales(spark, tables_dir).select("quantity").where(F.col("quantity").isNotNull()).distinct()
    return q.select("quantity", squash_curve(F.col("quantity")).alias("squash_score"))


SQUASH_SCORE_SQL = """
SELECT quantity, 2 / (1 + exp(-quantity)) - 1 AS squash_score
FROM (SELECT DISTINCT quantity FROM store_orders WHERE quantity IS NOT NULL)
"""


def tanh_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hyperbolic tangent at each distinct non-null quantity."""
    q = _sales(spark, tables_dir).select("quantity").where(F.col("quantity").isNotNull()).distinct()
    return q.select("quantity", tanh_curve(F.col("quantity")).alias("tanh_score"))


TANH_SCORE_SQL = """
SELECT quantity, tanh(quantity) AS tanh_score
FROM (SELECT DISTINCT quantity FROM store_orders WHERE quantity IS NOT NULL)
"""


def sort_by_keys(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """City totals sorted by state, then city, ascending by code point, nulls first."""
    return _city_totals(spark, tables_dir, country).orderBy(
        F.col("state").asc_nulls_first(), F.col("city").asc_nulls_first()
    )


SORT_BY_KEYS_SQL = SUM_BY_KEYS_SQL.strip() + "\nORDER BY state NULLS FIRST, city NULLS FIRST\n"


def top_k(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY, n: int = 10) -> DataFrame:
    """The first n city totals in (state, city) order - key order, not score order."""
    return sort_by_keys(spark, tables_dir, country).limit(n)


TOP_K_SQL = SORT_BY_KEYS_SQL.strip() + "\nLIMIT 10\n"


def filter_equals_country(spark: SparkSession, tables_dir: str, value: str = DEFAULT_COUNTRY) -> DataFrame:
    """Every sales record whose country equals ``value`` exactly, all 24 columns."""
    return filter_equals(_sales(spark, tables_dir).select(*SALES_NAMES), "country", value)


FILTER_EQUALS_SQL = "SELECT * FROM store_orders WHERE country = 'United States'"


def limit_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Any n sales records (a preview); no row is used more often than it occurs."""
    return _sales(spark, tables_dir).select(*SALES_NAMES).limit(n)


def project_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order_id of every sales record, duplicates included."""
    return _sales(spark, tables_dir).select("order_id")


PROJECT_COLUMN_SQL = "SELECT order_id FROM store_orders"


def project_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sales record mapped to its order_id, as one column named value."""
    return _sales(spark, tables_dir).select(F.col("order_id").alias("value"))


PROJECT_FIELD_SQL = "SELECT order_id AS value FROM store_orders"


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of sales records (0 for an empty table)."""
    return _sales(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_rows"))


COUNT_ROWS_SQL = "SELECT count(*) AS n_rows FROM store_orders"


def count_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country (null a value of its own): rows, and rows with a recorded quantity."""
    return _sales(spark, tables_dir).groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("quantity").alias("n_quantity")
    )


COUNT_NON_NULL_SQL = """
SELECT country, count(*) AS n_rows, count(quantity) AS n_quantity FROM store_orders GROUP BY country
"""


def column_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each of the 24 declared columns, the number of null values beside the row count.

    One scan computes all 24 counts as a single aggregate row, which is then unpivoted.
    """
    sales = _sales(spark, tables_dir)
    counts = sales.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(name).isNull()).alias(name) for name in SALES_NAMES],
    )
    return counts.unpivot("n_rows", SALES_NAMES, "column_name", "n_null").select("column_name", "n_rows", "n_null")


COLUMN_NULL_COUNTS_SQL = (
    "SELECT column_name, n_rows, n_null FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null FROM store_orders"
        for name in SALES_NAMES
    )
    + "\n)"
)


SQL_OVER_VIEW_QUERY = """
SELECT country, count(*) AS n_rows, sum(quantity) AS orders
FROM tally_sales_records GROUP BY country
"""


def sql_over_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and units per country, written as SQL over a temporary view of the records."""
    _sales(spark, tables_dir).createOrReplaceTempView("tally_sales_records")
    return spark.sql(SQL_OVER_VIEW_QUERY)


SQL_OVER_VIEW_SQL = """
SELECT country, count(*) AS n_rows, CAST(sum(quantity) AS BIGINT) AS orders FROM store_orders GROUP BY country
"""

SQL_PARAMETERISED_QUERY = """
SELECT state, count(*) AS n_rows, sum(quantity) AS orders
FROM tally_sales_records WHERE country = :country GROUP BY state
"""


def sql_parameterised(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Rows and units per state of one country; the country is bound as a value, never pasted."""
    _sales(spark, tables_dir).createOrReplaceTempView("tally_sales_records")
    return spark.sql(SQL_PARAMETERISED_QUERY, args={"country": country})


SQL_PARAMETERISED_SQL = """
SELECT state, count(*) AS n_rows, CAST(sum(quantity) AS BIGINT) AS orders
FROM store_orders WHERE country = 'United States' GROUP BY state
"""


def customer_quantity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, units and distinct orders per customer.

    The distinct count is planned by Spark as an aggregate on (customer, order) followed by a
    partial and final aggregate on the customer, so a customer holding a tenth of all rows
    reaches the last shuffle as one partial row per task, not as its raw rows.
    """
    return _sales(spark, tables_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("quantity").alias("orders"),
        F.count_distinct("order_id").alias("n_orders"),
    )


CUSTOMER_QUANTITY_TOTALS_SQL = """
SELECT customer_id, count(*) AS n_rows, CAST(sum(quantity) AS BIGINT) AS orders,
       count(DISTINCT order_id) AS n_orders
FROM store_orders GROUP BY customer_id
"""


def city_orders_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of city totals per country.

    ``percentile_approx`` keeps a mergeable quantile sketch per country, built partially in
    every task; its rank error is at most ``n / accuracy`` for n cities.
    """
    sales = _sales(spark, tables_dir).select("country", "state", "city", "quantity")
    totals = _sum_by_keys(sales.where(F.col("country").isNotNull()), ["country", "state", "city"], "quantity", "orders")
    q = F.percentile_approx("orders", [0.5, 0.9], accuracy)
    per_country = totals.where(F.col("orders").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("n_cities"), q.alias("q")
    )
    return per_country.select(
        "country", "n_cities", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


def market_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per (market, region) over all countries, with the city score's three scores."""
    sales = _sales(spark, tables_dir).select("market", "region", "quantity")
    return score_groups(sales, ["market", "region"])


MARKET_SCORE_SQL = """
WITH t AS (
  SELECT market, region, CAST(sum(quantity) AS BIGINT) AS orders FROM store_orders GROUP BY market, region
), m AS (SELECT max(orders) AS max_orders FROM t)
SELECT t.market, t.region, t.orders, 2 / (1 + exp(-t.orders)) - 1 AS squash_score_orders,
       tanh(t.orders) AS tanh_score_orders, m.max_orders,
       CAST(floor(10 * t.orders / nullif(m.max_orders, 0)) AS BIGINT) AS score_orders
FROM t, m
"""


def city_score_by_month(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """City scores of one country per order month (first day of the month), each month on its own peak."""
    kept = filter_equals(_sales(spark, tables_dir), "country", country)
    monthly = kept.select(F.trunc("order_date", "month").alias("order_month"), "state", "city", "quantity")
    return score_groups(monthly, ["state", "city"], within=["order_month"])


CITY_SCORE_BY_MONTH_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, state, city,
         CAST(sum(quantity) AS BIGINT) AS orders
  FROM store_orders WHERE country = 'United States' GROUP BY 1, 2, 3
), m AS (SELECT order_month, max(orders) AS max_orders FROM t GROUP BY 1)
SELECT t.order_month, t.state, t.city, t.orders,
       2 / (1 + exp(-t.orders)) - 1 AS squash_score_orders,
       tanh(t.orders) AS tanh_score_orders,
       m.max_orders,
       CAST(floor(10 * t.orders / nullif(m.max_orders, 0)) AS BIGINT) AS score_orders
FROM t JOIN m ON t.order_month IS NOT DISTINCT FROM m.order_month
"""
