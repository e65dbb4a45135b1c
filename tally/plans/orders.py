"""Jobs over the sales records that look at orders, customers and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tally.operators.joins import join_small, stored
from tally.operators.pairs import pair_counts
from tally.operators.ranks import cut_points, part_number
from tally.sources.schema import SALES_NAMES
from tally.sources.tables import read_table


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_orders")


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than by chance they meet."""
    pairs = pair_counts(_sales(spark, tables_dir), "order_id", "product_id")
    return pairs.toDF("product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b", "lift")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id AS p FROM store_orders WHERE product_id IS NOT NULL),
     t AS (SELECT p, count(*) AS n FROM i GROUP BY p),
     b AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS n_orders
           FROM i x JOIN i y ON x.order_id = y.order_id AND x.p < y.p GROUP BY 1, 2)
SELECT product_a, product_b, n_orders, a.n AS n_orders_a, c.n AS n_orders_b,
       n_orders * (SELECT count(DISTINCT order_id) FROM i)::DOUBLE / (a.n * c.n) AS lift
FROM b JOIN t a ON a.p = product_a JOIN t c ON c.p = product_b
"""


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's new customers order again in each later month.

    One row per cohort (the month of a customer's first order) and number of months since then in
    which any of its customers orders. Each customer is folded to the set of its months before the
    shuffle, so one with a large share of all records is a single small row.
    """
    months = _sales(spark, tables_dir).groupBy("customer_id").agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("n_active"))
    # Every customer is active in its first month, so that month's count is the size of the cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", size.alias("n_customers"), "n_active").withColumn("retention", F.col("n_active") / F.col("n_customers"))


CUSTOMER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM store_orders),
     c AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY 1),
     s AS (SELECT cohort_month, count(*) AS n_customers FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, n_customers,
       count(*) AS n_active, count(*) / max(n_customers) AS retention
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY 1, 2, 3
"""


def monthly_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and profit per market and month, with the revenue of the same month a year earlier.

    The earlier month is looked up by its date, so missing months shift nothing; null is a market of
    its own. Every sum is null where all its values are.
    """
    rows = _sales(spark, tables_dir).select("market", F.trunc("order_date", "month").alias("month"), "quantity", "sales", "profit")
    totals = rows.groupBy("market", "month").agg(F.sum("quantity").alias("orders"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    before = totals.select(F.col("market").alias("m"), F.add_months("month", 12).alias("next"), F.col("sales").alias("sales_year_before"))
    same = F.col("market").eqNullSafe(F.col("m")) & (F.col("month") == F.col("next"))
    ratio = F.when(F.col("sales_year_before") != 0, F.col("sales") / F.col("sales_year_before"))
    return totals.join(before, same, "left").select("market", "month", "orders", "sales", "profit", "sales_year_before", ratio.alias("sales_ratio"))


MONTHLY_SALES_REPORT_SQL = """
WITH t AS (
  SELECT market, CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(quantity) AS BIGINT) AS orders,
         sum(sales) AS sales, sum(profit) AS profit
  FROM store_orders GROUP BY 1, 2
)
SELECT t.*, b.sales AS sales_year_before, t.sales / nullif(b.sales, 0) AS sales_ratio
FROM t LEFT JOIN t b ON t.market IS NOT DISTINCT FROM b.market AND t.month = b.month + INTERVAL 1 YEAR
"""


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer rated from 1 to 5 by how recently, how often and for how much they bought.

    A rating is 1 plus the whole fifths of all customers that have a smaller value, so 5 is best and
    equal values get equal ratings. Returns and repeated records count.
    """
    bought = _sales(spark, tables_dir).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("n_orders"),
        F.round(F.coalesce(F.sum("sales"), F.lit(0.0)), 3).alias("sales"),
    )
    customers = stored(bought)
    rated = {"recency_score": "last_order_date", "frequency_score": "n_orders", "sales_score": "sales"}
    return customers.select("*", *[part_number(F.col(c), cut_points(customers, c, 5)).alias(score) for score, c in rated.items()])


CUSTOMER_RFM_SCORES_SQL = """
WITH c AS (SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS n_orders,
                  round(coalesce(sum(sales), 0), 3) AS sales
           FROM store_orders GROUP BY 1)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS sales_score
FROM c
"""


def returns_to_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each returned order line with the latest earlier purchase of the same product by the same customer.

    Purchases of one day count as one, that of the first order id. So however many records a customer
    has, a product's history is at most one row per day, and only products that were returned have one.
    """
    same = ["customer_id", "product_id"]
    sales = _sales(spark, tables_dir)
    returned = sales.where("quantity < 0").select("row_id", "order_id", "order_date", *same, "quantity")
    asked = stored(returned.where("product_id IS NOT NULL").select(*same, "order_date").distinct())
    bought = sales.where("quantity > 0 AND product_id IS NOT NULL").select(*same, "order_date", "order_id")
    bought = join_small(bought, asked.select(*same).distinct(), same, "left_semi", store=False)
    days = bought.unionByName(asked, allowMissingColumns=True).groupBy(*same, "order_date").agg(F.min("order_id").alias("bought_in"))
    purchase = F.when(F.col("bought_in").isNotNull(), F.struct("bought_in", F.col("order_date").alias("bought_on")))
    latest = days.select(*same, "order_date", F.last(purchase, ignorenulls=True).over(Window.partitionBy(*same).orderBy("order_date")).alias("purchase"))
    return returned.join(latest, [*same, "order_date"], "left").select(
        *returned.columns,
        F.col("purchase.bought_in").alias("purchase_order_id"),
        F.col("purchase.bought_on").alias("purchase_date"),
        F.datediff("order_date", "purchase.bought_on").alias("days_since"),
    )


RETURNS_TO_PURCHASES_SQL = """
WITH r AS (SELECT row_number() OVER () AS i, row_id, order_id, order_date, customer_id, product_id, quantity
           FROM store_orders WHERE quantity < 0),
     m AS (SELECT r.i, p.order_id, p.order_date,
                  row_number() OVER (PARTITION BY r.i ORDER BY p.order_date DESC, p.order_id) AS place
           FROM r JOIN store_orders p ON p.quantity > 0 AND p.customer_id = r.customer_id
                AND p.product_id = r.product_id AND p.order_date <= r.order_date)
SELECT r.* EXCLUDE (i), m.order_id AS purchase_order_id, m.order_date AS purchase_date, r.order_date - m.order_date AS days_since
FROM r LEFT JOIN m ON r.i = m.i AND m.place = 1
"""


def unusual_quantities(spark: SparkSession, tables_dir: str, width: int = 3) -> DataFrame:
    """Order lines with far more or fewer units than usual for their sub-category, and the limits.

    The limits lie ``width`` times the distance between the quartiles outside them. Quartiles are
    values that occur: the smallest that a quarter, or three quarters, of the lines do not exceed.
    """
    if width < 0:
        raise ValueError(f"width must not be negative: {width}")
    sales = _sales(spark, tables_dir).select(*SALES_NAMES)
    # The quartiles are taken from counts of equal quantities, which are few whatever the number of lines.
    quartile = "percentile_disc({}) WITHIN GROUP (ORDER BY quantity)"
    q1, q3 = (F.expr(quartile.format(share)).cast("bigint") for share in (0.25, 0.75))
    usual = sales.where("quantity IS NOT NULL").groupBy(F.col("sub_category").alias("kind")).agg(q1.alias("q1"), q3.alias("q3"))
    spread = width * (F.col("q3") - F.col("q1"))
    limits = usual.select("kind", (F.col("q1") - spread).alias("lower_limit"), (F.col("q3") + spread).alias("upper_limit"))
    outside = (F.col("quantity") < F.col("lower_limit")) | (F.col("quantity") > F.col("upper_limit"))
    return join_small(sales, limits, F.col("sub_category").eqNullSafe(F.col("kind"))).where(outside).drop("kind")


UNUSUAL_QUANTITIES_SQL = """
WITH q AS (SELECT sub_category AS kind, quantile_disc(quantity, 0.25)::BIGINT AS q1, quantile_disc(quantity, 0.75)::BIGINT AS q3
           FROM store_orders WHERE quantity IS NOT NULL GROUP BY 1)
SELECT s.*, q1 - 3 * (q3 - q1) AS lower_limit, q3 + 3 * (q3 - q1) AS upper_limit
FROM store_orders s JOIN q ON s.sub_category IS NOT DISTINCT FROM q.kind
WHERE quantity < q1 - 3 * (q3 - q1) OR quantity > q3 + 3 * (q3 - q1)
"""
