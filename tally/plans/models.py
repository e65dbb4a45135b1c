"""Models fitted over all sales records: a profit regression, city clusters, a priority classifier.

The heavy work - one pass or a few over every record - is Spark aggregation or Spark ML's
distributed optimisers; only fixed-size results (a 5 x 5 system, cluster centres, model
coefficients) ever reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.joins import stored
from tally.sources.tables import read_table

REGRESSORS = ("sales", "discount", "quantity", "shipping_cost")


def fit_linear(rows: DataFrame, target: str, regressors: tuple[str, ...]) -> tuple[np.ndarray, float, int]:
    """Ordinary least squares of ``target`` on ``regressors`` with an intercept.

    Two aggregate passes: the means, then the centred cross-product sums X'X and X'y, each a
    single partial-and-final aggregate whose result is one row. Centring keeps the sums well
    conditioned; the small system is then solved on the driver (least squares, so a singular
    design still gets the minimum-norm answer). Returns (slopes, intercept, n).
    """
    cols = [target, *regressors]
    typed = rows.select(*[F.col(c).cast("double").alias(c) for c in cols])
    means_row = typed.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = int(means_row["n"])
    if n == 0:
        return np.full(len(regressors), np.nan), float("nan"), 0
    mean = {c: float(means_row[c]) for c in cols}
    centred = {c: F.col(c) - F.lit(mean[c]) for c in cols}
    k = len(regressors)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = typed.agg(
        *[F.sum(centred[regressors[i]] * centred[regressors[j]]).alias(f"xx_{i}_{j}") for i, j in pairs],
        *[F.sum(centred[regressors[i]] * centred[target]).alias(f"xy_{i}") for i in range(k)],
    ).first()
    xtx = np.zeros((k, k))
    for i, j in pairs:
        xtx[i, j] = xtx[j, i] = sums[f"xx_{i}_{j}"]
    xty = np.array([sums[f"xy_{i}"] for i in range(k)])
    # Each regressor in units of its own spread, so that small ones are not taken for noise.
    spread = np.sqrt(np.diag(xtx))
    spread[spread == 0] = 1.0
    slopes = np.linalg.lstsq(xtx / np.outer(spread, spread), xty / spread, rcond=None)[0] / spread
    intercept = mean[target] - float(np.dot(slopes, [mean[r] for r in regressors]))
    return slopes, intercept, n


def profit_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear model of line profit on sales, discount, quantity and shipping cost.

    Uses every record where all five values are present, repeated records included.
    Columns: term, coefficient, n_rows.
    """
    sales = read_table(spark, tables_dir, "store_orders")
    cols = ["profit", *REGRESSORS]
    complete = sales.select(*cols).where(" AND ".join(f"{c} IS NOT NULL" for c in cols))
    slopes, intercept, n = fit_linear(complete, "profit", REGRESSORS)
    terms = [("intercept", float(intercept), n)] + [(r, float(b), n) for r, b in zip(REGRESSORS, slopes)]
    return spark.createDataFrame(terms, "term string, coefficient double, n_rows bigint")


def city_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and profit per (country, state, city); missing totals count as 0."""
    sales = read_table(spark, tables_dir, "store_orders")
    return sales.groupBy("country", "state", "city").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("orders"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit"),
    )


def city_clusters(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cities grouped into ``k`` clusters by units, revenue and profit (k-means on standardised features).

    Spark ML's k-means refines the centres until they move less than its tolerance or the
    iteration limit is reached; every iteration is one distributed pass over the city table.
    Columns: country, state, city, orders, revenue, profit, cluster.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = stored(city_features(spark, tables_dir))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["orders", "revenue", "profit"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select("country", "state", "city", "orders", "revenue", "profit", F.col("cluster").cast("int"))


CATEGORICAL = ("ship_mode", "segment", "market", "region", "category", "sub_category")
NUMERIC = ("sales", "quantity", "discount", "profit", "shipping_cost")


def order_priority_classifier(spark: SparkSession, tables_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Predict an order line's priority from its other fields; score held-out lines.

    Lines with a known priority are split by a hash of their fields into training and held-out
    parts, so exact copies of a line fall on the same side. Priority is an attribute of the order,
    so a held-out line whose order has lines in the training part takes their most frequent
    priority - an aggregate per order joined on ``order_id`` (a handful of lines per order, so no
    key is hot). Other lines get the prediction of a multinomial logistic regression trained on one-hot categorical fields,
    numeric fields (missing as 0) and days to ship. Columns of the held-out result: order_id,
    row_id, order_priority, predicted_priority, predicted_from ("order" or "model"), correct.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler

    sales = read_table(spark, tables_dir, "store_orders")
    labelled = sales.where(F.col("order_priority").isNotNull()).select(
        "order_id",
        "row_id",
        "order_priority",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC],
        F.coalesce(F.datediff("ship_date", "order_date").cast("double"), F.lit(-1.0)).alias("days_to_ship"),
    )
    draw = F.pmod(F.xxhash64(F.lit(seed), *labelled.columns), F.lit(10_000)) < int(10_000 * test_share)
    train, held_out = labelled.where(~draw), labelled.where(draw)
    label = StringIndexer(inputCol="order_priority", outputCol="label")
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + [*NUMERIC, "days_to_ship"], outputCol="features")
    lr = LogisticRegression(maxIter=100, family="multinomial", featuresCol="features", labelCol="label")
    model = Pipeline(stages=[label, indexer, encoder, assembler, lr]).fit(train)
    scored = model.transform(held_out)
    names = IndexToString(inputCol="prediction", outputCol="model_priority", labels=model.stages[0].labels)
    predicted = names.transform(scored).select("order_id", "row_id", "order_priority", "model_priority")
    known = train.groupBy("order_id").agg(F.mode("order_priority", deterministic=True).alias("order_known"))
    joined = predicted.join(known, "order_id", "left")
    best = F.coalesce(F.col("order_known"), F.col("model_priority"))
    return joined.select(
        "order_id",
        "row_id",
        "order_priority",
        best.alias("predicted_priority"),
        F.when(F.col("order_known").isNotNull(), F.lit("order")).otherwise(F.lit("model")).alias("predicted_from"),
        (F.col("order_priority") == best).alias("correct"),
    )


def priority_accuracy(scored: DataFrame) -> DataFrame:
    """``predicted_from, n_lines, accuracy``: how well held-out lines of known and of new orders are predicted."""
    return scored.groupBy("predicted_from").agg(F.count("*").alias("n_lines"), F.avg(F.col("correct").cast("double")).alias("accuracy"))
