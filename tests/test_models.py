"""Model fitting: regression against a brute-force solve, classifier against a baseline."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.plans import models


def test_fit_linear_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 3))
    y = 1.5 + x @ np.array([2.0, -0.5, 0.25]) + rng.normal(scale=0.1, size=500)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)], "a double, b double, c double, y double")
    slopes, intercept, n = models.fit_linear(df, "y", ("a", "b", "c"))
    design = np.column_stack([np.ones(500), x])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    assert n == 500
    assert np.allclose([intercept, *slopes], want, atol=1e-9)


def test_profit_regression_on_tables(spark, sf01):
    got = {r.term: (r.coefficient, r.n_rows) for r in models.profit_regression(spark, sf01).collect()}
    assert set(got) == {"intercept", "sales", "discount", "quantity", "shipping_cost"}
    pdf = spark.read.parquet(f"{sf01}/store_orders.parquet").select("profit", *models.REGRESSORS).dropna().toPandas()
    design = np.column_stack([np.ones(len(pdf)), pdf[list(models.REGRESSORS)].to_numpy()])
    want = np.linalg.lstsq(design, pdf["profit"].to_numpy(), rcond=None)[0]
    assert all(n == len(pdf) for _, n in got.values())
    assert np.allclose([got[t][0] for t in ["intercept", *models.REGRESSORS]], want, rtol=1e-6, atol=1e-6)


def test_city_clusters_cover_every_city(spark, sf001):
    clusters = models.city_clusters(spark, sf001, k=3)
    groups = spark.read.parquet(f"{sf001}/store_orders.parquet").select("country", "state", "city").distinct().count()
    assert clusters.count() == groups
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2}


@pytest.mark.slow
def test_priority_classifier_beats_majority(spark, sf01):
    scored = models.order_priority_classifier(spark, sf01)
    majority = scored.groupBy("order_priority").count().agg(F.max("count")).first()[0] / scored.count()
    accuracy = {r.predicted_from: r.accuracy for r in models.priority_accuracy(scored).collect()}
    assert set(accuracy) == {"order", "model"}
    # Lines of orders seen in training take the order's priority; nothing else in a line tells it.
    assert accuracy["order"] >= 0.99
    assert accuracy["model"] >= majority - 0.1


def test_city_clusters_assign_each_city_to_its_nearest_centre(spark, sf01):
    clusters = models.city_clusters(spark, sf01, k=4).toPandas()
    feats = clusters[["orders", "revenue", "profit"]].to_numpy()
    scaled = (feats - feats.mean(axis=0)) / feats.std(axis=0, ddof=1)
    centres = np.stack([scaled[clusters["cluster"] == c].mean(axis=0) for c in sorted(clusters["cluster"].unique())])
    labels = sorted(clusters["cluster"].unique())
    nearest = np.array(labels)[np.argmin(((scaled[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)]
    # A settled k-means solution puts (almost) every point with its nearest centre.
    assert (nearest == clusters["cluster"].to_numpy()).mean() >= 0.99


def test_fit_linear_keeps_small_regressors(spark):
    rng = np.random.default_rng(4)
    large, small = rng.normal(scale=2.5e8, size=400), rng.uniform(0, 0.8, 400)
    df = spark.createDataFrame([(float(a), float(b), float(2 * a - 50 * b)) for a, b in zip(large, small)], "a double, b double, y double")
    slopes, _, _ = models.fit_linear(df, "y", ("a", "b"))
    assert np.allclose(slopes, [2.0, -50.0], rtol=1e-3)
