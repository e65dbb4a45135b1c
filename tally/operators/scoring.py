"""Totals per group and the three city-score columns over them.

The job has one shape throughout: filter, total a measure per key,
attach the largest total, derive the scores, sort. Every step is a built-in Spark operator:

* the total is a partial (map-side) + final hash aggregate, so a hot key - one customer in one
  city holding a large share of all rows - is folded inside each task before the shuffle;
* the table-wide maximum is an uncorrelated scalar subquery over the totals. Spark plans it as a
  one-row aggregate that reuses the totals' shuffle, so the input is scanned once and no step
  moves every row into a single partition (as ``MAX(x) OVER ()`` would);
* a maximum per group (per country, per year) is an aggregate of the totals joined back on the
  group keys; adaptive execution turns it into a broadcast join when the measured size of the
  maxima is under the broadcast threshold and keeps a shuffle join beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.scores import bucket, bucket_fraction, squash, tanh_score


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; null never matches. Pushed into the scan."""
    return df.where(F.col(column) == F.lit(value))


def sum_by_keys(df: DataFrame, keys: Sequence[str], measure: str, name: str) -> DataFrame:
    """One row per distinct key tuple (null a value of its own) with the sum of non-null ``measure``.

    The sum is null for a group whose measures are all null. Integer measures sum to BIGINT.
    """
    return df.groupBy(*keys).agg(F.sum(measure).alias(name))


def with_global_max(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Attach the largest non-null ``column`` over all rows of ``df`` to every row."""
    peak = df.select(F.max(column)).scalar()
    return df.select("*", peak.alias(alias))


def with_group_max(df: DataFrame, within: Sequence[str], column: str, alias: str) -> DataFrame:
    """Attach the largest non-null ``column`` among the rows sharing the ``within`` keys."""
    maxima = df.groupBy(*within).agg(F.max(column).alias(alias))
    m = maxima.alias("_m")
    d = df.alias("_d")
    cond = [F.col(f"_d.{k}").eqNullSafe(F.col(f"_m.{k}")) for k in within]
    return d.join(m, on=cond, how="inner").select("_d.*", F.col(f"_m.{alias}"))


def score_columns(total: Column, peak: Column, suffix: str, whole: bool = True) -> list[Column]:
    """squash_score_<suffix>, tanh_score_<suffix> and the ten-step share of the peak."""
    share = bucket(total, peak) if whole else bucket_fraction(total, peak)
    return [
        squash(total).alias(f"squash_score_{suffix}"),
        tanh_score(total).alias(f"tanh_score_{suffix}"),
        share,
    ]


def score_groups(
    df: DataFrame,
    keys: Sequence[str],
    measure: str = "quantity",
    name: str = "orders",
    within: Sequence[str] = (),
    suffix: str | None = None,
    peak_name: str | None = None,
    score_name: str | None = None,
    whole: bool = True,
    order: bool = True,
) -> DataFrame:
    """Total ``measure`` per ``keys`` and attach the three scores.

    Output columns: ``*within, *keys, name, squash_score_<suffix>, tanh_score_<suffix>,
    <peak_name>, <score_name>``. The peak is the largest total overall, or within each
    ``within`` group. With ``order`` the rows are sorted by ``within`` then ``keys``,
    ascending, nulls first (Spark compares strings by code point).
    """
    suffix = suffix or name
    peak_name = peak_name or f"max_{name}"
    score_name = score_name or f"score_{name}"
    group = [*within, *keys]
    totals = sum_by_keys(df, group, measure, name)
    if within:
        peaked = with_group_max(totals, within, name, peak_name)
    else:
        peaked = with_global_max(totals, name, peak_name)
    squash_c, tanh_c, share_c = score_columns(F.col(name), F.col(peak_name), suffix, whole)
    out = peaked.select(*group, name, squash_c, tanh_c, peak_name, share_c.alias(score_name))
    if order:
        out = out.orderBy(*[F.col(c).asc_nulls_first() for c in group])
    return out


def city_score(sales: DataFrame, country: str = "United States") -> DataFrame:
    """Score one country's cities by units sold, in (state, city) order.

    Columns: state, city, orders, squash_score_orders, tanh_score_orders, max_orders, score_orders.
    ``orders`` is units sold (the sum of quantity), not a count of orders.
    """
    kept = filter_equals(sales.select("country", "state", "city", "quantity"), "country", country)
    return score_groups(kept, ["state", "city"])
