"""Forecasts of the units sold per month, to plan stock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tally.operators.joins import stored
from tally.sources.tables import read_table

# How many years of its own a key's season needs to outweigh that of all keys.
POOLED_YEARS = 4


def monthly_units(sales: DataFrame, keys: Sequence[str], ahead: int) -> DataFrame:
    """``*keys, t, month, units``: one row per month from the first to ``ahead`` months after the last.

    ``t`` numbers the months from 0. A month without sales has 0 units, one after the last is null.
    Returns are subtracted, missing quantities count as none. The grid has one row per key and month.
    """
    dated = sales.where("order_date IS NOT NULL").select(*keys, F.trunc("order_date", "month").alias("month"), "quantity")
    totals = stored(dated.groupBy(*keys, "month").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    first, last = totals.select(F.min("month")).scalar(), totals.select(F.max("month")).scalar()
    by_key = totals.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold"), first.alias("first"), last.alias("last"))
    months = by_key.select("*", F.posexplode(F.sequence("first", F.add_months("last", ahead), F.expr("INTERVAL 1 MONTH"))).alias("t", "month"))
    units = F.when(F.col("month") <= F.col("last"), F.coalesce(F.try_element_at("sold", F.col("month")), F.lit(0)))
    return months.select(*keys, "t", "month", units.cast("double").alias("units"), F.months_between("last", "month").cast("int").alias("age"))


def seasonal_forecast(series: DataFrame, keys: Sequence[str], known: Column, name: str) -> DataFrame:
    """``series`` with ``name``: the units expected in each month, learned from the ``known`` months.

    The logarithm of a key's units is taken as a straight line over time plus an effect of the
    calendar month. That effect is the mean distance from the line, drawn towards the mean of all
    keys, which counts as ``POOLED_YEARS`` further years. So the forecast is that of a typical month:
    single bulk orders neither shape it nor are foreseen.
    """
    of_key = Window.partitionBy(*keys)

    def line(value: Column) -> Column:
        fitted = F.regr_intercept(value, F.col("t")).over(of_key) + F.regr_slope(value, F.col("t")).over(of_key) * F.col("t")
        return F.coalesce(fitted, F.avg(value).over(of_key))

    logged = series.withColumn("_log", F.when(known, F.log1p(F.greatest("units", F.lit(0.0))))).withColumn("_calendar", F.month("month"))
    off = logged.withColumn("_off", F.col("_log") - line(F.col("_log")))
    # At most twelve rows.
    shared = off.groupBy("_calendar").agg(F.coalesce(F.avg("_off"), F.lit(0.0)).alias("_shared"))
    own = Window.partitionBy(*keys, "_calendar")
    season = (F.coalesce(F.sum("_off").over(own), F.lit(0.0)) + POOLED_YEARS * F.col("_shared")) / (F.count("_off").over(own) + POOLED_YEARS)
    seasonal = off.join(F.broadcast(shared), "_calendar").withColumn("_season", season)
    expected = F.greatest(F.expm1(line(F.col("_log") - F.col("_season")) + F.col("_season")), F.lit(0.0))
    return seasonal.withColumn(name, expected).select(*series.columns, name)


def forecast_units(sales: DataFrame, keys: Sequence[str], ahead: int = 6, held_out: int = 12) -> DataFrame:
    """Units expected per key in each of the ``ahead`` months after the last one with sales.

    Columns: ``*keys, month, units, year_before, error, year_before_error``. ``year_before`` holds the
    units of the same month one year earlier, which is the plain alternative. The errors tell how
    far both ways would have been off in the last ``held_out`` months, had the forecast been made
    before them: the sum of absolute differences as a share of the units sold, null without sales.
    """
    months = Window.partitionBy(*keys).orderBy("t")
    series = monthly_units(sales, keys, ahead).withColumn("year_before", F.lag("units", 12).over(months))
    tried = seasonal_forecast(series, keys, F.col("age") >= held_out, "tried")
    both = seasonal_forecast(tried, keys, F.col("age") >= 0, "expected")
    recent = F.col("age").between(0, held_out - 1)

    def error(guess: str) -> Column:
        off = F.sum(F.when(recent, F.abs(F.col(guess) - F.col("units")))).over(Window.partitionBy(*keys))
        sold = F.sum(F.when(recent, F.abs("units"))).over(Window.partitionBy(*keys))
        return F.when(sold > 0, off / sold)

    judged = both.select("*", error("tried").alias("error"), error("year_before").alias("year_before_error"))
    return judged.where("age < 0").select(*keys, "month", F.col("expected").alias("units"), "year_before", "error", "year_before_error")


def demand_forecast(spark: SparkSession, tables_dir: str, ahead: int = 6) -> DataFrame:
    """Units expected per sub-category in the coming months, with the error on the last twelve."""
    return forecast_units(read_table(spark, tables_dir, "store_orders"), ["sub_category"], ahead)
