"""Exact order statistics of columns with any number of different values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Ranges that the values are dealt into before they are put in order.
SLICES = 256


def cut_points(rows: DataFrame, column: str, parts: int, slices: int = SLICES) -> list:
    """For k = 1 to ``parts - 1``, the smallest value that at least k/parts of the non-null values do not exceed.

    Approximate quantiles deal the different values into ranges. The sizes of the ranges tell which
    of them hold the cut points, and only those are put in order, each for itself. Empty without values.
    """
    value = F.col(column)
    bounds = rows.agg(F.percentile_approx(value, [i / slices for i in range(1, slices)], 10 * slices)).first()[0]
    if not bounds:
        return []
    below = F.size(F.filter(F.array(*map(F.lit, sorted(set(bounds)))), lambda b: b < value))
    counts = rows.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.count("*").alias("n"), F.first(below).alias("slice"))
    sizes = sorted(tuple(r) for r in counts.groupBy("slice").agg(F.sum("n")).collect())
    total, wanted = sum(n for _, n in sizes), []
    for k in range(1, parts):
        rank = math.ceil(k * total / parts)
        for at, n in sizes:
            if rank <= n:
                wanted.append((at, rank))
                break
            rank -= n
    up_to = F.sum("n").over(Window.partitionBy("slice").orderBy("value"))
    ordered = counts.where(F.col("slice").isin(sorted({at for at, _ in wanted}))).withColumn("up_to", up_to)
    found = [F.min(F.when((F.col("slice") == at) & (F.col("up_to") >= rank), F.col("value"))).alias(f"cut{k}") for k, (at, rank) in enumerate(wanted)]
    return list(ordered.agg(*found).first()) if found else []


def part_number(value: Column, cuts: list) -> Column:
    """1 plus the number of cut points below the value; 1 for a null value."""
    return sum((F.coalesce((value > F.lit(c)).cast("int"), F.lit(0)) for c in cuts), F.lit(1))
