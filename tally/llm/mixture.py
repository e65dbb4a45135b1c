"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix. Among all rates that
give each source its target number of words, entropy balancing takes those closest to 1 for every
document: a document's rate is the exponential of its source's multiplier times its size, up to
the most copies allowed. The multipliers solve a convex dual problem. Spark sums the words and
their slope for each source, and Newton steps, kept inside brackets, move the multipliers. Rates are
then rounded to whole copies along an order by size, so that rounding errors cancel out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.joins import join_small, stored
from tally.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_STEPS = 40
# Rates are whole numbers of this fraction, so that sums are the same in every run.
UNIT = 1 << 24
# Hash parts into which documents of a source and similar size are dealt before they are put in order.
PARTS = 64


def source_key(source: str) -> Column:
    """A key that joins null with null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """(key, source, source_size, target) from one row (key, source, source_size) per source.

    Sources in code point order, null last, take the ``weights`` in turn and split ``share`` of all
    words between them. No target exceeds ``most`` times its source's size: the sources for which
    the common rate per weight is too high get that much, and the others share the rest by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    total = Window.partitionBy()
    rows = sizes.select(
        "*",
        F.element_at(F.array(*map(F.lit, map(float, weights))), turn).alias("weight"),
        (F.col("source_size") * most).cast("double").alias("cap"),
        (F.sum("source_size").over(total) * share).alias("budget"),
    ).withColumn("full_at", F.col("cap") / F.col("weight"))
    # What all sources take together when this one just reaches its cap.
    up_to = Window.orderBy("full_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    taken = F.sum("cap").over(up_to) + F.col("full_at") * (F.sum("weight").over(total) - F.sum("weight").over(up_to))
    rows = rows.withColumn("capped", taken <= F.col("budget"))
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(total), F.lit(0.0))
    per_weight = left / F.sum(F.when(~F.col("capped"), F.col("weight"))).over(total)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least("cap", F.col("weight") * per_weight))
    return rows.select("key", "source", "source_size", target.alias("target"))


def _rate(most: int) -> Column:
    """Copies of a document of ``size`` words that its source's multiplier gives."""
    tilted = F.exp(F.least(F.col("multiplier") * F.col("size") / F.col("mean_size"), F.lit(50.0)))
    return F.when(F.col("full"), F.lit(float(most))).otherwise(F.least(tilted, F.lit(float(most))))


def balance(sizes: DataFrame, targets: DataFrame, most: int, tolerance: float = 1e-7) -> DataFrame:
    """(key, multiplier, mean_size, full) for each source, from (key, size) of every document.

    Documents of a source with the same size have the same rate, so the sums run over the distinct
    sizes of each source. ``full`` marks sources that need every document ``most`` times.
    """
    groups = stored(sizes.where("size > 0").groupBy("key", "size").agg(F.count("*").alias("n")))
    means = groups.groupBy("key").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean_size"))
    full = F.col("target") >= F.col("source_size") * most * (1 - 1e-9)
    none = F.lit(None).cast("double")
    state = stored(
        targets.join(means, "key").select(
            "key", "target", "mean_size", full.alias("full"), F.log(F.col("target") / F.col("source_size")).alias("multiplier"),
            none.alias("low"), none.alias("high"), F.lit(1.0).alias("gap"),
        )
    )
    for _ in range(MAX_STEPS):
        rate, words = _rate(most), F.col("n") * F.col("size")
        slope = F.when(rate < most, words * rate * F.col("size") / F.col("mean_size")).otherwise(0.0)
        sums = join_small(groups, state, "key", store=False).groupBy("key").agg(F.sum(words * rate).alias("words"), F.sum(slope).alias("slope"))
        at, short = F.col("multiplier"), F.col("words") < F.col("target")
        bracket = state.join(sums, "key").withColumn("low", F.when(short, at).otherwise(F.col("low"))).withColumn("high", F.when(short, F.col("high")).otherwise(at))
        # A Newton step on the logarithm of the words; outside the bracket, halve or widen it.
        newton = at + F.log(F.col("target") / F.col("words")) * F.col("words") / F.col("slope")
        inside = (F.col("slope") > 0) & (newton > F.coalesce("low", newton - 1)) & (newton < F.coalesce("high", newton + 1)) & (F.abs(newton - at) < 8)
        other = F.coalesce((F.col("low") + F.col("high")) / 2, F.when(short, at + 1 + F.abs(at)).otherwise(at - 1 - F.abs(at)))
        gap = F.when(F.col("full"), 0.0).otherwise(F.abs(F.col("words") / F.col("target") - 1))
        step = F.when(gap <= tolerance, at).when(inside, newton).otherwise(other)
        state = stored(bracket.select("key", "target", "mean_size", "full", step.alias("multiplier"), "low", "high", gap.alias("gap")))
        if (state.agg(F.max("gap")).first()[0] or 0.0) <= tolerance:
            break
    return state.select("key", F.round("multiplier", 5).alias("multiplier"), "mean_size", "full")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of (doc_id, text, source).

    ``size`` is the number of words, 0 for a null text. Texts without words keep one copy. A source
    comes as near to its target as one or two of its larger documents; reruns give the same copies.
    """
    text = F.coalesce("text", F.lit(""))
    sized = stored(
        documents.select("doc_id", "source", source_key("source").alias("key"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"))
    )
    sources = sized.groupBy("key").agg(F.max("source").alias("source"), F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, share, most))
    solved = targets.select("key", "source_size", "target").join(balance(sized, targets, most), "key", "left")
    empty = (F.col("size") == 0) | F.col("multiplier").isNull()
    rated = join_small(sized, solved, "key").select(
        "doc_id", "source", "key", "size", "source_size", "target",
        F.when(empty, F.lit(UNIT)).otherwise(F.round(_rate(most) * UNIT)).cast("long").alias("rate"),
        F.floor(8 * F.log2(F.col("size") + 1.0)).alias("bin"),
        F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"),
    )
    # Running sums of the rates: first over the parts in order, then inside each part.
    parts = rated.groupBy("key", "bin", "part").agg(F.sum("rate").alias("own"))
    earlier = Window.partitionBy("key").orderBy("bin", "part")
    starts = parts.select("key", "bin", "part", (F.sum("own").over(earlier) - F.col("own")).alias("start"))
    inside = Window.partitionBy("key", "bin", "part").orderBy("size", F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("start") + F.col("within") + UNIT // 2
    copies = F.floor(end / UNIT) - F.floor((end - F.col("rate")) / UNIT)
    ordered = rated.withColumn("within", F.sum("rate").over(inside)).join(starts, ["key", "bin", "part"])
    return ordered.select("doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
