"""Items that occur in the same group, counted pair by pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.joins import join_small, stored

# Items of a group that are paired in one step; larger groups are dealt into blocks.
BLOCK = 128


def pair_counts(rows: DataFrame, group: str, item: str, block: int = BLOCK) -> DataFrame:
    """How often two items share a group: ``a, b, n_groups, n_groups_a, n_groups_b, lift``, with a < b.

    Each item counts once per group; null groups and items are left out. ``lift`` compares the
    groups that hold both items with those expected if the items were independent.

    The items of a group are put into arrays of at most about two blocks, from which the pairs are
    made. A group of many items becomes many such arrays, one per pair of blocks, so it is never
    handled by a single task.
    """
    held = stored(rows.where(F.col(group).isNotNull() & F.col(item).isNotNull()).select(F.col(group).alias("g"), F.col(item).alias("i")).distinct())
    large = held.groupBy("g").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    dealt = join_small(held, large, "g", "left").select("g", "i", F.coalesce("blocks", F.lit(1)).alias("blocks"))
    own = F.pmod(F.xxhash64("i"), "blocks").cast("int")
    met = dealt.select("g", F.struct("i", own.alias("block")).alias("x"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
    low, high = F.least("x.block", "with"), F.greatest("x.block", "with")
    together = met.groupBy("g", low.alias("low"), high.alias("high")).agg(F.collect_list("x").alias("xs"))

    def partners(a: Column) -> Column:
        # In a meeting of two blocks, only items of different blocks are paired.
        def new(b: Column) -> Column:
            return (b["i"] > a["i"]) & ((F.col("low") == F.col("high")) | (a["block"] != b["block"]))

        return F.transform(F.filter("xs", new), lambda b: F.struct(a["i"].alias("a"), b["i"].alias("b")))

    pairs = together.select(F.explode(F.flatten(F.transform("xs", partners))).alias("p")).groupBy("p.a", "p.b").agg(F.count("*").alias("n_groups"))
    totals = stored(held.groupBy("i").agg(F.count("*").alias("n")))
    groups = held.select(F.count_distinct("g")).scalar()
    for side in ("a", "b"):
        pairs = join_small(pairs, totals.select(F.col("i").alias(side), F.col("n").alias(f"n_groups_{side}")), side, store=False)
    chance = F.col("n_groups_a").cast("double") * F.col("n_groups_b")
    return pairs.select("a", "b", "n_groups", "n_groups_a", "n_groups_b", (F.col("n_groups") * groups.cast("double") / chance).alias("lift"))
