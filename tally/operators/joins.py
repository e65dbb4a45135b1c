"""Joins against a side that is usually small, with its size checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.sources.tables import shared_root

# Largest number of rows a side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    A reliable checkpoint cuts the lineage, so every later use - a size check, then a join -
    reads the stored rows instead of scanning the input again, and a lost executor costs no
    recomputation. Meant for small derived tables such as one row per file.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    store: bool = True,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its row count is within bound.

    A broadcast join keeps ``big`` where it is, so a hot key of ``big`` (one file holding a third
    of all lines, say) never lands in a single task. Beyond the bound the join is a plain shuffle
    join, where adaptive execution splits skewed partitions. With ``store`` the small side is
    first stored (:func:`stored`), so checking its size does not compute it twice.
    """
    if store:
        small = stored(small)
    if has_at_most(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
