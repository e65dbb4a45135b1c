"""The three city-score curves, as JVM column expressions.

* ``squash``: the logistic curve rescaled to [-1, 1], ``2 / (1 + exp(-x)) - 1`` (equal to tanh(x / 2)).
* ``tanh_score``: the hyperbolic tangent.
* ``bucket``: ``floor(10 * x / peak)`` on the exact ratio, computed in integer arithmetic so
  that no rounding of the quotient can move a value across a band edge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of bands the share of the largest total is cut into; only the largest total reaches it.
BANDS = 10


def squash(x: Column) -> Column:
    """``2 / (1 + exp(-x)) - 1`` as DOUBLE; null for null."""
    return F.lit(2.0) / (F.lit(1.0) + F.exp(-x.cast("double"))) - F.lit(1.0)


def tanh_score(x: Column) -> Column:
    """``tanh(x)`` as DOUBLE; null for null."""
    return F.tanh(x.cast("double"))


def bucket(x: Column, peak: Column, bands: int = BANDS) -> Column:
    """``floor(bands * x / peak)`` for whole numbers, exactly; null when x or peak is null or peak is 0.

    ``a - pmod(a, peak)`` is the multiple of ``peak`` just below ``a`` (for either sign of
    ``peak``), so dividing it by ``peak`` in decimal arithmetic is exact and gives the floor of
    the true ratio, for negative totals too, with no double rounding at band edges.
    """
    scaled = x.cast("bigint") * F.lit(bands)
    p = peak.cast("bigint")
    ok = x.isNotNull() & p.isNotNull() & (p != 0)
    # floor(a / p) == floor(-a / -p): make the divisor positive so pmod lies in [0, p).
    num = F.when(p < 0, -scaled).otherwise(scaled)
    den = F.when(ok, F.abs(p))
    whole = num - F.pmod(num, den)
    quotient = whole.cast("decimal(20,0)") / den.cast("decimal(20,0)")
    return F.when(ok, quotient.cast("bigint"))


def bucket_fraction(x: Column, peak: Column, bands: int = BANDS) -> Column:
    """``floor(bands * x / peak)`` for measures that are not whole numbers (doubles)."""
    xd = x.cast("double")
    pd_ = peak.cast("double")
    return F.when(xd.isNotNull() & pd_.isNotNull() & (pd_ != 0), F.floor(F.lit(float(bands)) * xd / pd_).cast("bigint"))
