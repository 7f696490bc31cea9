"""Aggregate expressions for correlation, least-squares lines and exact rounded means.

All are plain aggregate ``Column``s, so they run as partial (map-side) plus final
aggregation inside whole-stage codegen and can be combined freely in one ``agg``.

Correlation is guarded explicitly. Spark's ``corr`` raises on a constant column under
ANSI mode and ``regr_r2`` returns 1.0 for a constant y; worse, a constant column summed
over several partitions can leave a tiny non-zero co-moment (1e-32) that would produce a
meaningless r. So a correlation is defined only when both columns really vary over the
complete pairs: ``min < max`` for each, and at least two pairs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pairs(x: Column | str, y: Column | str) -> tuple[Column, Column]:
    """x and y masked to complete pairs (a NULL on either side drops both)."""
    x, y = _c(x), _c(y)
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x.cast("double")), F.when(both, y.cast("double"))


def _varies(c: Column) -> Column:
    return F.min(c) < F.max(c)


def pearson_r(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over complete pairs; NULL unless both columns vary. Clamped to [-1, 1]."""
    xm, ym = _pairs(x, y)
    r = F.try_divide(F.regr_sxy(ym, xm), F.sqrt(F.regr_sxx(ym, xm) * F.regr_syy(ym, xm)))
    # greatest/least skip NULLs, so clamp only a defined value.
    clamped = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return F.when((F.count(xm) >= 2) & _varies(xm) & _varies(ym), clamped)


def r_squared(x: Column | str, y: Column | str) -> Column:
    """Square of :func:`pearson_r`: NULL when undefined, never above 1."""
    r = pearson_r(x, y)
    return F.when(r.isNotNull(), F.least(F.lit(1.0), r * r))


ORDER_DIGITS = 12  # decimal places of r² that count when results are ordered by it


def order_key(c: Column | str) -> Column:
    """A correlation rounded for ordering: values equal up to rounding noise tie.

    Mathematically equal r² values (often exactly 1) can come out of a distributed sum a few
    units in the last place apart, in an order that depends on how partitions were merged.
    Ordering by the rounded value makes such values ties, broken by the next key, on every
    run; the reported value itself is not rounded.
    """
    return F.round(_c(c), ORDER_DIGITS)


def ols_slope(x: Column | str, y: Column | str) -> Column:
    """Slope of the least-squares line y = a + b·x; NULL with under two pairs or constant x.

    A constant y gives exactly 0 rather than rounding noise.
    """
    xm, ym = _pairs(x, y)
    defined = (F.count(xm) >= 2) & _varies(xm)
    return F.when(defined, F.when(_varies(ym), F.try_divide(F.regr_sxy(ym, xm), F.regr_sxx(ym, xm)))
                  .otherwise(F.lit(0.0)))


def ols_intercept(x: Column | str, y: Column | str) -> Column:
    """Intercept of the least-squares line; equals y itself when y is constant."""
    xm, ym = _pairs(x, y)
    defined = (F.count(xm) >= 2) & _varies(xm)
    slope = F.try_divide(F.regr_sxy(ym, xm), F.regr_sxx(ym, xm))
    return F.when(defined, F.when(_varies(ym), F.avg(ym) - slope * F.avg(xm)).otherwise(F.min(ym)))


def mean_half_up(c: Column | str, digits: int = 2, weight: Column | str | None = None) -> Column:
    """Mean of the non-NULL values, computed exactly in decimal and rounded half away from zero.

    Values are cast to decimal with ten places and summed as exact integers I (units of 1e-10);
    ``sign(I)·((2|I| + D) div 2D)`` with ``D = n·10^(10-digits)`` then rounds the mean without
    an inexact intermediate step, so a mean of exactly 1.005 gives 1.01. NULL when no values.
    ``weight`` is how many times each value counts.
    """
    scaled = (_c(c).cast("decimal(24,10)") * F.lit(10 ** 10).cast("decimal(11,0)")).cast("decimal(36,0)")
    if weight is None:
        total, n = F.sum(scaled), F.count(scaled)
    else:
        total = F.sum((scaled.cast("decimal(25,0)") * _c(weight).cast("decimal(12,0)")).cast("decimal(38,0)"))
        n = F.sum(F.when(scaled.isNotNull(), _c(weight)))
    denom = (n.cast("decimal(20,0)") * F.lit(10 ** (10 - digits)).cast("decimal(11,0)")).cast("decimal(38,0)")
    quotient = _integral_divide(F.lit(2) * F.abs(total) + denom, F.lit(2) * denom)
    rounded = F.signum(total) * quotient
    return F.when(n > 0, rounded.cast("double") / F.lit(float(10 ** digits)))


def _integral_divide(a: Column, b: Column) -> Column:
    """SQL ``a div b``: exact integral division of decimals, truncating toward zero."""
    return F.call_function("div", a, b)
