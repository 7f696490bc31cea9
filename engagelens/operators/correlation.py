"""Grouped correlation, cohort correlation, least-squares trendlines and correlation matrices.

Every operator here is one aggregation: partial aggregates are combined map-side, so a
hot group (a course holding a third of all rows) costs no more than any other group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.stats import ols_intercept, ols_slope, order_key, pearson_r, r_squared
from .ranking import rank_rows
from .spread import join_spread


def grouped_r_squared(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """One row per group: ``keys``, ``n`` (rows) and ``r_squared`` of x and y."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        r_squared(x, y).alias("r_squared"),
    )


def ranked_r_squared(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """:func:`grouped_r_squared` on one key, ranked by r² descending (NULL last), ties by key.

    r² values equal up to rounding noise are ties (:func:`..functions.stats.order_key`).
    """
    grouped = grouped_r_squared(df, [key], x, y)
    ranked = rank_rows(grouped, [order_key("r_squared").desc_nulls_last(), F.col(key).asc_nulls_last()])
    return ranked.select(key, "n", "r_squared", "rank")


def cohort_r_squared(df: DataFrame, cohorts: Mapping[str, Column], x: str, y: str,
                     name: str = "cohort") -> DataFrame:
    """Size and r² of possibly overlapping cohorts in a single pass over ``df``.

    Each cohort masks x and y with its condition, so all cohorts are aggregated together
    and an empty cohort still yields its row (n = 0, r² NULL).
    """
    aggs = []
    for label, cond in cohorts.items():
        inside = F.coalesce(cond, F.lit(False))
        aggs.append(F.struct(
            F.lit(label).alias(name),
            F.count_if(inside).alias("n"),
            r_squared(F.when(inside, F.col(x)), F.when(inside, F.col(y))).alias("r_squared"),
        ))
    return df.agg(F.array(*aggs).alias("_c")).select(F.inline("_c"))


def trendline_aggs(x: Column | str, y: Column | str) -> list[Column]:
    """n, slope, intercept and r_squared of the least-squares line of y on x."""
    return [
        F.count(F.lit(1)).alias("n"),
        ols_slope(x, y).alias("slope"),
        ols_intercept(x, y).alias("intercept"),
        r_squared(x, y).alias("r_squared"),
    ]


def trendlines(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Least-squares line of y on x per group (one row for the whole table without keys)."""
    if keys:
        return df.groupBy(*keys).agg(*trendline_aggs(x, y))
    return df.agg(*trendline_aggs(x, y))


def slice_trendlines(df: DataFrame, slices: Mapping[str, Column], x: str, y: str,
                     name: str = "slice") -> DataFrame:
    """Least-squares lines for named, possibly overlapping slices, in one pass."""
    structs = []
    for label, cond in slices.items():
        inside = F.coalesce(cond, F.lit(False))
        xs, ys = F.when(inside, F.col(x)), F.when(inside, F.col(y))
        structs.append(F.struct(
            F.lit(label).alias(name),
            F.count_if(inside).alias("n"),
            ols_slope(xs, ys).alias("slope"),
            ols_intercept(xs, ys).alias("intercept"),
            r_squared(xs, ys).alias("r_squared"),
        ))
    return df.agg(F.array(*structs).alias("_s")).select(F.inline("_s"))


def fitted_values(df: DataFrame, lines: DataFrame, keys: Sequence[str], x: str, y: str,
                  fitted: str = "fitted", residual: str = "residual") -> DataFrame:
    """Join each row to its group's line and add the fitted value and the residual."""
    lines = lines.select(*keys, "slope", "intercept")
    out = join_spread(df, lines, list(keys), F.struct(*df.columns), "left")
    fit = F.when(F.col("slope").isNotNull(), F.col("intercept") + F.col("slope") * F.col(x))
    return out.withColumn(fitted, fit).withColumn(residual, F.col(y) - F.col(fitted)).drop("slope", "intercept")


def correlation_long(df: DataFrame, columns: Sequence[str], x_name: str = "x", y_name: str = "y",
                     value: str = "r") -> DataFrame:
    """Pearson r of every ordered pair of ``columns`` as rows ``(x, y, r)``, one pass over ``df``."""
    aggs = [
        F.struct(F.lit(a).alias(x_name), F.lit(b).alias(y_name), pearson_r(a, b).alias(value))
        for a in columns for b in columns
    ]
    return df.agg(F.array(*aggs).alias("_m")).select(F.inline("_m"))


def target_r_squared(df: DataFrame, target: str, columns: Sequence[str], name: str = "drivers") -> DataFrame:
    """r² of each column with ``target`` as rows ``(name, r_squared)``, one pass over ``df``."""
    aggs = [F.struct(F.lit(c).alias(name), r_squared(c, target).alias("r_squared")) for c in columns]
    return df.agg(F.array(*aggs).alias("_t")).select(F.inline("_t"))
