"""Least squares with an intercept per group, from sums alone.

Subtracting each group's means removes its intercept. The products of these deviations are plain
covariances per group, so one partial aggregation reads the rows, however many groups there are, and the
equations are solved from a single row of totals.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_EIGENVALUE = 1e-9  # of the terms' correlation matrix; below it, coefficients are not unique
ROUNDING = 1e-12  # share of the variation in y below which residuals are rounding noise


def within_group_fit(df: DataFrame, group: str, y: str, terms: Sequence[str]) -> DataFrame:
    """One row per term: ``term, coefficient, standard_error, t_value, n``.

    Fits y = an intercept per ``group`` + the terms. Standard errors assume equal error variance. All but
    ``n`` are NULL if the coefficients are not unique or no degree of freedom is left; ``t_value`` is also
    NULL where the standard error is 0. Rows must be free of NULLs.
    """
    columns = [*terms, y]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    rows = df.select(F.col(group).alias("_group"), *[F.col(c).cast("double").alias(c) for c in columns])
    per_group = rows.groupBy("_group").agg(
        F.count(F.lit(1)).alias("n"),
        *[(F.covar_pop(columns[i], columns[j]) * F.count(F.lit(1))).alias(f"s{i}_{j}") for i, j in pairs],
    )
    totals = per_group.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("groups"),
        F.array(*[F.coalesce(F.sum(f"s{i}_{j}"), F.lit(0.0)) for i, j in pairs]).alias("products"),
    )

    def solve(batches):
        for batch in batches:
            for n, groups, products in batch.itertuples(index=False):
                square = np.zeros((len(columns), len(columns)))
                for (i, j), value in zip(pairs, products):
                    square[i, j] = square[j, i] = value
                yield pd.DataFrame({"term": list(terms), **_solved(square, n - groups - len(terms)), "n": n})

    return totals.mapInPandas(solve, "term STRING, coefficient DOUBLE, standard_error DOUBLE, t_value DOUBLE, n BIGINT")


def _solved(square: np.ndarray, freedom: int) -> dict:
    """Coefficients and their errors from the products of all terms and, last, of y."""
    xx, xy, yy = square[:-1, :-1], square[:-1, -1], square[-1, -1]
    scale = np.sqrt(np.diag(xx))
    if freedom <= 0 or not (scale > 0).all() or np.linalg.eigvalsh(xx / np.outer(scale, scale))[0] < LEAST_EIGENVALUE:
        return dict.fromkeys(["coefficient", "standard_error", "t_value"])
    inverse = np.linalg.inv(xx / np.outer(scale, scale)) / np.outer(scale, scale)
    coefficient = inverse @ xy
    left = yy - coefficient @ xy
    error = np.sqrt(np.diag(inverse) * (left if left > ROUNDING * yy else 0.0) / freedom)
    t_value = [c / e if e > 0 else None for c, e in zip(coefficient, error)]
    return {"coefficient": coefficient, "standard_error": error, "t_value": t_value}
