"""Building blocks for the reference SQL that tests run on DuckDB against each query.

The snippets spell out the same definitions as the Spark code in portable SQL (guarded
correlation, lenient concatenation, exact half-up means), so each query can be checked
against an independent engine over the same Parquet tables.
"""

from __future__ import annotations


def cat(*parts: str) -> str:
    """Concatenation that reads NULL parts as empty text."""
    return " || ".join(f"coalesce({p}, '')" for p in parts)


def course_key_of(col: str) -> str:
    """First two '-'-separated fields of ``col`` joined by '-' (missing field empty)."""
    return cat(f"split_part({col}, '-', 1)", "'-'", f"split_part({col}, '-', 2)")


def _masked(x: str, y: str) -> tuple[str, str]:
    both = f"({x}) IS NOT NULL AND ({y}) IS NOT NULL"
    return (f"CASE WHEN {both} THEN CAST({x} AS DOUBLE) END",
            f"CASE WHEN {both} THEN CAST({y} AS DOUBLE) END")


def pearson(x: str, y: str) -> str:
    """Guarded Pearson r: NULL unless at least two complete pairs and both columns vary."""
    xm, ym = _masked(x, y)
    return (f"CASE WHEN count({xm}) >= 2 AND min({xm}) < max({xm}) AND min({ym}) < max({ym}) "
            f"AND sqrt(regr_sxx({ym}, {xm}) * regr_syy({ym}, {xm})) > 0 "
            f"THEN greatest(-1.0, least(1.0, regr_sxy({ym}, {xm}) / "
            f"sqrt(regr_sxx({ym}, {xm}) * regr_syy({ym}, {xm})))) END")


def r2(x: str, y: str) -> str:
    """Square of :func:`pearson`, never above 1."""
    p = pearson(x, y)
    return f"CASE WHEN ({p}) IS NOT NULL THEN least(1.0, power({p}, 2)) END"


def slope(x: str, y: str) -> str:
    xm, ym = _masked(x, y)
    return (f"CASE WHEN count({xm}) >= 2 AND min({xm}) < max({xm}) THEN "
            f"CASE WHEN min({ym}) < max({ym}) THEN regr_sxy({ym}, {xm}) / regr_sxx({ym}, {xm}) ELSE 0.0 END END")


def intercept(x: str, y: str) -> str:
    xm, ym = _masked(x, y)
    return (f"CASE WHEN count({xm}) >= 2 AND min({xm}) < max({xm}) THEN "
            f"CASE WHEN min({ym}) < max({ym}) THEN avg({ym}) - regr_sxy({ym}, {xm}) / regr_sxx({ym}, {xm}) * avg({xm}) "
            f"ELSE min({ym}) END END")


def mean_half_up(c: str, digits: int = 2) -> str:
    """Exact decimal mean rounded half away from zero (integer arithmetic, as in the Spark code)."""
    units = f"CAST(CAST({c} AS DECIMAL(24,10)) * 10000000000 AS HUGEINT)"
    d = f"(count({c}) * {10 ** (10 - digits)})"
    return (f"CASE WHEN count({c}) > 0 THEN CAST(sign(sum({units})) * "
            f"((2 * abs(sum({units})) + {d}) // (2 * {d})) AS DOUBLE) / {float(10 ** digits)} END")


def order_r2(c: str = "r_squared") -> str:
    """r² rounded for ordering, so values equal up to rounding noise tie (12 decimal places)."""
    return f"round({c}, 12)"


def rank_over(order: str) -> str:
    return f"CAST(row_number() OVER (ORDER BY {order}) AS INTEGER)"
