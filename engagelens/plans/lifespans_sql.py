"""Reference SQL (DuckDB) for the date-of-life calculations."""

from __future__ import annotations

from .lifespans import FIELD_RULES, METHOD_FIELDS, METHODS


def _field(name: str) -> str:
    lo_d, hi_d, lo, hi = FIELD_RULES[name]
    shape = f"[0-9]{{{lo_d},{'' if hi_d is None else hi_d}}}"
    value = f"TRY_CAST(regexp_replace({name}, '^0+([0-9])', '\\1') AS INTEGER)"
    return (f"CASE WHEN regexp_full_match({name}, '{shape}') AND {value} BETWEEN {lo} AND {hi} "
            f"THEN {value} END AS v_{name}")


def _error(method: str) -> str:
    whens = " ".join(f"WHEN v_{n} IS NULL THEN '{n}'" for n in METHOD_FIELDS[method])
    return f"CASE {whens} END"


def _dim(m: str, y: str) -> str:
    leap = f"(({y}) % 4 = 0 AND ({y}) % 100 <> 0 OR ({y}) % 400 = 0)"
    return (f"(CASE WHEN ({m}) = 2 THEN CASE WHEN {leap} THEN 29 ELSE 28 END "
            f"WHEN ({m}) IN (4, 6, 9, 11) THEN 30 WHEN ({m}) BETWEEN 1 AND 12 THEN 31 END)")


def _prev(m: str, y: str) -> str:
    return f"(CASE WHEN ({m}) = 1 THEN {_dim('12', f'({y}) - 1')} ELSE {_dim(f'({m}) - 1', y)} END)"


def _exists(y: str, m: str, d: str) -> str:
    return f"coalesce(({y}) BETWEEN 1 AND 9999 AND ({m}) BETWEEN 1 AND 12 AND ({d}) >= 1 AND ({d}) <= {_dim(m, y)}, FALSE)"


def _date(y: str, m: str, d: str) -> str:
    return f"(CASE WHEN {_exists(y, m, d)} THEN make_date({y}, {m}, {d}) END)"


def _display(d: str) -> str:
    months = "['Jan.', 'Feb.', 'Mar.', 'Apr.', 'May', 'June', 'July', 'Aug.', 'Sep.', 'Oct.', 'Nov.', 'Dec.']"
    return (f"(dayname({d}) || ', ' || list_extract({months}, month({d})) || ' ' || day({d}) || ', ' "
            f"|| year({d}))")


PARSED = "parsed AS (SELECT *, " + ", ".join(_field(n) for n in FIELD_RULES) + " FROM lifespans)"

_CAL = f"""
cal AS (
  SELECT *, v_death_year * 12 + (v_death_month - 1) - (v_age_years * 12 + v_age_months + borrow) AS idx,
         v_death_day - v_age_days + borrow * {_prev('v_death_month', 'v_death_year')} AS bday
  FROM (SELECT *, CASE WHEN v_death_day <= v_age_days THEN 1 ELSE 0 END AS borrow FROM parsed)
),
calp AS (
  SELECT id, {_error('B')} AS error,
         CAST((idx - (((idx % 12) + 12) % 12)) // 12 AS INTEGER) AS y,
         CAST(((idx % 12) + 12) % 12 + 1 AS INTEGER) AS m, CAST(bday AS INTEGER) AS d
  FROM cal
)"""

_THIRTY = f"""
t0 AS (SELECT *, (v_death_year * 10000 + v_death_month * 100 + v_death_day)
                 - (v_age_years * 10000 + v_age_months * 100 + v_age_days) AS n0 FROM parsed),
t1 AS (SELECT *, CASE WHEN (((n0) % 100 + 100) % 100) = 0 OR (((n0) % 100 + 100) % 100) > 30 THEN n0 - 70 ELSE n0 END AS n1 FROM t0),
t2 AS (SELECT *, CASE WHEN (((CAST(floor((n1) / 100.0) AS BIGINT)) % 100 + 100) % 100) = 0 OR (((CAST(floor((n1) / 100.0) AS BIGINT)) % 100 + 100) % 100) > 12 THEN n1 - 8800 ELSE n1 END AS n2
       FROM t1),
thirty AS (SELECT id, {_error('8')} AS error, CAST(floor(n2 / 10000.0) AS INTEGER) AS y,
                  CAST((((CAST(floor((n2) / 100.0) AS BIGINT)) % 100 + 100) % 100) AS INTEGER) AS m, CAST((((n2) % 100 + 100) % 100) AS INTEGER) AS d FROM t2)"""


def _birth_select(src: str) -> str:
    date = _date("y", "m", "d")
    return f"""
SELECT id, error, CASE WHEN error IS NULL THEN y END AS birth_year, CASE WHEN error IS NULL THEN m END AS birth_month,
       CASE WHEN error IS NULL THEN d END AS birth_day, CASE WHEN error IS NULL THEN {date} END AS birth_date,
       CASE WHEN error IS NULL THEN dayname({date}) END AS weekday,
       CASE WHEN error IS NULL THEN {_display(date)} END AS text
FROM {src}"""


_EXACT = f"""
e0 AS (SELECT *, CASE WHEN v_birth_day > v_death_day THEN 1 ELSE 0 END AS borrow FROM parsed),
e1 AS (SELECT *, (v_death_year - v_birth_year) * 12 + (v_death_month - v_birth_month) - borrow AS total FROM e0),
e2 AS (SELECT *, CAST(floor(total / 12) AS INTEGER) AS yy FROM e1),
exact AS (
  SELECT id, {_error('D')} AS error, yy AS years, CAST(total - yy * 12 AS INTEGER) AS months,
         CAST(v_death_day - v_birth_day + borrow * {_prev('v_death_month', 'v_death_year')} AS INTEGER) AS days,
         NOT {_exists('v_birth_year', 'v_birth_month', 'v_birth_day')}
           OR NOT {_exists('v_death_year', 'v_death_month', 'v_death_day')}
           OR coalesce({_date('v_birth_year', 'v_birth_month', 'v_birth_day')}
                       > {_date('v_death_year', 'v_death_month', 'v_death_day')}, FALSE) AS bad_dates
  FROM e2
),
exact_out AS (
  SELECT id, error, CASE WHEN error IS NULL THEN years END AS years,
         CASE WHEN error IS NULL THEN months END AS months, CASE WHEN error IS NULL THEN days END AS days,
         CASE WHEN error IS NULL THEN bad_dates END AS bad_dates,
         CASE WHEN error IS NULL THEN
           years || ' ' || CASE WHEN years = 1 THEN 'year' ELSE 'years' END || ', ' ||
           months || ' ' || CASE WHEN months = 1 THEN 'month' ELSE 'months' END || ', ' ||
           days || ' ' || CASE WHEN days = 1 THEN 'day' ELSE 'days' END END AS text
  FROM exact
)"""

_APPROX = f"""
approx AS (
  SELECT id, {_error('A')} AS error, v_death_year - v_birth_year AS k FROM parsed
),
approx_out AS (
  SELECT id, error, CASE WHEN error IS NULL THEN CAST(k - 1 AS INTEGER) END AS low_years,
         CASE WHEN error IS NULL THEN CAST(k AS INTEGER) END AS high_years,
         CASE WHEN error IS NULL THEN (k - 1) || ' or ' || k || ' years' END AS text
  FROM approx
)"""

LIFESPAN_VALIDATION = f"WITH {PARSED} " + " UNION ALL ".join(
    f"SELECT id, '{m}' AS method, {_error(m)} AS error FROM parsed" for m in METHODS)

BIRTH_FROM_AGE_CALENDAR = f"WITH {PARSED}, {_CAL} {_birth_select('calp')}"
BIRTH_FROM_AGE_THIRTY_DAY = f"WITH {PARSED}, {_THIRTY} {_birth_select('thirty')}"
EXACT_AGES = f"WITH {PARSED}, {_EXACT} SELECT * FROM exact_out"
APPROXIMATE_AGES = f"WITH {PARSED}, {_APPROX} SELECT * FROM approx_out"

_B = _date("v_birth_year", "v_birth_month", "v_birth_day")
_D = _date("v_death_year", "v_death_month", "v_death_day")
LIFESPAN_WEEKDAYS = f"""
WITH {PARSED}
SELECT id, {_B} AS birth_date, dayname({_B}) AS birth_weekday, {_D} AS death_date, dayname({_D}) AS death_weekday
FROM parsed
"""

COMPLETE_LIFESPANS = f"""
WITH {PARSED}, {_CAL}, {_THIRTY}, {_EXACT}, {_APPROX},
b AS ({_birth_select('calp')}), t AS ({_birth_select('thirty')})
SELECT id, 'B' AS method, error, birth_year, birth_month, birth_day, birth_date,
       NULL::INTEGER AS age_years, NULL::INTEGER AS age_months, NULL::INTEGER AS age_days, text FROM b
UNION ALL
SELECT id, '8', error, birth_year, birth_month, birth_day, birth_date, NULL, NULL, NULL, text FROM t
UNION ALL
SELECT id, 'D', error, NULL, NULL, NULL, NULL, years, months, days, text FROM exact_out
UNION ALL
SELECT id, 'A', error, NULL, NULL, NULL, NULL, high_years, NULL, NULL, text FROM approx_out
"""

LIFESPAN_AGE_DISTRIBUTION = f"""
WITH {PARSED}, {_EXACT}
SELECT years, count(*) AS records FROM exact_out WHERE error IS NULL AND NOT bad_dates GROUP BY years
"""

LIFESPAN_AGE_CONSISTENCY = f"""
WITH {PARSED}, {_EXACT}
SELECT p.id, p.v_age_years AS typed_years, p.v_age_months AS typed_months, p.v_age_days AS typed_days,
       e.years, e.months, e.days
FROM parsed p JOIN exact e USING (id)
WHERE e.error IS NULL AND ({_error('B').replace('v_', 'p.v_')}) IS NULL AND NOT e.bad_dates
  AND (p.v_age_years <> e.years OR p.v_age_months <> e.months OR p.v_age_days <> e.days)
"""
