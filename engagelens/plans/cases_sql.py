"""Reference SQL (DuckDB) for the case-curve analyses."""

from __future__ import annotations

_MONTHS = "['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC']"
_DIM = ("CASE WHEN m = 2 THEN CASE WHEN (y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0 THEN 29 ELSE 28 END "
        "WHEN m IN (4, 6, 9, 11) THEN 30 WHEN m BETWEEN 1 AND 12 THEN 31 END")

PARSED_CTE = f"""
once AS (SELECT DISTINCT ON (report_id) * FROM daily_counts),
parts AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}}') THEN
              CAST(substr(date, 1, 2) AS INTEGER) END AS d,
            CASE WHEN regexp_full_match(date, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}}') THEN
              list_position({_MONTHS}, upper(substr(date, 4, 3))) END AS m,
            CASE WHEN regexp_full_match(date, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}}') THEN
              2000 + CAST(substr(date, 8, 2) AS INTEGER) END AS y
  FROM once
),
parsed AS (
  SELECT report_id, area,
         CASE WHEN m BETWEEN 1 AND 12 AND d >= 1 AND d <= {_DIM} THEN make_date(y, m, d) END AS day,
         new_cases, new_recoveries, new_deaths, reported_at
  FROM parts
),
checked AS (
  SELECT *, CASE WHEN day IS NULL THEN 'bad_date' WHEN area IS NULL OR trim(area) = '' THEN 'no_area' END AS error
  FROM parsed
),
usable AS (SELECT * FROM checked WHERE error IS NULL)"""

CASE_REPORTS_PARSED = f"WITH {PARSED_CTE} SELECT * FROM checked"


def _curves(keys: str) -> str:
    by = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys} " if keys else ""
    w = f"OVER ({part}ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return f"""
days AS (
  SELECT {by}day, CAST(sum(coalesce(new_cases, 0)) AS BIGINT) AS new_cases,
         CAST(sum(coalesce(new_recoveries, 0)) AS BIGINT) AS new_recoveries,
         CAST(sum(coalesce(new_deaths, 0)) AS BIGINT) AS new_deaths
  FROM usable GROUP BY {by}day
),
totals AS (
  SELECT *, CAST(sum(new_cases) {w} AS BIGINT) AS total_cases,
         CAST(sum(new_recoveries) {w} AS BIGINT) AS total_recoveries,
         CAST(sum(new_deaths) {w} AS BIGINT) AS total_deaths
  FROM days
),
curves AS (
  SELECT *, total_recoveries + total_deaths AS total_closed_cases,
         total_cases - (total_recoveries + total_deaths) AS active_cases
  FROM totals
)"""


CASE_CURVES = f"WITH {PARSED_CTE}, {_curves('')} SELECT * FROM curves"
AREA_CASE_CURVES = f"WITH {PARSED_CTE}, {_curves('area')} SELECT * FROM curves"

PEAK_ACTIVE_CASES = f"""
WITH {PARSED_CTE}, {_curves('area')},
ranked AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY active_cases DESC, day) AS r FROM curves)
SELECT area, day AS peak_day, active_cases, total_cases FROM ranked WHERE r = 1
"""

LATE_CASE_REPORTS = f"""
WITH {PARSED_CTE},
late AS (SELECT area, (epoch_us(reported_at) - epoch_us(CAST(day AS TIMESTAMP))) / 3.6e9 AS lateness FROM usable)
SELECT area, count(*) AS reports, count(*) FILTER (WHERE lateness > 48) AS late_reports,
       max(lateness) AS max_lateness_hours
FROM late GROUP BY area
"""

MISSING_REPORT_DAYS = f"""
WITH {PARSED_CTE},
spans AS (SELECT area, min(day) AS first, max(day) AS last FROM usable GROUP BY area),
cal AS (SELECT area, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT area, day FROM cal
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.area = cal.area AND u.day = cal.day)
"""

AREA_CASE_TREND = f"""
WITH {PARSED_CTE},
sums AS (SELECT area, day, CAST(sum(coalesce(new_cases, 0)) AS BIGINT) AS new_cases FROM usable GROUP BY area, day),
calendar AS (
  SELECT area, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM sums GROUP BY area
),
weeks AS (
  SELECT c.area, c.day, (SELECT CAST(sum(s.new_cases) AS BIGINT) FROM sums s
                         WHERE s.area = c.area AND s.day BETWEEN c.day - 6 AND c.day) AS total
  FROM calendar c WHERE EXISTS (SELECT 1 FROM calendar e WHERE e.area = c.area AND e.day = c.day - 6)
),
growing AS (
  SELECT c.area, c.day, s.day IS NOT NULL AS reported, coalesce(s.new_cases, 0) AS new_cases,
         CASE WHEN w.day IS NOT NULL THEN coalesce(w.total, 0) END AS cases_7d,
         CASE WHEN e.total > 0 THEN coalesce(w.total, 0) / e.total END AS growth
  FROM calendar c LEFT JOIN sums s ON s.area = c.area AND s.day = c.day
  LEFT JOIN weeks w ON w.area = c.area AND w.day = c.day LEFT JOIN weeks e ON e.area = c.area AND e.day = c.day - 7
)
SELECT *, CASE WHEN growth > 1 THEN 7 * ln(2) / ln(growth) END AS doubling_days FROM growing
"""
