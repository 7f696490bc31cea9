"""Reference SQL (DuckDB) for the satisfaction-score analyses.

``survey_marks`` is the table of marks matched to survey scores.
"""

from __future__ import annotations

from .sqlkit import intercept, order_r2, r2, rank_over, slope

NPS_RANKED_CTE = f"""
g AS (SELECT course_abbreviation, count(*) AS n, {r2('npsscore', 'final_mark')} AS r_squared
      FROM survey_marks GROUP BY course_abbreviation),
ranked AS (SELECT course_abbreviation, n, r_squared,
                  {rank_over(f'{order_r2()} DESC NULLS LAST, course_abbreviation ASC')} AS rank FROM g)"""

NPS_COURSE_R_SQUARED = f"WITH {NPS_RANKED_CTE} SELECT * FROM ranked"

NPS_TOP_BOTTOM_COURSES = f"""
WITH {NPS_RANKED_CTE}
SELECT 'top' AS "end", course_abbreviation, r_squared, rank FROM ranked WHERE rank <= 20
UNION ALL
SELECT 'bottom' AS "end", course_abbreviation, r_squared, rank FROM ranked
WHERE rank > (SELECT count(*) FROM ranked) - 20
"""

NPS_MARK_TRENDLINE = f"""
SELECT count(*) AS n, {slope('npsscore', 'final_mark')} AS slope,
       {intercept('npsscore', 'final_mark')} AS intercept, {r2('npsscore', 'final_mark')} AS r_squared
FROM survey_marks
"""

COURSE_NPS_SUMMARY = """
SELECT university, course_id, count(*) AS responses, count(DISTINCT userid) AS respondents,
       avg(npsscore) AS mean_score, min(npsscore) AS min_score, max(npsscore) AS max_score
FROM survey WHERE npsscore IS NOT NULL GROUP BY university, course_id
"""
