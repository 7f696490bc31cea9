"""Reference SQL (DuckDB) for the engagement analyses.

Forum rows and posts are stated over the stored tables. The correlations and lines are stated over
``engagement``, the table that the engagement extract returns.
"""

from __future__ import annotations

from .sqlkit import cat, intercept, order_r2, r2, rank_over, slope

CLASS_WIDE_FILTER = (
    "user_role = 'student' AND (contains(lower(activity_name), 'class-wide') "
    "OR contains(lower(activity_name), 'class wide')) "
    "AND NOT contains(lower(module_name), 'orientation')"
)

CLASS_WIDE_ACTIVITIES = f"SELECT * FROM activities WHERE {CLASS_WIDE_FILTER}"

STUDENT_CLASS_WIDE_POSTS = f"""
SELECT university, course_id, activity_type, activity_name, user_id, user_role,
       {cat('firstname', "' '", 'lastname')} AS student_name,
       CAST(sum(all_posts) AS BIGINT) AS number_of_posts
FROM activities WHERE {CLASS_WIDE_FILTER}
GROUP BY university, course_id, activity_type, activity_name, user_id, user_role,
         {cat('firstname', "' '", 'lastname')}
"""

def ranked_r_squared_sql(key: str) -> str:
    """r² of posts with mark per ``key`` of the engagement extract, ranked."""
    return f"""
WITH g AS (SELECT {key}, count(*) AS n, {r2('number_of_posts', 'final_mark')} AS r_squared
      FROM engagement GROUP BY {key})
SELECT {key}, n, r_squared, {rank_over(f'{order_r2()} DESC NULLS LAST, {key} ASC')} AS rank FROM g
"""


COURSE_R_SQUARED = ranked_r_squared_sql("course_abbreviation")
SUBJECT_R_SQUARED = ranked_r_squared_sql("subject_vertical")
COURSE_TYPE_R_SQUARED = ranked_r_squared_sql("course_type")
TRIBE_R_SQUARED = ranked_r_squared_sql("customer_tribe")
UNIVERSITY_R_SQUARED = ranked_r_squared_sql("university")

PRESENTATION_R_SQUARED = f"""
SELECT presentation_abbreviation, min(course_abbreviation) AS course_abbreviation, count(*) AS n,
       {r2('number_of_posts', 'final_mark')} AS r_squared
FROM engagement GROUP BY presentation_abbreviation
"""


def _cohort(name: str, cond: str) -> str:
    x = f"CASE WHEN {cond} THEN number_of_posts END"
    y = f"CASE WHEN {cond} THEN final_mark END"
    return f"SELECT '{name}' AS cohort, count(*) FILTER (WHERE {cond}) AS n, {r2(x, y)} AS r_squared FROM engagement"


COHORT_R_SQUARED = " UNION ALL ".join([
    _cohort("all", "TRUE"),
    _cohort("posts_gt_1", "number_of_posts > 1"),
    _cohort("posts_gt_5", "number_of_posts > 5"),
    _cohort("posts_gt_10", "number_of_posts > 10"),
    _cohort("dreamers_realists", "customer_tribe IN ('Dreamers', 'Realists')"),
])

COURSE_POSTS_TRENDLINES = f"""
SELECT course_abbreviation, count(*) AS n, {slope('number_of_posts', 'final_mark')} AS slope,
       {intercept('number_of_posts', 'final_mark')} AS intercept,
       {r2('number_of_posts', 'final_mark')} AS r_squared
FROM engagement GROUP BY course_abbreviation
"""


def _slice(name: str, cond: str) -> str:
    x = f"CASE WHEN {cond} THEN number_of_posts END"
    y = f"CASE WHEN {cond} THEN final_mark END"
    return (f"SELECT '{name}' AS slice, count(*) FILTER (WHERE {cond}) AS n, {slope(x, y)} AS slope, "
            f"{intercept(x, y)} AS intercept, {r2(x, y)} AS r_squared FROM engagement")


SLICE_POSTS_TRENDLINES = " UNION ALL ".join([
    _slice("all", "TRUE"),
    _slice("dreamers_realists", "customer_tribe IN ('Dreamers', 'Realists')"),
    _slice("politics", "contains(subject_vertical, 'Politics')"),
    _slice("finance", "contains(subject_vertical, 'Finance')"),
])

COURSE_TREND_FITTED_MARKS = f"""
WITH lines AS (SELECT course_abbreviation, {slope('number_of_posts', 'final_mark')} AS slope,
                 {intercept('number_of_posts', 'final_mark')} AS intercept
          FROM engagement GROUP BY course_abbreviation)
SELECT e.course_abbreviation, e.vle_user_id, e.activity_name, e.number_of_posts, e.final_mark,
       CASE WHEN l.slope IS NOT NULL THEN l.intercept + l.slope * e.number_of_posts END AS fitted_mark,
       e.final_mark - CASE WHEN l.slope IS NOT NULL THEN l.intercept + l.slope * e.number_of_posts END AS residual
FROM engagement e LEFT JOIN lines l USING (course_abbreviation)
"""

COURSE_RUN_R_SQUARED_SPREAD = f"""
WITH runs AS ({PRESENTATION_R_SQUARED})
SELECT course_abbreviation, count(*) AS runs, count(r_squared) AS runs_with_r_squared,
       min(r_squared) AS min_r_squared, max(r_squared) AS max_r_squared,
       max(r_squared) - min(r_squared) AS spread
FROM runs GROUP BY course_abbreviation
"""

# Quartile of a posts value: the quarter of the course's rows (in posts order) holding its first row.
COURSE_POSTS_MARK_QUARTILES = f"""
WITH per_value AS (
  SELECT course_abbreviation, number_of_posts, count(*) AS n, sum(final_mark) AS s, count(final_mark) AS ny
  FROM engagement GROUP BY course_abbreviation, number_of_posts
),
placed AS (
  SELECT *, CAST(1 + (4 * (sum(n) OVER (PARTITION BY course_abbreviation ORDER BY number_of_posts) - n))
                 // sum(n) OVER (PARTITION BY course_abbreviation) AS INTEGER) AS posts_quartile
  FROM per_value
)
SELECT course_abbreviation, posts_quartile, CAST(sum(n) AS BIGINT) AS n, min(number_of_posts) AS min_posts,
       max(number_of_posts) AS max_posts, sum(s) / sum(ny) AS mean_final_mark
FROM placed GROUP BY course_abbreviation, posts_quartile
"""
