"""Reference SQL (DuckDB) for the module-grade analyses."""

from __future__ import annotations

from .sqlkit import cat, course_key_of, intercept, mean_half_up, order_r2, r2, rank_over, slope

_EXCLUDED = " ".join(
    f"AND NOT contains(lower(activity_name), '{w}')"
    for w in ["small-group", "small group", "graded", "practical exercise", "final assignment", "orientation"])
MODULE_BASE_FILTER = f"activity_type IN ('hsuforum', 'forum') AND user_role = 'student' {_EXCLUDED}"
STRICT = "(contains(lower(activity_name), 'discussion forum') OR contains(lower(activity_name), 'class-wide'))"
BROAD = "(contains(lower(activity_name), 'forum') OR contains(lower(activity_name), 'discussion'))"

_COLS = ("university, course_id, course_name, course_module_id, module_nr_from_name, module_name, "
         "activity_name, user_id, firstname, lastname, all_posts")
MODULE_FORUM_ACTIVITIES = f"""
SELECT 'strict' AS rule, {_COLS} FROM activities WHERE {MODULE_BASE_FILTER} AND {STRICT}
UNION ALL
SELECT 'broad' AS rule, {_COLS} FROM activities WHERE {MODULE_BASE_FILTER} AND {BROAD}
"""


def _graded(rule: str) -> str:
    return f"""
rows AS (
  SELECT a.*, g.module_grade, {cat('a.firstname', "' '", 'a.lastname')} AS student_name
  FROM activities a JOIN module_grades g
    ON g.user_id = a.user_id AND g.course_id = a.course_id AND g.course_module_id = a.course_module_id
  WHERE {MODULE_BASE_FILTER.replace('activity_', 'a.activity_').replace('user_role', 'a.user_role')}
    AND {rule.replace('activity_name', 'a.activity_name')} AND g.module_grade IS NOT NULL
)"""


MODULE_R_SQUARED = f"""
WITH {_graded(STRICT)},
per_student AS (
  SELECT course_name || ' ' || module_name AS course_module,
         coalesce(sum(all_posts), 0) AS posts,
         CASE WHEN module_grade > 100 THEN 100.0 ELSE module_grade END AS module_grade
  FROM rows
  GROUP BY university, course_name, course_id, course_module_id, module_name, activity_name, user_id,
           user_role, student_name, rows.module_grade
),
g AS (SELECT course_module, {r2('module_grade', 'posts')} AS r_squared
      FROM per_student WHERE course_module IS NOT NULL GROUP BY course_module)
SELECT course_module, r_squared, {rank_over(f'{order_r2()} DESC NULLS LAST, course_module ASC')} AS rank FROM g
"""

PRESENTATION_MODULE_REPORT = f"""
WITH {_graded(BROAD)},
base AS (
  SELECT course_name || ' ' || module_name AS presentation_module,
         CAST(sum(all_posts) AS BIGINT) AS number_of_posts, {mean_half_up('module_grade')} AS average_grade
  FROM rows GROUP BY university, course_name, course_id, course_module_id, module_name
),
per_student AS (
  SELECT course_name || ' ' || module_name AS presentation_module,
         coalesce(sum(all_posts), 0) AS posts,
         CASE WHEN module_grade > 100 THEN 100.0 ELSE module_grade END AS module_grade
  FROM rows
  GROUP BY university, course_name, course_id, course_module_id, module_name, module_nr_from_name,
           user_id, student_name, rows.module_grade
),
scores AS (SELECT presentation_module, {r2('module_grade', 'posts')} AS r_squared
           FROM per_student WHERE presentation_module IS NOT NULL GROUP BY presentation_module)
SELECT b.presentation_module, b.number_of_posts, b.average_grade, s.r_squared
FROM base b JOIN scores s USING (presentation_module)
"""

_KEY = course_key_of("course_name")
COURSE_MODULE_REPORT = f"""
WITH {_graded(BROAD)},
base AS (
  SELECT ({_KEY}) || ' ' || module_name AS course_module,
         CAST(sum(all_posts) AS BIGINT) AS number_of_posts, {mean_half_up('module_grade')} AS average_grade
  FROM rows GROUP BY {_KEY}, module_nr_from_name, module_name
),
per_student AS (
  SELECT ({_KEY}) || ' ' || module_name AS course_module,
         coalesce(sum(all_posts), 0) AS posts,
         CASE WHEN module_grade > 100 THEN 100.0 ELSE module_grade END AS module_grade
  FROM rows
  GROUP BY {_KEY}, module_name, module_nr_from_name, student_name, rows.module_grade
),
scores AS (SELECT course_module, {r2('module_grade', 'posts')} AS r_squared
           FROM per_student WHERE course_module IS NOT NULL GROUP BY course_module)
SELECT b.course_module, b.number_of_posts, b.average_grade, s.r_squared
FROM base b JOIN scores s USING (course_module)
"""

MODULE_GRADE_CONFLICTS = """
SELECT user_id, course_id, course_module_id, count(*) AS grade_rows,
       count(DISTINCT module_grade) AS distinct_grades, min(module_grade) AS min_grade,
       max(module_grade) AS max_grade
FROM module_grades GROUP BY user_id, course_id, course_module_id HAVING count(*) > 1
"""

MODULE_GRADE_TRENDLINES = f"""
WITH {_graded(BROAD)},
per_student AS (
  SELECT ({_KEY}) || ' ' || module_name AS course_module,
         coalesce(sum(all_posts), 0) AS posts,
         CASE WHEN module_grade > 100 THEN 100.0 ELSE module_grade END AS module_grade
  FROM rows
  GROUP BY {_KEY}, module_name, module_nr_from_name, student_name, rows.module_grade
)
SELECT course_module, count(*) AS n, {slope('posts', 'module_grade')} AS slope,
       {intercept('posts', 'module_grade')} AS intercept, {r2('posts', 'module_grade')} AS r_squared
FROM per_student WHERE course_module IS NOT NULL GROUP BY course_module
"""
