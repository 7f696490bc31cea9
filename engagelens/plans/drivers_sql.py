"""Reference SQL (DuckDB) for the course driver analyses.

``spine`` is the table of graded enrolments on completed runs and ``engagement`` the engagement extract.
"""

from __future__ import annotations

from .drivers import DRIVER_NUMERIC, TRENDLINE_DRIVERS, TRIBES
from .sqlkit import course_key_of, intercept, mean_half_up, pearson, r2, slope

DRIVER_FILTER = (
    "activity_type IN ('hsuforum', 'forum') AND user_role IN ('student', 'tutor', 'headtutor') "
    "AND (contains(lower(activity_name), 'discussion forum') OR contains(lower(activity_name), 'class-wide')) "
    "AND NOT contains(lower(activity_name), 'small-group') AND NOT contains(lower(activity_name), 'small group') "
    "AND NOT contains(lower(activity_name), 'graded') "
    "AND NOT contains(lower(activity_name), 'practical exercise') "
    "AND NOT contains(lower(activity_name), 'final assignment')"
)

DRIVER_FORUM_ACTIVITIES = f"SELECT * FROM activities WHERE {DRIVER_FILTER}"

_STAFF = "user_role IN ('tutor', 'headtutor')"
COURSE_FORUM_TOTALS = f"""
SELECT university, {course_key_of('course_name')} AS course_abbreviation,
       CASE WHEN count(*) FILTER (WHERE {_STAFF}) > 0
            THEN count(DISTINCT CASE WHEN {_STAFF} THEN user_id END) END AS number_of_stakeholders,
       CAST(sum(CASE WHEN {_STAFF} THEN all_posts END) AS BIGINT) AS stakeholder_posts,
       CAST(sum(CASE WHEN {_STAFF} THEN nr_of_likes END) AS BIGINT) AS stakeholder_likes,
       CAST(sum(CASE WHEN user_role = 'student' THEN all_posts END) AS BIGINT) AS student_posts,
       CAST(sum(CASE WHEN user_role = 'student' THEN nr_of_likes END) AS BIGINT) AS student_likes
FROM activities WHERE {DRIVER_FILTER}
GROUP BY university, {course_key_of('course_name')}
"""

ACTIVITY_COURSE_KEYS = f"""
SELECT course_name, {course_key_of('course_name')} AS course_abbreviation, count(*) AS activity_rows
FROM activities GROUP BY course_name
"""

_TRIBE_COUNTS = ",\n       ".join(
    f"count(*) FILTER (WHERE customer_tribe = '{t}') AS number_of_{t.lower()}" for t in TRIBES)

COURSE_TRIBE_MIX = f"""
SELECT course_abbreviation, count(DISTINCT vle_user_id) AS number_of_students,
       max(presentation_nr) AS number_of_presentations,
       {_TRIBE_COUNTS}
FROM spine GROUP BY course_abbreviation
"""

COURSE_PRICE_GRADE_AVERAGES = f"""
SELECT course_abbreviation, {mean_half_up('base_price')} AS average_course_price,
       {mean_half_up('final_mark')} AS average_course_grade
FROM spine GROUP BY course_abbreviation
"""

_PROPORTIONS = ",\n       ".join(
    f"CAST(number_of_{t.lower()} AS DOUBLE) / number_of_students * 100 AS proportion_{t.lower()}"
    for t in TRIBES)

FEATURES_CTE = f"""
totals AS ({COURSE_FORUM_TOTALS}),
grouped AS (
  SELECT s.course_abbreviation, s.course_type, s.subject_vertical, t.number_of_stakeholders,
         t.stakeholder_posts, t.stakeholder_likes, t.student_posts, t.student_likes,
         max(s.presentation_nr) AS number_of_presentations,
         count(DISTINCT s.vle_user_id) AS number_of_students,
         {_TRIBE_COUNTS},
         {mean_half_up('s.base_price')} AS average_course_price,
         {mean_half_up('s.final_mark')} AS average_course_grade
  FROM spine s LEFT JOIN totals t
    ON t.university = s.la_university AND t.course_abbreviation = s.course_abbreviation
  GROUP BY ALL
),
features AS (
  SELECT course_abbreviation, course_type, subject_vertical, average_course_price, average_course_grade,
         CAST(stakeholder_posts AS DOUBLE) / number_of_stakeholders AS posts_per_stakeholder,
         CAST(stakeholder_likes AS DOUBLE) / number_of_stakeholders AS likes_per_stakeholder,
         CAST(student_posts AS DOUBLE) / number_of_students AS posts_per_student,
         CAST(student_likes AS DOUBLE) / number_of_students AS likes_per_student,
         {_PROPORTIONS}
  FROM grouped
  WHERE COLUMNS(*) IS NOT NULL
)"""

COURSE_FEATURES = f"WITH {FEATURES_CTE} SELECT * FROM features"

DRIVER_CTE = f"""
{FEATURES_CTE},
measure AS (SELECT course_abbreviation, {r2('number_of_posts', 'final_mark')} AS r_squared
            FROM engagement GROUP BY course_abbreviation),
driver AS (
  SELECT coalesce(m.r_squared, 0) AS performance_measure, coalesce(f.course_type, '0') AS course_type,
         coalesce(f.subject_vertical, '0') AS subject_vertical,
         {', '.join(f'coalesce(f.{c}, 0) AS {c}' for c in DRIVER_NUMERIC if c != 'performance_measure')}
  FROM measure m JOIN features f USING (course_abbreviation)
)"""

DRIVER_TABLE = f"WITH {DRIVER_CTE} SELECT * FROM driver"

DRIVER_R_SQUARED = f"WITH {DRIVER_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS drivers, {r2(c, 'performance_measure')} AS r_squared FROM driver" for c in DRIVER_NUMERIC)

DRIVER_CORRELATION_MATRIX = f"WITH {DRIVER_CTE} " + " UNION ALL ".join(
    f"SELECT '{a}' AS x, '{b}' AS y, {pearson(a, b)} AS r FROM driver"
    for a in DRIVER_NUMERIC for b in DRIVER_NUMERIC)

DRIVER_FEATURE_TRENDLINES = f"WITH {DRIVER_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) AS n, {slope(c, 'performance_measure')} AS slope, "
    f"{intercept(c, 'performance_measure')} AS intercept, {r2(c, 'performance_measure')} AS r_squared FROM driver"
    for c in TRENDLINE_DRIVERS)

STAFF_RESPONSE_RATIO = f"""
WITH totals AS ({COURSE_FORUM_TOTALS})
SELECT university, course_abbreviation, number_of_stakeholders, stakeholder_posts, student_posts,
       CASE WHEN student_posts > 0 THEN CAST(stakeholder_posts AS DOUBLE) / student_posts END
         AS staff_posts_per_student_post
FROM totals
"""
