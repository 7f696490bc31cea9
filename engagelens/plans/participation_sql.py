"""Reference SQL (DuckDB) for forum participation and the yearly course scorecard."""

from __future__ import annotations

from .sqlkit import cat, course_key_of

_AVOIDED = "small-group|small group|graded|practical exercise|final assignment"

FORUM_RULE_AUDIT = f"""
SELECT lower(activity_name) AS forum_name,
       coalesce(regexp_matches(forum_name, 'class-wide|class wide'), false) AS class_wide,
       coalesce(regexp_matches(forum_name, 'discussion forum|class-wide')
                AND NOT regexp_matches(forum_name, '{_AVOIDED}'), false) AS driver,
       driver AND NOT regexp_matches(forum_name, 'orientation') AS module_strict,
       coalesce(regexp_matches(forum_name, 'forum|discussion')
                AND NOT regexp_matches(forum_name, '{_AVOIDED}|orientation'), false) AS module_broad,
       count(*) AS activity_rows, count(DISTINCT user_id) AS students,
       CAST(coalesce(sum(all_posts), 0) AS BIGINT) AS posts
FROM activities WHERE activity_type IN ('hsuforum', 'forum') AND user_role = 'student' GROUP BY 1
"""

MODULE_DROP_OFF = f"""
WITH posting AS (
  SELECT DISTINCT {course_key_of('course_name')} AS course, university, course_id, user_id, module_nr_from_name AS nr
  FROM activities WHERE activity_type IN ('hsuforum', 'forum') AND user_role = 'student' AND all_posts > 0
    AND module_nr_from_name IS NOT NULL
),
places AS (SELECT DISTINCT course, university, course_id, nr FROM posting),
people AS (SELECT DISTINCT course, university, course_id, user_id FROM posting),
standing AS (
  SELECT course, nr, user_id,
    EXISTS (SELECT 1 FROM posting a WHERE (a.course, a.university, a.course_id, a.user_id, a.nr)
            = (p.course, p.university, p.course_id, p.user_id, m.nr)) AS active,
    EXISTS (SELECT 1 FROM posting b WHERE (b.course, b.university, b.course_id, b.user_id)
            = (p.course, p.university, p.course_id, p.user_id) AND b.nr > m.nr) AS later,
    EXISTS (SELECT 1 FROM posting c WHERE (c.course, c.university, c.course_id)
            = (p.course, p.university, p.course_id) AND c.user_id <> p.user_id AND c.nr > m.nr) AS others_later
  FROM places m JOIN people p USING (course, university, course_id)
)
SELECT course AS course_abbreviation, nr AS module_nr, count(*) AS participants,
       count(*) FILTER (active) AS active, count(*) FILTER (active) / count(*) AS share_active,
       count(*) FILTER (active AND NOT later AND others_later) AS dropped,
       count(*) FILTER (active AND NOT later AND others_later) / count(*) FILTER (active) AS drop_rate
FROM standing GROUP BY course, nr
"""

COURSE_SCORECARD = f"""
WITH rows AS (
  SELECT {cat('r.university_code', "'-'", 'r.course_abbreviation')} AS course, year(r.presentation_start_date) AS start_year,
         e.*, r.base_price, pa.la_university
  FROM enrolment e JOIN registration r USING (registration_id) LEFT JOIN presentation p USING (presentation_code)
  LEFT JOIN partner pa ON pa.vle_credential_id = p.vle_credential_id AND pa.university_code = p.university_code
),
courses AS (
  SELECT course, start_year, count(DISTINCT presentation_code) AS runs, count(*) AS enrolments,
         avg(CAST(status = 'Pass' AS INTEGER)) FILTER (status IN ('Pass', 'Fail')) AS pass_rate,
         avg(final_mark) FILTER (status IN ('Pass', 'Fail') AND NOT isnan(final_mark)) AS average_mark,
         CAST(sum(base_price) AS DECIMAL(22, 2)) AS list_revenue
  FROM rows GROUP BY ALL
),
students AS (
  SELECT DISTINCT course, start_year, la_university AS u, vle_course_id AS c, vle_user_id AS s FROM rows
  WHERE la_university IS NOT NULL AND vle_course_id IS NOT NULL AND vle_user_id IS NOT NULL
),
posts AS (
  SELECT course, start_year, sum(all_posts) AS posts FROM students
  JOIN activities a ON a.university = u AND a.course_id = c AND a.user_id = s AND a.user_role = 'student' GROUP BY ALL
),
scores AS (
  SELECT course, start_year, 100 * avg(CASE WHEN npsscore >= 9 THEN 1 WHEN npsscore <= 6 THEN -1 ELSE 0 END) AS nps
  FROM students JOIN survey v ON v.university = u AND v.course_id = c AND v.userid = s
  WHERE npsscore IS NOT NULL GROUP BY ALL
),
sizes AS (SELECT course, start_year, count(*) AS students FROM students GROUP BY ALL)
SELECT course AS course_abbreviation, start_year, runs, enrolments, pass_rate, average_mark, list_revenue,
       CASE WHEN students > 0 THEN coalesce(posts, 0) / students END AS posts_per_student, nps AS net_promoter_score
FROM courses LEFT JOIN sizes USING (course, start_year) LEFT JOIN posts USING (course, start_year)
LEFT JOIN scores USING (course, start_year)
"""
