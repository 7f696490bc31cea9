"""Reference SQL (DuckDB) for the data-quality and volume checks with exact answers."""

from __future__ import annotations

from .sqlkit import course_key_of

_ACT = ("university, course_id, course_name, course_module_id, module_nr_from_name, module_name, "
        "activity_type, activity_name, user_id, user_role, firstname, lastname, all_posts, nr_of_likes")

ACTIVITIES_DEDUPLICATED = f"SELECT {_ACT}, count(*) AS copies FROM activities GROUP BY ALL"

ENROLMENT_QUARANTINE = """
SELECT * FROM (
  SELECT e.registration_id,
         CASE WHEN NOT EXISTS (SELECT 1 FROM registration r WHERE r.registration_id = e.registration_id)
                THEN 'no_registration'
              WHEN NOT EXISTS (SELECT 1 FROM presentation p WHERE p.presentation_code = e.presentation_code)
                THEN 'no_presentation'
              WHEN e.vle_user_id IS NULL THEN 'no_user'
              WHEN e.vle_course_id IS NULL THEN 'no_course'
              WHEN e.status NOT IN ('Pass', 'Fail', 'Withdrawn', 'Deferred', 'Incomplete') THEN 'bad_status'
              WHEN e.final_mark > 100 THEN 'mark_above_100'
              WHEN e.final_mark < 0 THEN 'negative_mark' END AS reason
  FROM enrolment e
) WHERE reason IS NOT NULL
"""

UNMATCHED_STUDENT_ACTIVITY = """
SELECT a.university, a.course_id, count(*) AS student_rows,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM enrolment e JOIN presentation p ON p.presentation_code = e.presentation_code
         JOIN partner d ON d.vle_credential_id = p.vle_credential_id AND d.university_code = p.university_code
         WHERE e.vle_course_id = a.course_id AND e.vle_user_id = a.user_id AND d.la_university = a.university
       )) AS unmatched_rows
FROM activities a WHERE a.user_role = 'student'
GROUP BY a.university, a.course_id
"""

COURSE_ACTIVITY_VOLUME = f"""
SELECT {course_key_of('course_name')} AS course_abbreviation, count(*) AS activity_rows,
       count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN user_role = 'student' THEN user_id END) AS student_users,
       CAST(coalesce(sum(all_posts), 0) AS BIGINT) AS posts, CAST(coalesce(sum(nr_of_likes), 0) AS BIGINT) AS likes,
       count(*) / (SELECT count(*) FROM activities) AS share
FROM activities GROUP BY 1
"""

# Exact answers behind the approximate queries (used to check their error bounds).
EXACT_ACTIVE_STUDENTS = """
SELECT university, course_id, count(DISTINCT CASE WHEN all_posts > 0 THEN user_id END) AS students
FROM activities WHERE user_role = 'student' GROUP BY university, course_id
"""

STUDENT_FORUM_POSTS = f"""
SELECT {course_key_of('course_name')} AS course_abbreviation, all_posts
FROM activities
WHERE user_role = 'student' AND activity_type IN ('hsuforum', 'forum') AND all_posts IS NOT NULL
"""
