"""Reference SQL (DuckDB) for the course catalogue, corpus and exact similarity queries."""

from __future__ import annotations

from .sqlkit import cat

OPP = """
opp AS (
  SELECT o.*, p.course_code FROM opportunity o LEFT JOIN presentation p USING (presentation_code)
),
tokens AS (
  SELECT person_code, 'A' || CAST(course_code AS VARCHAR) AS course_code FROM opp
  WHERE person_code IS NOT NULL AND course_code IS NOT NULL
)"""

CATALOGUE = f"""
catalogue AS (
  SELECT DISTINCT 'A' || CAST(course_code AS VARCHAR) AS course_code,
         {cat('university_code', "'-'", 'course_abbreviation')} AS course_abbreviation,
         course_name AS course, university_code AS university_abbreviation, university
  FROM opp
  WHERE course_code IS NOT NULL AND university_code IS NOT NULL AND course_abbreviation IS NOT NULL
    AND course_name IS NOT NULL AND university IS NOT NULL
)"""

COURSE_CATALOGUE = f"WITH {OPP}, {CATALOGUE} SELECT * FROM catalogue"

COURSE_SEQUENCES = f"""
WITH {OPP}
SELECT person_code, list_sort(list(course_code)) AS courses FROM tokens GROUP BY person_code
"""

COURSE_TOKEN_COUNTS = f"""
WITH {OPP}
SELECT course_code, count(*) AS occurrences, count(DISTINCT person_code) AS people, count(*) >= 10 AS embedded
FROM tokens GROUP BY course_code
"""

COURSE_CODE_LABELS = f"""
WITH {OPP}, {CATALOGUE},
keys AS (SELECT course_code, min(course_abbreviation) AS course_abbreviation,
                count(DISTINCT course_abbreviation) AS labels FROM catalogue GROUP BY course_code)
SELECT t.course_code, k.course_abbreviation, coalesce(k.labels, 0) AS labels
FROM (SELECT DISTINCT course_code FROM tokens) t LEFT JOIN keys k USING (course_code)
"""

COURSE_CO_ENROLMENT = f"""
WITH {OPP}, held AS (SELECT DISTINCT person_code, course_code FROM tokens)
SELECT a.course_code AS course_a, b.course_code AS course_b, count(*) AS people
FROM held a JOIN held b ON a.person_code = b.person_code AND a.course_code < b.course_code
GROUP BY a.course_code, b.course_code
"""

EMBEDDING_NEIGHBOURS = """
WITH v AS (
  SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
),
n AS (SELECT *, sqrt(list_sum(list_transform(e, lambda x: x * x))) AS norm FROM v),
ok AS (SELECT * FROM n WHERE norm > 0),
pairs AS (
  SELECT a.vec_id AS query_id, b.vec_id AS neighbour_id, b.label,
         list_dot_product(a.e, b.e) / (a.norm * b.norm) AS similarity
  FROM ok a JOIN ok b ON a.vec_id <> b.vec_id AND len(a.e) = len(b.e)
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, neighbour_id) AS INTEGER) AS rank
  FROM pairs
)
SELECT query_id, rank, neighbour_id, similarity, label FROM ranked WHERE rank <= 10
UNION ALL
SELECT vec_id, 0, vec_id, 1.0, label FROM ok
"""

PERSON_COURSE_RECOMMENDATIONS = f"""
WITH {OPP}, {CATALOGUE},
held AS (SELECT DISTINCT person_code, course_code FROM tokens),
people AS (SELECT course_code, count(*) AS n FROM held GROUP BY course_code),
shared AS (
  SELECT a.course_code AS a, b.course_code AS b, count(*) AS n FROM held a JOIN held b USING (person_code)
  WHERE a.course_code <> b.course_code GROUP BY ALL
),
scored AS (
  SELECT h.person_code, s.b AS course_code, round(sum(s.n / sqrt(pa.n * pb.n)), 6) AS score
  FROM held h JOIN shared s ON s.a = h.course_code
  JOIN people pa ON pa.course_code = s.a JOIN people pb ON pb.course_code = s.b
  WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.person_code = h.person_code AND o.course_code = s.b) GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY person_code ORDER BY score DESC, course_code) AS INTEGER) AS rank FROM scored
),
labels AS (SELECT course_code, min(course_abbreviation) AS course_abbreviation FROM catalogue GROUP BY course_code)
SELECT person_code, rank, course_code, course_abbreviation, score
FROM ranked LEFT JOIN labels USING (course_code) WHERE rank <= 10
"""
