"""The enrolment spine: enrolments with their registration, course run and platform university.

Join strategy. ``partner`` is a fixed list of platform credentials (it does not grow with
the data), so it is broadcast explicitly. ``presentation`` (course runs) is filtered to
completed runs and joined to ``partner`` first; whether that small side is broadcast is
left to Spark, which checks its size against ``spark.sql.autoBroadcastJoinThreshold`` and
re-plans at run time with AQE, falling back to a sort-merge join when it is too large.
``registration`` is as large as ``enrolment`` and joins on its unique key with a
sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import course_key
from ..operators.spread import join_spread
from ..sources.tables import Tables

GRADED_STATUSES = ["Pass", "Fail"]  # enrolment statuses that carry a final mark
COMPLETED = "Completed"  # course-run life-cycle status of finished runs


def platform_runs(presentation: DataFrame, partner: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Course runs with their platform university name (NULL when the partner is unknown)."""
    partner = partner.select("vle_credential_id", "university_code", "la_university")
    return (
        presentation.join(partner, ["vle_credential_id", "university_code"], "left")
        .select("presentation_code", "presentation_nr", "la_university", *keep)
    )


def completed_runs(t: Tables) -> DataFrame:
    """Completed course runs with their platform university name."""
    return platform_runs(t.presentation.filter(F.col("product_life_cycle_status") == COMPLETED), t.partner)


def spine(t: Tables, graded: bool = True) -> DataFrame:
    """Enrolments on completed runs with a platform user and course id.

    ``graded`` keeps only 'Pass' and 'Fail'. Registration columns are NULL for an
    enrolment without registration; ``course_abbreviation`` is the ``UNI-COURSE`` key.
    """
    enrol = t.enrolment.filter(F.col("vle_user_id").isNotNull() & F.col("vle_course_id").isNotNull())
    if graded:
        enrol = enrol.filter(F.col("status").isin(GRADED_STATUSES))
    reg = t.registration.withColumnRenamed("course_abbreviation", "course_abbr_raw")
    return (
        join_spread(enrol, completed_runs(t), ["presentation_code"], "registration_id")
        .join(reg, "registration_id", "left")
        .withColumn("course_abbreviation", course_key("university_code", "course_abbr_raw"))
    )
