"""Forum activity rules: which platform activity rows count as forum posts for each analysis.

Each rule is a boolean ``Column`` over the activities schema. Matching ignores case
only (``lower(name)`` against lower-case needles); a NULL activity or module name
makes the predicate NULL, so ``filter`` drops the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import contains_any, contains_none

# Activity types that are discussion forums on the learning platform.
FORUM_TYPES = ["hsuforum", "forum"]
# Staff roles that moderate forums ("stakeholders").
STAFF_ROLES = ["tutor", "headtutor"]
# Activity-name fragments of class-wide forums.
CLASS_WIDE_NAMES = ["class-wide", "class wide"]
# Activity-name fragments of course discussion forums (driver and strict module rules).
DISCUSSION_NAMES = ["discussion forum", "class-wide"]
# Activity-name fragments of any forum (broad module rule).
BROAD_FORUM_NAMES = ["forum", "discussion"]
# Forums left out of driver and module analyses: group work, graded work, exercises, assignments.
EXCLUDED_FORUM_NAMES = ["small-group", "small group", "graded", "practical exercise", "final assignment"]
# Name fragment of orientation modules and forums.
ORIENTATION = "orientation"


# What an activity's name has to hold (any of the first) and to avoid (all of the second) under each rule.
NAME_RULES = {
    "class_wide": (CLASS_WIDE_NAMES, []),
    "driver": (DISCUSSION_NAMES, EXCLUDED_FORUM_NAMES),
    "module_strict": (DISCUSSION_NAMES, [*EXCLUDED_FORUM_NAMES, ORIENTATION]),
    "module_broad": (BROAD_FORUM_NAMES, [*EXCLUDED_FORUM_NAMES, ORIENTATION]),
}


def accepts_name(rule: str, name: str = "activity_name") -> Column:
    """Whether a name alone meets a rule's naming conditions; NULL for a NULL name."""
    wanted, avoided = NAME_RULES[rule]
    accepted = contains_any(name, wanted)
    return accepted & contains_none(name, avoided) if avoided else accepted


def class_wide() -> Column:
    """Student rows of class-wide forums outside orientation modules (any activity type)."""
    return (
        (F.col("user_role") == "student")
        & accepts_name("class_wide")
        & contains_none("module_name", [ORIENTATION])
    )


def _forum_type() -> Column:
    return F.col("activity_type").isin(FORUM_TYPES)


def driver(roles: list[str] | None = None) -> Column:
    """Discussion-forum rows used for course driver features; orientation forums are kept."""
    roles = roles if roles is not None else ["student", *STAFF_ROLES]
    return (
        _forum_type()
        & F.col("user_role").isin(roles)
        & accepts_name("driver")
    )


def module_excluded() -> Column:
    """Student forum rows whose name avoids group, graded, exercise, assignment and orientation forums."""
    return (
        _forum_type()
        & (F.col("user_role") == "student")
        & contains_none("activity_name", [*EXCLUDED_FORUM_NAMES, ORIENTATION])
    )


def module_strict() -> Column:
    """Strict module rule: named as a discussion forum or class-wide forum."""
    return module_excluded() & contains_any("activity_name", DISCUSSION_NAMES)


def module_broad() -> Column:
    """Broad module rule: any name mentioning a forum or a discussion."""
    return module_excluded() & contains_any("activity_name", BROAD_FORUM_NAMES)


RULES = {"strict": module_strict, "broad": module_broad}
