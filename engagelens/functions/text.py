"""Text expressions: lenient concatenation, course keys, tokens and forum-name rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_lenient(*parts: Column | str) -> Column:
    """Concatenate, reading a NULL part as empty text.

    ``concat`` would return NULL for any NULL part and ``concat_ws`` would also drop
    the separator, so ``('U1', '-', NULL)`` must give ``'U1-'``: every part is
    coalesced to '' and the separators are passed as ordinary parts.
    """
    return F.concat(*[F.coalesce(_col(p), F.lit("")) for p in parts])


def course_key(university_code: Column | str, course_abbreviation: Column | str) -> Column:
    """``UNI-COURSE`` key from a university code and a course abbreviation (NULL part empty)."""
    return concat_lenient(university_code, F.lit("-"), course_abbreviation)


def course_key_of_presentation(presentation: Column | str) -> Column:
    """First two '-'-separated fields of a presentation abbreviation: ``U1-C6-2019-02`` → ``U1-C6``.

    A missing field is empty, so ``U1`` gives ``U1-`` and NULL gives ``-``.
    """
    p = _col(presentation)
    return concat_lenient(F.split_part(p, F.lit("-"), F.lit(1)), F.lit("-"),
                          F.split_part(p, F.lit("-"), F.lit(2)))


def student_name(firstname: Column | str = "firstname", lastname: Column | str = "lastname") -> Column:
    """``firstname + ' ' + lastname`` with a NULL part read as empty (so ``'Ana '``)."""
    return concat_lenient(firstname, F.lit(" "), lastname)


def course_token(code: Column | str, prefix: str = "A") -> Column:
    """Course code as a prefixed token, ``101`` → ``A101``; NULL stays NULL."""
    return F.concat(F.lit(prefix), _col(code).cast("bigint").cast("string"))


def contains_any(text: Column | str, needles: Iterable[str]) -> Column:
    """Case-insensitive test that ``text`` contains one of ``needles``; NULL text gives NULL."""
    low = F.lower(_col(text))
    out = None
    for n in needles:
        cond = low.contains(n.lower())
        out = cond if out is None else (out | cond)
    return out


def contains_none(text: Column | str, needles: Iterable[str]) -> Column:
    """Case-insensitive test that ``text`` contains none of ``needles``; NULL text gives NULL."""
    return ~contains_any(text, needles)


def strip_whitespace(s: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (``trim`` removes spaces only)."""
    return F.regexp_replace(_col(s), r"^\s+|\s+$", "")


def label(prefix: Column | str, name: Column | str) -> Column:
    """``prefix + ' ' + name``; NULL when either part is NULL, so unlabelled rows can be left out."""
    return F.concat(_col(prefix), F.lit(" "), _col(name))
