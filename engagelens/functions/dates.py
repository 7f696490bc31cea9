"""Calendar arithmetic as plain column expressions (no UDFs, no shuffles).

Month lengths come from the Gregorian leap-year rule rather than from date functions, so
impossible inputs (31 February, a negative day) can be carried as parts and flagged instead
of raising under ANSI mode. A date is built only after its parts are known to exist, and
only for years 1 to 9999, the range every engine and client library can represent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations as they appear in case-report dates (any case accepted).
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
# Month names as printed in date-of-life display text.
DISPLAY_MONTHS = ["Jan.", "Feb.", "Mar.", "Apr.", "May", "June", "July", "Aug.", "Sep.", "Oct.", "Nov.", "Dec."]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_leap(year: Column) -> Column:
    """Gregorian leap year: divisible by 4, except centuries not divisible by 400."""
    return ((F.pmod(year, F.lit(4)) == 0) & (F.pmod(year, F.lit(100)) != 0)) | (F.pmod(year, F.lit(400)) == 0)


def days_in_month(month: Column, year: Column) -> Column:
    """Length of ``month`` (1-12) in ``year``; NULL for a month outside 1-12."""
    return (
        F.when(month == 2, F.when(is_leap(year), 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .when(month.between(1, 12), 31)
    )


def previous_month_length(month: Column, year: Column) -> Column:
    """Length of the month before ``month`` of ``year`` (December of the year before for January)."""
    return F.when(month == 1, days_in_month(F.lit(12), year - 1)).otherwise(days_in_month(month - 1, year))


def date_exists(year: Column, month: Column, day: Column) -> Column:
    """True when the parts name a real proleptic-Gregorian date in years 1-9999."""
    ok = year.between(1, 9999) & month.between(1, 12) & (day >= 1) & (day <= days_in_month(month, year))
    return F.coalesce(ok, F.lit(False))


def make_date_if_exists(year: Column, month: Column, day: Column) -> Column:
    """The date of the parts, or NULL when it does not exist (never raises)."""
    return F.when(date_exists(year, month, day), F.make_date(year, month, day))


def parse_day_month_year(text: Column | str) -> Column:
    """Parse ``dd-MON-yy`` (two-digit day, English month abbreviation in any case, year 20yy).

    NULL when the text does not have that shape or names no real date.
    """
    t = _c(text)
    pattern = r"^([0-9]{2})-([A-Za-z]{3})-([0-9]{2})\z"
    ok = t.rlike(pattern)
    day = F.when(ok, F.regexp_extract(t, pattern, 1).cast("int"))
    month = F.when(ok, F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                                        F.upper(F.regexp_extract(t, pattern, 2))).cast("int"))
    year = F.when(ok, F.regexp_extract(t, pattern, 3).cast("int") + 2000)
    return make_date_if_exists(year, F.when(month > 0, month), day)


def strict_int(text: Column | str, min_digits: int = 1, max_digits: int | None = None) -> Column:
    """Integer value of text made only of ASCII digits (length limits optional), else NULL.

    Spaces, signs, decimal points and non-ASCII digits all fail. A value too large for an
    INT is NULL as well, which no range check accepts.
    """
    t = _c(text)
    upper = "" if max_digits is None else str(max_digits)
    shape = t.rlike(rf"^[0-9]{{{min_digits},{upper}}}\z")
    return F.when(shape, F.regexp_replace(t, "^0+(?=[0-9])", "").try_cast("int"))


def weekday_name(d: Column) -> Column:
    """English weekday name ('Monday' ... 'Sunday') of a date."""
    return F.date_format(d, "EEEE")


def display_date(d: Column) -> Column:
    """Display text such as 'Saturday, Sep. 27, 1817'; NULL for a NULL date."""
    months = F.array(*[F.lit(m) for m in DISPLAY_MONTHS])
    return F.when(d.isNotNull(), F.format_string(
        "%s, %s %d, %d", weekday_name(d), F.element_at(months, F.month(d)), F.dayofmonth(d), F.year(d)))


def plural(n: Column, word: str) -> Column:
    """'1 year' or 'N years': the plural s unless the number is exactly 1."""
    return F.format_string("%d %s", n, F.when(n == 1, F.lit(word)).otherwise(F.lit(word + "s")))
