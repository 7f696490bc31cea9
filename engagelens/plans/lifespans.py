"""Date-of-life calculations over a whole table of form records.

Each record holds nine typed fields (birth, death and age at death as year, month, day).
Four methods are offered: birth date from death date and age by calendar months ('B') or by
the thirty-day-month digit rule ('8'), exact age from both dates ('D') and approximate age
from the two years ('A'). Every method first validates the fields it uses and names the
first failing one. All work is row-local column arithmetic: no shuffle, no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import (
    date_exists,
    display_date,
    make_date_if_exists,
    plural,
    previous_month_length,
    strict_int,
    weekday_name,
)
from ..sources.tables import Tables

# Field rules: (minimum digits, maximum digits, lowest value, highest value).
FIELD_RULES = {
    "age_years": (1, None, 0, 150),
    "age_months": (1, None, 0, 12),
    "age_days": (1, None, 0, 31),
    "birth_day": (1, 2, 1, 31),
    "death_day": (1, 2, 1, 31),
    "birth_month": (1, 2, 1, 12),
    "death_month": (1, 2, 1, 12),
    "birth_year": (4, 4, 0, 9999),
    "death_year": (4, 4, 0, 9999),
}
# Fields each method checks, in the order the first failure is reported.
METHOD_FIELDS = {
    "B": ["age_years", "age_months", "age_days", "death_day", "death_year", "death_month"],
    "8": ["age_years", "age_months", "age_days", "death_day", "death_year", "death_month"],
    "D": ["birth_day", "birth_year", "death_day", "death_year", "birth_month", "death_month"],
    "A": ["birth_year", "death_year"],
}
METHODS = ["B", "8", "D", "A"]


def field_value(name: str) -> Column:
    """The field as an integer when it passes its rule, else NULL."""
    lo_d, hi_d, lo, hi = FIELD_RULES[name]
    v = strict_int(name, lo_d, hi_d)
    return F.when(v.between(lo, hi), v)


def parse_fields(records: DataFrame) -> DataFrame:
    """Add ``v_<field>``: each field's integer value when it passes its rule, else NULL.

    Parsing once into columns keeps the method formulas small; they refer to these columns
    instead of repeating the text checks.
    """
    return records.withColumns({f"v_{name}": field_value(name) for name in FIELD_RULES})


def _v(name: str) -> Column:
    return F.col(f"v_{name}")


def validation_error(method: str) -> Column:
    """Name of the first field failing its rule for ``method``, NULL when all pass (needs parsed fields)."""
    out = F.lit(None).cast("string")
    for name in reversed(METHOD_FIELDS[method]):
        out = F.when(_v(name).isNull(), F.lit(name)).otherwise(out)
    return out


def _div(a: Column, b: int) -> Column:
    """Whole-number division that rounds down, for negative numbers too."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def with_birth_outputs(df: DataFrame, p: str) -> DataFrame:
    """From staged parts ``<p>year``, ``<p>month``, ``<p>day``: the date (if it exists), weekday and text."""
    df = df.withColumn(f"{p}date", make_date_if_exists(F.col(f"{p}year"), F.col(f"{p}month"), F.col(f"{p}day")))
    date = F.col(f"{p}date")
    return df.withColumns({f"{p}weekday": weekday_name(date), f"{p}text": display_date(date)})


def with_calendar_birth(df: DataFrame, p: str = "cal_") -> DataFrame:
    """Method 'B': go back the age in calendar months, borrowing a month when days run out.

    Each step is its own column so that the formulas refer to earlier results instead of
    repeating them.
    """
    Y, M, D = _v("death_year"), _v("death_month"), _v("death_day")
    a, m, d = _v("age_years"), _v("age_months"), _v("age_days")
    df = df.withColumn(f"{p}borrow", F.when(D <= d, 1).otherwise(0))
    borrow = F.col(f"{p}borrow")
    df = df.withColumns({
        f"{p}index": Y * 12 + (M - 1) - (a * 12 + m + borrow),
        f"{p}day": (D - d + borrow * previous_month_length(M, Y)).cast("int"),
    })
    index = F.col(f"{p}index")
    df = df.withColumn(f"{p}month", (F.pmod(index, F.lit(12)) + 1).cast("int"))
    df = df.withColumn(f"{p}year", _div(index - (F.col(f"{p}month") - 1), 12).cast("int"))
    return with_birth_outputs(df, p)


def with_thirty_day_birth(df: DataFrame, p: str = "thirty_") -> DataFrame:
    """Method '8': subtract YYYYMMDD digits, then repair day (-70) and month (-8800) overflow."""
    Y, M, D = _v("death_year"), _v("death_month"), _v("death_day")
    a, m, d = _v("age_years"), _v("age_months"), _v("age_days")
    df = df.withColumn(f"{p}n0", (Y * 10000 + M * 100 + D) - (a * 10000 + m * 100 + d))
    n0 = F.col(f"{p}n0")
    df = df.withColumn(f"{p}n1", F.when((F.pmod(n0, F.lit(100)) == 0) | (F.pmod(n0, F.lit(100)) > 30), n0 - 70).otherwise(n0))
    n1 = F.col(f"{p}n1")
    df = df.withColumn(f"{p}mm", F.pmod(_div(n1, 100), F.lit(100)))
    mm = F.col(f"{p}mm")
    df = df.withColumn(f"{p}n2", F.when((mm == 0) | (mm > 12), n1 - 8800).otherwise(n1))
    n2 = F.col(f"{p}n2")
    df = df.withColumns({
        f"{p}year": _div(n2, 10000).cast("int"),
        f"{p}month": F.pmod(_div(n2, 100), F.lit(100)).cast("int"),
        f"{p}day": F.pmod(n2, F.lit(100)).cast("int"),
    })
    return with_birth_outputs(df, p)


def with_exact_age(df: DataFrame, p: str = "exact_") -> DataFrame:
    """Method 'D': whole years, months and days from birth to death (days may be negative)."""
    y1, m1, d1 = _v("birth_year"), _v("birth_month"), _v("birth_day")
    y2, m2, d2 = _v("death_year"), _v("death_month"), _v("death_day")
    df = df.withColumn(f"{p}borrow", F.when(d1 > d2, 1).otherwise(0))
    borrow = F.col(f"{p}borrow")
    df = df.withColumns({
        f"{p}total": (y2 - y1) * 12 + (m2 - m1) - borrow,
        f"{p}days": (d2 - d1 + borrow * previous_month_length(m2, y2)).cast("int"),
        f"{p}birth_ok": date_exists(y1, m1, d1),
        f"{p}death_ok": date_exists(y2, m2, d2),
    })
    total = F.col(f"{p}total")
    df = df.withColumn(f"{p}years", F.floor(total / 12).cast("int"))
    years = F.col(f"{p}years")
    df = df.withColumn(f"{p}months", (total - years * 12).cast("int"))
    birth = F.when(F.col(f"{p}birth_ok"), F.make_date(y1, m1, d1))
    death = F.when(F.col(f"{p}death_ok"), F.make_date(y2, m2, d2))
    months, days = F.col(f"{p}months"), F.col(f"{p}days")
    return df.withColumns({
        f"{p}bad_dates": ~F.col(f"{p}birth_ok") | ~F.col(f"{p}death_ok") | F.coalesce(birth > death, F.lit(False)),
        f"{p}text": F.concat_ws(", ", plural(years, "year"), plural(months, "month"), plural(days, "day")),
    })


def with_approximate_age(df: DataFrame, p: str = "approx_") -> DataFrame:
    """Method 'A': the two possible ages from the birth and death years."""
    df = df.withColumn(f"{p}k", _v("death_year") - _v("birth_year"))
    k = F.col(f"{p}k")
    return df.withColumns({
        f"{p}low_years": (k - 1).cast("int"),
        f"{p}high_years": k.cast("int"),
        f"{p}text": F.format_string("%d or %d years", k - 1, k),
    })


def _gated(error: Column, col: str, alias: str) -> Column:
    return F.when(error.isNull(), F.col(col)).alias(alias)


def birth_dates(records: DataFrame, method: str) -> DataFrame:
    """Birth date from death date and age ('B' or '8') for every record."""
    staged = with_calendar_birth(parse_fields(records), "b_") if method == "B" \
        else with_thirty_day_birth(parse_fields(records), "b_")
    error = validation_error(method)
    staged = staged.withColumn("error", error)
    e = F.col("error")
    return staged.select("id", "error", *[_gated(e, f"b_{c}", f"birth_{c}") for c in ["year", "month", "day", "date"]],
                         _gated(e, "b_weekday", "weekday"), _gated(e, "b_text", "text"))


def exact_ages_of(records: DataFrame) -> DataFrame:
    staged = with_exact_age(parse_fields(records), "x_").withColumn("error", validation_error("D"))
    e = F.col("error")
    return staged.select("id", "error", *[_gated(e, f"x_{c}", c) for c in ["years", "months", "days", "bad_dates", "text"]])


def approximate_ages_of(records: DataFrame) -> DataFrame:
    staged = with_approximate_age(parse_fields(records), "a_").withColumn("error", validation_error("A"))
    e = F.col("error")
    return staged.select("id", "error", *[_gated(e, f"a_{c}", c) for c in ["low_years", "high_years", "text"]])


def all_methods(records: DataFrame) -> DataFrame:
    """Four rows per record, one per method, built in a single pass over the records."""
    staged = with_approximate_age(with_exact_age(with_thirty_day_birth(with_calendar_birth(
        parse_fields(records), "cal_"), "thirty_"), "exact_"), "approx_")
    staged = staged.withColumns({f"err_{m}": validation_error(m) for m in METHODS})
    null_int = F.lit(None).cast("int")
    no_date = F.lit(None).cast("date")
    rows = []
    for method, p in [("B", "cal_"), ("8", "thirty_")]:
        e = F.col(f"err_{method}")
        rows.append(F.struct(
            F.lit(method).alias("method"), e.alias("error"),
            *[_gated(e, f"{p}{c}", f"birth_{c}") for c in ["year", "month", "day", "date"]],
            null_int.alias("age_years"), null_int.alias("age_months"), null_int.alias("age_days"),
            _gated(e, f"{p}text", "text")))
    e = F.col("err_D")
    rows.append(F.struct(
        F.lit("D").alias("method"), e.alias("error"), null_int.alias("birth_year"), null_int.alias("birth_month"),
        null_int.alias("birth_day"), no_date.alias("birth_date"), _gated(e, "exact_years", "age_years"),
        _gated(e, "exact_months", "age_months"), _gated(e, "exact_days", "age_days"), _gated(e, "exact_text", "text")))
    e = F.col("err_A")
    rows.append(F.struct(
        F.lit("A").alias("method"), e.alias("error"), null_int.alias("birth_year"), null_int.alias("birth_month"),
        null_int.alias("birth_day"), no_date.alias("birth_date"), _gated(e, "approx_high_years", "age_years"),
        null_int.alias("age_months"), null_int.alias("age_days"), _gated(e, "approx_text", "text")))
    return staged.select("id", F.inline(F.array(*rows)))


def age_rules(records: DataFrame) -> DataFrame:
    """Per record with usable dates and age: how far each way of counting back misses the typed birth date.

    A stone mason or clerk worked out the age from the two dates; the rule that leads from the age back to the
    birth date is the one that was used. Both do for many dates.
    """
    staged = with_exact_age(with_thirty_day_birth(with_calendar_birth(parse_fields(records), "cal_"), "thirty_"), "exact_")
    usable = staged.filter(validation_error("B").isNull() & validation_error("D").isNull() & ~F.col("exact_bad_dates"))
    birth = make_date_if_exists(_v("birth_year"), _v("birth_month"), _v("birth_day"))
    found = usable.select("id", birth.alias("birth_date"), F.datediff("cal_date", birth).alias("calendar_off"),
                          F.datediff("thirty_date", birth).alias("thirty_day_off"))
    calendar, thirty_day = (F.coalesce(F.col(c) == 0, F.lit(False)) for c in ("calendar_off", "thirty_day_off"))
    rule = F.when(calendar & thirty_day, "both").when(calendar, "calendar").when(thirty_day, "thirty_day").otherwise("neither")
    return found.withColumn("rule", rule)


# --- queries over (spark, base_dir) ------------------------------------------------------


def lifespan_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """First failing field of every record for each method (four rows per record)."""
    records = Tables(spark, base_dir).lifespans
    checks = F.array(*[F.struct(F.lit(m).alias("method"), validation_error(m).alias("error")) for m in METHODS])
    return parse_fields(records).select("id", F.inline(checks))


def birth_from_age_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Birth date by calendar months from death date and age, with weekday and display text."""
    return birth_dates(Tables(spark, base_dir).lifespans, "B")


def birth_from_age_thirty_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Birth date by the thirty-day digit rule, with weekday and display text."""
    return birth_dates(Tables(spark, base_dir).lifespans, "8")


def exact_ages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact age at death in years, months and days, with display text."""
    return exact_ages_of(Tables(spark, base_dir).lifespans)


def approximate_ages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two possible ages at death from birth and death years."""
    return approximate_ages_of(Tables(spark, base_dir).lifespans)


def lifespan_weekdays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday names of each record's birth and death dates (NULL when a date is unusable)."""
    birth = make_date_if_exists(_v("birth_year"), _v("birth_month"), _v("birth_day"))
    death = make_date_if_exists(_v("death_year"), _v("death_month"), _v("death_day"))
    return parse_fields(Tables(spark, base_dir).lifespans).select(
        "id", birth.alias("birth_date"), weekday_name(birth).alias("birth_weekday"),
        death.alias("death_date"), weekday_name(death).alias("death_weekday"))


def complete_lifespans(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four methods over every record in one output."""
    return all_methods(Tables(spark, base_dir).lifespans)


def lifespan_age_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of well-formed records reaching each whole age at death."""
    ages = exact_ages_of(Tables(spark, base_dir).lifespans)
    return (
        ages.filter(F.col("error").isNull() & ~F.col("bad_dates"))
        .groupBy("years").agg(F.count(F.lit(1)).alias("records"))
    )


def lifespan_age_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose typed age differs from the exact age computed from their dates."""
    staged = with_exact_age(parse_fields(Tables(spark, base_dir).lifespans), "x_")
    usable = validation_error("D").isNull() & validation_error("B").isNull() & ~F.col("x_bad_dates")
    differs = ((_v("age_years") != F.col("x_years")) | (_v("age_months") != F.col("x_months"))
               | (_v("age_days") != F.col("x_days")))
    return staged.filter(usable & differs).select(
        "id", _v("age_years").alias("typed_years"), _v("age_months").alias("typed_months"),
        _v("age_days").alias("typed_days"), F.col("x_years").alias("years"), F.col("x_months").alias("months"),
        F.col("x_days").alias("days"))


def inscription_age_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each record's age at death was worked out by calendar months or by thirty-day months."""
    return age_rules(Tables(spark, base_dir).lifespans)
