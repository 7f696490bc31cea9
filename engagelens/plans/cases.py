"""Case curves: running totals of cases, recoveries and deaths from daily case reports.

Reports arrive per area, late or twice. They are validated first (the text date parsed,
re-delivered copies collapsed by report id, unusable rows set aside with a reason), then
summed per day and accumulated in calendar order.

Scale notes. Collapsing copies shuffles on ``report_id`` (spread evenly). Per-area curves
use a window partitioned by area over one row per area and day, so a task holds at most
one area's calendar. The all-areas curve first aggregates to one row per calendar day; its
running sum then needs one ordered pass over those day rows, which are bounded by the
calendar span rather than by the number of reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_day_month_year
from ..sources.io import written
from ..sources.session import fresh_work_dir
from ..sources.tables import Tables

SETTLED_DAYS = 60  # after so many days, a day's reports count as complete
COUNT_COLUMNS = ["new_cases", "new_recoveries", "new_deaths"]
TOTAL_COLUMNS = ["total_cases", "total_recoveries", "total_deaths"]


def parse_reports(daily: DataFrame) -> DataFrame:
    """One row per report id with its parsed ``day`` and an ``error`` ('bad_date', 'no_area' or NULL)."""
    day = parse_day_month_year("date")
    error = (
        F.when(F.col("day").isNull(), F.lit("bad_date"))
        .when(F.col("area").isNull() | (F.trim(F.col("area")) == ""), F.lit("no_area"))
    )
    return (
        daily.dropDuplicates(["report_id"])
        .withColumn("day", day)
        .withColumn("error", error)
        .select("report_id", "area", "day", *COUNT_COLUMNS, "reported_at", "error")
    )


def usable_reports(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("error").isNull())


def quarantined_reports(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("error").isNotNull())


def daily_sums(reports: DataFrame, keys: list[str]) -> DataFrame:
    """New counts per key and day; a NULL count adds 0."""
    return reports.groupBy(*keys, "day").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in COUNT_COLUMNS])


def running_balance(days: DataFrame, keys: list[str]) -> DataFrame:
    """Running totals in calendar order, then closed (recovered + dead) and active cases."""
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = days.withColumns({t: F.sum(c).over(w) for c, t in zip(COUNT_COLUMNS, TOTAL_COLUMNS)})
    return (
        out.withColumn("total_closed_cases", F.col("total_recoveries") + F.col("total_deaths"))
        .withColumn("active_cases", F.col("total_cases") - F.col("total_closed_cases"))
        .select(*keys, "day", *COUNT_COLUMNS, *TOTAL_COLUMNS, "total_closed_cases", "active_cases")
    )


def area_curves(reports: DataFrame) -> DataFrame:
    return running_balance(daily_sums(reports, ["area"]), ["area"])


# --- queries over (spark, base_dir) ------------------------------------------------------


def case_reports_parsed(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Validated case reports, one per report id; unusable rows carry an error.

    The rows with an error are also written to a quarantine table: ``quarantine_path``, which must not
    exist yet, or else a new folder under the shared work folder.
    """
    parsed = parse_reports(Tables(spark, base_dir).daily_counts)
    written(quarantined_reports(parsed), quarantine_path or fresh_work_dir(spark, "report-quarantine"))
    return parsed


def case_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals over all areas per calendar day."""
    reports = usable_reports(parse_reports(Tables(spark, base_dir).daily_counts))
    return running_balance(daily_sums(reports, []), [])


def area_case_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals per area and day."""
    return area_curves(usable_reports(parse_reports(Tables(spark, base_dir).daily_counts)))


def peak_active_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area, the (earliest) day of the highest active case count."""
    curves = area_case_curves(spark, base_dir)
    best = F.min_by(F.struct("day", "active_cases", "total_cases"),
                    F.struct((-F.col("active_cases")).alias("neg_active"), F.col("day")))
    return curves.groupBy("area").agg(best.alias("p")).select(
        "area", F.col("p.day").alias("peak_day"), F.col("p.active_cases").alias("active_cases"),
        F.col("p.total_cases").alias("total_cases"))


def late_case_reports(spark: SparkSession, base_dir: str, threshold_hours: float = 48.0) -> DataFrame:
    """Per area: reports, reports later than ``threshold_hours`` after their day began, and the worst delay."""
    reports = usable_reports(parse_reports(Tables(spark, base_dir).daily_counts))
    lateness = (F.unix_micros("reported_at") - F.unix_date("day").cast("long") * 86_400_000_000) / 3.6e9
    return reports.withColumn("lateness", lateness).groupBy("area").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("lateness") > threshold_hours).alias("late_reports"),
        F.max("lateness").alias("max_lateness_hours"),
    )


def area_case_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area and calendar day: cases of the last seven days, their growth within a week and doubling time.

    Days without a report count 0 cases. The weekly sum starts on an area's seventh day, growth needs a
    positive sum a week earlier, and a doubling time needs growth above 1; all are NULL before that.
    """
    reports = usable_reports(parse_reports(Tables(spark, base_dir).daily_counts))
    sums = daily_sums(reports, ["area"]).select("area", "day", F.lit(True).alias("reported"), "new_cases")
    spans = sums.groupBy("area").agg(F.min("day").alias("start"), F.max("day").alias("end"))
    calendar = spans.select("area", "start", F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 DAY"))).alias("day"))
    by_day = Window.partitionBy("area").orderBy("day")
    week = F.when(F.datediff("day", "start") >= 6, F.sum("new_cases").over(by_day.rowsBetween(-6, 0)))
    growth = F.when(F.col("earlier") > 0, F.col("cases_7d") / F.col("earlier"))
    return (
        calendar.join(sums, ["area", "day"], "left")
        .withColumns({"reported": F.coalesce("reported", F.lit(False)), "new_cases": F.coalesce("new_cases", F.lit(0))})
        .withColumn("cases_7d", week)
        .withColumn("earlier", F.lag("cases_7d", 7).over(by_day))
        .withColumn("growth", growth)
        .withColumn("doubling_days", F.when(F.col("growth") > 1, 7 * F.log(F.lit(2.0)) / F.log("growth")))
        .select("area", "day", "reported", "new_cases", "cases_7d", "growth", "doubling_days")
    )


def missing_report_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar days inside each area's reporting span with no report for that area."""
    reports = usable_reports(parse_reports(Tables(spark, base_dir).daily_counts)).select("area", "day")
    spans = reports.groupBy("area").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("area", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return calendar.join(reports.distinct(), ["area", "day"], "left_anti")


def case_nowcast(spark: SparkSession, base_dir: str, as_of: str = "2021-06-30") -> DataFrame:
    """The daily cases as they were known at the end of ``as_of``, with an estimate of those still to be reported.

    Days of at least SETTLED_DAYS before tell which share of a day's cases arrives within how many days. A later
    day's known cases are divided by the share that should have arrived by now. ``final_cases`` are those
    that all reports give, for comparison.
    """
    now = F.to_date(F.lit(as_of))
    reports = usable_reports(parse_reports(Tables(spark, base_dir).daily_counts))
    arrived = F.date_from_unix_date(F.floor(F.unix_micros("reported_at") / 86_400_000_000).cast("int"))
    reports = reports.select("day", arrived.alias("arrived"), F.coalesce("new_cases", F.lit(0)).alias("cases")).filter(F.col("day") <= now)
    by_delay = reports.groupBy("day", "arrived").agg(F.sum("cases").alias("cases"), F.count(F.lit(1)).alias("reports"))
    known = F.col("arrived") <= now
    days = by_delay.groupBy("day").agg(
        F.sum(F.when(known, F.col("cases"))).alias("known_cases"), F.sum("cases").alias("final_cases")
    ).filter("known_cases is not null").withColumn("waited", F.datediff(now, "day"))
    settled = by_delay.filter(known & (F.col("day") <= F.date_sub(now, SETTLED_DAYS))).groupBy(
        F.datediff("arrived", "day").alias("waited")).agg(F.sum("cases").alias("settled"))
    # One row per day and per length of delay: bounded by the calendar.
    both = days.unionByName(settled, allowMissingColumns=True)
    within = Window.orderBy("waited").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy()
    share = F.when(F.sum("settled").over(every) > 0, F.coalesce(F.sum("settled").over(within), F.lit(0)) / F.sum("settled").over(every))
    estimated = F.when(F.col("share_reported") > 0, F.col("known_cases") / F.col("share_reported")).otherwise(F.col("known_cases"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        both.withColumn("share_reported", share).filter(F.col("day").isNotNull()).withColumn("estimated_cases", estimated.cast("double"))
        .withColumns({"total_known": F.sum("known_cases").over(so_far), "total_estimated": F.sum("estimated_cases").over(so_far)})
        .select("day", "known_cases", "share_reported", "estimated_cases", "total_known", "total_estimated", "final_cases")
    )
