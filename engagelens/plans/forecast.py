"""Forecast final marks on running course runs from forum activity and module grades.

A linear model learns from graded enrolments on completed runs. A fifth of them is first kept out to
measure the error; the model that forecasts then learns from all. Marks and statuses of
other runs are never read for learning.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import cap
from ..operators.spread import join_spread
from ..sources.io import written
from ..sources.session import fresh_work_dir
from ..sources.tables import Tables
from .spine import COMPLETED, GRADED_STATUSES, platform_runs

INPUTS = ["grade", "has_grades", "posts", "posts_without_grades", "active_modules"]
FOLDS = 5  # one of them tests the model


def student_inputs(t: Tables) -> DataFrame:
    """Enrolments on completed and running runs with what their students did; nothing done gives zeros."""
    runs = platform_runs(t.presentation.filter(F.col("product_life_cycle_status").isin(COMPLETED, "Running")), t.partner,
                         keep=["product_life_cycle_status"])
    enrolled = t.enrolment.filter(F.col("vle_user_id").isNotNull() & F.col("vle_course_id").isNotNull())
    grades = t.module_grades.groupBy(F.col("user_id").alias("vle_user_id"), F.col("course_id").alias("vle_course_id")).agg(
        F.avg(cap("module_grade")).alias("grade"))
    posts = t.activities.filter(F.col("user_role") == "student").groupBy(
        F.col("university").alias("la_university"), F.col("course_id").alias("vle_course_id"),
        F.col("user_id").alias("vle_user_id")).agg(
        F.log1p(F.greatest(F.sum("all_posts"), F.lit(0)).cast("double")).alias("posts"),
        F.size(F.collect_set("module_nr_from_name")).cast("double").alias("active_modules"))
    joined = (
        join_spread(enrolled, runs, ["presentation_code"], "registration_id")
        .join(grades, ["vle_user_id", "vle_course_id"], "left")
        .join(posts, ["la_university", "vle_course_id", "vle_user_id"], "left")
        .withColumn("has_grades", F.col("grade").isNotNull().cast("double"))
        .na.fill(0.0, ["grade", "posts", "active_modules"])
        .withColumn("posts_without_grades", F.col("posts") * (1 - F.col("has_grades")))
    )
    learnable = (F.col("product_life_cycle_status") == COMPLETED) & F.col("status").isin(GRADED_STATUSES)
    return joined.select("registration_id", F.col("product_life_cycle_status").alias("run_status"),
                         F.when(learnable, cap("final_mark")).alias("mark"), *INPUTS)


def _learn(rows: DataFrame):
    return LinearRegression(featuresCol="inputs", labelCol="mark", predictionCol="forecast", regParam=1e-3).fit(rows)


def _forecasts(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("forecast", F.greatest(F.lit(0.0), F.least(F.lit(100.0), "forecast")))


def held_out_error(learning: DataFrame) -> DataFrame:
    """One row: tested enrolments, the mean squared error of their forecasts, and that of the mean mark.

    Both errors are NULL if there is nothing to learn from or to test on.
    """
    fold = F.pmod(F.xxhash64("registration_id"), F.lit(FOLDS))
    train, test = learning.filter(fold != 0), learning.filter(fold == 0)
    mean = train.agg(F.avg("mark")).first()[0]
    if mean is None:
        return test.agg(F.count(F.lit(1)).alias("tested"), F.lit(None).cast("double").alias("squared_error"),
                        F.lit(None).cast("double").alias("squared_error_of_mean"))
    miss = lambda guess: F.avg(F.pow(F.col("mark") - guess, F.lit(2.0)))
    return _forecasts(_learn(train), test).agg(
        F.count(F.lit(1)).alias("tested"), miss(F.col("forecast")).alias("squared_error"),
        miss(F.lit(mean)).alias("squared_error_of_mean"))


def student_mark_forecast(spark: SparkSession, base_dir: str, error_path: str | None = None) -> DataFrame:
    """Forecast mark (0 to 100) of every enrolment on a running run; NULL only if there is nothing to learn from.

    The error on held-out enrolments is written to ``error_path``, which must not exist yet, or else to a new
    folder ``forecast-error-...`` under the shared work folder.
    """
    inputs = VectorAssembler(inputCols=INPUTS, outputCol="inputs")
    rows = written(student_inputs(Tables(spark, base_dir)), fresh_work_dir(spark, "forecast-inputs"))
    learning = inputs.transform(rows.filter(F.col("mark").isNotNull()))
    written(held_out_error(learning), error_path or fresh_work_dir(spark, "forecast-error"))
    running = inputs.transform(rows.filter(F.col("run_status") == "Running"))
    if learning.isEmpty():
        return running.select("registration_id", F.lit(None).cast("double").alias("predicted_mark"))
    return _forecasts(_learn(learning), running).select("registration_id", F.col("forecast").alias("predicted_mark"))
