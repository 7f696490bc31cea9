"""Declared schemas of the course-provider tables and a reader that enforces them.

Every analysis reads its inputs through :func:`read_table`, so column types are
fixed up front (no schema inference on a 100 TB scan) and floating-point NaN,
which some upstream exports use for "missing", becomes SQL NULL on entry.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

SCHEMAS: dict[str, str] = {
    "partner": "vle_credential_id BIGINT, university_code STRING, la_university STRING",
    "presentation": (
        "presentation_code BIGINT, course_code BIGINT, vle_credential_id BIGINT, "
        "university_code STRING, presentation_nr INT, product_life_cycle_status STRING"
    ),
    "enrolment": (
        "registration_id BIGINT, presentation_code BIGINT, vle_course_id BIGINT, "
        "vle_user_id BIGINT, status STRING, final_mark DOUBLE"
    ),
    "registration": (
        "registration_id BIGINT, university STRING, university_code STRING, course_name STRING, "
        "course_abbreviation STRING, presentation_name STRING, presentation_abbreviation STRING, "
        "presentation_start_date DATE, course_type STRING, subject_vertical STRING, "
        "customer_tribe STRING, base_price DECIMAL(12,2)"
    ),
    "activities": (
        "university STRING, course_id BIGINT, course_name STRING, course_module_id BIGINT, "
        "module_nr_from_name INT, module_name STRING, activity_type STRING, activity_name STRING, "
        "user_id BIGINT, user_role STRING, firstname STRING, lastname STRING, all_posts BIGINT, "
        "nr_of_likes BIGINT"
    ),
    "module_grades": "user_id BIGINT, course_id BIGINT, course_module_id BIGINT, module_grade DOUBLE",
    "survey": "university STRING, course_id BIGINT, userid BIGINT, npsscore INT",
    "opportunity": (
        "person_code BIGINT, presentation_code BIGINT, university STRING, university_code STRING, "
        "course_abbreviation STRING, course_name STRING"
    ),
    "daily_counts": (
        "report_id BIGINT, area STRING, date STRING, new_cases BIGINT, new_recoveries BIGINT, "
        "new_deaths BIGINT, reported_at TIMESTAMP"
    ),
    "lifespans": (
        "id BIGINT, birth_year STRING, birth_month STRING, birth_day STRING, death_year STRING, "
        "death_month STRING, death_day STRING, age_years STRING, age_months STRING, age_days STRING"
    ),
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def column_names(name: str) -> list[str]:
    """Column names of a named table, in declared order (no Spark session needed)."""
    return re.findall(r"(?:^|,\s*)(\w+)\s", SCHEMAS[name])


def schema_of(name: str) -> StructType:
    """The declared ``StructType`` of a named table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column, leaving other columns alone."""
    fixes = {
        f.name: F.when(~F.isnan(F.col(f.name)), F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, FloatType))
    }
    return df.withColumns(fixes) if fixes else df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; NaN becomes NULL.

    The schema is handed to the Parquet reader, so only the columns a plan uses
    are decoded (column pruning) and filters reach the row groups.
    """
    df = spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))
    return nan_to_null(df)


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, d).enrolment``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
