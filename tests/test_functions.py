"""Hand-worked cases for the column functions and small operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from engagelens.functions import forum
from engagelens.functions.stats import mean_half_up, ols_intercept, ols_slope, pearson_r, r_squared
from engagelens.functions.text import concat_lenient, course_key, course_key_of_presentation, student_name
from engagelens.operators.cleaning import cap, fill_missing
from engagelens.operators.correlation import cohort_r_squared, correlation_long, ranked_r_squared
from engagelens.operators.ranking import rank_rows, top_and_bottom


def _groups(spark):
    rows = [
        ("ordinary", 1.0, 50.0), ("ordinary", 2.0, 70.0), ("ordinary", 3.0, 60.0),
        ("with_null", 1.0, 50.0), ("with_null", 2.0, 70.0), ("with_null", 3.0, 60.0), ("with_null", None, 9.0),
        ("negative", 1.0, 30.0), ("negative", 2.0, 20.0), ("negative", 3.0, 10.0),
        ("constant_mark", 1.0, 5.0), ("constant_mark", 2.0, 5.0), ("constant_mark", 3.0, 5.0),
        ("constant_posts", 5.0, 1.0), ("constant_posts", 5.0, 2.0), ("constant_posts", 5.0, 3.0),
        ("one_row", 1.0, 5.0),
    ]
    return spark.createDataFrame(rows, "g string, x double, y double")


def test_correlation_and_trendline_cases(spark):
    got = {r.g: r for r in _groups(spark).groupBy("g").agg(
        pearson_r("x", "y").alias("r"), r_squared("x", "y").alias("r2"),
        ols_slope("x", "y").alias("slope"), ols_intercept("x", "y").alias("intercept")).collect()}
    assert got["ordinary"].r == pytest.approx(0.5) and got["ordinary"].r2 == pytest.approx(0.25)
    assert got["ordinary"].slope == pytest.approx(5) and got["ordinary"].intercept == pytest.approx(50)
    assert got["with_null"].r2 == pytest.approx(0.25) and got["with_null"].slope == pytest.approx(5)
    assert got["negative"].r == pytest.approx(-1) and got["negative"].r2 == pytest.approx(1)
    assert got["negative"].slope == pytest.approx(-10) and got["negative"].intercept == pytest.approx(40)
    assert got["constant_mark"].r is None and got["constant_mark"].r2 is None
    assert got["constant_mark"].slope == 0 and got["constant_mark"].intercept == 5
    for g in ["constant_posts", "one_row"]:
        assert got[g].r is None and got[g].r2 is None and got[g].slope is None and got[g].intercept is None


def test_constant_column_over_partitions_stays_undefined(spark):
    df = spark.createDataFrame([(float(i), 0.1) for i in range(30)], "x double, y double").repartition(3)
    assert df.agg(r_squared("x", "y")).first()[0] is None


def test_r_squared_is_symmetric_and_order_free(spark):
    df = spark.range(200).select((F.col("id") % 17).cast("double").alias("x"),
                                 ((F.col("id") * 7) % 23).cast("double").alias("y"))
    a = df.agg(r_squared("x", "y")).first()[0]
    b = df.agg(r_squared("y", "x")).first()[0]
    c = df.repartition(7).agg(r_squared("x", "y")).first()[0]
    assert 0 <= a <= 1 and a == pytest.approx(b) and a == pytest.approx(c)


def test_cleaning_and_keys(spark):
    df = spark.createDataFrame([(None,), (-3.0,), (100.0,), (104.0,)], "m double")
    assert [r.m for r in fill_missing(df).select(cap("m").alias("m")).collect()] == [0.0, -3.0, 100.0, 100.0]
    assert spark.createDataFrame([(None,)], "m double").select(cap("m")).first()[0] is None
    keys = spark.createDataFrame([("U1", "C6"), ("U1", None), (None, None)], "u string, c string")
    assert [r[0] for r in keys.select(course_key("u", "c")).collect()] == ["U1-C6", "U1-", "-"]
    pres = spark.createDataFrame([("U1-C6-2019-02",), ("U1",), (None,), ("",)], "p string")
    assert [r[0] for r in pres.select(course_key_of_presentation("p")).collect()] == ["U1-C6", "U1-", "-", "-"]
    names = spark.createDataFrame([("Ana", None), ("Bo ", "Li")], "firstname string, lastname string")
    assert [r[0] for r in names.select(student_name()).collect()] == ["Ana ", "Bo  Li"]
    assert spark.range(1).select(concat_lenient(F.lit("a"), F.lit("-"), F.lit(None))).first()[0] == "a-"


def test_fill_missing_keeps_dates(spark):
    df = spark.createDataFrame([(None, None, None)], "n bigint, s string, d date")
    r = fill_missing(df).first()
    assert (r.n, r.s, r.d) == (0, "0", None)


FORUM_CASES = [
    # activity_name, type, module, class_wide, driver, strict, broad
    ("Class-Wide discussion forum", "forum", "Module 2", True, True, True, True),
    ("Class-Wide discussion forum", "quiz", "Module 2", True, False, False, False),
    ("Class-Wide discussion forum", "forum", "Orientation module", False, True, True, True),
    ("Class wide chat", "forum", "Module 2", True, False, False, False),
    ("Class-wide debate", "forum", "Module 2", True, True, True, False),
    ("Help forum", "forum", "Module 2", False, False, False, True),
    ("Orientation discussion forum", "forum", "Module 2", False, True, False, False),
    ("Ungraded discussion forum", "forum", "Module 2", False, False, False, False),
    (None, "forum", "Module 2", False, False, False, False),
    ("Class–wide discussion forum", "forum", "Module 2", False, True, True, True),
]


def test_forum_rules(spark):
    rows = [(name, t, mod, "student") for name, t, mod, *_ in FORUM_CASES]
    df = spark.createDataFrame(rows, "activity_name string, activity_type string, module_name string, user_role string")
    got = df.select(*[F.coalesce(c, F.lit(False)).alias(n) for n, c in [
        ("cw", forum.class_wide()), ("dr", forum.driver()), ("st", forum.module_strict()),
        ("br", forum.module_broad())]]).collect()
    for case, r in zip(FORUM_CASES, got):
        assert (r.cw, r.dr, r.st, r.br) == case[3:], case


def test_rank_rows_is_a_total_order_over_partitions(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("v"), F.col("id").alias("k")).repartition(5)
    ranked = rank_rows(df, [F.col("v").desc(), F.col("k")])
    rows = ranked.orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 1001))
    assert [(r.v, r.k) for r in rows] == sorted(((r.v, r.k) for r in rows), key=lambda t: (-t[0], t[1]))


def test_ranked_r_squared_puts_undefined_last_and_breaks_ties_by_key(spark):
    ranked = {r.g: r["rank"] for r in ranked_r_squared(_groups(spark), "g", "x", "y").collect()}
    assert ranked["negative"] == 1
    assert ranked["ordinary"] == 2 and ranked["with_null"] == 3
    assert sorted(ranked.values()) == list(range(1, 7))
    assert ranked["constant_mark"] == 4 and ranked["constant_posts"] == 5 and ranked["one_row"] == 6


def test_top_and_bottom_overlap_when_few(spark):
    ranked = ranked_r_squared(_groups(spark), "g", "x", "y")
    out = top_and_bottom(ranked, 20).collect()
    assert len(out) == 12 and {r.end for r in out} == {"top", "bottom"}


def test_cohorts_keep_empty_cohort(spark):
    out = {r.cohort: r for r in cohort_r_squared(_groups(spark), {
        "all": F.lit(True), "none": F.col("x") > 1000}, "x", "y").collect()}
    assert out["all"].n == 17 and out["none"].n == 0 and out["none"].r_squared is None


def test_correlation_long_is_symmetric(spark):
    df = spark.range(50).select((F.col("id") % 7).cast("double").alias("a"),
                                (F.col("id") % 5).cast("double").alias("b"), F.lit(1.0).alias("c"))
    m = {(r.x, r.y): r.r for r in correlation_long(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9 and m[("a", "a")] == pytest.approx(1.0) and m[("a", "c")] is None
    assert m[("a", "b")] == pytest.approx(m[("b", "a")])


def test_mean_half_up_is_exact(spark):
    df = spark.createDataFrame([(1.0,), (1.01,)], "v double")
    assert df.agg(mean_half_up("v")).first()[0] == 1.01
    neg = spark.createDataFrame([(-1.0,), (-1.01,)], "v double")
    assert neg.agg(mean_half_up("v")).first()[0] == -1.01
    assert spark.createDataFrame([(None,)], "v double").agg(mean_half_up("v")).first()[0] is None


def test_equal_r_squared_values_tie_and_rank_by_key(spark):
    # Made-up groups that all lie exactly on a line, so every r² is 1 up to rounding noise.
    rows = []
    for g, (a, b) in zip("edcba", [(0.1, 0.3), (0.7, 1.9), (3.3, -0.2), (0.01, 5.5), (1.1, 0.0)]):
        rows += [(g, float(x), a * x + b) for x in (0.3, 1.7, 2.9, 4.1, 5.3, 6.7, 7.1, 9.9, 11.3, 13.7)]
    df = spark.createDataFrame(rows, "g string, x double, y double").repartition(7)
    got = ranked_r_squared(df, "g", "x", "y").orderBy("rank").collect()
    assert [r["g"] for r in got] == ["a", "b", "c", "d", "e"]
    assert all(abs(r["r_squared"] - 1.0) < 1e-12 for r in got)


def test_text_ending_in_a_line_break_is_rejected(spark):
    from engagelens.functions.dates import parse_day_month_year, strict_int

    df = spark.createDataFrame([("12", "05-MAR-20"), ("12\n", "05-MAR-20\n")], "n STRING, d STRING")
    rows = df.select(strict_int("n").alias("n"), parse_day_month_year("d").alias("d")).collect()
    assert rows[0].n == 12 and rows[0].d is not None
    assert rows[1].n is None and rows[1].d is None
