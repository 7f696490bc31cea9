"""Intervals of r², bands of posts, returning students, nowcasts and timing, on made-up tables with known answers."""

from __future__ import annotations

import datetime
import itertools

import numpy as np
import pytest

from engagelens.operators.bands import best_cuts, value_bands
from engagelens.operators.resampling import r_squared_intervals, units_drawn
from engagelens.plans import cases, lifespans, participation
from engagelens.sources.tables import SCHEMAS


def write(spark, folder, **tables) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_intervals_match_redraws_in_numpy(spark):
    dice = np.random.default_rng(3)
    rows = [("even", u, float(x), float(3 * x + dice.normal(0, 9))) for u in range(40) for x in dice.integers(0, 9, 2)]
    rows += [("large", u, float(x := int(dice.integers(0, 9))), float(x + dice.normal(0, 4))) for u in range(2500)]
    rows += [("two", u, float(u), float(u)) for u in range(2)] + [("flat", u, 1.0, float(u)) for u in range(5)] + [("one", 1, 1.0, 2.0)]
    table = spark.createDataFrame(rows, "g STRING, u BIGINT, x DOUBLE, y DOUBLE")
    found = {r.g: (r.low, r.high) for r in r_squared_intervals(table, "g", "u", "x", "y").collect()}
    again = {r.g: (r.low, r.high) for r in r_squared_intervals(table.repartition(7), "g", "u", "x", "y").collect()}
    assert found == again and found["flat"] == found["one"] == (None, None) and found["two"] == (1.0, 1.0)
    for group in ("even", "large"):
        own = np.array([r[1:] for r in rows if r[0] == group])
        by_unit = [own[own[:, 0] == u, 1:] for u in np.unique(own[:, 0])]
        values = []
        for _ in range(3000):
            x, y = np.concatenate([by_unit[k] for k in dice.integers(0, len(by_unit), len(by_unit))]).T
            values.append(np.corrcoef(x, y)[0, 1] ** 2)
        low, high = found[group]
        assert 0.005 <= np.mean(np.array(values) <= low) and np.mean(np.array(values) < low) <= 0.045
        assert 0.005 <= np.mean(np.array(values) >= high) and np.mean(np.array(values) > high) <= 0.045


def test_chunks_agree_on_a_redraw():
    for units in (1, 9, 10, 57):
        drawn = [units_drawn("g", units, chunk, 50, 1, size=10) for chunk in range(-(-units // 10))]
        assert (sum(drawn) == units).all()


def test_bands_equal_trying_every_division():
    dice = np.random.default_rng(5)
    for _ in range(60):
        values = [dice.integers(0, 40, dice.integers(1, 6)).astype(float) for _ in range(dice.integers(1, 9))]
        n, total, squares = (np.array([f(v) for v in values], float) for f in (len, np.sum, lambda v: (v * v).sum()))
        rows = sum(map(len, values))

        def cost(cuts):
            bands = [np.concatenate(values[i:j]) for i, j in zip(cuts, [*cuts[1:], len(values)])]
            return sum(((b - b.mean()) ** 2).sum() for b in bands) if all(len(b) * 5 >= rows for b in bands) else np.inf

        every = [[0, *c] for k in range(4) for c in itertools.combinations(range(1, len(values)), k)]
        least = min(map(cost, every)) + 1e-9 * cost([0])
        assert best_cuts(n, total, squares, 4, least_share=5)[0] == next(c for c in every if cost(c) <= least)


def test_bands_of_a_worked_example(spark):
    rows = [("a", 0, 50.0), ("a", 1, 50.0), ("a", 5, 80.0), ("a", 6, 80.0), ("b", 2, 7.0), ("b", 3, 7.0)]
    found = value_bands(spark.createDataFrame(rows, "g STRING, x BIGINT, y DOUBLE"), "g", "x", "y")
    assert sorted(map(tuple, found.collect())) == [("a", 1, 0, 1, 2, 50.0, 1.0), ("a", 2, 5, 6, 2, 80.0, 1.0), ("b", 1, 2, 3, 2, 7.0, None)]


def test_time_to_next_course(spark, tmp_path):
    first = datetime.date(2021, 1, 1)

    def registration(k, day, tribe):
        return (k, "U", "U", "T", "C", "P", "U-C", first + datetime.timedelta(days=day), "short", "Law", tribe, None)

    # 1 returns after 10 days, 2 after 30, 3 has not returned 20 days before the last start.
    starts = [(1, 0, "Pros"), (1, 10, None), (2, 0, "Pros"), (2, 30, None), (3, 10, "Pros"), (3, 10, "Pros"), (None, 5, "Pros")]
    base = write(spark, tmp_path, registration=[registration(k, day, tribe) for k, (_, day, tribe) in enumerate(starts)],
                 enrolment=[(k, 1, 1, user, "Pass", None) for k, (user, *_) in enumerate(starts)])
    found = participation.time_to_next_course(spark, base).orderBy("days").collect()
    assert [tuple(r)[:5] for r in found] == [("Pros", "Law", 10, 3, 1), ("Pros", "Law", 30, 1, 1)]
    assert [r.share_away for r in found] == pytest.approx([2 / 3, 0])


def test_nowcast(spark, tmp_path):
    def report(k, day, delay, cases):
        arrived = datetime.datetime(2021, 1, 1, 20) + datetime.timedelta(days=day + delay)
        date = (datetime.date(2021, 1, 1) + datetime.timedelta(days=day)).strftime("%d-%b-%y").upper()
        return (k, "north", date, cases, 0, 0, arrived)

    # Of old cases, three quarters arrive on the day and the rest three days later.
    rows = [report(0, 0, 0, 30), report(1, 0, 3, 10), report(2, 99, 0, 6), report(2, 99, 0, 6), report(3, 99, 2, 9), report(4, 100, 1, 5)]
    base = write(spark, tmp_path, daily_counts=rows)
    found = cases.case_nowcast(spark, base, as_of="2021-04-11").orderBy("day").collect()  # day 100
    assert [(r.known_cases, r.share_reported, r.estimated_cases, r.total_known, r.total_estimated, r.final_cases) for r in found] == [
        (40, 1.0, 40.0, 40, 40.0, 40), (6, 0.75, 8.0, 46, 48.0, 15)]
    late = cases.case_nowcast(spark, base, as_of="2022-01-01").orderBy("day").collect()
    curve = cases.case_curves(spark, base).orderBy("day").collect()
    assert [(r.day, r.known_cases, r.total_known) for r in late] == [(r.day, r.new_cases, r.total_cases) for r in curve]


def test_age_rules_and_negative_digits(spark, tmp_path):
    rows = [(1, "1817", "9", "27", "1889", "5", "6", "71", "7", "9"), (2, "2020", "2", "25", "2020", "3", "5", "0", "0", "10"),
            (3, "2020", "2", "24", "2020", "3", "5", "0", "0", "10"), (4, "1900", "1", "1", "2020", "3", "5", "0", "0", "10"),
            (5, "x", "1", "1", "31", "5", "6", "71", "7", "9")]
    base = write(spark, tmp_path, lifespans=rows)
    found = {r.id: r for r in lifespans.inscription_age_rule(spark, base).collect()}
    assert {k: r.rule for k, r in found.items()} == {1: "both", 2: "thirty_day", 3: "calendar", 4: "neither"}
    assert (found[2].calendar_off, found[2].thirty_day_off) == (-1, 0)


def test_posts_timing(spark, tmp_path):
    def activity(user, module, posts):
        return ("U", 7, "U-C-2021-01", module, module, f"Module {module}", "hsuforum", "Discussion forum", user, "student", "a", "b", posts, 0)

    # Each grade follows the posts of the module before it.
    posts = {(u, m): (u * m * m) % 7 for u in (1, 2, 3) for m in range(1, 7)}
    grades = [(u, 7, m, 50.0 + 2 * posts.get((u, m - 1), 0)) for u in (1, 2, 3) for m in range(1, 7)]
    base = write(spark, tmp_path, activities=[activity(u, m, p) for (u, m), p in posts.items()], module_grades=grades)
    found = {r.gap: r for r in participation.module_posts_timing(spark, base).collect()}
    assert sorted(found) == [-2, -1, 0, 1, 2] and [found[g].n for g in range(-2, 3)] == [12, 15, 18, 15, 12]
    assert found[-1].r_squared == max(r.r_squared for r in found.values()) and found[-1].r_squared > 0.9
