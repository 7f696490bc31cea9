"""Sources and sinks: synthetic comparison sample, CSV writer, table reader."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import numpy as np

from engagelens.sources.io import correlated_normal, write_csv
from engagelens.sources.tables import nan_to_null


def test_correlated_normal_moments(spark):
    pdf = correlated_normal(spark, n=20000, seed=3).toPandas()
    assert len(pdf) == 20000
    assert abs(pdf["x"].mean() - 50) < 0.5 and abs(pdf["y"].mean() - 50) < 0.5
    assert abs(pdf["x"].std() - 50 / 3) < 0.3 and abs(pdf["y"].std() - 50 / 3) < 0.3
    assert abs(np.corrcoef(pdf["x"], pdf["y"])[0, 1] - 0.8) < 0.02
    again = correlated_normal(spark, n=20000, seed=3).toPandas()
    assert np.allclose(pdf.to_numpy(), again.to_numpy())


def test_write_csv_has_header_and_no_index(spark):
    df = spark.createDataFrame([("a", 1.5), ("b", None)], "k string, v double")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "report")
    write_csv(df.coalesce(1), out)
    (part,) = glob.glob(os.path.join(out, "*.csv"))
    with open(part, newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["k", "v"] and rows[1] == ["a", "1.5"] and len(rows) == 3


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 3.0)], "id long, v double")
    got = {r.id: r.v for r in nan_to_null(df).collect()}
    assert got == {1: None, 2: 3.0}
