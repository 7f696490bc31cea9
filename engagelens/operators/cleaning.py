"""Cleaning steps shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def fill_missing(df: DataFrame, number=0, text: str = "0") -> DataFrame:
    """NULL numbers become ``number`` and NULL strings ``text``; dates and other types stay NULL."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    out = df.na.fill(number, subset=numeric) if numeric else df
    return out.na.fill(text, subset=strings) if strings else out


def cap(c: Column | str, upper: float = 100.0) -> Column:
    """Cap from above only; NULL stays NULL (``least`` would not keep NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c > upper, F.lit(upper).cast("double")).otherwise(c)
