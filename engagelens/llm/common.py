"""Shared steps: reading tables, adding computed columns in Arrow batches, cutting lineage."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.session import fresh_work_dir

SLICE_BYTES = 2 << 20  # text handled at a time inside a task; bounds its working memory


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One of the text tables (``documents``, ``pages``, ...) with the schema its files carry."""
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back: later steps start from the files."""
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names) -> DataFrame:
    """The frame without columns whose names clash (in any case) with the given ones."""
    taken = {n.lower() for n in names}
    return df.select(*[column(c) for c in df.columns if c.lower() not in taken])


def set_aside(df: DataFrame, used: list[str]) -> tuple[DataFrame, list[Column]]:
    """The frame with all columns but the used ones under names that clash with nothing, and how to select all back."""
    held = {c: c if c in used else f"set_aside_{k}" for k, c in enumerate(df.columns)}
    return df.select(*[column(c).alias(new) for c, new in held.items()]), [column(new).alias(c) for c, new in held.items()]


def column(name: str) -> Column:
    """A column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def remainder(key: str, divisor: int) -> Column:
    """crc32 of a key's text modulo a divisor: a stable way to hold rows out."""
    return F.crc32(column(key).cast("string").cast("binary")) % divisor


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the n + 1 offsets of its texts; a null text is empty."""
    if pa.types.is_large_string(texts.type):
        kind = np.int64
    else:
        texts, kind = texts.cast(pa.string()), np.int32
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, text_at: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with up to ``most`` bytes of text each (or one longer text)."""
    _, ends = utf8(batch.column(text_at))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def with_columns_from_text(
    df: DataFrame,
    text: str,
    added: str,
    kernel: Callable[[pa.Array], list[pa.Array]],
    keep: list[str] | None = None,
    most: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns computed from a text column, slice by slice, without moving any row.

    ``added`` declares the new columns and ``kernel`` computes them for an array of texts.
    ``keep`` names the input columns to return (default: all). An input column whose name
    clashes with a new one is replaced.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    lead = 0 if text in kept else 1  # a text that is returned anyway is sent only once
    at = 0 if lead else kept.index(text)
    source = df.select(*[column(text).alias("_text")] * lead, *[column(c) for c in kept])
    schema = StructType(source.schema.fields[lead:] + new.fields)
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at, most):
                columns = [*part.columns[lead:], *kernel(part.column(at))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return source.mapInArrow(run, schema)
