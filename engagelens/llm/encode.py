"""SentencePiece encoding and decoding of whole texts.

The distinct words of a batch, marked with the model's space sign, are sorted and encoded in one
depth-first walk over their common prefixes (see :mod:`.pieces`); the texts are then put together
from the words' ids.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .common import table, with_columns_from_text
from .pieces import encoder, units_of

_ENCODED = 1 << 19  # bytes of text encoded at a time; more would only fill the memory that a worker keeps


def encode_texts(
    df: DataFrame, model_path: str, text: str = "text", ids: str = "token_ids", keep: list[str] | None = None
) -> DataFrame:
    """Add the token ids of a text column as the model file's library gives them.

    A null text has null ids and an empty text has none. Repeated texts get equal ids; long
    texts are encoded whole. An existing column named like ``ids`` is replaced.
    """

    def kernel(texts: pa.Array) -> list[pa.Array]:
        values = texts.to_pylist()
        distinct: dict[str, str] = {}  # each word is held once, however often it occurs
        units = [[distinct.setdefault(u, u) for u in units_of(t)] if t else [] for t in values]
        known = encoder(model_path).unit_ids(distinct)
        found = [b"".join(map(known.__getitem__, own)) for own in units]
        return [_lists(found, [v is None for v in values])]

    return with_columns_from_text(df, text, f"`{ids}` ARRAY<INT>", kernel, keep, _ENCODED)


def _lists(values: list[bytes], null: list[bool]) -> pa.Array:
    ends = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) // 4 for v in values], out=ends[1:])
    flat = np.frombuffer(b"".join(values), np.int32)
    offsets = pa.array(ends, pa.int32(), mask=np.array([*null, False])) if any(null) else pa.array(ends)
    return pa.ListArray.from_arrays(offsets, pa.array(flat))


def decode_texts(df: DataFrame, model_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of a column of token ids; null ids have a null text.

    Decoding gives back the encoded text, but for the model's own space sign (U+2581), which
    comes back as a space, as in the model file's library.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType, StructField, StructType

    from .common import without

    source = without(df, [text])
    schema = StructType([*source.schema.fields, StructField(text, StringType())])
    at = source.columns.index(ids)

    def run(batches):
        pieces = encoder(model_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lists = part.column(at).to_pylist()
                texts = pa.array([None if v is None else pieces.decode(v) for v in lists], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=schema.names)

    return source.select(*[F.col(f"`{c}`") for c in source.columns]).mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its token ids, and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_texts(encode_texts(table(spark, sf_dir, "documents"), path, keep=["doc_id"]), path)
