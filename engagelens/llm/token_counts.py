"""Token counts of texts and of all their prefixes, exactly as the tokenizer would give them.

The number of tokens of a prefix follows from that of a shorter one (see :mod:`.pieces`), so
one pass gives a table of counts. Whether a text fits a limit, and where it would have to be cut,
are then look-ups; nothing is encoded again.
"""

from __future__ import annotations

import os
from itertools import accumulate
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table, with_columns_from_text
from .pieces import encoder, units_of

TOKEN_LIMIT = 4096


def prefix_token_counts(text: str, model_path: str) -> list[int]:
    """Exact number of tokens of each prefix of a text, from the empty one to the whole text."""
    pieces, counts, base = encoder(model_path), [0], 0
    for k, unit in enumerate(units_of(text)):
        within = pieces.prefix_counts(unit)
        # The model's own first space is no part of the text.
        counts.extend(base + c for c in within[2 if k == 0 else 1:])
        base += within[-1]
    return counts


def count_tokens(
    df: DataFrame, model_path: str, text: str = "text", limit: int = TOKEN_LIMIT, keep: list[str] | None = None
) -> DataFrame:
    """Add ``n_tokens``, and ``fitting_chars``: the length of the longest prefix within ``limit`` tokens.

    The counts are those of the model file's library, without begin or end tokens. A null or
    empty text has no tokens. Repeated rows get equal counts; long texts are counted whole.
    """

    def kernel(texts: pa.Array) -> list[pa.Array]:
        pieces = encoder(model_path)
        values = texts.to_pylist()
        units = [units_of(t) if t else [] for t in values]
        counts = pieces.unit_counts(set().union(*units))
        totals, fitting = [], []
        for value, own in zip(values, units):
            total = sum(map(counts.__getitem__, own))
            totals.append(total)
            fitting.append(len(value or "") if total <= limit else _fitting(own, counts, pieces, limit))
        return [pa.array(totals, pa.int64()), pa.array(fitting, pa.int64())]

    return with_columns_from_text(df, text, "n_tokens BIGINT, fitting_chars BIGINT", kernel, keep)


def _fitting(units: list[str], counts: dict[str, int], pieces, limit: int) -> int:
    """Characters of the longest prefix within the limit, for a text that is over it.

    A unit's prefixes can take more tokens than the whole unit, never fewer than none, so the
    longest fitting prefix ends in the first unit that passes the limit, or just before it.
    """
    before = list(accumulate((counts[u] for u in units), initial=0))
    at = bisect_right(before, limit) - 1
    within = pieces.prefix_counts(units[at])
    inside = max(i for i, c in enumerate(within) if before[at] + c <= limit)
    return max(0, sum(map(len, units[:at])) + inside - 1)  # without the model's own first space


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, tokens and whether it exceeds the context limit."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, sf_dir, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = count_tokens(docs, path, keep=["doc_id", "n_bytes"])
    return counted.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fitting_chars"
    )
