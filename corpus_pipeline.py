"""Clean a text corpus for model training, one stage after the other.

Every stage takes the documents that its predecessor kept and returns those it keeps, with the same
columns; the last one returns their tokens and the text decoded from them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm import decontaminate, encode, language_id, line_dedup, near_duplicates
from engagelens.llm.common import saved, set_aside, table

SURE = 0.5  # share of a document's letters that its language must have


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model knows; those without letters or a main language go."""
    model = language_id.train(docs.filter(~language_id.held_out()))
    renamed, own_columns = set_aside(docs, ["text"])
    found = language_id.identify(renamed, model)
    return found.filter((F.col("lang_pred") != "und") & (F.col("score") >= SURE)).select(*own_columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of three lines that stand in earlier ones; emptied documents go."""
    renamed, own_columns = set_aside(docs, ["doc_id", "text"])
    left = line_dedup.remove_repeated_lines(renamed)
    kept = left.filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines"))).select(*own_columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    return decontaminate.without_benchmark_passages(docs, table(spark, sf_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's id, language, source and token ids, and the text that the ids decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # Written in between: a task that encodes and decodes at once keeps two Python processes, each with its own model and words.
    encoded = saved(encode.encode_texts(docs, model, keep=["doc_id", "lang", "source"]), "corpus-tokens")
    return encode.decode_texts(encoded, model)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared work folder first."""
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, sf_dir), f"corpus-stage-{number}")
    return docs
