"""Turn a table of documents into tokens for training, in five stages.

Each stage takes what the one before it kept, which is written as Parquet and
read again in between. All stages but the last return the columns of the
documents table.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import benchmark, bpe, language, near_copies, personal_data
from cinelytics.llm.tables import stored, table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def apart_from_other_columns(stage: Stage) -> Stage:
    """Give further columns of the documents plain names while a stage runs, so that none clashes with its own."""
    @wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = {c: f"other_column_{i}" for i, c in enumerate(docs.columns) if c not in COLUMNS}
        result = stage(spark, docs.withColumnsRenamed(names), sf_dir)
        return result.withColumnsRenamed({new: old for old, new in names.items()})

    return renamed


@apart_from_other_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without words or in none of the labelled languages; missing language labels are filled in."""
    texts, labels = language.training_sample(docs, "text", "lang", per_language=150)
    kept = language.label_learned(docs, language.train(texts, labels), language.learn_letters(texts, labels))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


@apart_from_other_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose runs of five words overlap by 80% or more."""
    kept = near_copies.near_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


@apart_from_other_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a test item."""
    return benchmark.find_items(docs, table(spark, sf_dir, "benchmark")).where("size(hits) = 0").select(*docs.columns)


@apart_from_other_columns
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@apart_from_other_columns
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, lang, source, ids, text): token ids, and the text that they decode to."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    # Stored, so that encoding and decoding do not hold their tables in memory at the same time.
    tokens = stored(bpe.encode(docs, vocabulary, ["doc_id", "lang", "source"]))
    return bpe.decode(tokens.withColumn("tokens", F.col("ids")), vocabulary, "tokens").select(
        "doc_id", "lang", "source", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
