"""The corpus pipeline: from raw documents to token ids, one stage after another.

Each stage works on all that the one before it kept.  ``run`` writes every
stage's result as a Parquet table below the checkpoint folder, so a failed run
loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storey.llm import benchmarks, exact_copies, languages, near_duplicates, pieces
from storey.llm.queries import tokenizer_file
from storey.llm.tables import materialize
from storey.session import read_table, ship_package


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose language can't be told; the model learns from the labels of the documents themselves."""
    ship_package(spark)
    return languages.drop_rejected(docs, languages.train(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the longest row of each group of texts that are equal but for white space."""
    ship_package(spark)
    return exact_copies.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares at least 80 % of its five-word shingles."""
    ship_package(spark)
    return near_duplicates.drop_near_duplicates(docs, width=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that repeat ten words in a row of a benchmark item."""
    return benchmarks.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document that is left."""
    ship_package(spark)
    return pieces.piece_table(docs, tokenizer_file("piece_bpe_32k.model").read_bytes())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
