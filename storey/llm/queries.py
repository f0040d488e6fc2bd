"""Training-data jobs over a folder of input tables, one function ``(spark, data_dir)`` each.

Tokenizer files come from the folder in the environment variable
``TOKENIZER_DIR`` unless a path is given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storey.llm import benchmarks, exact_copies, languages, near_duplicates, personal_data, pieces, repeats, resampling, token_files, toxicity
from storey.session import ensure_checkpoint_dir, read_table, scratch_path


def tokenizer_file(name: str, path: str | None = None) -> Path:
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_file_directory(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenizes all documents into wavelet-matrix shards and lists the documents as read back from them.

    The shard table stays below the checkpoint folder.
    """
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, "token-files")
    model = tokenizer_file("word_bpe_49k.json", tokenizer).read_text()
    token_files.write_token_files(read_table(spark, data_dir, "documents"), model, 2, path)
    return token_files.read_token_files(spark.read.parquet(path))


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that has seen none of the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = languages.fold(F.col("doc_id")) == 2
    found = languages.predict(docs, languages.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, percent=85)


def benchmark_hits_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat ten words in a row of a benchmark item."""
    return benchmarks.hit_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def personal_data_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    docs = read_table(spark, data_dir, "documents")
    return personal_data.personal_data(docs, personal_data.train(docs))


def copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, with the row that stays."""
    return exact_copies.copy_groups(read_table(spark, data_dir, "documents"))


def pieces_of_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return pieces.piece_table(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model", model).read_bytes())


def repeats_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier documents hold."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, by models that have seen no label of the held-out fifth."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = toxicity.toxicity(docs, labels.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_like_the_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a tenth of the documents, those most like the benchmark's items more often."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
