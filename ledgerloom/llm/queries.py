"""The package's jobs over a data folder: each takes ``(spark, data_dir)``.

A data folder holds Parquet datasets named ``documents``, ``pages``,
``embeddings`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, embeddings, language, language_model, near_duplicates, packing
from ledgerloom.llm import repeated_passages, resampling, sharding, spelling, token_files
from ledgerloom.sources.sinks import JobOutput


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, data_dir, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), max_tokens=1024)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as compressed token files, and what reading the files gives per document."""
    path = JobOutput.create(spark, "token_files").path("blocks")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path)
    return token_files.read_token_files(spark, path)


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: a fixed share, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = language.train_language_model(docs.filter(~_held_out(5, 0)))
    return language.identify_languages(docs, model).withColumn("held_out", _held_out(5, 0)).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 3-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the passage's place."""
    return decontamination.benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equally labelled embeddings with a cosine of 0.93 or more."""
    return embeddings.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), similarity=0.93)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of every document, learned from six sevenths of them."""
    docs = _table(spark, data_dir, "documents")
    return language_model.score_texts(docs, docs.filter(~_held_out(7, 2))).withColumn("held_out", _held_out(7, 2))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages of 200 bytes that occur elsewhere too."""
    docs = _table(spark, data_dir, "documents")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["stop"] - r["start"])
    return repeated_passages.without_repeated_passages(docs, length=200).select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the documents, some with a letter dropped on purpose, and the frequent forms they belong to."""
    words = spelling.word_counts(_table(spark, data_dir, "documents"), shortest=7, typo_rate=31)
    return spelling.spelling_variants(words, least=2, ratio=10)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn to resemble the benchmark's texts."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=5)
