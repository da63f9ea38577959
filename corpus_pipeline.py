"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)``, works on every document its
predecessor kept, and returns a DataFrame that is written and read again before
the next one.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import benchmark_matches
from ledgerloom.llm.language import UNDETERMINED, identify_languages, train_language_model
from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.packing import pack_documents
from ledgerloom.sources.sinks import materialize


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but those whose id is in ``rejected``, whose written size lets Spark choose the join."""
    return docs.join(materialize(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no text, no letters, or only unknown scripts."""
    found = identify_languages(docs, train_language_model(docs))
    return _without(docs, found.filter((F.col("lang_pred") == UNDETERMINED) | (F.col("score") == 0)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates(docs, shingle_words=5, percent=80).filter("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return _without(docs, benchmark_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the remaining documents, placed in sequences of 1024 tokens."""
    return pack_documents(docs, max_tokens=1024)


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
