"""From raw documents to packed training sequences.

Each stage takes `(spark, docs, data_dir)` and works on all that the stage
before it kept; its result is written as Parquet and read again for the next.
All stages but the last return whole documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareway.llm.exact_dedup import drop_copies
from fareway.llm.language_id import with_languages
from fareway.llm.packing import pack_documents
from fareway.llm.secret_scan import redact_secrets
from fareway.llm.simhash import drop_near_duplicates
from fareway.session import fresh_dir
from fareway.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that can't have a language (no text or no letters) go.

    Of the others, those that don't name their language get the predicted one.
    Where no document names a language to learn from, they stay as they are.
    """
    return with_languages(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One of each group of equal texts stays."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One of each group of near duplicates stays."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents stay; credentials and keys in them are replaced."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's place in the training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents; steps stay in the shared work folder."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
