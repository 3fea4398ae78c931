"""From raw documents to packed training sequences: filter, deduplicate, pack.

Each stage takes (spark, documents, data_dir) and works on all that the stage
before it kept. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trxlens.llm.content_sort import drop_exact_copies
from trxlens.llm.jobs import default_pieces
from trxlens.llm.language import drop_unidentified
from trxlens.llm.packing import pack_documents
from trxlens.llm.simhash import drop_near_copies
from trxlens.llm.token_ids import default_tokenizer
from trxlens.llm.toxicity import drop_toxic
from trxlens.session import cut_lineage
from trxlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return drop_unidentified(documents, default_pieces())


def keep_civil(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(documents, read_table(spark, data_dir, "labels"))


def keep_distinct(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(documents)


def keep_dissimilar(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_copies(documents, words=4, most=4)


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return pack_documents(documents, default_tokenizer(), 1024)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", keep_civil),
    ("exact copies", keep_distinct),
    ("near copies", keep_dissimilar),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``data_dir``, each written as Parquet before the next reads it."""
    documents = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        documents = cut_lineage(stage(spark, documents, data_dir))
    return documents
