"""The corpus operators applied to a folder of Parquet tables, each as a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trxlens.llm import content_sort, grid_join, language, lexical_search, main_text, packing, product_search, quality, sentence_pieces, simhash, token_store, toxicity
from trxlens.llm.token_ids import default_tokenizer
from trxlens.sources.tables import read_table


def default_pieces() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The language of every document, learned from the labelled ones among three quarters of the corpus."""
    return language.identify_languages(read_table(spark, data_dir, "documents"), vocabulary or default_pieces())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of four fifths of the corpus."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups among all embeddings with a cosine of 0.9 or more."""
    return grid_join.near_vector_groups(read_table(spark, data_dir, "embeddings"), 0.9)


def stored_token_ids(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as wavelet shards of token ids in document order, and report every document as read back."""
    documents = read_table(spark, data_dir, "documents")
    return token_store.stored_documents(token_store.write_token_store(documents, tokenizer or default_tokenizer()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, by its content and by its metadata."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def sentence_piece_ids(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode every document into SentencePiece ids and decode it again."""
    return sentence_pieces.encode_documents(read_table(spark, data_dir, "documents"), model_file or default_pieces())


def exact_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal up to white space, and the document of each that stays."""
    return content_sort.exact_groups(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None, capacity: int = 1024) -> DataFrame:
    """Pack all documents into training sequences of at most ``capacity`` tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer or default_tokenizer(), capacity)


def near_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and the groups that at most 4 differing bits link."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), words=4, most=4)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return product_search.top_products(vectors.where("vec_id % 50 = 0"), vectors, 5)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, by their words."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), 50)
