"""Queries over a folder of Parquet tables, one for each corpus operator.

Each takes ``(spark, folder)``, reads its whole table and returns one
DataFrame. Tokenizer files are looked up in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablewatch.llm import (
    exact_dedup,
    languages,
    licences,
    metric_tree,
    ngram_join,
    packing,
    pieces,
    quality,
    shard_tree,
    substring_dedup,
    token_counts,
)
from tablewatch.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences of at most 2048 tokens."""
    return packing.packed_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Places all documents in 40 shards by their id."""
    return shard_tree.sharded(read_table(spark, folder, "documents"), 40)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    return languages.languages_by_fold(read_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and identifier tags in every document."""
    return licences.licence_scan(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, by its text and its source's others."""
    docs = read_table(spark, folder, "documents")
    return quality.document_quality(docs, read_table(spark, folder, "labels"), docs["source"], docs["lang"])


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document into pieces."""
    return pieces.sampled_pieces(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return metric_tree.nearest_vectors(vectors, vectors["vec_id"] % 50 == 0, 5)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 in 100 of their four-word runs."""
    return ngram_join.similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document also stands elsewhere in the corpus."""
    return substring_dedup.repeated_bytes(read_table(spark, folder, "documents"), 200)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document, and which have more than 512."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 512)
