"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before it kept and writes its result, so a
stopped run leaves whole tables, and a lost executor costs no earlier stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.llm import exact_dedup, ngram_join, packing, quality, substring_dedup
from tablewatch.llm.jobs import tokenizer_file
from tablewatch.llm.tables import stored
from tablewatch.sources.tables import read_table


def accept(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects."""
    return quality.accepted_documents(docs, read_table(spark, folder, "labels"), docs["source"], docs["lang"])


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares most five-word runs."""
    return ngram_join.one_of_each(docs, words=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 200 bytes or more that other places repeat."""
    return substring_dedup.without_repeats(docs, 200).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the rest into sequences of 2048 tokens: one row per piece, with
    its token ids and its place in a sequence."""
    return packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json"), 2048, with_ids=True)


STAGES = [
    ("quality classifier", accept),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeats),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
