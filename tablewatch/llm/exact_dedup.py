"""Exact duplicates by digest, with frequent digests split off.

A text that a large share of all rows repeats would land in one reducer of
an ordinary grouping join. Misra-Gries summaries find every digest that may
be that frequent; their exact winners form a table of bounded size, which is
broadcast and settles those rows where they are read. Only the remaining
digests, none of them frequent, are shuffled.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.tables import chosen, stored, text_id

#: Digests that one summary keeps, and so the rows of the broadcast table.
COUNTERS = 1000


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.ascii_lower(pc.fill_null(batch.column("text"), "")).cast(pa.binary())
        found = [hashlib.sha256(t.as_buffer() or b"").hexdigest() for t in texts]
        yield batch.set_column(batch.schema.get_field_index("text"), "text_sha256", pa.array(found, pa.string()))


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of each text after lower-casing A-Z; a null
    text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _digests, "doc_id long, text_sha256 string")


def _summaries(counters: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: Counter = Counter()
        for batch in batches:
            kept.update(batch.column(0).to_pylist())
            if len(kept) > counters:
                # takes the (counters + 1)-th largest count from all, as the
                # one-by-one algorithm would by its decrements
                least = sorted(kept.values(), reverse=True)[counters]
                kept = Counter({k: v - least for k, v in kept.items() if v > least})
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(kept), pa.string()), pa.array(list(kept.values()), pa.int64())],
            ["text_sha256", "least"])

    return summarise


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests; every one that more than one in
    ``counters`` rows of each task carries is among them."""
    return (
        digests.select("text_sha256")
        .mapInArrow(_summaries(counters), "text_sha256 string, least long")
        .groupBy("text_sha256").agg(F.sum("least").alias("least"))
        .where("least > 1")
        .orderBy(F.desc("least"), "text_sha256").limit(counters)
        .select("text_sha256")
    )


def _grouped(digests: DataFrame, rank: Column, counters: int) -> DataFrame:
    """``digests`` with the largest ``rank`` among equal ones as ``best``, and
    their number as ``group_size``."""
    winner = [F.max(rank).alias("best"), F.count("*").alias("group_size")]
    candidates = stored(frequent_digests(digests, counters), "frequent")
    heavy = stored(
        digests.join(F.broadcast(candidates), "text_sha256").groupBy("text_sha256").agg(*winner), "winners")
    split = digests.join(F.broadcast(heavy), "text_sha256", "left")
    rest = digests.join(F.broadcast(heavy), "text_sha256", "left_anti")
    return split.where("group_size is not null").unionByName(
        rest.join(rest.groupBy("text_sha256").agg(*winner), "text_sha256"))


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (largest id among equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Other columns of ``docs`` are not read. Where an id itself is
    repeated with the same text, each of its rows is returned and counted,
    and all rows of the largest id say ``kept``. Rows with a null id never
    win against others; a group of nothing else has a null ``keep_id``.
    """
    found = _grouped(stored(text_digests(docs), "digests"), F.col("doc_id"), counters)
    return found.select(
        "doc_id", F.col("best").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best")).alias("kept"), "text_sha256")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """Exactly one row of ``docs`` for each text, all columns as they were.

    Texts are equal as in :func:`exact_duplicates`, and the largest id stays;
    where several rows have it, one of them does.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_id(docs).alias("text_id"), "text")
    digests = stored(rows.mapInArrow(_digests, "doc_id long, text_id long, text_sha256 string"), "digests")
    found = _grouped(digests, F.struct("doc_id", "text_id"), COUNTERS)
    kept = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_id") == F.col("best.text_id"))
    return chosen(docs, found.select("doc_id", "text_id", kept.alias("kept")))
