"""Packs tokenized documents into training sequences of fixed capacity."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.packing_plan import packing_plan
from tablewatch.llm.tables import ranked, stored
from tablewatch.llm.tokens import WordEncoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
RUNS = "length long, rank long, items long, sequence long, each long, offset long"


def _cut(path: str, capacity: int, end_id: int, with_ids: bool):
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(path)
        for batch in batches:
            rows, pieces = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        pieces.append(np.frombuffer(part, "<i4"))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            if with_ids:
                names.append("ids")
                arrays.append(pa.array(pieces, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names)

    return cut


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Token ids of each document, closed by ``end_id``, in pieces of at most
    ``capacity``: only longer documents are cut, and only their last piece is
    shorter. A null text counts as empty and is the closing id alone.

    ``with_ids`` adds the ids themselves as column ``ids``.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _cut(tokenizer, capacity, end_id, with_ids), PIECES + (", ids array<int>" if with_ids else ""))


def packed(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a stored table of pieces.

    Only the number of pieces of each length, at most ``capacity`` rows,
    reaches the driver; the plan made there is as small and is broadcast.
    Each piece finds its place by its rank among those of its length.
    Repeated rows are packed like any others.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = [(r.length, r.rank, r.items, r.sequence, r.each, r.offset) for r in packing_plan(counts, capacity)]
    plan = spark.createDataFrame(runs, RUNS).withColumnRenamed("length", "_length").withColumnRenamed(
        "offset", "_offset")
    places = ranked(pieces, "length", [F.col("doc_id"), F.col("piece")], "_rank")
    inside = F.col("_rank") - F.col("rank")
    return places.join(
        F.broadcast(plan),
        (F.col("length") == F.col("_length")) & inside.between(0, F.col("items") - 1),
    ).select(
        *pieces.columns,
        (F.col("sequence") + F.floor(inside / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + (inside % F.col("each")) * F.col("length")).cast("long").alias("offset"),
    )


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``;
    ``with_ids`` adds its token ids as ``ids``.

    Other columns of ``docs`` are not read; an empty table gives no rows.
    """
    return packed(stored(token_pieces(docs, tokenizer, capacity, with_ids=with_ids), "pieces"), capacity)
