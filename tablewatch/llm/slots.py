"""A table of bits that tells of any hash whether it may be among many.

Its size follows the number of hashes: sixteen bits for each, up to 128 MB.
Beyond that more foreign hashes pass, which costs time but loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the largest table and of the pieces that tasks fill.
LARGEST, PIECE = 1 << 30, 1 << 20


class Slots:
    """The table; ``bits`` are packed by eight, the lowest first."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.last = bits, np.uint64(8 * len(bits) - 1)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each unsigned 64-bit hash may be in the table."""
        slot = hashes & self.last
        return (self.bits[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bits of each piece, one after another."""
    last, marked = None, np.zeros(PIECE, bool)

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([last], pa.int64()), pa.array([np.packbits(marked, bitorder="little").tobytes()], pa.binary())], ["piece", "bits"])

    for batch in batches:
        piece, slot = (c.to_numpy() for c in batch.columns)
        for p in np.unique(piece):
            if p != last:
                if last is not None:
                    yield done()
                last = int(p)
                marked[:] = False
            marked[slot[piece == p] % PIECE] = True
    if last is not None:
        yield done()


def slots_of(hashes: DataFrame, count: int) -> Slots:
    """The table for a column of 64-bit hashes, some ``count`` of them."""
    size = min(LARGEST, max(PIECE, 1 << (16 * count - 1).bit_length()))
    slot = F.col(hashes.columns[0]).bitwiseAND(F.lit(size - 1))
    pieces = hashes.select(F.floor(slot / PIECE).alias("piece"), slot.alias("slot")).repartition("piece").sortWithinPartitions(
        "piece").mapInArrow(_fill, "piece long, bits binary").toArrow()
    bits = np.zeros((size // PIECE, PIECE // 8), np.uint8)
    for piece, part in zip(*pieces.columns, strict=True):
        bits[piece.as_py()] = np.frombuffer(part.as_buffer(), np.uint8)
    return Slots(bits.reshape(-1))
