"""Removes passages that also stand elsewhere in the corpus, byte by byte.

A passage counts when ``length`` bytes of it are found at another place, in
another document or the same. Which starts of such strings repeat is a
question of sorting all suffixes; most of them can be left out beforehand:

* Every start has an anchor: of the short grams within its string, the one
  with the smallest hash. Equal strings have equal anchors, so starts whose
  anchor occurs once in the corpus are unique. Neighbouring starts with one
  anchor form a unit.
* Units that are equal as a whole repeat as a whole.
* Only units that share their anchor with different ones have their suffixes
  sorted, all those of an anchor together (:mod:`suffix_sort`). Anchors with
  very many different units are settled by counting string hashes instead,
  which no single task needs to gather.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm import rolling
from tablewatch.llm.slots import slots_of
from tablewatch.llm.suffix_sort import repeated
from tablewatch.llm.tables import stored, unused

#: Bytes in an anchor gram.
GRAM = 50
#: Starts of a text that are looked at together.
SPAN = 1 << 19
#: Different units of an anchor that are still sorted in one task: some 5 MB.
SORTED = 20_000
#: Bytes whose suffixes are sorted together, unless one anchor has more.
BLOCK = 1 << 21


def units(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, hash, first start and number of starts of each unit."""
    gram = min(GRAM, length)
    out = []
    place = np.uint64(2 * SPAN - 1)
    for at in range(0, len(text) - length + 1, SPAN):
        data = np.frombuffer(text, np.uint8, min(SPAN + length - 1, len(text) - at), at)
        sums = rolling.prefix_sums(data)
        grams = rolling.window_hashes(sums, gram)
        least = rolling.sliding_min(grams & ~place | np.arange(len(grams), dtype=np.uint64), length - gram + 1)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        count = np.diff(np.append(first, len(least)))
        whole = rolling.substring_hashes(sums, first, first + count + length - 1)
        out.append((grams[(least[first] & place).astype(np.int64)], whole, first + at, count))
    return tuple(map(np.concatenate, zip(*out, strict=True))) if out else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2


def _anchors(length: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [units(t.as_py() or b"", length)[0] for t in batch.column(0).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64))], ["anchor"])

    return anchors


def _shared_units(length: int, table):
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], []
            for i, t in enumerate(batch.column(2).cast(pa.binary())):
                anchor, whole, first, count = units(t.as_py() or b"", length)
                keep = table.value.has(anchor)
                found.append((anchor[keep], whole[keep], first[keep], count[keep]))
                rows.append(np.full(keep.sum(), i))
            if found:
                anchor, whole, first, count = map(np.concatenate, zip(*found, strict=True))
                at = pa.array(np.concatenate(rows).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(anchor.view(np.int64)),
                     pa.array(whole.view(np.int64)), pa.array(first), pa.array(count)],
                    ["doc_id", "text_id", "anchor", "unit", "first", "starts"])

    return shared


def _unit_texts(length: int, table):
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, wholes, parts = [], [], []
            for t in batch.column(0).cast(pa.binary()):
                text = t.as_py() or b""
                anchor, whole, first, count = units(text, length)
                for i in np.flatnonzero(table.value.has(anchor)):
                    parts.append(text[first[i] : first[i] + count[i] + length - 1])
                    anchors.append(anchor[i]), wholes.append(whole[i])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(anchors, np.uint64).view(np.int64)), pa.array(np.array(wholes, np.uint64).view(np.int64)),
                 pa.array(parts, pa.binary())], ["anchor", "unit", "part"])

    return texts


def _ranges(mask: np.ndarray) -> list[int]:
    """Begin and end of each run of true values, one after another."""
    return np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0])))).tolist()


def _sort(length: int):
    def settle(wholes: list[int], parts: list[bytes]) -> pa.RecordBatch:
        sizes = np.array([len(p) for p in parts], np.int64)
        counts = sizes - length + 1
        begin = np.repeat(np.cumsum(sizes) - sizes, counts)
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        mask = repeated(np.frombuffer(b"".join(parts), np.uint8), begin + offset, length)
        found = [_ranges(m) for m in np.split(mask, np.cumsum(counts)[:-1])]
        return pa.RecordBatch.from_arrays([pa.array(wholes, pa.int64()), pa.array(found, pa.list_(pa.int32()))], ["unit", "ranges"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wholes, parts, size, last = [], [], 0, None
        for batch in batches:
            for anchor, whole, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= BLOCK and anchor != last:
                    yield settle(wholes, parts)
                    wholes, parts, size = [], [], 0
                wholes.append(whole), parts.append(part)
                size, last = size + len(part), anchor
        if parts:
            yield settle(wholes, parts)

    return sort


def _strings(length: int):
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit, part in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                h = rolling.window_hashes(rolling.prefix_sums(np.frombuffer(part, np.uint8)), length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(h), unit, np.int64)), pa.array(np.arange(len(h), dtype=np.int32)), pa.array(h.view(np.int64))],
                    ["unit", "at", "string"])

    return strings


def repeated_starts(docs: DataFrame, length: int = 200) -> DataFrame:
    """Where strings of ``length`` bytes start that also start elsewhere:
    ``doc_id``, ``text_id`` (a hash of the text), and lists of the ``first``
    and the ``last`` start of each run. Every unit of a text has one row at
    most, however many copies or runs it has."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")
    context = docs.sparkSession.sparkContext
    twice = stored(rows.select("text").mapInArrow(_anchors(length), "anchor long").groupBy("anchor").agg(
        F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    shared = stored(rows.mapInArrow(
        _shared_units(length, context.broadcast(slots_of(twice, twice.count()))),
        "doc_id long, text_id long, anchor long, unit long, first long, starts long"), "units")
    copies = stored(shared.groupBy("anchor", "unit").agg(F.count("*").alias("copies"), F.first("starts").alias("starts")), "copies")
    mixed = stored(copies.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1"), "mixed")
    texts = stored(
        rows.select("text").mapInArrow(_unit_texts(length, context.broadcast(slots_of(mixed.select("anchor"), mixed.count()))), "anchor long, unit long, part binary")
        .dropDuplicates(["anchor", "unit"]).join(mixed, "anchor"), "texts")
    sorted_ = texts.where(F.col("variants") <= SORTED).select("anchor", "unit", "part").repartition("anchor").sortWithinPartitions(
        "anchor").mapInArrow(_sort(length), "unit long, ranges array<int>")
    strings = texts.where(F.col("variants") > SORTED).select("anchor", "unit", "part").mapInArrow(
        _strings(length), "unit long, at int, string long")
    often = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
    counted = strings.join(often, "string", "left_semi").groupBy("unit").agg(
        F.flatten(F.collect_list(F.array("at", F.col("at") + 1))).alias("ranges"))
    whole = F.when(F.col("copies") > 1, F.array(F.lit(0), F.col("starts").cast("int")))
    # a table of its own, so that a unit with very many copies is split in the join below
    found = stored(copies.join(sorted_.unionByName(counted), "unit", "left").select(
        "unit", F.coalesce(whole, "ranges").alias("ranges")).where("size(ranges) > 0"), "ranges")
    ends = "transform(filter(ranges, (r, i) -> i % 2 = {}), r -> first + r - {})"
    return shared.join(found, "unit").select(
        "doc_id", "text_id", F.expr(ends.format(0, 0)).alias("first"), F.expr(ends.format(1, 1)).alias("last"))


def _covered(text: bytes, first: list[int] | None, last: list[int] | None, length: int) -> np.ndarray:
    """Which bytes lie in a string from any of the starts."""
    change = np.zeros(len(text) + 1, np.int64)
    if first:
        np.add.at(change, first, 1)
        np.add.at(change, np.array(last) + length, -1)
    return np.cumsum(change[:-1]) > 0


def _with_starts(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with two more columns: the first and the last start of each run."""
    starts = repeated_starts(docs, length).groupBy("doc_id", "text_id").agg(
        F.flatten(F.collect_list("first")).alias("_first"), F.flatten(F.collect_list("last")).alias("_last"))
    on = docs["doc_id"].cast("long").eqNullSafe(starts["doc_id"]) & (F.xxhash64(docs["text"]) == starts["text_id"])
    return docs.join(starts, on, "left").select(
        *[docs[c] for c in docs.columns], starts["_first"].alias(unused(docs, "_first")), starts["_last"].alias(unused(docs, "_last")))


def repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (of the text in UTF-8),
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept_sha256`` of
    the bytes that stay.

    Removed is every byte in a string of ``length`` bytes that also starts at
    another place of any document, overlapping ones too; all copies go. A
    null text counts as empty, and one under ``length`` bytes stays whole.
    Other columns of ``docs`` are not read; repeated rows are copies.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for t, first, last in zip(batch.column(1).cast(pa.binary()), *(batch.column(i).to_pylist() for i in (2, 3)), strict=True):
                text = t.as_py() or b""
                gone = _covered(text, first, last, length)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out.append((len(text), int(gone.sum()), len(_ranges(gone)) // 2, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            types = [pa.int64()] * 3 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _with_starts(rows, length).mapInArrow(
        measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; a character stays
    when any of its bytes does. Other columns stay as they were."""
    at, width = docs.columns.index("text"), len(docs.columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for t, first, last in zip(batch.column(at), *(batch.column(i).to_pylist() for i in (width, width + 1)), strict=True):
                if not first:
                    out.append(t.as_py())
                    continue
                text = t.as_py().encode()
                data = np.frombuffer(text, np.uint8)
                letter = np.cumsum(data & 0xC0 != 0x80) - 1  # the character of each byte
                stays = np.bincount(letter, ~_covered(text, first, last, length)) > 0
                out.append(data[stays[letter]].tobytes().decode())
            yield batch.set_column(at, "text", pa.array(out, pa.string())).select(list(range(width)))

    return _with_starts(docs, length).mapInArrow(cut, docs.schema)
