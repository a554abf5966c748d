"""Placement of rows in a hierarchy of regions, racks and shards.

At each level every child draws ``-ln(u) / weight`` from a hash of the row's
key and the child's name, and the smallest draw wins. A child's share is
proportional to its weight, and because draws do not depend on siblings, a
changed weight moves rows only into or out of that child's subtree.

:func:`growing` places rows among equal shards whose number grows one by one.
A region that is still being filled keeps the draws it will have when it is
full, and passes over those that lead to a shard it lacks. So one more shard
takes rows from all others, but none moves between these.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.rolling import mix
from tablewatch.llm.tables import ranked, stored

#: Shards in a rack and racks in a region of equal shards.
RACK, RACKS = 4, 2
REGION = RACK * RACKS


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, where it stands and its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = RACK, racks: int = RACKS) -> list[Shard]:
    """Shards 0 to ``shards - 1`` in racks of ``per_rack``, ``racks`` to a region."""
    return [Shard(i, f"region-{i // (per_rack * racks)}", f"rack-{i // per_rack}") for i in range(shards)]


def _draw(key: Column, children: dict[str, float]) -> Column:
    """Name of the child with the smallest weighted draw."""
    draws = []
    for name, weight in sorted(children.items()):
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        draws.append(F.struct((-F.log(unit) / F.lit(weight)).alias("draw"), F.lit(name).alias("name")))
    return F.array_min(F.array(*draws))["name"] if len(draws) > 1 else F.lit(next(iter(children)))


def _by_parent(key: Column, parent: Column, levels: dict[str, dict[str, float]]) -> Column:
    out = None
    for name, children in sorted(levels.items()):
        hit, drawn = parent == name, _draw(key, children)
        out = F.when(hit, drawn) if out is None else out.when(hit, drawn)
    return out


def placed(df: DataFrame, key: str, tree: list[Shard], name: str) -> DataFrame:
    """Adds ``name``, the number of the shard that each row's ``key`` reaches.

    Equal keys go to one shard; a null key is a key like any other. Only
    shards of positive weight take rows.
    """
    regions, racks, leaves = defaultdict(float), defaultdict(lambda: defaultdict(float)), defaultdict(dict)
    for s in tree:
        if s.weight > 0:
            regions[s.region] += s.weight
            racks[s.region][s.rack] += s.weight
            leaves[s.rack][str(s.number)] = s.weight
    if not regions:
        raise ValueError("the tree has no shard of positive weight")
    at = F.coalesce(F.col(key).cast("string"), F.lit("\0"))
    return (
        df.withColumn("_region", _draw(at, regions))
        .withColumn("_rack", _by_parent(at, F.col("_region"), racks))
        .withColumn(name, _by_parent(at, F.col("_rack"), leaves).cast("int"))
        .drop("_region", "_rack")
    )


def _time(keys: np.ndarray, level: int, place: np.ndarray | int, attempt: int) -> np.ndarray:
    """A draw for each key: the waiting time of an event of rate one."""
    salt = mix(np.atleast_1d(np.asarray(place, np.uint64)) << np.uint64(24) | np.uint64(attempt << 2 | level))
    return -np.log(((mix(keys ^ salt) >> np.uint64(11)).astype(float) + 0.5) / 2.0**53)


def _descend(keys: np.ndarray, region: np.ndarray | int, attempt: int) -> np.ndarray:
    """The shard, counted within its region, that each key's draws lead to."""
    rack = np.argmin([_time(keys, 1, region * RACKS + r, attempt) for r in range(RACKS)], axis=0)
    place = (region * RACKS + rack) * RACK
    return rack * RACK + np.argmin([_time(keys, 2, place + s, attempt) for s in range(RACK)], axis=0)


def growing(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of each 64-bit key."""
    full, rest = divmod(shards, REGION)
    best, region = np.full(len(keys), np.inf), np.zeros(len(keys), np.int64)
    for r in range(full):
        time = _time(keys, 0, r, 0)
        region[time < best] = r
        best = np.minimum(best, time)
    found = region * REGION + _descend(keys, region, 0)
    active, time, attempt = np.arange(len(keys) if rest else 0), np.zeros(len(keys)), 0
    while len(active):
        time[active] += _time(keys[active], 0, full, attempt)
        active = active[time[active] < best[active]]
        place = _descend(keys[active], full, attempt)
        there = place < rest
        found[active[there]] = full * REGION + place[there]
        active, attempt = active[~there], attempt + 1
    return found


def sharded(docs: DataFrame, shards: int = 40) -> DataFrame:
    """One row per document with its shard, its slot there and the shard it
    would have after adding one more.

    ``size`` is the text's UTF-8 bytes plus 16 for the row itself; a null
    text has no bytes. Slots number the rows of a shard from 0. Repeated
    rows keep one slot each. Other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("doc_id").alias("key"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(3).to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array(growing(keys, n), pa.int32()) for n in (shards, shards + 1))],
                ["doc_id", "size", "text_crc32", "shard", "grown_shard"])

    rows = rows.mapInArrow(place, "doc_id long, size long, text_crc32 long, shard int, grown_shard int")
    slots = ranked(stored(rows, "shards"), "shard", [F.col("doc_id"), F.col("text_crc32"), F.col("size")], "slot")
    return slots.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), "grown_shard")
