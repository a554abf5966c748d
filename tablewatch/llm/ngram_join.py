"""Documents whose sets of word n-grams are nearly the same.

All n-grams of the corpus stand in one global order, which is cut into
fragments. A set is never compared as a whole: overlaps are counted fragment
by fragment and summed for each pair.

* The first fragment alone settles most documents. One with more n-grams of
  its own there than a linked document may lack is linked with nothing.
* The others' n-grams are ordered by how many documents share them, rarest
  first. Linked documents share one of the first few, so only documents
  that meet in such a prefix are paired.
* Where documents meet, each is first paired with one of them, the centre.
  Only those that are then still apart are paired with each other.
* In a crowd even those would be too many pairs. There, sets are described by
  how they differ from the centre's. Two that are linked while one of them
  isn't linked with the centre must share differences, so they meet in a
  prefix of these, which edited copies of one text hardly ever do.

Documents with equal sets are one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.components import components
from tablewatch.llm.rolling import mix
from tablewatch.llm.shingles import shingle_set
from tablewatch.llm.slots import slots_of
from tablewatch.llm.tables import chosen, stored, text_id

#: Share of the global order, as a power of two, that the first fragment has.
FIRST_BITS = 2
#: Fragments in which overlaps of a pair are counted, also a power of two.
COUNT_BITS = 2
#: Documents that may meet at one n-gram and still be paired directly.
CROWD = 32


def set_id(shingles: np.ndarray) -> int | None:
    """One number for a whole set; none for an empty one."""
    if not len(shingles):
        return None
    places = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(mix(np.bitwise_xor.reduce(mix(shingles + places), keepdims=True)).view(np.int64)[0])


def _first(words: int):
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column(2).cast(pa.binary())]
            part = [s[: np.searchsorted(s, np.uint64(1 << (64 - FIRST_BITS)))]>> np.uint64(30) for s in sets]
            part = [p.astype(np.uint32).view(np.int32) for p in part]  # half the bits do to tell that one is shared
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_id(s) for s in sets], pa.int64()), pa.array(part, pa.list_(pa.int32()))],
                ["doc_id", "text_id", "n_shingles", "set_id", "first"])

    return first


def _whole(words: int, needed):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(needed.value.has(batch.column(1).to_numpy().view(np.uint64))))
            sets = [shingle_set(t.as_py(), words) for t in batch.column(0).cast(pa.binary())]
            sets = [s for s in sets if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["set_id", "shingles"])

    return whole


def _fragment(shingles: Column, number: int) -> Column:
    """The n-grams in one fragment of the global order."""
    return F.filter(shingles, lambda h: F.shiftrightunsigned(h, 64 - COUNT_BITS) == number)


def _overlapping(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar enough."""
    left = fragments.select(F.col("set_id").alias("a"), "fragment", F.col("part").alias("of_a"), F.col("n").alias("n_a"))
    right = fragments.select(F.col("set_id").alias("b"), "fragment", F.col("part").alias("of_b"), F.col("n").alias("n_b"))
    return (
        pairs.join(left, "a").join(right, ["b", "fragment"])
        .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("of_a", "of_b")).alias("partial"))
        .groupBy("a", "b", "n_a", "n_b").agg(F.sum("partial").alias("both"))
        .where(F.col("both") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("both")) * percent)
        .select("a", "b")
    )


def _between_groups(each: DataFrame) -> DataFrame:
    """``centre``, ``h`` and number of sets ``df`` of the differences that
    sets with different roots share. The others come first in the order, as
    those of a single set do: nothing is left to be found there."""
    return each.groupBy("centre", "h").agg(
        F.count("*").alias("df"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("centre", "h", "df")


def _pairs_by_difference(crowd: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets around one ``centre`` that may be linked although their
    roots differ.

    Let ``d`` be the number of n-grams in which a set of size ``n`` differs
    from the centre, of size ``m``, and ``q = (1 - t) / (1 + t)`` for the
    threshold ``t``. Two sets are linked when they differ in at most ``q``
    times the sum of their sizes. If one isn't linked with the centre, then
    both share more than ``(d + q * (m - n)) / 2`` differences, by the figures
    of either one; and at least ``(d - q * (m + n)) / 2`` by its own.
    """
    members = crowd.select("centre", "set_id", "n", "root").distinct()
    centres = sets.select(F.col("set_id").alias("centre"), F.col("shingles").alias("middle"))
    differing = F.concat(F.array_except("shingles", "middle"), F.array_except("middle", "shingles"))
    apart = stored(
        members.where("set_id <> centre").join(sets, "set_id").join(centres, "centre")
        .select("centre", "set_id", "n", "root", F.size("middle").alias("m"), differing.alias("differing")), "differences")
    each = apart.select("centre", "set_id", "root", F.explode("differing").alias("h"))
    shared = _between_groups(each)
    order = each.join(shared, ["centre", "h"]).groupBy("centre", "set_id").agg(
        F.sort_array(F.collect_list(F.struct("df", "h"))).alias("order"))
    over, under = 100 + percent, 100 - percent
    rows = apart.join(order, ["centre", "set_id"]).withColumn("d", F.size("differing")).select(
        "centre", "set_id", "root", "order", (F.col("d") - F.size("order")).alias("own"), "d",
        F.expr(f"d * {over} > (n + m) * {under}").alias("unlinked"),
        F.expr(f"cast(floor((d * {over} + (m - n) * {under}) / {2 * over}) as int) + 1").alias("at_least"),
        F.expr(f"greatest(1, cast(ceil((d * {over} - (m + n) * {under}) / {2 * over}) as int))").alias("anyhow"))

    def prefix(least: str, name: str) -> list:
        return [F.explode(F.expr(f"slice(order, 1, greatest(0, d - {least} + 1 - own)).h")).alias("h"), "centre",
                F.col("set_id").alias(name), F.col("root").alias(f"root_{name}")]

    return rows.where("unlinked").select(*prefix("anyhow", "a")).join(
        rows.select(*prefix("at_least", "b")), ["centre", "h"]).where("root_a <> root_b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root`` for sets (``set_id``, ``shingles``) that are
    linked, directly or through others, with a smaller ``set_id``."""
    n = F.size("shingles")
    fragments = sets.select("set_id", n.alias("n"), F.explode(F.array(*[F.struct(
        F.lit(i).alias("fragment"), _fragment(F.col("shingles"), i).alias("part"))
        for i in range(1 << COUNT_BITS)])).alias("f")).select("set_id", "n", "f.fragment", "f.part")
    grams = sets.select("set_id", n.alias("n"), F.explode("shingles").alias("h"))
    shared = grams.groupBy("h").agg(F.count("*").alias("df")).where("df > 1")
    # of a set's n-grams, those that no other has come first in the order
    prefix = f"(n - (n * {percent} + 99) div 100 + 1)"
    meeting = stored(
        grams.join(shared, "h").groupBy("set_id", "n").agg(F.sort_array(F.collect_list(F.struct("df", "h"))).alias("order"))
        .select("set_id", "n", (F.col("n") - F.size("order")).alias("own"), F.explode(F.expr(
            f"slice(order, 1, cast(greatest(0, {prefix} - (n - size(order))) as int))")).alias("o"))
        .select("set_id", "n", "own", F.col("o.h").alias("h")), "meeting")
    fits = F.expr(f"least(n_a, n_b) * 100 >= greatest(n_a, n_b) * {percent}")
    # the centre has the fewest n-grams of its own: of edited copies, the original
    middle = meeting.groupBy("h").agg(F.min(F.struct("own", "set_id", "n")).alias("m")).select(
        "h", F.col("m.set_id").alias("b"), F.col("m.n").alias("n_b"))
    stars = (
        meeting.withColumnsRenamed({"set_id": "a", "n": "n_a"}).join(middle, "h")
        .where("a <> b").where(fits).select("a", "b").distinct()
    )
    links = stored(_overlapping(stars, fragments, percent), "links")
    roots = components(links)
    placed = meeting.join(roots, meeting["set_id"] == roots["node"], "left").select(
        "h", "set_id", "n", "own", F.coalesce("root", "set_id").alias("root"))
    apart = placed.groupBy("h").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("met"),
        F.min(F.struct("own", "set_id")).alias("m")).where("low < high").select("h", "met", F.col("m.set_id").alias("centre"))
    rest = stored(placed.join(apart, "h"), "apart")
    few = rest.where(F.col("met") <= CROWD)
    pairs = (
        few.select("h", F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("root").alias("root_a"))
        .join(few.select("h", F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("root").alias("root_b")), "h")
        .where("root_a < root_b").where(fits).select("a", "b")
        .unionByName(_pairs_by_difference(rest.where(F.col("met") > CROWD), sets, percent)).distinct()
    )
    more = _overlapping(pairs, fragments, percent)
    return components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_id`` and ``n_shingles`` of each document, and the
    ``best`` of its group: the smallest id that isn't null, and of its texts
    the one with the smallest ``text_id``. It is null for empty sets."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_id(docs).alias("text_id"), "text")
    sizes = stored(rows.mapInArrow(
        _first(words), "doc_id long, text_id long, n_shingles long, set_id long, first array<int>"), "sets")
    classes = sizes.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")).alias("best"),
        F.first("n_shingles").alias("n"))
    alone = (
        sizes.select(F.explode("first").alias("h"), "set_id").groupBy("h")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other")).where("set_id = other")
        .groupBy("set_id").agg(F.count("*").alias("own"))
    )
    open_ = classes.join(alone, "set_id", "left").where(
        F.coalesce("own", F.lit(0)) * 100 <= F.col("n") * (100 - percent))
    named = F.xxhash64("doc_id").alias("name")
    needed = docs.sparkSession.sparkContext.broadcast(slots_of(open_.select("best.doc_id").select(named), rows.count()))
    sets = stored(
        rows.select("text", named)
        .mapInArrow(_whole(words, needed), "set_id long, shingles array<long>").dropDuplicates(["set_id"]), "open")
    roots = similar_sets(sets, percent)
    grouped = classes.join(roots, classes["set_id"] == roots["node"], "left").select(
        "set_id", "best", F.coalesce("root", "set_id").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("best").alias("best"))
    found = grouped.select("set_id", "root").join(smallest, "root").select("set_id", "best")
    return sizes.join(found, "set_id", "left").select("doc_id", "text_id", "n_shingles", "best")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (the size of its set)
    and ``component_id``, the smallest ``doc_id`` it is linked with, directly
    or through others, or its own.

    A set holds the distinct runs of ``words`` words of the whole text after
    lower-casing A-Z; a shorter text is one run, and a null text or one
    without words has an empty set and no links. Two documents are linked
    when their sets' intersection is at least ``percent`` hundredths of their
    union. N-grams and whole sets are told apart by 64-bit hashes. Other
    columns of ``docs`` are not read; repeated rows are linked like copies.
    """
    return _grouped(docs, words, percent).select(
        "doc_id", "n_shingles", F.coalesce("best.doc_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of similar documents, with its
    smallest ``doc_id``, and all rows without words; all columns stay as they
    were. Rows with a null id stand for a group only where no other does."""
    kept = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_id") == F.col("best.text_id"))
    return chosen(docs, _grouped(docs, words, percent).where("best is not null").select(
        "doc_id", "text_id", kept.alias("kept")))
