"""The prefix trie of conversations: which openings they share, and what that saves.

Every place of a conversation is known by a hash of all turns up to it. Tasks
put batches of conversations into a z-fast trie each (:mod:`fast_trie`), where
an opening that many share is one node, spread its nodes out into places and
add up what lies below them; only these sums are shuffled. The trie is built
twice, as the second sums need to know each place's smallest conversation:

* A place is *owned* by the smallest conversation that runs through it. The
  places that one owns are the last ones of its path, so a count tells them.
* All turns that a conversation does not own are those it shares with smaller
  ones, so their words are what it saves, at each place for the turns below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm import ordered
from tablewatch.llm.fast_trie import FastTrie, places
from tablewatch.llm.tables import stored

#: Places of a conversation that are put into a trie as one path. The next
#: ones form a path of their own that starts where this one ends.
SPAN = 4096
#: Places in one trie.
BATCH = 500_000
#: Ids whose text is joined before it is hashed.
JOINED = 1000
#: Nodes with more than this share of all places as children are joined apart.
CROWDED = 1000

WORD = r"[^\x20\x09-\x0D]+"
KEY = ["a", "b"]


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``SPAN`` places of a conversation: ``conv_id``, its
    ``length`` and ``words``, places ``before``, and lists with one entry for
    the place before and each place: hash (``a``, ``b``) and words ``said``
    until then. The first place is the root."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("h"), F.xxhash64(text, role, F.lit(1)).alias("g"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n"))
    roots = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), *(F.lit(0).cast("long").alias(c) for c in "hgn"))
    order = ["kind", "turn", "h", "g"]
    parts = ordered.dealt(rows.unionByName(roots), "conv_id", order)
    counted = stored(ordered.running(parts, "conv_id", order, ordered.SUM, place=F.lit(1).cast("long"), said=F.col("n")), "places")
    hashed = stored(ordered.running(
        counted, "conv_id", order, ordered.XOR, a=F.xxhash64("place", "h"), b=F.xxhash64("g", "place")).select(
        "conv_id", "place", "said", *KEY), "prefixes")
    span = F.floor((F.col("place") - 1) / SPAN)
    both = F.when(F.col("place") % SPAN == 0, F.array(span, span + 1)).otherwise(F.array(span))
    entry = F.struct("place", "a", "b", "said")
    sizes = hashed.groupBy("conv_id").agg(F.max("place").alias("length"), F.max("said").alias("words"))
    return (
        hashed.select("conv_id", F.explode(both).alias("span"), entry.alias("entry"))
        .groupBy("conv_id", "span").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
        .withColumn("entries", F.when(F.col("span") == 0, F.concat(F.array(F.expr(
            "named_struct('place', 0L, 'a', 0L, 'b', 0L, 'said', 0L)")), "entries")).otherwise(F.col("entries")))
        .where("size(entries) > 1").join(sizes, "conv_id")
        .select("conv_id", "length", "words", (F.col("span") * SPAN).alias("before"), *(F.col(f"entries.{c}").alias(c) for c in ("a", "b", "said")))
    )


class _Batch:
    """Paths of one trie, with their lists end to end."""

    def __init__(self) -> None:
        self.trie, self.size, self.starts, self.lists = FastTrie(), 0, [], []

    def add(self, columns: list[np.ndarray]) -> int:
        self.starts.append(self.size)
        self.lists.append(columns)
        self.size += len(columns[0])
        return len(self.starts) - 1

    def spread(self, merge):
        """Hash of each place, that of the one before, the words of its turn,
        words before it, its place in the path, and its sums."""
        nodes = self.trie.edges(merge)
        node, row, place = places(nodes)
        a, b, said = (np.concatenate(c) for c in zip(*self.lists, strict=True))
        at = np.array(self.starts)[row] + place
        sums = np.array([n.values for n in nodes], np.int64)[node]
        return a[at], b[at], a[at - 1], b[at - 1], said[at] - said[at - 1], said[at - 1], place, sums


def _batches(batches: Iterator[pa.RecordBatch], put, emit) -> Iterator[pa.RecordBatch]:
    now = _Batch()
    for batch in batches:
        lists = [batch.column(c) for c in ("a", "b", "said")]
        offsets = lists[0].offsets.to_numpy()
        flat = [c.values.to_numpy() for c in lists]
        scalars = [batch.column(c).to_pylist() for c in batch.schema.names if c not in ("a", "b", "said")]
        for low, high, *rest in zip(offsets[:-1], offsets[1:], *scalars, strict=True):
            columns = [c[low:high] for c in flat]
            put(now.trie, columns[0].tolist(), now.add(columns), *rest)
            if now.size >= BATCH:
                yield emit(now)
                now = _Batch()
    if now.trie.tops:
        yield emit(now)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each place: conversations, the smallest one, and the greatest length."""
    def merge(x, y):
        return x[0] + y[0], min(x[1], y[1]), max(x[2], y[2]), x[3]

    def put(trie, path, row, conv_id, length, before):
        node = trie.place(path, row, len(path) - 1)
        value = (1, conv_id, length, before)
        node.values = value if node.values is None else merge(node.values, value)

    def emit(batch):
        a, b, up_a, up_b, words, _, place, sums = batch.spread(merge)
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (a, b, up_a, up_b, place + sums[:, 3], words, sums[:, 0], sums[:, 1], sums[:, 2])],
            ["a", "b", "up_a", "up_b", "place", "words", "n_convs", "conv_id", "longest"])

    return _batches(batches, put, emit)


def _save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each place: the leaves and the saved words at or below it."""
    def merge(x, y):
        return tuple(map(sum, zip(x, y, strict=True)))

    def put(trie, path, row, before, shared, shared_words, leaf):
        for end, value in ((len(path) - 1, (leaf, 0, 0)), (min(shared - before, len(path) - 1), (0, 1, shared_words))):
            if end > 0 and any(value):
                node = trie.place(path, row, end)
                node.values = value if node.values is None else merge(node.values, value)

    def emit(batch):
        a, b, _, _, _, said, _, sums = batch.spread(merge)
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (a, b, sums[:, 0], sums[:, 2] - sums[:, 1] * said)], ["a", "b", "n_leaves", "saved_tokens"])

    return _batches(batches, put, emit)


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, ids = (c.to_numpy() for c in batch.columns)
        turns = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) if len(a) else []
        starts = [s for low, high in zip(turns, [*turns[1:], len(a)], strict=True) for s in range(low, high, JOINED)]
        texts = [",".join(map(str, ids[s : min(s + JOINED, e)])) for s, e in zip(starts, [*starts[1:], len(a)], strict=True)]
        at = np.array(starts, np.int64)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (a[at], b[at], ids[at])), pa.array(texts, pa.string())], ["a", "b", "first", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, state = None, None

    def done(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0][i] for r in rows], pa.int64()) for i in (0, 1)] + [pa.array([r[1] for r in rows], pa.string())],
            ["a", "b", "ends_sha256"])

    for batch in batches:
        rows = []
        for a, b, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3)), strict=True):
            if (a, b) == last:
                state.update(b",")
            else:
                if last:
                    rows.append((last, state.hexdigest()))
                last, state = (a, b), hashlib.sha256()
            state.update(ids.encode())
        yield done(rows)
    if last:
        yield done([(last, state.hexdigest())])


def _ends(paths: DataFrame) -> DataFrame:
    """The hash over the ids of the conversations that end at each place.
    Ids are sorted and joined by many tasks, also those of one place."""
    ends = paths.where(F.col("before") + F.size("a") - 1 == F.col("length")).select(
        F.element_at("a", -1).alias("a"), F.element_at("b", -1).alias("b"), "conv_id")
    joined = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInArrow(
        _join_ids, "a long, b long, first long, ids string")
    return joined.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(
        _hash_ids, "a long, b long, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Adds ``parent_conv_id``. A parent with a great share of all places as
    its children is sent to every task: there are at most ``CROWDED``."""
    up = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.col("n_children") > nodes.count() / CROWDED
    crowded = F.broadcast(up.where(many).drop("n_children"))
    rest = nodes.join(crowded.select("up_a", "up_b"), ["up_a", "up_b"], "left_anti")
    return nodes.join(crowded, ["up_a", "up_b"]).unionByName(
        rest.join(up.where(~many).drop("n_children"), ["up_a", "up_b"], "left"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per place of the trie: each distinct sequence of a
    conversation's first ``depth`` turns, from the root (0) on.

    ``turns`` holds ``conv_id``, ``turn`` (the order; nulls first), ``role``
    and ``text``; a turn is known by both, and null counts as empty.
    ``conversations`` lists all ``conv_id``, where some have no turns. Returned
    are ``conv_id`` (the smallest one that starts so), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (places without children at or below), ``saved_tokens``
    (words that need not be kept twice, at or below) and ``ends_sha256`` (of
    the sorted ids that end here, joined by commas).

    Rows without ``conv_id`` are left out, repeated rows are turns of their
    own, and turns with one number are ordered by hash. Other columns are not
    read. Without conversations there is no root either.
    """
    paths = stored(_paths(turns, turns if conversations is None else conversations), "paths")
    counts = paths.select("conv_id", "length", "before", "a", "b", "said").mapInArrow(
        _count, "a long, b long, up_a long, up_b long, place long, words long, n_convs long, conv_id long, longest long")
    same = ["up_a", "up_b", "place", "words"]
    nodes = stored(counts.groupBy(*KEY).agg(
        *(F.min(c).alias(c) for c in (*same, "conv_id")), F.sum("n_convs").alias("n_convs"), F.max("longest").alias("longest")), "nodes")
    owned = nodes.groupBy("conv_id").agg(
        F.count("*").alias("places"), F.sum("words").alias("own"), F.max((F.col("longest") == F.col("place")).cast("long")).alias("leaf"))
    none = F.lit(0).cast("long")
    saved = paths.join(owned, "conv_id", "left").select(
        "before", (F.col("length") - F.coalesce("places", none)).alias("shared"), (F.col("words") - F.coalesce("own", none)).alias("shared_words"),
        F.coalesce("leaf", none).alias("leaf"), "a", "b", "said").mapInArrow(_save, "a long, b long, n_leaves long, saved_tokens long")
    sums = saved.groupBy(*KEY).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    children = nodes.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    found = stored(
        nodes.join(sums, KEY).join(children, KEY, "left").join(_ends(paths), KEY, "left")
        .withColumn("n_children", F.coalesce("n_children", none)), "trie")
    return _with_parents(found).select(
        "conv_id", (F.col("place") - 1).alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
