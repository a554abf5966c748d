"""Groups words that differ by one letter and finds the usual spelling of each.

To find a word's neighbours, all words that one edit makes of it are looked
up in Bloom filters over the vocabulary: one filter for each word length, and
all bits of a word within one 64-bit block. Only edits that may be words are
spelled out and joined with the vocabulary, which removes the false hits.
Hashes are sums over letters, so that each edit costs a few operations and no
text is made for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm import rolling
from tablewatch.llm.tables import stored

#: Words are runs of these letters.
LETTERS = r"A-Za-zÀ-ÿ"
#: Filter blocks for a hundred words: some 16 bits for each word.
BLOCKS = 25
#: Blocks that are sent to every task at once (64 MB); a larger vocabulary is
#: searched in several passes.
PASS = 1 << 23
#: Blocks that one row brings to Spark's driver.
PIECE = 1 << 13
#: Words above this length share a filter.
LONGEST = 64
#: Words that a task looks up.
TASK = 50_000


def word_runs(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` for each run of at least ``shortest`` letters in
    ``text``, with A-Z in lower case. A null text has none."""
    run = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0)))
    upper = "".join(map(chr, range(65, 91)))
    return docs.select("doc_id", run.alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


class _Words:
    """Words of one length as rows of letters, with their hashes."""

    def __init__(self, words: list[str]):
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
        self.up = rolling.powers(self.letters.shape[1])[0][: self.letters.shape[1]]
        self.values = rolling.mix(self.letters.astype(np.uint64) + np.uint64(1))
        self.sums = np.cumsum(self.values * self.up, axis=1)
        self.whole = self.sums[:, -1:]

    def deletions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, place and hash of each word that lacks a letter. Of equal
        neighbouring letters the last goes."""
        before = self.sums - self.values * self.up
        after = (self.whole - self.sums) * np.uint64(rolling.INVERSE)
        row, place = np.nonzero(np.diff(self.letters.astype(np.int64), axis=1, append=-1))
        return row, place, (before + after)[row, place]

    def replacements(self, letter: int, value: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for each word with ``letter`` in place of a smaller one."""
        row, place = np.nonzero(self.letters < letter)
        return row, place, self.whole[row, 0] + (value - self.values[row, place]) * self.up[place]


class Filters:
    """Where the filter of each word length lies among all blocks."""

    def __init__(self, counts: dict[int, int]):
        self.sizes = {n: counts[n] * BLOCKS // 100 + 1 for n in sorted(counts)}
        self.starts, self.blocks = {}, 0
        for n, size in self.sizes.items():
            self.starts[n], self.blocks = self.blocks, self.blocks + size

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray] | None:
        """Block and bits of each word, or None where no word is that long."""
        shard = min(length, LONGEST)
        if shard not in self.sizes:
            return None
        h = rolling.mix(hashes + np.uint64(length))
        block = (h >> np.uint64(32)) * np.uint64(self.sizes[shard]) >> np.uint64(32)
        bits = np.zeros(len(h), np.uint64)
        for k in range(4):
            bits |= np.uint64(1) << (h >> np.uint64(6 * k) & np.uint64(63))
        return block.astype(np.int64) + self.starts[shard], bits


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, _Words]]:
    """Words of each length, and where they stand in the list."""
    sizes = np.array([len(w) for w in words], np.int64)
    for length in np.unique(sizes):
        at = np.flatnonzero(sizes == length)
        step = max(1, (1 << 20) // int(length))
        for part in np.split(at, range(step, len(at), step)):
            yield part, _Words([words[i] for i in part])


def _filled(filters: Filters, start: int, size: int):
    """Two steps that fill ``size`` blocks from ``start`` on."""

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in _by_length(batch.column(0).to_pylist()):
                block, bits = filters.places(words.whole[:, 0], words.letters.shape[1])
                here = (block >= start) & (block < start + size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((block[here] - start) // PIECE), pa.array(block[here] - start), pa.array(bits[here].view(np.int64))],
                    ["piece", "block", "bits"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            piece, block, bits = (c.to_numpy() for c in batch.columns)
            for p in np.unique(piece):
                blocks = found.setdefault(int(p), np.zeros(PIECE, np.int64))
                np.bitwise_or.at(blocks, block[piece == p] % PIECE, bits[piece == p])
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.int64()), pa.array([b.tobytes() for b in found.values()], pa.binary())], ["piece", "blocks"])

    return marks, pieces


def _probe(filters: Filters, table, start: int, alphabet: list[int]):
    def hits(edits, length: int, letter: str) -> list[tuple[int, int, str]]:
        row, place, hashes = edits
        found = filters.places(hashes, length)
        if found is None:
            return []
        block, bits = found[0] - start, found[1]
        here = np.flatnonzero((block >= 0) & (block < len(table.value)))
        here = here[table.value[block[here]] & bits[here] == bits[here]]
        return [(r, p, letter) for r, p in zip(row[here].tolist(), place[here].tolist(), strict=True)]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = rolling.mix(np.array(alphabet, np.uint64) + np.uint64(1))
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for at, words in _by_length(texts):
                length = words.letters.shape[1]
                found = hits(words.deletions(), length - 1, "")
                for letter, value in zip(alphabet, values, strict=True):
                    found += hits(words.replacements(letter, value), length, chr(letter))
                source = [int(at[r]) for r, _, _ in found]
                made = [texts[i][:p] + c + texts[i][p + 1 :] for i, (_, p, c) in zip(source, found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(source, pa.int64())) for c in batch.columns), pa.array(made, pa.string())], ["word", "n", "near"])

    return probe


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """Each pair of words in ``vocabulary`` (``word``, unique, and ``n``) that
    one inserted, deleted or replaced letter parts: ``word``, ``n``, ``near``
    and ``near_n``. Every pair is found once, from either side."""
    context = vocabulary.sparkSession.sparkContext
    shard = F.least(F.length("word"), F.lit(LONGEST))
    filters = Filters({r[0]: r[1] for r in vocabulary.groupBy(shard).count().collect()})
    alphabet = sorted(ord(r[0]) for r in vocabulary.select(F.explode(F.split("word", ""))).distinct().collect() if r[0])
    found = None
    for start in range(0, filters.blocks, PASS):
        size = min(PASS, filters.blocks - start)
        marks, pieces = _filled(filters, start, size)
        rows = vocabulary.select("word").mapInArrow(marks, "piece long, block long, bits long").repartition("piece").mapInArrow(
            pieces, "piece long, blocks binary").toArrow()
        table = np.zeros(size + PIECE, np.uint64)
        for piece, blocks in zip(*(c.to_pylist() for c in rows.columns), strict=True):
            table[piece * PIECE : (piece + 1) * PIECE] = np.frombuffer(blocks, np.uint64)
        probe = _probe(filters, context.broadcast(table[:size]), start, alphabet)
        maybe = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string")
        found = maybe if found is None else found.unionByName(maybe)
    words = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    if found is None:
        return vocabulary.select("word", "n").join(words, F.lit(False))
    return found.join(words, "near").select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of the forms that follow it. Each step
    follows twice as many forms at once; as forms are ever more frequent, a
    chain has few."""
    now = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        up = now.select(F.col("word").alias("root"), F.col("root").alias("above"))
        if now.join(up, "root", "left_semi").isEmpty():
            return now
        now = stored(now.join(up, "root", "left").select("word", F.coalesce("above", "root").alias("root")), "forms")


def spelling_variants(words: DataFrame, shortest: int = 7, least: int = 2, factor: int = 10) -> DataFrame:
    """One row for each distinct ``word`` of ``words`` (a row per occurrence)
    that has at least ``shortest`` letters and occurs ``least`` times.

    Returned are ``word``; ``form``, the most frequent word that one letter
    parts from it, if that occurs ``factor`` times as often (ties: the first
    by code points; else null); ``root``, where following forms ends, the word
    itself without one; ``n``, its occurrences; ``n_near``, words that one
    letter parts from it; and ``form_n``, those of the form. Null words are
    left out; other columns are not read.
    """
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    vocabulary = stored(counts, "counts")
    tasks = max(vocabulary.sparkSession.sparkContext.defaultParallelism, vocabulary.count() // TASK)
    vocabulary = stored(vocabulary.repartition(tasks, "word"), "vocabulary")
    pairs = stored(neighbours(vocabulary), "pairs")
    both = pairs.unionByName(pairs.select(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    near = both.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    judged = vocabulary.join(near, "word", "left")
    often = -F.col("best.n") >= factor * F.col("n")
    judged = stored(judged.select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, -F.col("best.n")).alias("form_n")), "judged")
    return judged.join(_roots(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
