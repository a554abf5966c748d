"""Sampled segmentations over the piece lattice of a SentencePiece model.

All pieces that match a text form a lattice. Forward filtering sums, for
every position, the probability of the ways to reach it; backward sampling
then draws a segmentation from the end, each with its exact probability.
Draws come from a hash of the row's key and the place in the text, so a row
is always segmented alike, whatever rows are processed with it.

No piece reaches over the start of a word, so the lattice falls into one part
per word. Filtering is done once for each distinct word of a batch, and all
words are sampled together, one piece at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.rolling import mix

BLANK = "▁"
#: A word with the blanks before it, or blanks at the end. Longer ones are cut
#: at these lengths, which no piece then reaches over.
WORD = re.compile(r" {0,500}[^ ]{1,500}| {1,500}")
#: Stands between words; no text has it, as it isn't a character of its own.
GAP = "\ud800"
#: Words that are segmented together.
TOGETHER = 1 << 20


class Matcher:
    """Finds all ``words`` (text to number) in a text by walking a trie from
    every position at once, one letter a step."""

    def __init__(self, words: dict[str, int]):
        children: dict[int, int] = {}
        word = [-1]
        for text, number in words.items():
            node = 0
            for letter in text:
                node = children.setdefault(node << 21 | ord(letter), len(word))
                if node == len(word):
                    word.append(-1)
            word[node] = number
        self.word = np.array(word, np.int32)
        keys = np.array(sorted(children), np.int64)
        self.keys, self.nodes = keys, np.array([children[k] for k in keys.tolist()], np.int32)
        plain = keys % (1 << 21) < 128
        self.plain = np.zeros((len(word), 128), np.int32)  # plain letters need no search
        self.plain[keys[plain] >> 21, keys[plain] % 128] = self.nodes[plain]

    def _step(self, node: np.ndarray, letter: np.ndarray) -> np.ndarray:
        after = self.plain[node, letter & 127]
        other = np.flatnonzero(letter > 127)
        if len(other):
            key = node[other].astype(np.int64) << 21 | letter[other]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            after[other] = np.where(self.keys[at] == key, self.nodes[at], 0)
        return after

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and word of every match, the longest words first."""
        letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32)
        start, node, found = np.arange(len(letters), dtype=np.int32), np.zeros(len(letters), np.int32), []
        length = 0
        while len(start):
            node = self._step(node, letters[start + length])
            length += 1
            word = self.word[node]
            hit = np.flatnonzero(word >= 0)
            found.append((start[hit], start[hit] + length, word[hit]))
            more = np.flatnonzero((node > 0) & (start + length < len(letters)))
            start, node = start[more], node[more]
        return tuple(map(np.concatenate, zip(*found[::-1], strict=True)))


class PieceLattice:
    """Encoder and decoder for the model file at ``path``.

    Pieces are weighted by Zipf's law on their place in the vocabulary,
    raised to ``sharpness``: larger values prefer likelier segmentations.
    Characters without a piece of their own are spelled in byte pieces.
    """

    def __init__(self, path: str, sharpness: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        self.surface: list[bytes] = [b""] * size
        for value, i in self.bytes.items():
            self.surface[i] = bytes([value])
        rank = np.arange(1, size + 1, dtype=float)
        self.weight = -sharpness * np.log(rank * np.log(size))
        words, self.single = {}, set()
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or BLANK in piece.lstrip(BLANK):
                continue
            self.surface[i] = piece.replace(BLANK, " ").encode()
            words[piece.replace(BLANK, " ")] = i
            if len(piece) == 1:
                self.single.add(piece.replace(BLANK, " "))
        self.matcher = Matcher(words)

    def _edges(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every match; a character without a piece
        has a negative number that tells its code point."""
        start, end, piece = self.matcher.find(text)
        if odd := set(text) - self.single - {GAP}:
            rest = re.finditer("[" + re.escape("".join(odd)) + "]", text)
            more = np.array([(m.start(), -1 - ord(m[0])) for m in rest], np.int32)
            start, end = np.append(start, more[:, 0]), np.append(end, more[:, 0] + 1)
            piece = np.append(piece, more[:, 1])
        return start, end, piece

    def segment(self, words: list[str], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of each word, and the number of pieces per word.

        ``draws`` seeds each word. Pieces are in reading order.
        """
        distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
        which = np.fromiter(map(distinct.__getitem__, words), np.int64, len(words))
        text = GAP.join(distinct) + GAP
        ends = np.cumsum([len(w) + 1 for w in distinct]) - 1
        firsts = np.concatenate(([0], ends[:-1] + 1))
        start, end, piece = self._edges(text)
        weight = np.where(piece >= 0, self.weight[np.maximum(piece, 0)], 4 * self.weight.min())
        first_of = np.repeat(firsts, ends - firsts + 1).astype(np.int32)
        depth = end - first_of[start]
        order = np.argsort(depth.astype(np.int64) << 32 | end, kind="stable")
        start, end, piece, weight, depth = (x[order] for x in (start, end, piece, weight, depth))
        node = np.flatnonzero(np.concatenate(([True], end[1:] != end[:-1])))  # first edge into each position
        reach = np.zeros(len(text) + 1)
        share = np.empty(len(end))
        levels = np.searchsorted(depth, np.arange(1, depth.max(initial=0) + 2))
        for a, b in zip(levels[:-1], levels[1:], strict=True):
            into = node[np.searchsorted(node, a) : np.searchsorted(node, b)] - a
            if not len(into):
                continue
            score = reach[start[a:b]] + weight[a:b]
            counts = np.diff(np.append(into, b - a))
            top = np.maximum.reduceat(score, into)
            part = np.exp(score - np.repeat(top, counts))
            total = np.add.reduceat(part, into)
            reach[end[a:b][into]] = top + np.log(total)
            share[a:b] = part / np.repeat(total, counts)
        number = np.zeros(len(text) + 1, np.int64)
        number[end[node]] = np.arange(len(node))
        counts = np.diff(np.append(node, len(end)))
        for k in range(1, counts.max(initial=0)):
            later = node[counts > k] + k
            share[later] += share[later - 1]
        # whole numbers, so that a draw means the same wherever its word stands
        share = np.minimum(share * 2.0**32, 2**32 - 1).astype(np.uint32)
        at, active, taken, owner = ends[which], np.arange(len(words)), [], []
        goal = firsts[which]
        while len(active):
            draws = mix(draws + np.uint64(0x9E3779B97F4A7C15))
            k = number[at]
            drawn = (draws >> np.uint64(32)).astype(np.uint32)
            edge = node[k]
            last = edge + counts[k] - 1
            on = np.flatnonzero((share[edge] <= drawn) & (edge < last))
            while len(on):
                edge[on] += 1
                on = on[(share[edge[on]] <= drawn[on]) & (edge[on] < last[on])]
            taken.append(piece[edge])
            owner.append(active)
            at = start[edge]
            more = at > goal
            at, active, goal, draws = at[more], active[more], goal[more], draws[more]
        if not taken:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        pieces, owner = np.concatenate(taken)[::-1], np.concatenate(owner)[::-1]
        return pieces[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _spelled(self, pieces: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replaces characters without a piece by the pieces of their bytes."""
        odd = np.flatnonzero(pieces < 0)
        spelled = [[self.bytes[b] for b in chr(-1 - p).encode()] for p in pieces[odd].tolist()]
        sizes = np.ones(len(pieces), np.int64)
        sizes[odd] = [len(x) for x in spelled]
        places = np.repeat(pieces < 0, sizes)
        pieces, owner = np.repeat(pieces, sizes), np.repeat(owner, sizes)
        pieces[places] = [i for x in spelled for i in x]
        return pieces, owner

    def encode(self, texts: list[str], seeds: list[int]) -> list[np.ndarray]:
        """Ids of one sampled segmentation of each text.

        A blank is put before the text; blanks before a word belong to its
        pieces.
        """
        words, keys, owner = [], [], []
        for i, (text, seed) in enumerate(zip(texts, seeds, strict=True)):
            own = WORD.findall(" " + text)
            words += own
            keys.append(mix(np.arange(len(own), dtype=np.uint64) + mix(np.array([seed % 2**64], np.uint64))))
            owner.append(np.full(len(own), i))
        key, of = np.concatenate(keys), np.concatenate(owner)
        found, whose = [], []
        for at in range(0, len(words), TOGETHER):
            part = slice(at, at + TOGETHER)
            pieces, counts = self.segment(words[part], key[part])
            pieces, rows = self._spelled(pieces, np.repeat(of[part], counts))
            found.append(pieces.astype(np.int32))
            whose.append(rows)
        ends = np.cumsum(np.bincount(np.concatenate(whose), minlength=len(texts)))
        return np.split(np.concatenate(found), ends[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text that :meth:`encode` was given, whichever segmentation."""
        return b"".join(map(self.surface.__getitem__, ids.tolist())).decode()[1:]


def sampled_pieces(docs: DataFrame, model: str, sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """One row per document: ``doc_id``, its sampled piece ids ``ids``, their
    number ``n_pieces`` and ``lossless``, whether they decode to the text.

    Rows with equal ``doc_id`` and text get equal ids; ``seed`` draws others.
    A null text counts as empty, and an empty one is a single blank. Other
    columns of ``docs`` are not read.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(model, sharpness)
        for batch in batches:
            sizes = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(1)])
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(sizes // (1 << 23))) + 1):
                if not len(part):
                    continue
                rows = batch.slice(part[0], len(part))
                texts = [t or "" for t in rows.column(1).to_pylist()]
                ids = lattice.encode(texts, [hash((seed, i)) for i in rows.column(0).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([lattice.decode(x) == t for x, t in zip(ids, texts, strict=True)])],
                    ["doc_id", "ids", "n_pieces", "lossless"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sample, "doc_id long, ids array<int>, n_pieces long, lossless boolean")
