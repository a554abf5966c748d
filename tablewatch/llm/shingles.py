"""Word shingles of texts as 64-bit hashes, vectorised with numpy."""

from __future__ import annotations

import numpy as np

from tablewatch.llm import rolling

# A-Z become a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Blank, tab, line feed, vertical tab, form feed and carriage return part words.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of each word of a UTF-8 text after lower-casing A-Z, in order."""
    data = LOWER[np.frombuffer(text, np.uint8)]
    edge = np.diff(np.concatenate(([True], SPACE[data], [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    return rolling.substring_hashes(rolling.prefix_sums(data), starts, ends)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words of a text.

    A shorter text with at least one word has a single shingle, its whole
    word sequence; an empty or null text has none.
    """
    w = word_hashes(text) if text else np.zeros(0, np.uint64)
    if not len(w):
        return w
    width = min(words, len(w))
    count = len(w) - width + 1
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = rolling.mix(out * np.uint64(rolling.BASE) + w[k : k + count])
    return np.unique(out)
