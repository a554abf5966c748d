"""Deep-shallow sorting of suffixes, to find those that repeat.

Suffixes are first sorted by multikey quicksort, eight bytes a key, down to a
shallow depth only. Groups that still agree are put into blind tries: each
suffix of a group is compared once with the group's first one and hangs below
the place where the two part; suffixes that hang below one branch form the
next, deeper group. All tries of a block grow together, level by level.
"""

from __future__ import annotations

import numpy as np

#: Bytes that the shallow sort looks at.
SHALLOW = 16


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, the first one most significant."""
    out = np.zeros(len(text) - 7, np.uint64)
    for k in range(8):
        out = out << np.uint64(8) | text[k : k + len(out)]
    return out


def _grouped(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by ``keys`` (the first counts most) and whether each place in
    it starts a group of equal ones."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    return order, new


def _tied(new: np.ndarray) -> np.ndarray:
    """Which places belong to groups of two or more."""
    return ~(new & np.append(new[1:], True))


def repeated(text: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """For each of ``places``, whether the ``length`` bytes of ``text`` from
    there on equal those from another of them."""
    found = np.zeros(len(places), bool)
    words = _words(np.concatenate([text, np.zeros(16, np.uint8)]))
    which, group = np.arange(len(places)), np.zeros(len(places), np.int64)
    depth = 0
    while depth < min(SHALLOW, length - length % 8) and len(which):
        order, new = _grouped(group, words[places[which] + depth])
        tied = _tied(new)
        which, group = which[order][tied], np.cumsum(new)[tied]
        depth += 8
    shared = np.full(len(which), depth)
    while len(which):
        first = np.append(True, group[1:] != group[:-1])
        leaf = np.flatnonzero(first)
        sizes = np.diff(np.append(leaf, len(which)))
        a, b = places[which], np.repeat(places[which[leaf]], sizes)
        common, active = shared.copy(), np.flatnonzero(~first)
        while len(active):
            x = words[a[active] + common[active]] ^ words[b[active] + common[active]]
            same = sum((x < np.uint64(1 << bits)).astype(np.int64) for bits in range(0, 57, 8))
            common[active] += same
            active = active[(same == 8) & (common[active] < length)]
        equal = ~first & (common >= length)
        found[which[equal]] = True
        found[which[leaf[np.bitwise_or.reduceat(equal, leaf)]]] = True
        rest = np.flatnonzero(~first & ~equal)
        if not len(rest):
            break
        order, new = _grouped(group[rest], common[rest], text[a[rest] + common[rest]])
        tied = _tied(new)
        rest = rest[order][tied]
        which, group, shared = which[rest], np.cumsum(new)[tied], common[rest] + 1
    return found
