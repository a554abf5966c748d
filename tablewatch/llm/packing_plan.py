"""Which lengths share a sequence, decided on counts of lengths alone.

The plan follows the linear grouping scheme for bin packing. Large lengths
are sorted and cut into groups of equally many items, each rounded up to the
group's largest, which leaves few distinct sizes. For those, configurations
(multisets that fit one sequence) are chosen one after another, each as full
as possible and used as often as its sizes last. Actual items then take the
places of the rounded ones, and small items go by best fit into what is left.

Lengths are whole numbers up to the capacity, so the input has at most
``capacity`` entries however many items there are, and the plan speaks of
runs of items of one length and runs of sequences filled alike.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass


@dataclass(frozen=True)
class Run:
    """Items ``rank`` to ``rank + items - 1`` of ``length``: ``each`` of them
    in every sequence from ``sequence`` on, starting at ``offset``."""

    length: int
    rank: int
    items: int
    sequence: int
    each: int
    offset: int


class _Sequences:
    """Opened sequences as runs with equal free space."""

    def __init__(self, capacity: int):
        self.capacity, self.opened, self.plan = capacity, 0, []
        self.free: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def open(self, count: int) -> tuple[int, int]:
        first, self.opened = self.opened, self.opened + count
        return first, count

    def put(self, length: int, rank: int, each: int, free: int, first: int, count: int) -> int:
        """Puts ``each`` items into ``count`` sequences; returns their free space."""
        self.plan.append(Run(length, rank, each * count, first, each, self.capacity - free))
        return free - each * length


def _fullest(sizes: list[int], counts: list[int], capacity: int) -> list[int]:
    """How many of each size fill a sequence best, the first size among them."""
    room = capacity - sizes[0]
    reached, steps = 1, []
    for i, size in enumerate(sizes):
        for _ in range(min(counts[i] - (i == 0), room // size)):
            steps.append((i, reached))
            reached |= (reached << size) & ((1 << (room + 1)) - 1)
    left, chosen = reached.bit_length() - 1, [0] * len(sizes)
    chosen[0] = 1
    for i, before in reversed(steps):
        if not before >> left & 1:
            chosen[i] += 1
            left -= sizes[i]
    return chosen


def _grouped(large: list[tuple[int, int]], groups: int) -> list[list[list[int]]]:
    """Cuts ``(length, count)``, longest first, into groups of equally many
    items; each entry is ``[length, first rank, count]``."""
    total = sum(count for _, count in large)
    quota = -(-total // groups)
    out, room = [[]], quota
    for length, count in large:
        rank = 0
        while rank < count:
            if not room:
                out.append([])
                room = quota
            take = min(room, count - rank)
            out[-1].append([length, rank, take])
            rank, room = rank + take, room - take
    return out


def _pack(counts: dict[int, int], capacity: int, groups: int, small: int) -> _Sequences:
    state = _Sequences(capacity)
    large = sorted(((n, c) for n, c in counts.items() if n > small), reverse=True)
    queues = _grouped(large, groups) if large else []
    while queues := [q for q in queues if q]:
        sizes = [q[0][0] for q in queues]  # rounded up to the longest that is left
        left = [sum(c for _, _, c in q) for q in queues]
        chosen = _fullest(sizes, left, capacity)
        times = min(n // k for n, k in zip(left, chosen, strict=True) if k)
        runs = [(capacity, *state.open(times))]
        for queue, k in zip(queues, chosen, strict=True):
            for _ in range(k):
                filled = []
                for free, first, count in runs:
                    while count:
                        length, rank, items = queue[0]
                        n = min(count, items)
                        filled.append((state.put(length, rank, 1, free, first, n), first, n))
                        first, count = first + n, count - n
                        queue[0] = [length, rank + n, items - n]
                        if n == items:
                            queue.pop(0)
                runs = filled
        for free, first, count in runs:
            state.free[free].append((first, count))
    for length, count in sorted(((n, c) for n, c in counts.items() if n <= small), reverse=True):
        rank = 0
        while rank < count:
            free = next((f for f in range(length, capacity + 1) if state.free.get(f)), None)
            each = min((free or capacity) // length, count - rank)
            full = (count - rank) // each
            first, n = state.free[free].pop() if free is not None else state.open(full)
            if n > full:
                state.free[free].append((first + full, n - full))
                n = full
            rest = state.put(length, rank, each, free or capacity, first, n)
            state.free[rest].append((first, n))
            rank += each * n
    return state


def packing_plan(counts: dict[int, int], capacity: int, groups: tuple[int, ...] = (64, 256, 1024)) -> list[Run]:
    """The plan with the fewest sequences among several numbers of groups.

    ``counts`` has the number of items of each length from 1 to
    ``capacity``. Lengths up to an eighth of the capacity count as small.
    """
    if any(not 0 < n <= capacity for n in counts):
        raise ValueError("a length does not fit a sequence")
    return min((_pack(counts, capacity, g, capacity // 8) for g in groups), key=lambda s: s.opened).plan
