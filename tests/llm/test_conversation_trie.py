"""The conversation trie against plain loops over all prefixes."""

import collections
import hashlib
import random

import pytest

from tablewatch.llm import conversation_trie
from tablewatch.llm.fast_trie import FastTrie


def _prefixes(length, letters, dice):
    path = [0]
    for _ in range(length):
        path.append(hash((path[-1], dice.choice(letters))))
    return path


def test_fast_trie_counts_every_prefix():
    for seed in range(300):
        dice, trie = random.Random(seed), FastTrie()
        want = collections.Counter()
        pool = [_prefixes(dice.randint(1, 40), "abc"[: dice.randint(1, 3)], dice) for _ in range(12)]
        for i in range(40):
            path = dice.choice(pool)
            end = dice.randint(1, len(path) - 1)
            node = trie.place(path, i, end)
            assert node.path[node.high] == path[end] and node.high == end
            node.values = 1 if node.values is None else node.values + 1
            want.update(path[1 : end + 1])
        got = {n.path[p]: n.values for n in trie.edges(lambda x, y: x + y) for p in range(n.low + 1, n.high + 1)}
        assert got == want


def brute(conversations):
    """All places of ``{conv_id: [(role, text), ...]}``."""
    members = collections.defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        rows.append((
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _made_up(seed, count, longest):
    """Made-up chats that often share their opening."""
    dice, chats = random.Random(seed), []
    for _ in range(count):
        old = dice.choice(chats) if chats else []
        new = [(dice.choice(["user", "assistant", ""]), " ".join(["word"] * dice.randint(0, 4))) for _ in range(dice.randint(0, longest))]
        chats.append(old[: dice.randint(0, len(old))] + new)
    return dict(zip(dice.sample(range(1000), count), chats, strict=True))


@pytest.mark.parametrize("span,seed", [(4096, 1), (3, 2), (1, 3)])
def test_trie_of_a_table(spark, monkeypatch, span, seed):
    monkeypatch.setattr(conversation_trie, "SPAN", span)
    chats = _made_up(seed, 60, 8)
    rows = [(c, d or None, r or None, t or None, 1) for c, turns in chats.items() for d, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", 1))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = conversation_trie.prefix_trie(turns, ids)
    assert sorted(map(tuple, got.collect()), key=str) == brute(chats)


def test_odd_tables(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert conversation_trie.prefix_trie(spark.createDataFrame([], schema)).collect() == []
    same = [("user", "one word"), ("user", "one word")]
    rows = [(c, 1, *t) for c in (5, 7) for t in same]  # one turn delivered twice
    got = conversation_trie.prefix_trie(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, got.collect()), key=str) == brute({5: same, 7: same})
