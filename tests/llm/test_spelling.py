"""Spelling variants against a comparison of all pairs of words."""

import collections
import random
import re

from tablewatch.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(words, shortest=7, least=2, factor=10):
    """All variants by comparing every word with every other."""
    counts = {w: n for w, n in collections.Counter(words).items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    forms = {w: v for w, v in best.items() if v and counts[v] >= factor * counts[w]}
    rows = []
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        rows.append((w, forms.get(w), root, n, len(near[w]), counts[forms[w]] if w in forms else None))
    return sorted(rows)


def _words():
    """Made-up words of few letters, with edited ones of very different counts."""
    dice, words = random.Random(8), []
    for i in range(60):
        word = "".join(dice.choices("abcéü", k=dice.randint(6, 10)))
        words += [word] * dice.choice([1, 2, 30, 400])
        for _ in range(6):
            at, kind = dice.randrange(len(word)), dice.randrange(3)
            word = word[:at] + dice.choice("abcéüz") * (kind > 0) + word[at + (kind < 2) :]
            words += [word] * dice.choice([1, 2, 3, 30])
    return words + ["a" * 500] * 2 + ["a" * 499] * 30 + ["𝒳letters"] * 2 + ["xletters"] * 20


def test_variants_match_all_pairs(spark, monkeypatch):
    words = _words()
    table = spark.createDataFrame([(w, 1) for w in [*words, None]], "word string, n int").repartition(4)
    want = brute(words)
    assert any(r[1] and r[2] != r[1] for r in want)  # chains of forms occur
    assert sorted(map(tuple, spelling.spelling_variants(table).collect())) == want
    monkeypatch.setattr(spelling, "PASS", 40)  # a vocabulary beyond one pass
    assert sorted(map(tuple, spelling.spelling_variants(table).collect())) == want
    assert spelling.spelling_variants(table.limit(0)).collect() == []


def test_runs_of_letters(spark):
    texts = ["Überall STRASSE, straße1straßen", None, "", "short", "ÀÉÎÕÜßÿ abcdefg" * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    upper = {c: c + 32 for c in range(65, 91)}
    want = [(i, w.translate(upper)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7]
    assert sorted(map(tuple, spelling.word_runs(docs).collect())) == sorted(want)
