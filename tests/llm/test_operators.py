"""Each corpus operator against a brute-force version on small made-up texts,
with nulls, empty and repeated rows and columns that clash with inner names."""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewatch.llm import (
    exact_dedup, jobs, languages, licences, metric_tree, ngram_join, packing, pieces, quality, shard_tree,
    substring_dedup,
)
from tablewatch.llm.licence_terms import TERMS, evaluate, postfix
from tablewatch.llm.packing_plan import packing_plan

SCHEMA = "doc_id long, text string, root string, _first int, part string"


def _texts():
    dice = random.Random(5)
    words = ["".join(dice.choices("abcdeé", k=dice.randint(2, 7))) for _ in range(300)]
    base = [" ".join(dice.choices(words, k=dice.randint(60, 120))) for _ in range(12)]
    texts = list(base)
    for text in base[:6]:
        for edits in (1, 2, 4, 7):
            edited = text.split()
            for _ in range(edits):
                edited[dice.randrange(len(edited))] = dice.choice(words)
            texts.append(" ".join(edited))
    shared = base[7][:260]
    texts += [f"{dice.choice(words)} {shared} {dice.choice(words)}" for _ in range(5)]
    return texts + [base[0].upper(), base[0], base[0], "ab" * 300, "", None, " \n\t", "one", "One", "two words", "é"]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 101, t, "x", 1, "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def _lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_exact_duplicates(docs, counters):
    groups = collections.defaultdict(list)
    for r in docs.collect():
        groups[_lower(r.text)].append(r.doc_id)
    expected = sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                      for t, g in groups.items() for i in g)
    got = exact_dedup.exact_duplicates(docs, counters)
    assert _rows(got, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_repeated_rows_leave_one_whole_text(spark):
    # made-up texts; the long one was delivered twice, and once more in capitals
    long = " ".join(f"word{i}" for i in range(100))
    rows = [(7, long, "a"), (7, long, "b"), (7, long.upper(), "a"), (3, long, "a"), (None, "x", "a"), (None, "x", "a"), (8, None, "a"), (8, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text_id string")
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, _lower(r.text)) for r in kept.collect()) == [(0, "x"), (7, long), (8, "")]
    left = substring_dedup.without_repeats(ngram_join.one_of_each(kept), 200)
    assert sorted(_lower(r.text) for r in left.collect()) == ["", long, "x"]


def test_missing_and_reused_ids_lose_no_other_text(spark):
    # made-up texts: under one id, or none, stand a copy, a near copy, a blank and a text of its own
    text = {k: " ".join(f"{k}{i}" for i in range(100)) for k in "abc"}
    near = text["a"] + " end"
    rows = [(1, text["a"]), (9, text["a"])]
    rows += [(i, t) for i, own in ((None, "b"), (5, "c")) for t in (text["a"], near, " ", text[own])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("x"))
    key = lambda df: sorted((r.doc_id or 0, r.text) for r in df.collect())
    labels = spark.createDataFrame([], "doc_id long, quality int")
    accepted = quality.accepted_documents(docs, labels, docs["lang"], docs["lang"])
    assert key(accepted) == sorted((i or 0, t) for i, t in rows if t != " ")
    assert key(exact_dedup.without_duplicates(docs)) == sorted(
        [(9, text["a"]), (5, near), (5, " "), (0, text["b"]), (5, text["c"])])
    assert key(ngram_join.one_of_each(docs)) == sorted(
        [(1, text["a"]), (0, " "), (5, " "), (0, text["b"]), (5, text["c"])])


@pytest.mark.parametrize("crowd", [1, 32])
def test_similar_documents(docs, crowd, monkeypatch):
    monkeypatch.setattr(ngram_join, "CROWD", crowd)
    sets, root = {}, {}
    for r in docs.collect():
        w = re.findall("[^\x20\x09-\x0d]+", _lower(r.text))
        sets[r.doc_id] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = ngram_join.similar_documents(docs, 4, 85)
    assert _rows(got, "doc_id", "n_shingles", "component_id") == sorted((i, len(s), root[i]) for i, s in sets.items())


def test_differences_within_one_group_are_not_paired(spark):
    family = [(0, i, 5, h) for i in range(40) for h in (1, 2)]
    each = spark.createDataFrame([*family, (0, 90, 6, 2), (0, 90, 6, 3)], "centre long, set_id long, root long, h long")
    assert _rows(ngram_join._between_groups(each), "centre", "h", "df") == [(0, 2, 41)]


@pytest.mark.parametrize("most", [0, 20_000])
def test_repeated_bytes(docs, most, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SORTED", most)
    seen, rows = collections.Counter(), [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    for _, b in rows:
        seen.update(b[k:k + 50] for k in range(len(b) - 49))
    expected = []
    for i, b in rows:
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if seen[b[k:k + 50]] > 1:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(b, gone) if not g)
        expected.append((i, len(b), sum(gone), len([p for p in bytes(gone).split(b"\0") if p]), hashlib.sha256(kept).hexdigest()))
    got = substring_dedup.repeated_bytes(docs, 50)
    assert _rows(got, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(expected)
    cut = substring_dedup.without_repeats(docs, 50)
    assert cut.columns == docs.columns and cut.count() == len(rows)


def test_packing(docs):
    path = jobs.tokenizer_file("word_bpe_49k.json")
    full = packing.WordEncoder(path).full
    rows = packing.packed_documents(docs, path, 64).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for d in docs.collect():
        ids = [*full.encode(d.text or "", add_special_tokens=False).ids, 0]
        own = sorted(by_doc[d.doc_id], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in own] == [
            (k, at, len(ids[at:at + 64]), zlib.crc32(np.array(ids[at:at + 64], "<u4").tobytes()))
            for k, at in enumerate(range(0, len(ids), 64))]
    for own in by_sequence.values():
        end = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64


def test_packing_plan_is_near_the_bound():
    dice = random.Random(1)
    counts = {n: dice.randint(1, 50) for n in range(1, 2049, 3)}
    plan = packing_plan(counts, 2048)
    used = max(r.sequence + -(-r.items // r.each) for r in plan)
    assert used <= 1.03 * sum(n * c for n, c in counts.items()) / 2048
    with pytest.raises(ValueError):
        packing_plan({9: 1}, 8)


def test_one_more_shard_moves_rows_only_into_itself():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    now = shard_tree.growing(keys, 1)
    for n in range(1, 43):
        share = np.bincount(now, minlength=n) * n / len(keys)
        assert len(share) == n and abs(share - 1).max() < 0.3
        more = shard_tree.growing(keys, n + 1)
        assert set(more[more != now]) == {n}
        now = more


def test_shards(docs):
    rows = shard_tree.sharded(docs, 9).collect()
    texts = sorted((r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == texts
    later = shard_tree.sharded(docs, 10).collect()
    assert {(r.doc_id, r.grown_shard) for r in rows} == {(r.doc_id, r.shard) for r in later}
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 9)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == len(TEXTS)


def test_heavier_subtree_only_gains(spark):
    tree = shard_tree.even_tree(16)
    more = [shard_tree.Shard(s.number, s.region, s.rack, 3.0 if s.number == 5 else 1.0) for s in tree]
    df = shard_tree.placed(shard_tree.placed(spark.range(4000), "id", tree, "a"), "id", more, "b")
    moved = df.where("a <> b").select("a", "b").collect()
    assert moved and all(r.b < 8 for r in moved)  # only into the region that grew, or within it
    share = {r.a: r["count"] for r in df.groupBy("a").count().collect()}
    assert len(share) == 16 and max(share.values()) < 1.5 * min(share.values())


@pytest.mark.parametrize("page", [8, 512])
def test_nearest_vectors(spark, page, monkeypatch):
    monkeypatch.setattr(metric_tree, "PAGE", page)
    dice = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in dice.normal(size=(300, 8)).round(1)]
    rows = list(enumerate(vectors)) + [(300, None), (301, [1.0, None]), (302, [float("nan")]), (303, [0.5, 0.25]), (304, [1e7, -1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: np.pad(np.floor(256 * np.array(v)), (0, 8 - len(v))) for i, v in rows if i < 300 or i in (303, 304)}
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    got = metric_tree.nearest_vectors(df, F.col("vec_id") % 50 == 0, 5)
    assert _rows(got, "query_id", "rank", "vec_id", "score") == sorted(expected)
    assert metric_tree.nearest_vectors(df.limit(0), F.col("vec_id") % 50 == 0, 5).count() == 0


def test_nearest_of_many_equal_vectors(spark):
    # made-up vectors: most are equal, so that nearly all scores tie; one row is there twice
    rows = [(i, [1.0, 1.0] if i % 10 else [0.5, i / 1000], "a") for i in range(400)] + [(0, [0.5, 0.0], "b")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, route string")
    got = metric_tree.nearest_vectors(df, F.col("vec_id").isin(0, 3, 399), 4)
    assert _rows(got, "query_id", "vec_id") == sorted(
        [(0, i) for i in (1, 2, 3, 4)] + [(3, i) for i in (1, 2, 4, 5)] + [(399, i) for i in (1, 2, 3, 4)])
    few = metric_tree.nearest_vectors(df.where("vec_id in (3, 10)"), F.col("vec_id") == 3, 4)
    assert _rows(few, "query_id", "rank", "vec_id") == [(3, 1, 10)]


def test_segmentations_decode_and_repeat(docs):
    path = jobs.tokenizer_file("piece_bpe_32k.model")
    once, again = (_rows(pieces.sampled_pieces(d, path), "doc_id", "ids", "lossless") for d in (docs, docs.repartition(1)))
    assert once == again and all(r[2] for r in once)
    lattice = pieces.PieceLattice(path)
    odd = ["\0 a\0", "▁ ▁", "  x  ", "漢字🙂", " " * 1200, "\r\n"]
    assert [lattice.decode(i) for i in lattice.encode(odd, [1] * 6)] == odd
    assert len({tuple(lattice.encode([TEXTS[0]], [k])[0]) for k in range(40)}) > 1


def test_segmentations_are_drawn_by_their_probability():
    lattice = pieces.PieceLattice(jobs.tokenizer_file("piece_bpe_32k.model"), 0.2)
    edges = [(a, b, i) for a, b, i in zip(*(x.tolist() for x in lattice._edges(" lower")))]

    def ways(at):
        return [()] if at == 6 else [(i, *rest) for a, b, i in edges if a == at for rest in ways(b)]

    weight = {w: np.exp(lattice.weight[list(w)].sum()) for w in ways(0)}
    drawn = collections.Counter(tuple(x.tolist()) for x in lattice.encode(["lower"] * 20_000, list(range(20_000))))
    assert set(drawn) <= set(weight) and len(weight) > 10
    for way, w in weight.items():
        p = w / sum(weight.values())
        assert abs(drawn[way] - 20_000 * p) <= 5 * (20_000 * p) ** 0.5 + 5


def test_languages_on_held_out_texts(spark):
    dice = random.Random(2)
    parts = {"aa": ["tha", "ing", "er"], "bb": ["que", "eau", "oi"]}
    rows = [(i, " ".join("".join(dice.choices(parts[k], k=3)) for _ in range(30)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    mixed = rows[0][1] + " " + rows[1][1]
    df = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !", "bb"), (902, mixed, None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in languages.languages_by_fold(df).collect()}
    assert all(got[i].lang_pred == k for i, _, k in rows)
    assert got[900].lang_pred == got[901].lang_pred == "und"
    assert sorted(got[902].languages) == ["aa", "bb"]


def test_licences(spark):
    rows = [(1, "All rights reserved. CC-BY 4.0 all RIGHTS reserved"), (2, None), (3, "nothing"),
            (4, "# SPDX-License-Identifier: MIT OR (GPL-2.0-only AND Zlib)\nx"), (5, "rights reserved; sall rights reserved")]
    got = {r.doc_id: r for r in licences.licence_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(got[1])[1:7] == (10, 3, 0, 7, "cc-by,reserved", "cc-by,reserved")
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, 0, None, "", 0.0)
    assert (got[4].labels, got[4].terms, got[4].n_base) == ("gpl-2.0-only,mit,zlib", "permissive", 0)
    assert got[5].n_base == 0
    assert evaluate(postfix("gpl-2.0 with classpath-exception-2.0 and mit"))[0] == 1
    assert postfix("mit or") is None and postfix("(mit") is None and postfix("mit )") is None


def test_licence_columns_match_plain_counting(spark):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    dice = random.Random(6)
    parts = ["cc", "BY", "by", "cc-by", "general", "public", "License", "all rights", "reserved", "é", "\x00", "\n", ".", "x1"]
    texts = ["".join(dice.choice(parts) + dice.choice([" ", " ", "-", "", "/"]) for _ in range(dice.randint(0, 30))) for _ in range(600)]
    texts += ["all rights reserved " * 20_000, None]
    want = []
    for i, text in enumerate(texts):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        places = [(k, label) for p, label in phrases.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        starts = [k for k, _ in places]
        want.append((i, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    got = licences.licence_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(tuple(r)[:6] for r in got) == want


def test_licence_terms():
    for text, terms in {"public-domain": "permissive", "artistic-2.0": "permissive", "bsl-1.0": "permissive", "own-1.0": "unknown",
                        "own-1.0 or gpl-2.0-only": "copyleft", "own-1.0 and mit": "permissive", "reserved": "restricted",
                        "mit or sspl-1.0": "permissive", "lgpl-3.0 and gpl-3.0": "copyleft"}.items():
        assert TERMS[evaluate(postfix(text))[0]] == terms, text


def test_quality_follows_labels_and_sites(spark):
    dice = random.Random(4)
    good = lambda: " ".join("".join(dice.choices("abcdef", k=5)) for _ in range(40)) + "."
    rows = [(i, good() if i % 3 else good().upper().replace(" ", "!! "), f"h{i % 4}", None) for i in range(300)]
    df = spark.createDataFrame(rows + [(900, None, "h0", None), (901, " ", None, None)], "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = {r.doc_id: r.accepted for r in quality.document_quality(df, labels, df["host"], df["path"]).collect()}
    assert all(got[i] == (i % 3 > 0) for i in range(300)) and not got[900] and not got[901]
    assert quality.accepted_documents(df, labels, df["host"], df["path"]).count() == 200


def test_empty_tables(empty):
    path = jobs.tokenizer_file("word_bpe_49k.json")
    for found in (exact_dedup.exact_duplicates(empty), ngram_join.similar_documents(empty), substring_dedup.repeated_bytes(empty),
                  packing.packed_documents(empty, path), shard_tree.sharded(empty), licences.licence_scan(empty),
                  pieces.sampled_pieces(empty, jobs.tokenizer_file("piece_bpe_32k.model")),
                  languages.languages_by_fold(empty.withColumn("lang", F.lit("x")))):
        assert found.count() == 0
