"""The whole pipeline on a small made-up corpus."""

import random
import zlib

import corpus_pipeline
from tablewatch.llm.jobs import tokenizer_file
from tablewatch.llm.tokens import WordEncoder


def test_pipeline_keeps_each_clean_text_once(spark, tmp_path):
    dice = random.Random(2)
    words = ["".join(dice.choices("abcdefgh", k=dice.randint(3, 8))) for _ in range(2000)]
    prose = lambda n: " ".join(dice.choices(words, k=n)) + "."
    texts = {i: prose(120) for i in range(60)}
    passage = prose(60)
    texts |= {100: texts[0], 101: texts[1].upper(), 102: texts[2] + " end", 103: f"{prose(80)} {passage} {prose(80)}",
              104: f"{prose(80)} {passage} {prose(80)}", 105: prose(3000), 106: None, 107: ""}
    bad = {200 + i: "!!! $$$ " * 40 + str(i) for i in range(40)}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in (texts | bad).items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 200), 0) for i in [*range(0, 60, 2), *range(200, 240, 2)]],
                          "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        data = b"".join(i.to_bytes(4, "little") for i in r.ids)
        assert r.length == len(r.ids) <= 2048 and r.ids_crc32 == zlib.crc32(data)
        found[r.doc_id] = found.get(r.doc_id, b"") + data
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"))
    whole = {i: encoder.encode(t or "") + bytes(4) for i, t in texts.items()}
    assert not set(found) & set(bad)
    assert all(found[i] == whole[i] for i in [*range(3, 60), 105])
    assert [len({a, b} & set(found)) for a, b in ((0, 100), (1, 101), (2, 102))] == [1, 1, 1]
    assert all(len(whole[i]) - len(found[i]) > 4 * 60 for i in (103, 104))  # the shared passage is cut
    filled = {}
    for r in pieces:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in filled.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
