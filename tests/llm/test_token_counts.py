"""Token counts against the library's own encoding of the same texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tablewatch.llm.token_counts import TokenCounter, token_counts, whole_tokens
from tablewatch.llm.tokens import WordEncoder


@pytest.fixture(scope="module")
def byte_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts():
    """Made-up texts of letters, signs and spaces of many kinds."""
    dice = random.Random(3)
    signs = [*"aeiourstnlAEST   '.,!?0123\n\t\r\x0b\x1c\x1f\x00\x7f\x85\xa0éßü", "'s", "'ll", " the", " ", "　",
             "漢", "한", "א", "́", "😀", "\U000323b0", "₏", "՘", "<|endoftext|>", "<|endof"]
    texts = ["".join(dice.choices(signs, k=dice.randint(0, 60))) for _ in range(4000)]
    return texts + ["", " ", "<|endoftext|>", "word " * 90_000, "x" * 300_000, " " * 300_000, "a  b" * 90_000]


def test_counter_equals_library(byte_file):
    library, counter = Tokenizer.from_file(byte_file), TokenCounter(byte_file, whole_tokens(byte_file))
    for text in _texts():
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), text[:80]


def test_proved_words_are_one_token(byte_file):
    library, proved = Tokenizer.from_file(byte_file), whole_tokens(byte_file)
    assert len(proved) > 40_000
    assert all(len(e.ids) == 1 for e in library.encode_batch(random.Random(1).sample(proved, 3000), add_special_tokens=False))


def test_counts_of_a_table(spark, byte_file):
    rows = [(1, "One word", 1), (2, None, 2), (3, "", 3), (1, "One word", 1), (4, "é" * 600 + "<|endoftext|>", 4), (None, "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    library = Tokenizer.from_file(byte_file)
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "").ids), n > 512) for i, t, _ in rows]
    assert sorted(map(tuple, token_counts(docs, byte_file).collect()), key=str) == sorted(want, key=str)
    assert token_counts(docs.limit(0), byte_file).collect() == []


def test_word_encoder_keeps_control_characters():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), WordEncoder(path)
    library.encode_special_tokens = True
    dice = random.Random(4)
    signs = [*"abcAB .,'1é\n\t", *map(chr, range(32)), "\x7f"]
    for text in ["".join(dice.choices(signs, k=12)) for _ in range(5000)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), text
