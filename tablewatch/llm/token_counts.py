"""How many tokens a byte-level tokenizer makes of each text.

The tokenizer cuts a text into words first and merges the bytes of each word
into tokens. Most words are a token as a whole. Which strings of the
vocabulary are is proved once, before any text is read, by letting the
merges run on each of them: where they end in that single token, every such
word counts as one without being merged. Only the other words are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewatch.llm.tokens import byte_letters

#: How byte-level tokenizers cut a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters outside these blocks may have been a letter in one version of
#: Unicode and not yet in another; the library itself cuts texts with them.
UNSETTLED = regex.compile(r"[^\x00-\u052f\u2000-\u206f\u3000-\u9fff\uac00-\ud7a3\uff00-\uffef]")
#: A place between two words, whatever stands around it.
GAP = regex.compile(r"(?<=\S) (?=\S)")
#: Characters that are cut into words together.
SLICE = 1 << 18
#: Longer words are merged each time; words kept besides the proved ones.
KEPT_LENGTH, KEPT = 40, 500_000


def _library(path: str) -> Tokenizer:
    full = Tokenizer.from_file(path)
    full.no_truncation(), full.no_padding()
    if any(t.single_word or t.lstrip or t.rstrip for t in full.get_added_tokens_decoder().values()):
        raise ValueError("special tokens that depend on the text around them are not supported")
    return full


def whole_tokens(path: str) -> list[str]:
    """Strings of the vocabulary whose merges end in one token."""
    full = _library(path)
    bytes_of = {ord(letter): byte for byte, letter in byte_letters().items()}
    special = {t.content for t in full.get_added_tokens_decoder().values()}
    proved = []
    for letters in full.get_vocab():
        if letters not in special and len(full.model.tokenize(letters)) == 1:
            try:
                proved.append(letters.translate(bytes_of).encode("latin-1").decode())
            except UnicodeDecodeError:
                continue  # a part of a character is never a word
    return proved


class TokenCounter(dict):
    """Counts tokens; as a mapping, the tokens of each word seen."""

    def __init__(self, path: str, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.full, self.letters, self.whole = _library(path), byte_letters(), whole
        special = [regex.escape(t.content) for t in self.full.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")

    def __missing__(self, word: str) -> int:
        count = len(self.full.model.tokenize(word.encode().decode("latin-1").translate(self.letters)))
        if len(word) <= KEPT_LENGTH:
            if len(self) >= len(self.whole) + KEPT:
                self.clear()
                self.update(dict.fromkeys(self.whole, 1))
            self[word] = count
        return count

    def _section(self, text: str) -> int:
        if UNSETTLED.search(text):
            return sum(len(self.full.model.tokenize(letters)) for letters, _ in self.full.pre_tokenizer.pre_tokenize_str(text))
        return sum(map(self.__getitem__, WORDS.findall(text)))

    def count(self, text: str) -> int:
        """Tokens of a text. A special token's string counts as that token."""
        total, at = 0, 0
        for found in [*self.special.finditer(text), None]:
            end = found.start() if found else len(text)
            total += found is not None
            while end - at > SLICE and (gap := GAP.search(text, at + SLICE, end)):
                total += self._section(text[at : gap.start()])
                at = gap.start()
            total += self._section(text[at:end])
            at = found.end() if found else end
        return total


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes`` (of the text in
    UTF-8), ``n_tokens`` and ``over_limit``, whether these are more than
    ``limit``.

    ``tokenizer`` is a byte-level tokenizer's JSON file. No begin, end or
    padding tokens are added. A null text counts as empty, an empty text has
    no tokens, and repeated rows are counted each. Other columns are not read.
    """
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer, whole.value)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
