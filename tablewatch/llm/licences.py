"""Finds licence notices and identifier tags in texts.

An Aho-Corasick automaton finds every phrase in one pass over a text's
words. Texts with an identifier tag also have the tag's licence expression
parsed and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.licence_terms import TERMS, evaluate, postfix, terms_of

#: Phrases whose places are counted, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further notices, which only add labels.
NOTICES = {
    "apache license": "apache-2.0", "mit license": "mit", "bsd license": "bsd", "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "mozilla public license": "mpl-2.0",
    "lesser general public license": "lgpl", "affero general public license": "agpl",
    "public domain": "public-domain", "cc0": "cc0-1.0",
}
TAG = "spdx license identifier"
TAGGED = re.compile(rb"spdx-license-identifier:([^\r\n]*)")
#: A-Z in lower case, other letters, digits and bytes from 0x80 as they are, the rest blank.
WORDS = bytes(b + 32 if 65 <= b < 91 else b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else 32 for b in range(256))
SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, terms string")


def _automaton(phrases: Mapping[str, str], notices: Mapping[str, str]):
    found: dict[str, tuple[bool, str]] = {k: (False, v) for k, v in notices.items()} | {TAG: (False, "")}
    found |= {k: (True, v) for k, v in phrases.items()}
    out = ahocorasick.Automaton()
    for phrase, (counted, label) in found.items():
        out.add_word(f" {phrase} ", (len(phrase) + 1, counted, label))
    out.make_automaton()
    return out


def scan_text(text: bytes, automaton) -> tuple:
    """The columns of :func:`licence_scan` after ``doc_id`` for one text."""
    words = text.translate(WORDS).split()
    line = b" " + b" ".join(words) + b" "
    letters = line.decode("latin-1")
    places, base, labels, tagged = [], set(), set(), False
    for end, (back, counted, label) in automaton.iter(letters):
        if counted:
            places.append(end - back)
            base.add(label)
        elif label:
            labels.add(label)
        else:
            tagged = True
    most = max((terms_of(x) for x in labels | base), default=None)
    if tagged:
        for m in TAGGED.finditer(text.lower()):
            if expression := postfix(m[1].decode(errors="replace")):
                terms, licences = evaluate(expression)
                labels.update(licences)
                most = terms if most is None else max(most, terms)
    labels |= base
    first, last = (letters.count(" ", 0, p) for p in (min(places), max(places))) if places else (None, None)
    return (len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)),
            1 - 0.5 ** len(labels), None if most is None else TERMS[most])


def licence_scan(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                 notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """One row per document with the licence notices of its whole text.

    ``n_words`` counts words after lower-casing A-Z; ``n_base`` the places
    where the words of one of ``phrases`` stand side by side, overlapping
    ones too, ``first_word`` and ``last_word`` the smallest and largest start
    of those (null without any). ``base_labels`` are their labels, ``labels``
    also those of ``notices`` and of licences in identifier tags; malformed
    tags add none. ``score`` is 0 without a label and nears 1 with each
    further one. ``terms`` is the strictest of all notices and evaluated
    expressions, ``unknown`` where none of their licences is known, or null. A null text counts as empty; repeated rows each
    give their row, and other columns of ``docs`` are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(phrases, notices)
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.string()]
        for batch in batches:
            rows = [scan_text(t.as_py() or b"", automaton) for t in batch.column(1).cast(pa.binary())]
            columns = list(zip(*rows, strict=True)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                [x.split()[0] for x in SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, SCHEMA)
