"""Languages of texts as mixtures of character n-gram models.

Each language's model is the share of every trigram bucket in its labelled
texts. A text is explained as a mixture of them: expectation-maximisation
estimates the proportions, and languages are left out one by one while the
penalised likelihood gains from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Number of buckets that trigrams are hashed to.
BUCKETS = 1 << 15
#: Characters of a text that are looked at together.
SPAN = 1 << 20
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def trigram_counts(text: str) -> np.ndarray:
    """How often each trigram bucket occurs in a text, in lower case and with
    signs below the letters read as blanks."""
    out = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), SPAN):
        part = text[max(0, at - 2) : at + SPAN].lower()
        c = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        if len(c) < 3:
            continue
        c = np.where(c < 65, np.uint32(32), c)
        h = (c[:-2] * np.uint32(2654435761) + c[1:-1] * np.uint32(40503) + c[2:]) * np.uint32(2246822519)
        out += np.bincount(h >> np.uint32(17), minlength=BUCKETS)
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            counts = trigram_counts(text.as_py())
            found[lang] = found[lang] + counts if lang in found else counts
    for lang, counts in found.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(counts[at])],
            ["lang", "bucket", "n"])


def language_models(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in column ``lang``, sorted, and the logarithmic share of
    each bucket in all their texts.

    Rows without text or language are skipped. What reaches the driver is
    ``BUCKETS`` numbers for each language.
    """
    rows = (
        labelled.where("text is not null and lang is not null").select("text", "lang")
        .mapInArrow(_count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    names = sorted(rows["lang"].unique())
    counts = np.full((len(names), BUCKETS), 0.5)
    counts[[names.index(x) for x in rows["lang"]], rows["bucket"]] += rows["n"]
    return names, np.log(counts / counts.sum(axis=1, keepdims=True))


def _fit(like: np.ndarray, n: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of the languages and the log-likelihood."""
    for _ in range(50):
        both = share[:, None] * like
        total = both.sum(axis=0)
        new = both @ (n / total) / n.sum()
        done = np.abs(new - share).max() < 1e-3
        share = new
        if done:
            break
    return share, float(n @ np.log(share @ like))


def mixture(counts: np.ndarray, models: np.ndarray, penalty: float) -> np.ndarray:
    """Proportion of each language in a text; 0 for those not selected."""
    at = np.flatnonzero(counts)
    out = np.zeros(len(models))
    if not len(at):
        out[:] = 1 / len(models)
        return out
    logs, n = models[:, at], counts[at]
    like = np.exp(logs - logs.max(axis=0))
    chosen = np.arange(len(models))
    share, fit = _fit(like, n, np.full(len(models), 1 / len(models)))
    while len(chosen) > 1:
        rest = np.delete(np.arange(len(chosen)), share.argmin())
        start = share[rest] + 1e-9
        fewer, less = _fit(like[chosen[rest]], n, start / start.sum())
        if fit - less > penalty * np.log(n.sum() + 1):
            break
        chosen, share, fit = chosen[rest], fewer, less
    out[chosen] = share
    return out


def predicted_languages(docs: DataFrame, names: list[str], models: np.ndarray, penalty: float = 3.0) -> DataFrame:
    """``docs`` with ``text`` replaced by the languages found in it.

    ``lang_pred`` is the language with the largest share, ``score`` that
    share, and ``languages`` all selected ones, largest first. A null text or
    one without any letter is ``und`` with score 0, as is every text when no
    language was learned. Ties go to the first language in order.
    ``penalty`` is what one more language costs, in units of the logarithm
    of the number of trigrams.
    """
    kept = docs.drop("text", "lang_pred", "score", "languages")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema),
                        "lang_pred string, score double, languages array<string>"])
    width = len(kept.columns)
    shared = docs.sparkSession.sparkContext.broadcast((names, models.astype(np.float32)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, models = shared.value
        models = models.astype(np.float64)
        for batch in batches:
            best, scores, sets = [], [], []
            for text in batch.column(width):
                text = text.as_py()
                if not names or not text or not LETTER.search(text):
                    best.append(UNKNOWN), scores.append(0.0), sets.append([])
                    continue
                share = mixture(trigram_counts(text), models, penalty)
                order = np.argsort(-share, kind="stable")
                best.append(names[order[0]])
                scores.append(min(1.0, float(share[order[0]])))
                sets.append([names[i] for i in order if share[i] > 0])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:width], pa.array(best, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(sets, pa.list_(pa.string()))],
                [*batch.schema.names[:width], "lang_pred", "score", "languages"])

    return docs.select(*kept.columns, "text").mapInArrow(predict, schema)


def languages_by_fold(docs: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Language of every document, learned from the labelled documents
    outside one fold.

    A document's fold is the CRC-32 of its id as text, modulo ``folds``.
    Returns ``doc_id``, ``held_out`` (whether it lies in that fold) and the
    columns of :func:`predicted_languages`; ``lang`` never enters a
    prediction.
    """
    at = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", (at == held_out).alias("held_out"))
    names, models = language_models(rows.where("not held_out"))
    return predicted_languages(rows.select("doc_id", "held_out", "text"), names, models)
