"""Quality of documents from their own text and from the site they are on.

A logistic model judges each text by its style. Its judgements are then
averaged per host and per path below it, and each average is shrunk: a path
towards its host, a host towards all documents, the more the fewer documents
it has. A document's final odds are its own, shifted by how its path's
posterior differs from the corpus as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.shingles import SPACE
from tablewatch.llm.tables import stored, text_id

#: Labelled documents that the style model is fitted on, at most.
TRAINING_ROWS = 20_000
#: Each ASCII sign other than letters and digits has a share of its own.
SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
UPPER, LOWER, DIGITS = slice(65, 91), slice(97, 123), slice(48, 58)


def style(text: bytes) -> list[float]:
    """Shares of kinds of characters, of distinct words, and word length."""
    if not text.strip():
        return [0.0] * (len(SIGNS) + 7)
    data = np.frombuffer(text, np.uint8)
    n = np.bincount(data, minlength=256)
    spaces, words = n[SPACE].sum(), text.split()
    letters = max(1, n[UPPER].sum() + n[LOWER].sum())
    marks = np.sqrt(n[SIGNS] / len(data))
    return [*marks.tolist(), n[UPPER].sum() / letters, n[DIGITS].sum() / len(data), spaces / len(data),
            len(set(words)) / len(words) ** 0.8, np.log1p(len(data) / len(words)), len({*words[::2]} & {*words[1::2]}) / len(words),
            1.0]


def _styles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.array(style(t.as_py() or b""), np.float32) for t in batch.column("text").cast(pa.binary())]
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "style", pa.array(found, pa.list_(pa.float32())))


def fitted(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights of a logistic model by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)),
                               x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, towards: Column, prior_rows: float) -> Column:
    """Posterior mean of a group: ``prior_rows`` rows of the wider mean added."""
    return (F.col("_good") + F.lit(prior_rows) * towards) / (F.col("_rows") + F.lit(prior_rows))


def document_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column,
                     prior_rows: float = 50.0, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per document: ``doc_id``, ``style_score`` from its text alone,
    ``site_score`` (its path's posterior), ``score`` from both (0 to 1) and
    ``accepted``, whether that is at least a half.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); the model is fitted
    on at most ``training_rows`` labelled documents, those with the smallest
    hashes of their id. ``host`` and ``path`` are columns of ``docs``; nulls
    form a site of their own. Null and blank texts are scored 0 and never
    accepted. Without labels of both kinds every other text scores a half
    and is accepted. Repeated rows are scored alike.
    """
    return _scored(docs, labels, host, path, prior_rows, training_rows).select(
        "doc_id", "style_score", "site_score", "score", "accepted")


def _site(part: Column) -> Column:
    return F.coalesce(part.cast("string"), F.lit(""))


def _scored(docs: DataFrame, labels: DataFrame, host: Column, path: Column, prior_rows: float = 50.0,
            training_rows: int = TRAINING_ROWS, texts: bool = False) -> DataFrame:
    """:func:`document_quality` with ``host`` and ``path``, and if ``texts``
    also with ``text_id``."""
    beside = ["text_id"] if texts else []
    rows = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), _site(host).alias("host"),
                    _site(path).alias("path"), "text", *[text_id(docs).alias(c) for c in beside])
        .mapInArrow(_styles, "doc_id long, host string, path string, style array<float>" + ", text_id long" * texts), "styles")
    sample = (
        rows.select("doc_id", "style").join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows).toPandas()
    )
    weights = np.zeros(len(SIGNS) + 7)
    if sample["quality"].nunique() == 2:
        weights = fitted(np.array(sample["style"].tolist(), float), sample["quality"].to_numpy(float))
    terms = F.zip_with("style", F.array(*map(F.lit, weights.tolist())), lambda a, b: a * b)
    logit = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
    blank = F.element_at("style", -1) == 0
    judged = rows.select("doc_id", "host", "path", *beside, blank.alias("_blank"), (1 / (1 + F.exp(-F.greatest(
        F.lit(-20.0), F.least(F.lit(20.0), logit))))).alias("style_score"))
    sums = [F.sum("style_score").alias("_good"), F.count("*").alias("_rows")]
    paths = judged.where("not _blank").groupBy("host", "path").agg(*sums)
    hosts = paths.groupBy("host").agg(F.sum("_good").alias("_good"), F.sum("_rows").alias("_rows"))
    total = paths.agg(F.sum("_good"), F.sum("_rows")).first()
    overall = min(1 - 1e-6, max(1e-6, (total[0] or 0.5) / (total[1] or 1)))
    host_scores = hosts.select("host", _shrunk(hosts, F.lit(overall), prior_rows).alias("_host_score"))
    sites = paths.join(host_scores, "host").select(
        "host", "path", _shrunk(paths, F.col("_host_score"), prior_rows).alias("site_score"))
    shift = _odds(F.col("site_score")) - F.lit(float(np.log(overall / (1 - overall))))
    both = 1 / (1 + F.exp(-(_odds(F.col("style_score")) + shift)))
    scored = judged.join(sites, ["host", "path"], "left").withColumn(
        "score", F.when(F.col("_blank"), 0.0).otherwise(both))
    return scored.select("doc_id", "host", "path", *beside, F.when(F.col("_blank"), 0.0).otherwise(F.col("style_score")).alias("style_score"),
                         F.coalesce("site_score", F.lit(overall)).alias("site_score"), "score",
                         (~F.col("_blank") & (F.round("score", 9) >= 0.5)).alias("accepted"))


def accepted_documents(docs: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """The rows of ``docs`` that :func:`document_quality` accepts, unchanged."""
    rejected = _scored(docs, labels, host, path, texts=True).where("not accepted").select(
        *[F.col(c).alias(f"_{c}") for c in ("doc_id", "text_id", "host", "path")]).distinct()
    return docs.join(
        rejected, docs["doc_id"].cast("long").eqNullSafe(rejected["_doc_id"]) & (text_id(docs) == rejected["_text_id"])
        & (_site(host) == rejected["_host"]) & (_site(path) == rejected["_path"]), "left_anti")
