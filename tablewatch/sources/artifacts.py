"""Test-run result documents.

Each delivered artifact is one JSON document: ``metadata.generated_at`` (an
ISO-8601 instant with its own offset) and a ``results`` array of result
objects (``unique_id, status, failures, execution_time, ...``).

Documents are parsed on the executors with an explicit read schema, never
inferred. ``results`` is first read as an array of raw JSON texts, so that
an absent ``failures`` key and an explicit ``null`` can be told apart with
``json_object_keys``; each element is then parsed with its own schema.

A document is *valid* when it is a JSON object whose ``metadata.generated_at``
is an ISO-8601 instant with an offset and whose ``results`` is an array.
Everything else (truncated files, wrong shapes) goes to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "metadata struct<generated_at: string>, results array<string>"
RESULT_SCHEMA = "unique_id string, status string, failures bigint, execution_time double"

# ISO-8601 date and time; seconds, their fraction and the offset's minutes are optional
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"

INT_MAX = 2147483647


def _parsed(artifacts: DataFrame) -> DataFrame:
    """Adds ``_doc``, the parsed body, NULL unless that is exactly one JSON
    value: text behind it, joined documents and single quotes are faults.

    ``explode`` of one value keeps the optimizer from repeating the parser
    for every field that is read from it.
    """
    within = F.from_json(
        F.concat(F.lit('{"d":['), F.col("body"), F.lit("]}")), "d array<string>",
        {"allowSingleQuotes": "false"})["d"]
    one = artifacts.select("*", F.explode(F.array(within)).alias("_within"))
    doc = F.when(F.size("_within") == 1, F.from_json(F.col("_within")[0], DOCUMENT_SCHEMA))
    return one.select("*", F.explode(F.array(doc)).alias("_doc")).drop("_within")


def instant(text: Column) -> Column:
    """The timestamp that an ISO-8601 text with offset names, else NULL."""
    full = F.regexp_replace(text, r"^(.{16})(Z|[+-])", "$1:00$2")
    full = F.regexp_replace(full, r"([+-]\d{2})$", "$1:00")
    full = F.regexp_replace(full, r"([+-]\d{2})(\d{2})$", "$1:$2")
    return F.when(text.rlike(ISO_INSTANT), full.try_cast("timestamp"))


def _invalid_reason(doc: Column) -> Column:
    gen = doc["metadata"]["generated_at"]
    return (
        F.when(doc.isNull() | (doc["metadata"].isNull() & doc["results"].isNull()),
               F.lit("body is not a readable JSON object"))
        .when(gen.isNull(), F.lit("metadata.generated_at is missing"))
        .when(instant(gen).isNull(),
              F.lit("metadata.generated_at is not an ISO-8601 instant with offset"))
        .when(doc["results"].isNull(), F.lit("results is missing or not an array"))
    )


def with_validity(artifacts: DataFrame) -> DataFrame:
    """Artifacts with the parsed document ``_doc`` and a ``_reason`` (NULL when valid)."""
    parsed = _parsed(artifacts)
    return parsed.withColumn("_reason", _invalid_reason(F.col("_doc")))


def run_artifacts_quarantine(artifacts: DataFrame) -> DataFrame:
    """Artifacts that cannot be loaded, with the reason."""
    return (
        with_validity(artifacts)
        .where(F.col("_reason").isNotNull())
        .select("artifact_id", "file_name", "received_at", F.col("_reason").alias("reason"))
    )


def valid_documents(artifacts: DataFrame) -> DataFrame:
    """Valid artifacts: ``artifact_id, file_name, received_at, generated_at,
    run_at, run_date, results`` (``results`` as raw JSON texts).

    ``run_at`` is the instant of ``generated_at``; ``run_date`` is the date
    written in its first ten characters, in the document's own offset.
    """
    v = with_validity(artifacts).where(F.col("_reason").isNull())
    gen = F.col("_doc.metadata.generated_at")
    return v.select(
        "artifact_id",
        "file_name",
        "received_at",
        gen.alias("generated_at"),
        instant(gen).alias("run_at"),
        F.substring(gen, 1, 10).try_cast("date").alias("run_date"),
        F.col("_doc.results").alias("results"),
    )


def with_run(artifacts: DataFrame) -> DataFrame:
    """All artifacts as ``artifact_id, file_name, received_at, generated_at,
    run_at, run_date, results`` (``results`` as raw JSON texts); the last four
    are NULL for invalid ones.

    ``run_at`` is the instant of ``generated_at``; ``run_date`` is the date
    written in its first ten characters, in the document's own offset.
    """
    gen = F.col("_doc.metadata.generated_at")
    of_run = {
        "generated_at": gen,
        "run_at": instant(gen),
        "run_date": F.substring(gen, 1, 10).try_cast("date"),
        "results": F.col("_doc.results"),
    }
    return with_validity(artifacts).select(
        "artifact_id", "file_name", "received_at",
        *(F.when(F.col("_reason").isNull(), c).alias(n) for n, c in of_run.items()))


def explode_results(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per result element: ``keep`` columns, ``result_index`` and
    the element fields, with ``failures_present`` telling an absent
    ``failures`` key from a JSON null."""
    rows = docs.select(*keep, F.posexplode("results").alias("result_index", "_raw"))
    rows = rows.select("*", F.explode(F.array(F.from_json("_raw", RESULT_SCHEMA))).alias("_element"))
    elem = F.col("_element")
    keys = F.json_object_keys(F.col("_raw"))
    failures = elem["failures"]
    return rows.select(
        *keep,
        F.col("result_index").cast("int").alias("result_index"),
        elem["unique_id"].alias("unique_id"),
        elem["status"].alias("status"),
        F.when(failures > F.lit(INT_MAX), F.lit(INT_MAX))
        .otherwise(failures)
        .cast("int")
        .alias("failures"),
        F.coalesce(F.array_contains(keys, "failures"), F.lit(False)).alias("failures_present"),
        elem["execution_time"].alias("execution_time"),
    )


def run_results_scan(artifacts: DataFrame) -> DataFrame:
    """One raw row per result element of every valid artifact."""
    docs = valid_documents(artifacts)
    return explode_results(docs, ["artifact_id", "file_name", "generated_at"]).select(
        "artifact_id",
        "file_name",
        "generated_at",
        "result_index",
        "unique_id",
        "status",
        "failures",
        "failures_present",
        "execution_time",
    )
