"""The test-result log: loading run documents and reading the log.

The log has one row per result of a test run:
``run_date, run_at, project, test_name, test_type, model_name,
column_name, status, failures, execution_time``.

Loading keeps, for each run date, only the document with the latest
``run_at`` (identical copies delivered twice count once), so a rerun of
the day's tests replaces the earlier run. ``failures`` is 0 when absent
and NULL when explicitly null; ``execution_time`` is 0.0 when absent or
null and otherwise rounded half-even to four places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tablewatch.config import date_lit
from tablewatch.functions.testids import split_test_name, test_name_of, test_type_of
from tablewatch.operators.topk import top_k_per_group
from tablewatch.sources.artifacts import explode_results, valid_documents, with_run

LOG_SCHEMA = StructType(
    [
        StructField("run_date", DateType()),
        StructField("run_at", TimestampType()),
        StructField("project", StringType()),
        StructField("test_name", StringType()),
        StructField("test_type", StringType()),
        StructField("model_name", StringType()),
        StructField("column_name", StringType()),
        StructField("status", StringType()),
        StructField("failures", IntegerType()),
        StructField("execution_time", DoubleType()),
    ]
)
LOG_COLUMNS = LOG_SCHEMA.fieldNames()


def test_id_parse(unique_ids: DataFrame) -> DataFrame:
    """Split each distinct id of ``unique_ids.unique_id`` by the fixed rule."""
    ids = unique_ids.select("unique_id").where(F.col("unique_id").isNotNull()).distinct()
    name = test_name_of(F.col("unique_id"))
    parts = split_test_name(F.col("test_name"))
    return ids.withColumn("test_name", name).select(
        "unique_id",
        "test_name",
        parts["test_type"].alias("test_type"),
        parts["model_name"].alias("model_name"),
        parts["column_name"].alias("column_name"),
    )


def known_models(unique_ids: DataFrame) -> DataFrame:
    """Distinct model names: the third part of ids starting ``model.``."""
    parts = F.split(F.col("unique_id"), r"\.", -1)
    return (
        unique_ids.where(F.col("unique_id").startswith("model.") & (F.size(parts) >= 3))
        .select(F.get(parts, 2).alias("model"))
        .distinct()
    )


def test_id_parse_known_models(unique_ids: DataFrame, models: DataFrame) -> DataFrame:
    """Split ids taking the longest known model name.

    After the test prefix and its separator, the rest ``R`` is cut at each
    ``_`` to list its candidate model names (plus ``R`` itself); an equi
    join with ``models`` keeps the known ones and the longest wins. Ids
    with no known model fall back to :func:`test_id_parse`.
    """
    base = test_id_parse(unique_ids)
    name = F.col("test_name")
    t_type = test_type_of(name)
    rest = F.substr(name, F.length(t_type) + F.lit(2))
    with_rest = base.withColumn(
        "_rest", F.when(F.col("test_type") != F.lit("custom"), rest)
    )
    pieces = F.split(F.col("_rest"), "_", -1)
    cands = with_rest.where(F.col("_rest").isNotNull()).select(
        "unique_id",
        "_rest",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(pieces)),
                lambda i: F.array_join(F.slice(pieces, 1, i), "_"),
            )
        ).alias("model"),
    )
    matched = (
        cands.join(models.select("model").distinct(), "model")
        .groupBy("unique_id", "_rest")
        .agg(F.max_by("model", F.length("model")).alias("model"))
    )
    col_rest = F.substr(F.col("_rest"), F.length("model") + F.lit(2))
    best = matched.select(
        "unique_id",
        F.col("model").alias("_model"),
        F.when(F.length("_rest") > F.length("model") + F.lit(1), col_rest).alias("_column"),
    )
    out = base.join(best, "unique_id", "left")
    found = F.col("_model").isNotNull()
    return out.select(
        "unique_id",
        "test_name",
        "test_type",
        F.when(found, F.col("_model")).otherwise(F.col("model_name")).alias("model_name"),
        F.when(found, F.col("_column")).otherwise(F.col("column_name")).alias("column_name"),
    )


def latest_documents(docs: DataFrame) -> DataFrame:
    """Per run date, the document with the latest ``run_at``; of copies, and
    of different documents with that same time, the one with the lowest
    ``artifact_id``.

    Both choices are grouped aggregates, so no run date's documents are
    gathered into one task however many there are.
    """
    latest = docs.groupBy("run_date").agg(F.max("run_at").alias("run_at"))
    kept = docs.join(latest, ["run_date", "run_at"], "left_semi")
    cols = docs.columns
    first_copy = F.min_by(F.struct(*cols), F.col("artifact_id")).alias("_doc")
    return (
        kept.groupBy("run_date")
        .agg(first_copy)
        .select(*[F.col(f"_doc.{c}").alias(c) for c in cols])
    )


def results_log(docs: DataFrame, project: str = "warehouse") -> DataFrame:
    """Log rows of the given (already chosen) documents."""
    rows = explode_results(docs, ["run_date", "run_at"])
    name = test_name_of(F.col("unique_id"))
    rows = rows.withColumn("test_name", name)
    parts = split_test_name(F.col("test_name"))
    exec_time = F.bround(F.coalesce(F.col("execution_time"), F.lit(0.0)), 4)
    return rows.select(
        "run_date",
        "run_at",
        F.lit(project).alias("project"),
        "test_name",
        parts["test_type"].alias("test_type"),
        parts["model_name"].alias("model_name"),
        parts["column_name"].alias("column_name"),
        "status",
        F.when(F.col("failures_present"), F.col("failures"))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("failures"),
        exec_time.alias("execution_time"),
    )


def run_results_load(artifacts: DataFrame, project: str = "warehouse") -> DataFrame:
    """The test-result log of a set of delivered artifacts."""
    return results_log(latest_documents(valid_documents(artifacts)), project)


def with_loaded_dates(log: DataFrame, docs: DataFrame) -> DataFrame:
    """The log with one row per run date of ``docs`` that has nothing but the
    date. A document without results so still replaces its date's rows."""
    return log.unionByName(docs.select("run_date").distinct(), allowMissingColumns=True)


def logged(stored: DataFrame) -> DataFrame:
    """The results in a stored log, without the rows that only name a date."""
    return stored.where(F.col("run_at").isNotNull())


def run_summary(log: DataFrame) -> DataFrame:
    """Loaded, passed and failed totals per run date."""
    return log.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(F.col("status") == F.lit("pass")).cast("long").alias("passed"),
        F.count_if(F.col("status") == F.lit("fail")).cast("long").alias("failed"),
    )


def test_status_counts(log: DataFrame, run_date) -> DataFrame:
    """Number of results in each status on one run date."""
    return (
        log.where(F.col("run_date") == date_lit(run_date))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def test_failure_history(log: DataFrame) -> DataFrame:
    """Runs, fails, errors and failure totals per test across the log."""
    return log.groupBy("test_name", "model_name", "column_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == F.lit("fail")).cast("long").alias("fails"),
        F.count_if(F.col("status") == F.lit("error")).cast("long").alias("errors"),
        F.min("run_at").alias("first_run_at"),
        F.max("run_at").alias("last_run_at"),
        F.coalesce(F.sum(F.col("failures").cast("long")), F.lit(0)).cast("long").alias(
            "failures_total"
        ),
    )


def slowest_tests(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest results of each run date, ties at the edge kept."""
    ranked = top_k_per_group(log, ["run_date"], "execution_time", k)
    return ranked.select("run_date", "test_name", "model_name", "execution_time", "rank")


def report_failed_tests(log: DataFrame) -> DataFrame:
    """Failed results (status exactly ``fail``), newest run first."""
    return (
        log.where(F.col("status") == F.lit("fail"))
        .select("test_name", "model_name", "column_name", "failures", "run_at")
        .orderBy(F.desc("run_at"), "test_name")
    )


def load_report(artifacts: DataFrame) -> DataFrame:
    """What became of each delivered document: its ``loaded``, ``passed`` and
    ``failed`` results and an ``outcome``: ``current`` when no valid document
    of its run date is from a later run, else ``superseded``; ``quarantined``,
    with no figures, when it cannot be loaded."""
    docs = with_run(artifacts)
    statuses = F.transform("results", lambda r: F.get_json_object(r, "$.status"))

    def having(status: str) -> Column:
        return F.size(F.filter(statuses, lambda s: s == F.lit(status))).cast("long")

    counted = docs.select(
        "artifact_id", "file_name", "received_at", "run_date", "run_at", F.size("results").cast("long").alias("loaded"),
        having("pass").alias("passed"), having("fail").alias("failed"))
    latest = docs.groupBy("run_date").agg(F.max("run_at").alias("latest"))
    outcome = F.when(F.col("run_at").isNull(), F.lit("quarantined")).when(
        F.col("run_at") == F.col("latest"), F.lit("current")).otherwise(F.lit("superseded"))
    figures = [F.when(F.col("run_at").isNotNull(), F.col(c)).alias(c) for c in ("loaded", "passed", "failed")]
    return counted.join(latest, "run_date", "left").select(
        "artifact_id", "file_name", "received_at", "run_date", "run_at", *figures, outcome.alias("outcome"))
