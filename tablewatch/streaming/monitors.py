"""Continuous monitors on Structured Streaming.

Each monitor reads an append-only landing folder as a stream with an
explicit schema, keeps its progress and aggregation state in a checkpoint
folder, and writes every micro-batch into a store table through
``foreachBatch``. The writes overwrite a table or replace keys, so a
micro-batch replayed after a failure leaves the same table, and a query
restarted from its checkpoint neither loses nor repeats input rows.

No watermark is set on purpose: rows are never dropped for lateness. The
state kept is one row of global metrics, or one row per pickup day, which
stays small however large the input grows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tablewatch.config import DEFAULTS, ts_lit
from tablewatch.functions.timecols import hours_between, utc_date
from tablewatch.operators import checks as ck
from tablewatch.operators import results as rs
from tablewatch.operators.freshness import freshness_status
from tablewatch.sources import artifacts as ar
from tablewatch.sources.store import (
    read_stored,
    shared_dir,
    table_in,
    write_replace,
    write_replace_date,
    write_upsert,
)

FRESHNESS_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("last_record_ts", TimestampType()),
    StructField("checked_at", TimestampType()),
    StructField("hours_since_last_record", DoubleType()),
    StructField("freshness_status", StringType()),
])

ARRIVALS_SCHEMA = StructType([
    StructField("pickup_date", DateType()),
    StructField("trips", LongType()),
    StructField("late_rows", LongType()),
])

CHECKS_SCHEMA = StructType([
    StructField("check_id", LongType()),
    StructField("check_name", StringType()),
    StructField("metric", StringType()),
    StructField("column_name", StringType()),
    StructField("value", DoubleType()),
    StructField("outcome", StringType()),
    StructField("checked_at", TimestampType()),
])

# the document chosen for each run date, kept to judge later deliveries
KEPT_SCHEMA = StructType([
    StructField("run_date", DateType()),
    StructField("run_at", TimestampType()),
    StructField("artifact_id", LongType()),
    StructField("results", ArrayType(StringType())),
])

QUARANTINE_SCHEMA = StructType([
    StructField("artifact_id", LongType()),
    StructField("file_name", StringType()),
    StructField("received_at", TimestampType()),
    StructField("reason", StringType()),
    StructField("batch_id", LongType()),
])

LATE_HOURS = 24.0


def landing_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Parquet files appended to ``path``, read as a stream with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _start(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str,
    once: bool,
) -> StreamingQuery:
    """Start ``df`` into ``sink``; ``once`` processes what has landed and stops."""
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- freshness


def start_freshness(
    stream: DataFrame,
    store: str,
    checkpoint: str,
    as_of,
    column: str = "pickup_ts",
    name: str = "trips",
    max_hours: float = DEFAULTS.max_hours,
    once: bool = True,
) -> StreamingQuery:
    """Keep the table's latest ``column`` value and its age up to date.

    The streaming state is the running maximum; each micro-batch
    overwrites ``stream_freshness`` with the one current row.
    """
    latest = stream.agg(F.max(F.col(column).cast("timestamp")).alias("last_record_ts"))
    path = table_in(store, "stream_freshness")

    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = ts_lit(as_of)
        hours = hours_between(checked, F.col("last_record_ts"))
        row = batch.select(
            F.lit(name).alias("table_name"),
            "last_record_ts",
            checked.alias("checked_at"),
            hours.alias("hours_since_last_record"),
            freshness_status(hours, max_hours).alias("freshness_status"),
        )
        write_replace(row, path)

    return _start(latest, sink, checkpoint, "complete", once)


def read_freshness(spark: SparkSession, store: str) -> DataFrame:
    return _read(spark, store, "stream_freshness", FRESHNESS_SCHEMA)


# ---------------------------------------------------------------- arrivals


def start_daily_arrivals(
    stream: DataFrame,
    store: str,
    checkpoint: str,
    late_hours: float = LATE_HOURS,
    once: bool = True,
) -> StreamingQuery:
    """Trips per UTC pickup day and how many landed over ``late_hours`` late.

    Update mode emits only the days a micro-batch changed; they are
    upserted into ``stream_daily_arrivals`` by day, so a late row still
    adds to its own day.
    """
    late = (
        F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("pickup_ts"))
        > F.lit(int(late_hours * 3_600_000_000))
    )
    counts = (
        stream.where(F.col("pickup_ts").isNotNull())
        .groupBy(utc_date("pickup_ts").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(late).alias("late_rows"))
    )
    path = table_in(store, "stream_daily_arrivals")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_upsert(batch.sparkSession, batch, path, ["pickup_date"], "pickup_date",
                     ARRIVALS_SCHEMA)

    return _start(counts, sink, checkpoint, "update", once)


def read_daily_arrivals(spark: SparkSession, store: str) -> DataFrame:
    return _read(spark, store, "stream_daily_arrivals", ARRIVALS_SCHEMA)


# ---------------------------------------------------------------- checks


def start_checks(
    stream: DataFrame,
    specs: DataFrame,
    table: str,
    store: str,
    checkpoint: str,
    as_of,
    once: bool = True,
) -> StreamingQuery:
    """Keep ``table``'s ungrouped metric checks evaluated as rows arrive.

    One streaming aggregate holds every check's running metric (counts,
    minimum, maximum and the sum and count behind an average); each
    micro-batch turns that one row into the check rows and overwrites
    ``stream_check_results``.
    """
    checks = ck.checks_of(specs, ck.UNGROUPED, table=table)
    types = dict(stream.dtypes)
    metrics = stream.agg(
        *[ck.metric_expr(c.metric, c.column_name, types).alias(f"m{n}")
          for n, c in enumerate(checks)]
    )
    path = table_in(store, "stream_check_results")

    def sink(batch: DataFrame, batch_id: int) -> None:
        pairs = F.array(*[
            F.struct(
                F.lit(c.check_id).cast("long").alias("check_id"),
                F.lit(c.check_name).alias("check_name"),
                F.lit(c.metric).alias("metric"),
                F.lit(c.column_name).cast("string").alias("column_name"),
                F.lit(c.op).cast("string").alias("op"),
                F.lit(c.bound_lo).cast("double").alias("bound_lo"),
                F.lit(c.bound_hi).cast("double").alias("bound_hi"),
                F.col(f"m{n}").alias("value"),
            )
            for n, c in enumerate(checks)
        ])
        rows = batch.select(F.inline(pairs))
        v = F.col("value")
        out = rows.select(
            "check_id", "check_name", "metric", "column_name", v.alias("value"),
            ck.outcome(v, F.col("op"), F.col("bound_lo"), F.col("bound_hi")).alias("outcome"),
            ts_lit(as_of).alias("checked_at"),
        )
        write_replace(out, path)

    if not checks:
        raise ValueError(f"no ungrouped metric checks declared for {table}")
    return _start(metrics, sink, checkpoint, "complete", once)


def read_checks(spark: SparkSession, store: str) -> DataFrame:
    return _read(spark, store, "stream_check_results", CHECKS_SCHEMA)


# ---------------------------------------------------------------- test results


def load_documents_batch(batch: DataFrame, batch_id: int, store: str,
                         project: str = "warehouse") -> None:
    """Apply one micro-batch of delivered documents to the stored log.

    Bad documents go to ``quarantine`` under the batch id. For every run
    date in the batch, the documents kept so far and the new ones compete:
    the latest ``run_at`` wins and copies count once, so a document that
    arrives late with an earlier ``run_at`` never replaces the kept one.
    The winners of the touched run dates replace those dates in
    ``kept_documents`` and in ``dq_run_results``. Replaying a batch gives
    the same tables.
    """
    spark = batch.sparkSession
    bad = ar.run_artifacts_quarantine(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
    write_replace_date(bad, table_in(store, "quarantine"), "batch_id")

    new = ar.valid_documents(batch).select(*KEPT_SCHEMA.fieldNames())
    kept_path = table_in(store, "kept_documents")
    old = read_stored(spark, kept_path, KEPT_SCHEMA)
    candidates = new
    if old is not None:
        candidates = new.unionByName(old.join(new.select("run_date").distinct(), "run_date",
                                              "left_semi"))
    shared_dir(spark)
    winners = rs.latest_documents(candidates).checkpoint(eager=True)
    write_replace_date(winners.select(*KEPT_SCHEMA.fieldNames()), kept_path, "run_date")
    log = rs.with_loaded_dates(rs.results_log(winners, project), winners)
    write_replace_date(log, table_in(store, "dq_run_results"), "run_date")


def start_results_load(
    stream: DataFrame, store: str, checkpoint: str, project: str = "warehouse",
    once: bool = True,
) -> StreamingQuery:
    """Load delivered test-run documents into the log as they arrive."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        load_documents_batch(batch, batch_id, store, project)

    return _start(stream, sink, checkpoint, "append", once)


def read_results_log(spark: SparkSession, store: str) -> DataFrame:
    return rs.logged(_read(spark, store, "dq_run_results", rs.LOG_SCHEMA))


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return _read(spark, store, "quarantine", QUARANTINE_SCHEMA)


def _read(spark: SparkSession, store: str, name: str, schema: StructType) -> DataFrame:
    df = read_stored(spark, table_in(store, name), schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df
