"""Monitored tables from, and monitor results into, a relational database.

Reads are split into ``num_partitions`` parallel range queries on a
numeric or date column, so a large table is not pulled through one
connection; without a split column the read is one query and suits only
small tables. Writes append in batches over at most ``max_connections``
parallel connections, so a large result cannot open one connection per
Spark partition against the database.

Connection details (URL, user, password, driver class) are passed in by
the caller; none is read from the environment here.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_options(
    table: str,
    split_column: str | None = None,
    lower: int | str | None = None,
    upper: int | str | None = None,
    num_partitions: int = 1,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """Reader options for one table, with a range split when a column and
    bounds are given. Rows outside the bounds are still read, by the first
    and last range."""
    opts = {"dbtable": table, "fetchsize": str(fetch_size)}
    if split_column is not None:
        if lower is None or upper is None or num_partitions < 1:
            raise ValueError("a split needs lower and upper bounds and a partition count")
        opts.update(
            partitionColumn=split_column,
            lowerBound=str(lower),
            upperBound=str(upper),
            numPartitions=str(num_partitions),
        )
    return opts


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    connection: Mapping[str, str] | None = None,
    split_column: str | None = None,
    lower: int | str | None = None,
    upper: int | str | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """A database table as a DataFrame, read in parallel ranges."""
    opts = read_options(table, split_column, lower, upper, num_partitions)
    return spark.read.format("jdbc").option("url", url).options(**opts).options(
        **dict(connection or {})
    ).load()


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    connection: Mapping[str, str] | None = None,
    mode: str = "append",
    max_connections: int = 8,
    batch_size: int = 10_000,
) -> None:
    """Insert the rows of ``df`` into a database table.

    ``mode`` is ``append`` (insert) or ``overwrite`` (replace the table's
    rows; ``truncate`` keeps its definition).
    """
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("numPartitions", str(max_connections))
        .option("batchsize", str(batch_size))
        .option("truncate", "true")
        .options(**dict(connection or {}))
        .mode(mode)
    )
    writer.save()


def export_results(
    results: Mapping[str, DataFrame],
    url: str,
    connection: Mapping[str, str] | None = None,
    mode: str = "append",
) -> None:
    """Write several result tables, named by their keys, into the database."""
    for table, df in results.items():
        write_table(df, url, table, connection, mode)
