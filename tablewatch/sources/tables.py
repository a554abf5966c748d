"""Resolution of logical table names to DataFrames.

A monitored warehouse is a folder of Parquet tables, one ``<name>.parquet``
per table, or a set of catalog tables. Reads are lazy: filters and column
selections applied later are pushed down into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table of a warehouse folder."""
    return spark.read.parquet(table_path(base, name))


def source_scan(
    spark: SparkSession, sources: Mapping[str, str | DataFrame], name: str
) -> DataFrame:
    """Resolve a logical source name.

    ``sources`` maps the name to a DataFrame, a Parquet path (anything
    containing ``/``) or a catalog table name.
    """
    src = sources[name]
    if isinstance(src, DataFrame):
        return src
    if "/" in src:
        return spark.read.parquet(src)
    return spark.table(src)


def existing(spark: SparkSession, sources: Mapping[str, str | DataFrame]) -> dict[str, DataFrame]:
    """The sources that exist, resolved by name. Other faults are raised."""
    found = {}
    for name in sources:
        try:
            found[name] = source_scan(spark, sources, name)
        except AnalysisException as exc:
            if exc.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                raise
    return found


def load_tables(
    spark: SparkSession, base: str, names: list[str] | tuple[str, ...]
) -> dict[str, DataFrame]:
    """Lazy DataFrames for several tables of one folder."""
    return {n: read_table(spark, base, n) for n in names}
