"""A store whose tables change together.

Everything that one run writes goes into new folders. A release then names,
for each table and day, the folder that holds its rows; it is one file with a
few rows, appended last to the store's list of releases. So a reader sees all
tables as of one release: a run that stops part-way leaves folders that no
release names, and running it again publishes the whole.

Histories are stored by day, and a release names new folders only for the
days that it replaces. One writer at a time is assumed. Files are never
changed or removed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewatch.config import micros_of
from tablewatch.sources.store import read_stored, rebalanced, table_in

RELEASES = "_releases"
#: ``day`` is null where a folder replaces the whole table; ``folder`` is null
#: for a day without rows.
ENTRY = StructType().add("number", "long").add("label", "string").add("seen_micros", "long").add("table_name", "string").add(
    "day", "date").add("folder", "string")


@dataclass(frozen=True)
class Update:
    """New rows of a table, replacing all of it or, of a history with a
    ``day_column``, the days in ``only``."""

    rows: DataFrame
    day_column: str | None = None
    only: Sequence[dt.date] | None = None


@dataclass(frozen=True)
class Release:
    """The tables of a store as of one release."""

    spark: SparkSession
    store: str
    number: int = 0
    labels: frozenset[str] = frozenset()
    seen_micros: int | None = None
    folders: Mapping[str, Mapping[dt.date | None, str | None]] = field(default_factory=dict)

    def read(self, name: str, schema: StructType, since: dt.date | None = None, until: dt.date | None = None) -> DataFrame | None:
        """A table, or ``None`` if no release has it. Of a history, only the
        folders of days from ``since`` to ``until`` are read."""
        if name not in self.folders:
            return None
        paths = [
            path for day, path in self.folders[name].items()
            if path and (day is None or (since is None or day >= since) and (until is None or day <= until))
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", table_in(self.store, name)).parquet(*paths)
        return rows.select(*schema.fieldNames())


def open_release(spark: SparkSession, store: str) -> Release:
    """The latest release of a store; an empty one if there is none.

    The list has one row for each table and day of each release; it is read
    into memory whole.
    """
    entries = read_stored(spark, table_in(store, RELEASES), ENTRY)
    rows = sorted(entries.collect(), key=lambda r: (r.number, r.day or dt.date.min)) if entries is not None else []
    folders: dict[str, dict] = {}
    for r in rows:
        if r.table_name is None:
            continue
        if r.day is None:
            folders[r.table_name] = {}
        folders.setdefault(r.table_name, {})[r.day] = r.folder
    if not rows:
        return Release(spark, store)
    return Release(spark, store, rows[-1].number, frozenset(r.label for r in rows), rows[-1].seen_micros, folders)


def _write(store: str, name: str, run: str, update: Update) -> list[tuple]:
    """Writes an update into a folder of its own; the entries that name it."""
    folder = f"{table_in(store, name)}/release={run}"
    day = update.day_column
    if day is None:
        update.rows.write.parquet(folder)
        return [(name, None, folder)]
    rows = update.rows if update.only is None else update.rows.where(F.col(day).isin(*update.only))
    rebalanced(rows, day).write.partitionBy(day).parquet(folder)
    schema = StructType([update.rows.schema[day]])
    written = {r[0] for r in rows.sparkSession.read.schema(schema).parquet(folder).distinct().collect()}
    named = [(name, d, f"{folder}/{day}={d}" if d in written else None) for d in sorted(written | set(update.only or ()))]
    return named if update.only is not None else [(name, None, None), *named]


def publish(spark: SparkSession, store: str, label: str, updates: Mapping[str, Update], seen_until=None) -> bool:
    """Makes all ``updates`` visible at once, as release ``label``.

    Returns whether anything changed: a label is published once, so a run
    that is repeated after its end does nothing. ``seen_until`` is kept with
    the release and tells the next run which input was already used.
    """
    now = open_release(spark, store)
    if label in now.labels:
        return False
    run = f"{now.number + 1}-{uuid.uuid4().hex[:12]}"
    entries = [e for name, update in updates.items() for e in _write(store, name, run, update)] or [(None, None, None)]
    seen = now.seen_micros if seen_until is None else micros_of(seen_until)
    spark.createDataFrame([(now.number + 1, label, seen, *e) for e in entries], ENTRY).coalesce(1).write.mode("append").parquet(
        table_in(store, RELEASES))
    return True
