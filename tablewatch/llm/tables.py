"""Storage and ranking steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.sources.store import new_store


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as a table in the shared folder and reads it back, so
    that later steps start from files that outlive any executor."""
    path = new_store(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_id(docs: DataFrame) -> Column:
    """A hash of ``text``. Ids may be missing or used twice; with this beside
    it, one still says which text is meant."""
    return F.xxhash64(docs["text"])


def chosen(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged`` (``doc_id``, ``text_id``,
    ``kept``; one row for each that was looked at) keeps or lacks. Where rows
    with the same id and text are kept, one of them stays."""
    marks = stored(
        judged.groupBy("doc_id", "text_id").agg(F.first("kept").alias("kept"), F.count("*").alias("copies"))
        .where("copies > 1 or not kept").select("doc_id", "text_id", "kept"), "marks")
    repeated = marks.where("kept")

    def same(marks: DataFrame) -> Column:
        return docs["doc_id"].cast("long").eqNullSafe(marks["doc_id"]) & (text_id(docs) == marks["text_id"])

    rest = docs.join(marks, same(marks), "left_anti")
    if repeated.isEmpty():
        return rest
    key = unused(docs, "_text_id")
    copies = docs.join(repeated, same(repeated), "left_semi").withColumn(key, text_id(docs))
    return rest.union(copies.dropDuplicates([key]).drop(key))


def ranked(df: DataFrame, key: str, order: list[Column], name: str,
           rows_per_block: int = 50_000) -> DataFrame:
    """Adds ``name``: the place of each row among those of its ``key``, from
    0 without gaps.

    Rows are numbered within blocks (a hash of ``order`` deals them out) and
    each block starts where the earlier ones of its key end, so that a key
    with most of the rows is still numbered by many tasks. ``df`` is read
    three times; pass a stored table.
    """
    blocks = max(1, -(-df.count() // rows_per_block))
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = dealt.groupBy("_block", key).agg(F.count("*").alias("_size"))
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_block", key, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_block", key).orderBy(*order)
    return (
        dealt.withColumn("_place", F.row_number().over(inside) - 1)
        .join(starts, ["_block", key])
        .withColumn(name, F.col("_start") + F.col("_place"))
        .drop("_block", "_place", "_start")
    )
