"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with,
    for every node of ``links`` (columns ``a`` and ``b``) but the roots.

    Alternates large-star and small-star steps: every node's larger, then
    its smaller neighbours are linked with its smallest one, until nothing
    changes. The number of links never grows, and nothing is gathered per
    node but a minimum.
    """
    now = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    seen = now.agg(*mark).first()
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = stored(
            small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")
        before, seen = seen, now.agg(*mark).first()
        if seen == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
