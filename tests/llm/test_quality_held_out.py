"""Accuracy of the quality classifier on labelled documents it has not seen."""

from pyspark.sql import functions as F

from tablewatch.llm.quality import document_quality
from tablewatch.sources.tables import read_table


def test_held_out_accuracy(spark, sf001):
    docs, labels = (read_table(spark, sf001, name) for name in ("documents", "labels"))
    known = labels.where("quality in (0, 1)").select("doc_id", "quality", (F.crc32(F.col("doc_id").cast("string")) % 2 == 0).alias("seen"))
    scored = document_quality(docs, known.where("seen"), docs["source"], docs["lang"])
    rows = scored.join(known.where("not seen"), "doc_id").select("accepted", "quality").collect()
    right = sum(r.accepted == bool(r.quality) for r in rows) / len(rows)
    common = max(sum(r.quality == q for r in rows) for q in (0, 1)) / len(rows)
    assert right > common
