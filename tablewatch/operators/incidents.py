"""Incidents: unbroken series of bad verdicts on one subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def incident_log(verdicts: DataFrame) -> DataFrame:
    """Folds verdicts (``kind``, ``subject``, ``date``, ``bad``) into incidents.

    An incident is a longest series of bad verdicts on one kind and subject
    with no good one between them; dates without a verdict neither break nor
    lengthen it. Several verdicts of a date are one, bad if any is. Returned
    are ``first_date``, ``last_date``, ``bad_days`` and ``recovered_date``, the
    date of the good verdict that ended it, null while there is none. Verdicts
    without a subject are left out.

    Verdicts are folded to one a date before the windows, so each subject has
    as many rows there as it has dates.
    """
    key = ["kind", "subject"]
    daily = verdicts.where("subject is not null").groupBy(*key, "date").agg(F.max(F.coalesce("bad", F.lit(False))).alias("bad"))
    by_date = Window.partitionBy(*key).orderBy("date")
    numbered = daily.select(
        *key, "date", "bad", F.lead("date").over(by_date).alias("next_date"), F.count_if(~F.col("bad")).over(by_date).alias("recoveries"))
    return numbered.where("bad").groupBy(*key, "recoveries").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("bad_days"),
        F.max_by("next_date", "date").alias("recovered_date")).drop("recoveries")
