"""Where the date is the whole key, a batch replaces its dates and is computed once."""

import datetime as dt

from pyspark.sql.types import DateType, LongType, StructField, StructType

from tablewatch.sources.store import new_store, read_stored, write_upsert

SCHEMA = StructType([StructField("day", DateType()), StructField("trips", LongType())])
DAYS = [dt.date(2024, 1, n) for n in (1, 2, 3)]


def test_batch_is_computed_once(spark):
    path = f"{new_store(spark, 'days')}/arrivals"
    computed = spark.sparkContext.accumulator(0)

    def upsert(*rows):
        def counted(row):
            computed.add(1)
            return row

        batch = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), SCHEMA)
        write_upsert(spark, batch, path, ["day"], "day", SCHEMA)

    upsert((DAYS[0], 1), (DAYS[1], 1), (None, 1), (None, 2))
    before = computed.value
    upsert((DAYS[1], 5), (DAYS[2], 7), (DAYS[2], 7), (None, 3))
    assert computed.value - before == 4
    upsert()
    assert sorted((tuple(r) for r in read_stored(spark, path, SCHEMA).collect()), key=repr) == sorted(
        [(DAYS[0], 1), (DAYS[1], 5), (DAYS[2], 7), (DAYS[2], 7), (None, 3)], key=repr)
