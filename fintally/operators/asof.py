"""As-of lookups: the latest value of a series on or before a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def latest_on(wanted: DataFrame, series: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """Distinct (``key``, ``day``) of ``wanted`` with ``series``' latest ``value`` on or before the day.

    ``series`` has the same columns and at most one row per key and day. The union of
    both is sorted once per key, and a key has at most two rows per calendar day in it.
    Days before the first value get NULL.
    """
    kind = series.schema[value].dataType
    asked = wanted.select(key, day).distinct().withColumn(value, F.lit(None).cast(kind)).withColumn("_asked", F.lit(1))
    events = asked.unionByName(series.select(key, day, value).withColumn("_asked", F.lit(0)))
    upto = Window.partitionBy(key).orderBy(day, "_asked").rowsBetween(Window.unboundedPreceding, 0)
    return (events.withColumn(value, F.last(value, ignorenulls=True).over(upto))
            .filter(F.col("_asked") == 1).drop("_asked"))
