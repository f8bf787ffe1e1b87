"""As-of join: for each row, the last event of the same key at or before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400


def last_at_or_before(rows: DataFrame, events: DataFrame, keys: list[str], value: str, bucket: int = DAY) -> DataFrame:
    """``rows`` with ``match_t`` and ``match``: time and ``value`` of the last event, null if there is none.

    Both sides have ``keys`` and integer seconds ``t``, none of them null, and ``value``
    is a text that is never null. The smallest wins among events of the same second.

    Equal seconds are merged first and the ordered scans run per key and time
    bucket, so no task sorts the whole history of a busy key. What an earlier
    bucket leaves behind comes from a summary of one row per bucket.
    """
    seconds = (events.select(*keys, "t", F.col(value).alias("_value"))
               .unionByName(rows.select(*keys, "t", F.lit(None).cast("string").alias("_value")))
               .groupBy(*keys, "t").agg(F.min("_value").alias("_value"))
               .withColumn("_b", F.floor(F.col("t") / bucket))
               .withColumn("_event", F.when(F.col("_value").isNotNull(), F.struct("t", "_value"))))
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (seconds.groupBy(*keys, "_b").agg(F.max("_event").alias("_last"))
               .select(*keys, "_b", F.max("_last").over(earlier).alias("_carry")))
    found = (seconds.withColumn("_here", F.last("_event", ignorenulls=True).over(in_bucket))
             .join(carried, [*keys, "_b"])
             .select(*keys, "t", F.coalesce("_here", "_carry").alias("_match")))
    return (rows.join(found, [*keys, "t"])
            .select(*rows.columns, F.col("_match.t").alias("match_t"), F.col("_match._value").alias("match")))
