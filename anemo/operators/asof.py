"""As-of join: each row gets the latest known row of another table at its time.

The match is worked out once per distinct time, not per row, so thousands of
devices that report in the same second cost one lookup.  Distinct times and
known rows meet in time buckets; a small table with one row per bucket says
what was known when each bucket began.  Its length follows the time span of
the data (at the default width 8,760 rows a year), never the number of rows.
The large table is then joined to the lookup by plain equality of time, which
Spark broadcasts if it is small and can split if one time is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_known(times: DataFrame, known: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """For each distinct ``time`` the greatest ``row`` of ``known`` at or before it, however old.

    ``known`` holds one ``row`` struct per ``time`` and the struct begins with
    that time, so that a later row is a greater one.  ``row`` is null where
    nothing was known yet.
    """
    nothing = F.lit(None).cast(known.schema["row"].dataType).alias("row")
    marks = known.select("time", "row").unionByName(times.select("time", nothing)).groupBy("time").agg(
        F.max("row").alias("row")
    ).withColumn("bucket", F.floor(F.unix_seconds("time") / F.lit(bucket_seconds)))
    by_time = Window.partitionBy("bucket").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    inside = marks.withColumn("row", F.max("row").over(by_time))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = marks.groupBy("bucket").agg(F.max("row").alias("row")).select("bucket", F.max("row").over(earlier).alias("before"))
    return inside.join(before, "bucket").select("time", F.coalesce("row", "before").alias("row"))


def as_of_join(left: DataFrame, right: DataFrame, values: Sequence[str], time: str = "timestamp",
               matched_time: str = "matched_time", bucket_seconds: int = 3600) -> DataFrame:
    """``left`` plus, from the latest row of ``right`` at or before its time, that row's time and ``values``.

    Every row of ``left`` comes back once, also with a null time or no early
    enough match; the added columns are then null.  If several rows of
    ``right`` share the time, the greatest by ``values`` in that order counts,
    null lowest, and its nulls are taken over too.  Rows of ``right`` without
    a time match nothing, and repeated ones change nothing.
    """
    known = right.where(F.col(time).isNotNull()).groupBy(F.col(time).alias("time")).agg(
        F.max(F.struct(F.col(time).alias(matched_time), *values)).alias("row")
    )
    times = left.where(F.col(time).isNotNull()).select(F.col(time).alias("time")).distinct()
    lookup = latest_known(times, known, bucket_seconds).select(F.col("time").alias("_at"), F.col("row").alias("_row"))
    joined = left.join(lookup, F.col(time) == F.col("_at"), "left")
    return joined.select(*left.columns, *[F.col(f"_row.{c}").alias(c) for c in (matched_time, *values)])
