"""Operating hours: how long each turbine ran, stood idle or told nothing, per UTC day.

A reading tells the state until the next one.  The next reading is found
inside a time bucket of the device, or from a small table with the first
reading of every bucket, so no device is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000
DAY = 24 * HOUR


def operating_hours(turbine: DataFrame, hold_seconds: float = 3600.0, bucket_seconds: int = 3600) -> DataFrame:
    """Running, idle and unknown hours per device and day with any known state.

    Readings without an id, time or speed are left out, and of several at one
    time the fastest counts.  A state lasts until the next reading, at most
    ``hold_seconds``, and is split at midnight.  Times are whole microseconds,
    so the three add up to the day.
    """
    known = F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull() & F.col("rpm").isNotNull()
    points = turbine.where(known).groupBy("deviceId", F.unix_micros("timestamp").alias("at")).agg((F.max("rpm") > 0).alias("running"))
    points = points.withColumn("bucket", F.floor(F.col("at") / F.lit(bucket_seconds * 1_000_000)))
    firsts = points.groupBy("deviceId", "bucket").agg(F.min("at").alias("first")).select(
        "deviceId", "bucket", F.lead("first").over(Window.partitionBy("deviceId").orderBy("bucket")).alias("later")
    )
    following = F.lead("at").over(Window.partitionBy("deviceId", "bucket").orderBy("at"))
    spans = points.withColumn("next", following).join(firsts, ["deviceId", "bucket"]).select(
        "deviceId", "running", "at",
        F.least(F.coalesce("next", "later"), F.col("at") + F.lit(int(hold_seconds * 1_000_000))).alias("end"),
    )
    day = lambda micros: F.floor(micros / F.lit(DAY))
    split = spans.select("*", F.explode(F.sequence(day(F.col("at")), day(F.col("end") - 1))).alias("day"))
    part = F.least("end", (F.col("day") + 1) * DAY) - F.greatest("at", F.col("day") * DAY)
    total = lambda wanted: F.coalesce(F.sum(F.when(wanted, part)), F.lit(0))
    days = split.groupBy("deviceId", "day").agg(total(F.col("running")).alias("running"), total(~F.col("running")).alias("idle"))
    hours = lambda micros, name: (micros / F.lit(HOUR)).alias(name)
    return days.select(
        "deviceId", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), hours(F.col("running"), "running_hours"),
        hours(F.col("idle"), "idle_hours"), hours(DAY - F.col("running") - F.col("idle"), "unknown_hours"),
    )
