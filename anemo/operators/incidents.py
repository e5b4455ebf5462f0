"""Alert incidents: unbroken runs of reports with the alert on.

Reports are first reduced to segments, runs of equal alerts within one device
and hour.  Segments of different hours do not depend on each other, so a late
report only changes its own hour.  Incidents are then joined up from the first
and last segment of each hour; segments in between are complete as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def alert_segments(reports: DataFrame) -> DataFrame:
    """Runs of equal ``alert`` per ``date``, ``deviceId`` and hour, from reports that hold no nulls.

    Reports of a device at one time are one, its alert on if any says so.
    ``next`` is the time of the first report after the run in the same hour.
    """
    points = reports.groupBy("date", "deviceId", "timestamp").agg(F.max("alert").alias("alert"))
    points = points.withColumn("hour", F.floor(F.unix_seconds("timestamp") / F.lit(3600)))
    in_hour = Window.partitionBy("date", "deviceId", "hour").orderBy("timestamp")
    turn = points.withColumn("turn", (~F.col("alert").eqNullSafe(F.lag("alert").over(in_hour))).cast("int"))
    runs = turn.withColumn("run", F.sum("turn").over(in_hour.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "date", "deviceId", "hour", "run", "alert"
    ).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("reports"))
    following = F.lead("first").over(Window.partitionBy("date", "deviceId", "hour").orderBy("first"))
    return runs.select("deviceId", "alert", "first", "last", "reports", following.alias("next"), (F.col("run") == 1).alias("opens_hour"), "date")


def incidents(segments: DataFrame) -> DataFrame:
    """One row per incident: when it opened, its last alert, the report that closed it and its number of reports.

    ``closed`` is null while the device has sent nothing after the last alert.
    """
    inside = ~F.col("opens_hour") & F.col("next").isNotNull()
    whole = segments.where(inside & F.col("alert")).select(
        "deviceId", F.col("first").alias("opened"), F.col("last").alias("last_alert"), F.col("next").alias("closed"), "reports"
    )
    # At most two segments an hour are left of a device.
    by_time = Window.partitionBy("deviceId").orderBy("first")
    continues = F.col("opens_hour") & F.coalesce(F.lag("alert").over(by_time), F.lit(False))
    edges = segments.where(~inside).select(
        "*", continues.alias("continues"), F.coalesce("next", F.lead("first").over(by_time)).alias("closed")
    ).where("alert")
    number = F.sum((~F.col("continues")).cast("int")).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    joined = edges.withColumn("incident", number).groupBy("deviceId", "incident").agg(
        F.min("first").alias("opened"), F.max("last").alias("last_alert"), F.max_by("closed", "first").alias("closed"),
        F.sum("reports").alias("reports"),
    )
    return whole.unionByName(joined.drop("incident"))
