"""Hourly training rows: a turbine's speed beside what was known before the hour.

Readings are summed by device and hour first.  All looking back happens over
those sums, so a busy turbine costs one row an hour, however often it reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _hour(ts: str):
    return F.floor(F.unix_seconds(ts) / F.lit(3600)).cast("long")


def hourly_training_rows(turbine: DataFrame, weather: DataFrame, day_hours: int = 24) -> DataFrame:
    """One row per device and UTC hour with a speed reading.

    ``target_rpm`` is the hour's mean speed.  The latest earlier reading, the
    mean speed of the ``day_hours`` hours before and the farm's weather in the
    hour before are the inputs; nothing at or after ``hour_start`` enters them.
    Readings without an id, time or speed and weather without a time are left
    out, and repeated rows count once.  What is not known is null, a number of
    readings 0.
    """
    known = F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull() & F.col("rpm").isNotNull()
    hours = turbine.where(known).distinct().groupBy("deviceId", _hour("timestamp").alias("hour")).agg(
        F.sum("rpm").alias("total"), F.count("*").alias("n"), F.max(F.struct("timestamp", "rpm")).alias("latest")
    )
    by_hour = Window.partitionBy("deviceId").orderBy("hour")
    day = by_hour.rangeBetween(-day_hours, -1)
    rows = hours.select(
        "deviceId", "hour", (F.col("total") / F.col("n")).alias("target_rpm"), F.lag("latest").over(by_hour).alias("last"),
        F.coalesce(F.sum("n").over(day), F.lit(0)).alias("day_readings"), F.sum("total").over(day).alias("day_total"),
    )
    farm = weather.where(F.col("timestamp").isNotNull()).distinct().groupBy((_hour("timestamp") + 1).alias("hour")).agg(
        F.avg("windspeed").alias("windspeed"), F.avg("temperature").alias("temperature")
    )
    return rows.join(farm, "hour", "left").select(
        "deviceId", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "target_rpm",
        F.col("last.timestamp").alias("last_time"), F.col("last.rpm").alias("last_rpm"), "day_readings",
        F.when(F.col("day_readings") > 0, F.col("day_total") / F.col("day_readings")).alias("day_mean_rpm"),
        "windspeed", "temperature",
    )
