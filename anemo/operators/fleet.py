"""Fleet views: canonical device ids and gold rollups of distinct readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from anemo.functions.payload import decode_payload, parse_reading
from anemo.operators.computed import with_computed
from anemo.schemas import READING_FIELDS

# Dash-like characters devices put in ids instead of the ASCII hyphen:
# hyphen, non-breaking hyphen, figure dash, en dash, em dash, horizontal bar,
# minus sign, small hyphen-minus, fullwidth hyphen-minus.
DASHES = "‐‑‒–—―−﹣－"

FIRMWARE_SCHEMA = StructType().add("timestamp", TimestampType()).add("deviceId", StringType()).add("fw", StringType())

NUMERIC_SIGNALS = ("temperature", "humidity", "windspeed", "rpm", "angle")


def canonical_device_key(device_id: Column) -> Column:
    """Grouping key for spellings of one id: dashes unified, trimmed, lower case."""
    return F.lower(F.trim(F.translate(device_id, DASHES, "-" * len(DASHES))))


def device_id_variants(readings: DataFrame) -> DataFrame:
    """Every spelling of every device id, grouped under its canonical key.

    ``readings`` holds parsed deviceId and timestamp.  One row per
    spelling; primary_id is the most frequent spelling of the key (ties to
    the smallest), so each row says which id it should be read as.  The
    spelling counts combine map-side; the ranking sees one row per spelling.
    """
    spellings = readings.where(F.col("deviceId").isNotNull()).groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    ).withColumn("canonical_key", canonical_device_key(F.col("deviceId")))
    by_key = Window.partitionBy("canonical_key")
    ranked = Window.partitionBy("canonical_key").orderBy(F.col("messages").desc(), F.col("deviceId").asc())
    return spellings.select(
        "canonical_key",
        F.col("deviceId").alias("device_id"),
        F.first("deviceId").over(ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(
            "primary_id"
        ),
        "messages",
        F.sum("messages").over(by_key).alias("key_messages"),
        "first_seen",
        "last_seen",
    )


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Each distinct reading once (all parsed fields equal, nulls equal)."""
    return readings.dropDuplicates(READING_FIELDS)


def hourly_rollup(readings: DataFrame, signals: Sequence[str] = NUMERIC_SIGNALS) -> DataFrame:
    """Count, min, mean and max of each signal per device and UTC hour."""
    pairs = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("v")) for s in signals])
    long = readings.where(F.col("timestamp").isNotNull()).select(
        "deviceId", F.window("timestamp", "1 hour").start.alias("hour_start"),
        F.explode(F.filter(pairs, lambda p: p["v"].isNotNull())).alias("p"),
    )
    return long.groupBy("deviceId", "hour_start", F.col("p.signal").alias("signal")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("p.v").alias("min_value"),
        F.avg("p.v").alias("mean_value"),
        F.max("p.v").alias("max_value"),
    )


def firmware_history(hub: DataFrame) -> DataFrame:
    """Firmware versions each device reported, with when and how often.

    The version is the payload's top-level ``fw`` text; devices group under
    their canonical key, so spelling variants of one id are one device.
    """
    parsed = with_computed(hub.select("value"), "r", parse_reading(decode_payload("value"), FIRMWARE_SCHEMA))
    versions = parsed.where(F.col("r.fw").isNotNull() & F.col("r.deviceId").isNotNull()).select(
        canonical_device_key(F.col("r.deviceId")).alias("canonical_key"), F.col("r.deviceId").alias("deviceId"),
        F.col("r.fw").alias("fw"), F.col("r.timestamp").alias("timestamp"),
    )
    return versions.groupBy("canonical_key", "fw").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("deviceId").alias("spellings"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
