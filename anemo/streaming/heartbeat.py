"""Silence alerts: devices that stopped reporting, detected on the stream.

A device's readings form a session for as long as each follows the one before
within the threshold.  A session that the watermark closes is a silence: the
device is reported once, whether or not it reports again later.  State is one
row per open session, however many readings it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def silence_alerts(stream: DataFrame, threshold: str = "30 minutes", delay: str = "10 minutes",
                   key: str = "deviceId", ts: str = "timestamp") -> DataFrame:
    """Append-mode stream of (deviceId, last_seen, silent_at) silence alerts.

    A gap of exactly ``threshold`` is no silence.  ``delay`` is the watermark
    delay: how late a reading may arrive and still count.
    """
    events = stream.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        F.col(key).alias("deviceId"), F.col(ts).alias("ts")
    )
    sessions = events.withWatermark("ts", delay).groupBy("deviceId", F.session_window("ts", threshold).alias("session"))
    return sessions.agg(F.max("ts").alias("last_seen")).select("deviceId", "last_seen", F.col("session.end").alias("silent_at"))
