"""Threshold alerts recomputed from signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The devices' own rule: a weather alert means a temperature above 30 degrees.
WEATHER_ALERT_LIMIT = 30.0


def threshold_alert(
    df: DataFrame, signal: str = "temperature", limit: float = WEATHER_ALERT_LIMIT, name: str = "weatherAlert"
) -> DataFrame:
    """Add ``name``: true when ``signal`` is strictly above ``limit``.

    Exactly the limit gives false; a null signal gives null.
    """
    return df.withColumn(name, F.col(signal) > F.lit(limit))
