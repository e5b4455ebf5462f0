"""Turbines and wind: readings beside the weather, and how turbines compare at equal wind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anemo.operators.asof import as_of_join
from anemo.schemas import WEATHER_SIGNALS

MICROS = 1_000_000
MAIN_STATION = "WeatherCapture"


def with_weather(turbine: DataFrame, weather: DataFrame, station: str = MAIN_STATION) -> DataFrame:
    """Every turbine reading with the latest weather that one station had reported by then."""
    reported = weather.where(F.col("deviceId") == station)
    return as_of_join(turbine, reported, WEATHER_SIGNALS, matched_time="weather_time")


def power_curve(readings: DataFrame, max_age_seconds: float = 3600.0) -> DataFrame:
    """Mean speed per turbine and whole metre of wind speed, beside the fleet's at the same wind.

    ``readings`` carry their weather.  Readings without an id, speed or wind,
    or whose weather is older than ``max_age_seconds``, are left out.  Sums
    and counts combine before the shuffle; the fleet's mean comes from the
    turbines' sums, so every reading weighs the same.
    """
    age = F.unix_micros("timestamp") - F.unix_micros("weather_time")
    usable = F.col("deviceId").isNotNull() & F.col("rpm").isNotNull() & F.col("windspeed").isNotNull()
    per_turbine = readings.where(usable & (age <= int(max_age_seconds * MICROS))).groupBy(
        "deviceId", F.floor("windspeed").cast("long").alias("wind_bin")
    ).agg(F.count(F.lit(1)).alias("readings"), F.sum("rpm").alias("total"))
    fleet = Window.partitionBy("wind_bin")
    mean, fleet_mean = F.col("total") / F.col("readings"), F.sum("total").over(fleet) / F.sum("readings").over(fleet)
    compared = per_turbine.select("deviceId", "wind_bin", "readings", mean.alias("mean_rpm"), fleet_mean.alias("fleet_mean_rpm"))
    return compared.withColumn("ratio", F.when(F.col("fleet_mean_rpm") != 0, F.col("mean_rpm") / F.col("fleet_mean_rpm")))
