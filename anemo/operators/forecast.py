"""Temperature forecast: a daily cycle shared by all stations, shifted by station.

The cycle is a least-squares fit of a constant and two harmonics of the time
of day.  Its normal equations are sums over the readings, so one aggregation
gathers them and the driver solves a five by five system, whatever the size
of the table.  A station's shift is its mean deviation from the cycle, shrunk
towards zero if it has few readings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HARMONICS = 2
DAY_SECONDS = 86_400


def _cycle_terms(ts: Column) -> list[Column]:
    """1, then cosine and sine of the time of day for each harmonic."""
    angle = F.pmod(F.unix_micros(ts) / F.lit(1_000_000), F.lit(DAY_SECONDS)) * F.lit(2 * np.pi / DAY_SECONDS)
    return [F.lit(1.0)] + [wave(angle * k) for k in range(1, HARMONICS + 1) for wave in (F.cos, F.sin)]


@dataclass(frozen=True)
class TemperatureModel:
    """The daily cycle's weights and one small row of shift per station."""

    weights: tuple[float, ...]
    shifts: DataFrame

    def cycle(self, ts: Column) -> Column:
        return sum((term * F.lit(w) for term, w in zip(_cycle_terms(ts), self.weights)), F.lit(0.0))

    def forecast(self, hours: DataFrame, station: str = "deviceId", hour: str = "hour_start") -> DataFrame:
        """``hours`` plus the temperature expected in the middle of each; unknown stations follow the cycle."""
        middle = F.col(hour) + F.expr("INTERVAL 30 MINUTES")
        known = hours.join(self.shifts.withColumnRenamed("station", station), station, "left")
        return known.withColumn("forecast", self.cycle(middle) + F.coalesce("shift", F.lit(0.0))).drop("shift")


def fit_temperature(readings: DataFrame, prior_readings: float = 50.0) -> TemperatureModel:
    """Fit the model to readings with a deviceId, timestamp and temperature.

    A station's shift counts fully only with many more than
    ``prior_readings`` readings.  Without any reading the model forecasts 0.
    """
    usable = readings.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    terms = _cycle_terms(F.col("timestamp"))
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    sums = usable.agg(
        *[F.sum(terms[i] * terms[j]).alias(f"a{i}_{j}") for i, j in pairs],
        *[F.sum(t * F.col("temperature")).alias(f"b{i}") for i, t in enumerate(terms)],
    ).first()
    normal, target = np.zeros((len(terms), len(terms))), np.array([sums[f"b{i}"] or 0.0 for i in range(len(terms))])
    for i, j in pairs:
        normal[i, j] = normal[j, i] = sums[f"a{i}_{j}"] or 0.0
    # The smallest solution is also right if too few times of day were seen to tell the terms apart.
    weights = tuple(float(w) for w in np.linalg.lstsq(normal, target, rcond=1e-10)[0])
    cycle = TemperatureModel(weights, usable).cycle(F.col("timestamp"))
    shifts = usable.groupBy(F.col("deviceId").alias("station")).agg(
        (F.sum(F.col("temperature") - cycle) / (F.count(F.lit(1)) + F.lit(prior_readings))).alias("shift")
    )
    return TemperatureModel(weights, shifts)


def hourly_forecast(weather: DataFrame, split: Column, prior_readings: float = 50.0) -> DataFrame:
    """Learn from readings before ``split``; forecast each station's hours from then on beside the measured mean."""
    readings = weather.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    model = fit_temperature(readings.where(F.col("timestamp") < split), prior_readings)
    hours = readings.where(F.col("timestamp") >= split).groupBy(
        "deviceId", F.window("timestamp", "1 hour").start.alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("actual"))
    return model.forecast(hours).select("deviceId", "hour_start", "readings", "actual", "forecast")
