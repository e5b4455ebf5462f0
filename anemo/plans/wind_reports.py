"""Analytics over the stored turbine and weather tables together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.operators import availability, forecast, training_set, wind
from anemo.plans.common import table
from anemo.session import run_folder


def turbine_weather_join(spark: SparkSession, folder: str, station: str = wind.MAIN_STATION) -> DataFrame:
    """Every stored turbine reading beside the latest weather known at that moment."""
    return wind.with_weather(table(spark, folder, "turbine_landed"), table(spark, folder, "weather_landed"), station)


_WITH_WEATHER = """known AS (SELECT timestamp AS weather_time, temperature, humidity, windspeed, winddirection
  FROM weather_landed WHERE deviceId = 'WeatherCapture' AND timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY timestamp ORDER BY temperature DESC NULLS LAST, humidity DESC NULLS LAST,
                             windspeed DESC NULLS LAST, winddirection DESC NULLS LAST) = 1),
joined AS (SELECT t.date, t.timestamp, t.deviceId, t.rpm, t.angle, k.*
  FROM turbine_landed t ASOF LEFT JOIN known k ON t.timestamp >= k.weather_time)"""
TURBINE_WEATHER_JOIN_SQL = f"WITH {_WITH_WEATHER} SELECT * FROM joined"


def turbine_power_curve(spark: SparkSession, folder: str, max_age_seconds: float = 3600.0) -> DataFrame:
    """How fast each turbine turns at each wind speed, beside the whole fleet at the same wind speed."""
    return wind.power_curve(turbine_weather_join(spark, folder), max_age_seconds)


TURBINE_POWER_CURVE_SQL = f"""WITH {_WITH_WEATHER},
usable AS (SELECT deviceId, rpm, CAST(floor(windspeed) AS BIGINT) AS wind_bin FROM joined
  WHERE deviceId IS NOT NULL AND rpm IS NOT NULL AND windspeed IS NOT NULL AND timestamp - weather_time <= INTERVAL 1 HOUR),
fleet AS (SELECT wind_bin, avg(rpm) AS fleet_mean_rpm FROM usable GROUP BY 1)
SELECT deviceId, wind_bin, count(*) AS readings, avg(rpm) AS mean_rpm, any_value(fleet_mean_rpm) AS fleet_mean_rpm,
       CASE WHEN any_value(fleet_mean_rpm) <> 0 THEN avg(rpm) / any_value(fleet_mean_rpm) END AS ratio
FROM usable JOIN fleet USING (wind_bin) GROUP BY 1, 2"""


def temperature_forecast_model(spark: SparkSession, folder: str, split: str = "2026-03-24 00:00:00") -> DataFrame:
    """Hourly temperatures from ``split`` (UTC) on, forecast from the readings before it, beside the measured ones."""
    weather = table(spark, folder, "weather_landed")
    return forecast.hourly_forecast(weather, F.lit(split).cast("timestamp"))


def turbine_operating_hours(spark: SparkSession, folder: str, hold_seconds: float = 3600.0) -> DataFrame:
    """Every turbine's day in running, idle and unknown hours, the basis of availability reports."""
    return availability.operating_hours(table(spark, folder, "turbine_landed"), hold_seconds)


TURBINE_OPERATING_HOURS_SQL = """WITH points AS (SELECT deviceId, epoch_us(timestamp) AS t, max(rpm) > 0 AS running FROM turbine_landed
  WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL AND rpm IS NOT NULL GROUP BY 1, 2),
spans AS (SELECT *, least(t + 3600000000, coalesce(lead(t) OVER (PARTITION BY deviceId ORDER BY t), t + 3600000000)) AS e FROM points),
parts AS (SELECT *, unnest(range(t // 86400000000, (e - 1) // 86400000000 + 1)) AS d FROM spans),
sums AS (SELECT deviceId, d, least(e, (d + 1) * 86400000000) - greatest(t, d * 86400000000) AS us, running FROM parts)
SELECT deviceId, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, coalesce(sum(us) FILTER (running), 0) / 3600000000 AS running_hours,
       coalesce(sum(us) FILTER (NOT running), 0) / 3600000000 AS idle_hours, 24 - sum(us) / 3600000000 AS unknown_hours
FROM sums GROUP BY 1, 2"""


def turbine_training_set(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The table that models of turbine speed train on, stored at ``location`` and read back."""
    location = location or f"{run_folder(spark, 'training-set')}/rows"
    rows = training_set.hourly_training_rows(table(spark, folder, "turbine_landed"), table(spark, folder, "weather_landed"))
    rows.write.parquet(location)
    return spark.read.parquet(location)


TURBINE_TRAINING_SET_SQL = """WITH t AS (SELECT DISTINCT * FROM turbine_landed WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL AND rpm IS NOT NULL),
w AS (SELECT DISTINCT * FROM weather_landed WHERE timestamp IS NOT NULL),
h AS (SELECT deviceId, date_trunc('hour', timestamp) AS hour_start, avg(rpm) AS target_rpm FROM t GROUP BY 1, 2),
past AS (SELECT h.deviceId, hour_start, max(t.timestamp) AS last_time, arg_max(t.rpm, (t.timestamp, t.rpm)) AS last_rpm,
                count(*) FILTER (t.timestamp >= hour_start - INTERVAL 24 HOUR) AS n,
                avg(t.rpm) FILTER (t.timestamp >= hour_start - INTERVAL 24 HOUR) AS mean
         FROM h JOIN t ON t.deviceId = h.deviceId AND t.timestamp < hour_start GROUP BY 1, 2),
farm AS (SELECT date_trunc('hour', timestamp) + INTERVAL 1 HOUR AS hour_start, avg(windspeed) AS windspeed, avg(temperature) AS temperature
         FROM w GROUP BY 1)
SELECT h.deviceId, h.hour_start, target_rpm, last_time, last_rpm, coalesce(n, 0) AS day_readings, mean AS day_mean_rpm, windspeed, temperature
FROM h LEFT JOIN past USING (deviceId, hour_start) LEFT JOIN farm USING (hour_start)"""
