"""As-of join, power curve and forecast on small made-up readings, against brute force."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from anemo.operators.asof import as_of_join
from anemo.operators.availability import operating_hours
from anemo.operators.forecast import hourly_forecast
from anemo.operators.wind import power_curve
from anemo.plans import wind_reports
from anemo.schemas import TURBINE_SCHEMA, WEATHER_SCHEMA

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


def rank(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


def test_as_of_join_equals_brute_force(spark):
    rng = random.Random(3)
    # Sparse and crowded hours, equal times, repeated rows and nulls on both sides.
    known = [(at(rng.choice([None, rng.randrange(-90_000, 400_000, 50)])), rng.choice([None, 1.0, 2.0]), rng.choice([None, "NW", "w"]))
             for _ in range(150)]
    known += known[:20] + [(known[1][0], None, None)]
    left = [(i, at(rng.choice([None, rng.randrange(-200_000, 900_000, 50)]))) for i in range(300)] + [(1, at(50))] * 2
    right = spark.createDataFrame(known, "timestamp timestamp, a double, b string")
    got = as_of_join(spark.createDataFrame(left, "id int, timestamp timestamp"), right, ["a", "b"]).collect()

    def match(time):
        early = [k for k in known if time is not None and k[0] is not None and k[0] <= time]
        return max(early, key=rank) if early else (None, None, None)

    plain = lambda t: t and t.replace(tzinfo=None)
    want = [(i, plain(t), plain(match(t)[0]), *match(t)[1:]) for i, t in left]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_join_without_early_weather(spark):
    turbine = spark.createDataFrame([(None, at(0), "T", 1.0, None)], TURBINE_SCHEMA)
    none = spark.createDataFrame([], "timestamp timestamp, temperature double")
    assert as_of_join(turbine, none, ["temperature"]).first()["temperature"] is None


def test_power_curve_counts_fresh_wind_only(spark):
    rows = [("A", 10.0, 5.9, 0), ("A", 0.0, 5.1, 3600), ("B", 20.0, 5.0, 10), ("B", 99.0, 5.0, 3601), ("B", 0.0, 0.5, 0),
            (None, 7.0, 5.0, 0), ("A", None, 5.0, 0), ("A", 5.0, None, 0)]
    readings = spark.createDataFrame(
        [(d, r, w, at(0), at(-age)) for d, r, w, age in rows],
        "deviceId string, rpm double, windspeed double, timestamp timestamp, weather_time timestamp",
    )
    got = {(r["deviceId"], r["wind_bin"]): tuple(r)[2:] for r in power_curve(readings).collect()}
    assert got == {("A", 5): (2, 5.0, 10.0, 0.5), ("B", 5): (1, 20.0, 10.0, 2.0), ("B", 0): (1, 0.0, 0.0, None)}


def test_forecast_beats_the_mean_by_a_tenth(spark, sf001):
    rows = wind_reports.temperature_forecast_model(spark, sf001).collect()
    training = spark.read.parquet(f"{sf001}/weather_landed.parquet").where(
        "deviceId is not null and timestamp < timestamp'2026-03-24 00:00:00'"
    )
    mean = training.agg(F.avg("temperature")).first()[0]
    error = lambda guess: math.sqrt(sum((guess(r) - r["actual"]) ** 2 for r in rows) / len(rows))
    assert all(r["forecast"] is not None for r in rows)
    assert error(lambda r: r["forecast"]) <= 0.9 * error(lambda r: mean)


def test_later_temperatures_change_no_forecast(spark):
    split = F.lit("2026-03-03 00:00:00").cast("timestamp")
    rows = [(None, f"W-{i % 3}", at(i * 1700), 10.0 + i % 7, None, None, None) for i in range(150)]
    weather = spark.createDataFrame([*rows, (None, "new", at(200_000), 5.0, None, None, None), (None, None, None, 9.0, None, None, None)],
                                    WEATHER_SCHEMA)
    altered = weather.withColumn("temperature", F.when(F.col("timestamp") >= split, 99.0).otherwise(F.col("temperature")))
    forecasts = lambda df: {(r[0], r[1]): r["forecast"] for r in hourly_forecast(df, split).collect()}
    assert forecasts(weather) == forecasts(altered)
    assert any(device == "new" for device, _ in forecasts(weather))
    assert {r["forecast"] for r in hourly_forecast(weather, F.lit("2020-01-01").cast("timestamp")).collect()} == {0.0}


def test_operating_hours_split_at_midnight(spark):
    hour = 3600
    rows = [(23.5 * hour, 5.0), (23.5 * hour, 0.0), (49 * hour, 0.0), (49.25 * hour, 3.0), (None, 9.0), (50 * hour, None)]
    turbine = spark.createDataFrame([(None, at(s), "T", rpm, None) for s, rpm in rows], TURBINE_SCHEMA)
    hours = lambda hold: {str(r.day): tuple(r)[2:] for r in operating_hours(turbine, hold * hour).collect()}
    assert hours(1) == {"2026-03-01": (0.5, 0, 23.5), "2026-03-02": (0.5, 0, 23.5), "2026-03-03": (1.0, 0.25, 22.75)}
    # A state may be held for longer than a day.
    assert hours(100)["2026-03-02"] == (24.0, 0, 0)
