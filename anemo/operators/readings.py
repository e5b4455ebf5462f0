"""Parsed readings and the split into turbine and weather rows.

Routing follows the payload: a reading with a temperature is a weather
reading, anything else (turbines, and every payload that does not parse)
is a turbine reading.  The two routes are disjoint and cover every record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from anemo.functions.payload import decode_payload, parse_reading, partition_date
from anemo.operators.computed import with_computed
from anemo.schemas import (
    BRONZE_COLUMNS,
    READING_FIELDS,
    READING_SCHEMA,
    TURBINE_COLUMNS,
    TURBINE_SIGNALS,
    TURBINE_TABLE,
    WEATHER_COLUMNS,
    WEATHER_SIGNALS,
    WEATHER_TABLE,
)


def reading_schema(fields: Sequence[str] | None = None) -> StructType:
    """The declared reading schema, or the part of it holding ``fields``.

    Parsing fewer fields gives the same values for those fields: other keys
    are skipped, and text that is not a JSON object still yields nulls.
    """
    if fields is None:
        return READING_SCHEMA
    unknown = set(fields) - set(READING_FIELDS)
    if unknown:
        raise ValueError(f"not reading fields: {sorted(unknown)}")
    return StructType([f for f in READING_SCHEMA.fields if f.name in fields])


def with_reading(df: DataFrame, payload: str = "value", name: str = "reading",
                 fields: Sequence[str] | None = None) -> DataFrame:
    """Add the parsed payload as a struct column, keeping the envelope.

    The parse is a generator over a one-element array, so every record is
    parsed exactly once: a filter on a parsed field stays above it instead
    of being pushed down with a second copy of the parser.  ``fields``
    limits the parse to the fields a job uses.
    """
    return with_computed(df, name, parse_reading(decode_payload(payload), reading_schema(fields)))


def reading_columns(reading: str = "reading", fields: Sequence[str] | None = None) -> list[Column]:
    """The reading's fields as top-level columns, then its partition date."""
    names = READING_FIELDS if fields is None else [f for f in READING_FIELDS if f in fields]
    cols = [F.col(f"{reading}.{f}").alias(f) for f in names]
    if "timestamp" in names:
        cols.append(partition_date(F.col(f"{reading}.timestamp")).alias("date"))
    return cols


def flatten_reading(df: DataFrame, payload: str = "value", keep: Sequence[str] = (),
                    fields: Sequence[str] | None = None) -> DataFrame:
    """Decode and parse each payload and promote its fields to columns.

    The envelope is dropped except for the columns named in ``keep``; with
    ``fields`` only those reading fields are parsed (the date comes with
    ``timestamp``).
    """
    parsed = with_reading(df, payload, fields=fields)
    return parsed.select(*keep, *reading_columns(fields=fields))


def is_weather() -> Column:
    return F.col("temperature").isNotNull()


def turbine_readings(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Readings with no temperature, in the turbine table's column order."""
    return readings.where(F.col("temperature").isNull()).select(*keep, *TURBINE_COLUMNS)


def weather_readings(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Readings with a temperature, in the weather table's column order."""
    return readings.where(is_weather()).select(*keep, *WEATHER_COLUMNS)


def route_table() -> Column:
    """Name of the bronze table a parsed reading belongs to."""
    return F.when(is_weather(), F.lit(WEATHER_TABLE)).otherwise(F.lit(TURBINE_TABLE))


def bronze_rows(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Both routes side by side: the table name and the union of columns.

    Turbine rows carry null weather signals and weather rows null turbine
    signals, exactly as each bronze table would store them.
    """
    weather = is_weather()
    cols = []
    for name in BRONZE_COLUMNS:
        if name == "table":
            cols.append(route_table().alias("table"))
        elif name in TURBINE_SIGNALS:
            cols.append(F.when(~weather, F.col(name)).alias(name))
        elif name in WEATHER_SIGNALS:
            cols.append(F.when(weather, F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return readings.select(*keep, *cols)


def bronze_table_rows(turbine: DataFrame, weather: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stored turbine and weather rows in the side-by-side bronze layout."""
    t = turbine.select(
        *keep, F.lit(TURBINE_TABLE).alias("table"), "date", "timestamp", "deviceId", "rpm", "angle",
        *[F.lit(None).cast(dt).alias(c) for c, dt in
          [("temperature", "double"), ("humidity", "double"), ("windspeed", "double"), ("winddirection", "string")]],
    )
    w = weather.select(
        *keep, F.lit(WEATHER_TABLE).alias("table"), "date", "timestamp", "deviceId",
        F.lit(None).cast("double").alias("rpm"), F.lit(None).cast("double").alias("angle"),
        "temperature", "humidity", "windspeed", "winddirection",
    )
    return t.unionByName(w)
