"""Cleaned and hourly tables kept current behind the raw device tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from anemo.schemas import TURBINE_SCHEMA, TURBINE_SIGNALS, TURBINE_TABLE, WEATHER_NUMERIC_SIGNALS, WEATHER_SCHEMA, WEATHER_TABLE
from anemo.streaming.days import create_dated, follow_days, of_days, replace_days
from anemo.streaming.ingest import StoreLayout


@dataclass(frozen=True)
class Refinement:
    """A raw table, the two tables made from it, and the signals whose hourly means are kept."""

    raw: str
    silver: str
    gold: str
    schema: StructType
    signals: tuple[str, ...]

    @property
    def gold_schema(self) -> StructType:
        means = [StructField(f"mean_{s}", DoubleType()) for s in self.signals]
        keys = [StructField("date", DateType()), StructField("hour", TimestampType()), StructField("deviceId", StringType())]
        return StructType([*keys, StructField("readings", LongType()), *means])


REFINEMENTS = (
    Refinement(TURBINE_TABLE, "turbine_silver", "turbine_gold", TURBINE_SCHEMA, tuple(TURBINE_SIGNALS)),
    Refinement(WEATHER_TABLE, "weather_silver", "weather_gold", WEATHER_SCHEMA, tuple(WEATHER_NUMERIC_SIGNALS)),
)


def is_complete() -> Column:
    """Whether a reading names its device and its time."""
    return F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()


def cleaned(raw: DataFrame) -> DataFrame:
    """Complete readings, equal rows once."""
    return raw.where(is_complete()).distinct()


def hourly(silver: DataFrame, signals: tuple[str, ...]) -> DataFrame:
    """Number of readings and mean of each signal per device and UTC hour."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / F.lit(3600)) * 3600)
    return silver.groupBy("date", hour.alias("hour"), "deviceId").agg(
        F.count("*").alias("readings"), *[F.avg(s).alias(f"mean_{s}") for s in signals]
    )


def refine(spark: SparkSession, layout: StoreLayout, tables: Refinement, trigger: dict[str, Any] | None = None) -> StreamingQuery:
    """Follow a raw table and rebuild the silver and gold rows of the days that change."""
    def stored(name: str) -> DataFrame:
        return spark.read.schema(tables.schema).parquet(layout.table(name))

    def rebuild(days: list[date]) -> None:
        replace_days(cleaned(of_days(stored(tables.raw), days)), layout.table(tables.silver))
        replace_days(hourly(of_days(stored(tables.silver), days), tables.signals), layout.table(tables.gold))

    create_dated(spark, tables.schema, layout.table(tables.silver))
    create_dated(spark, tables.gold_schema, layout.table(tables.gold))
    stream = spark.readStream.schema(tables.schema).parquet(layout.table(tables.raw))
    return follow_days(stream, layout.checkpoint(tables.silver), rebuild, trigger)
