"""The bronze ingest: hub envelopes to date-partitioned device tables.

One parsed stream fans out to one sink per route, each with its own
checkpoint, so the tables advance independently and each can restart where
it stopped.  A raw landing table lets the broker be read once: the first
stream stores envelopes unchanged by arrival day, a second builds the device
tables from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from anemo.functions.times import utc_date
from anemo.operators.readings import flatten_reading
from anemo.schemas import KAFKA_ENVELOPE, TURBINE_COLUMNS, TURBINE_TABLE, WEATHER_COLUMNS, WEATHER_TABLE
from anemo.sources.tables import register_table
from anemo.streaming.sinks import partitioned_sink


@dataclass(frozen=True)
class Route:
    """Rows matching ``condition`` go to ``table`` with ``columns``, in order."""

    table: str
    columns: tuple[str, ...]
    condition: Column


def default_routes() -> list[Route]:
    """Weather readings (a temperature is present) and everything else."""
    return [
        Route(TURBINE_TABLE, tuple(TURBINE_COLUMNS), F.col("temperature").isNull()),
        Route(WEATHER_TABLE, tuple(WEATHER_COLUMNS), F.col("temperature").isNotNull()),
    ]


@dataclass(frozen=True)
class StoreLayout:
    """Where tables and their checkpoints live under one root folder."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"


def split_stream(
    readings: DataFrame,
    layout: StoreLayout,
    routes: Sequence[Route] | None = None,
    fmt: str = "parquet",
    trigger: dict[str, Any] | None = None,
    extra_columns: Sequence[str] = (),
    partition_by: Sequence[str] = ("date",),
) -> dict[str, StreamingQuery]:
    """Start one filtered, partitioned sink per route; returns the query handles."""
    queries = {}
    for route in routes or default_routes():
        out = readings.where(route.condition).select(*route.columns, *extra_columns)
        queries[route.table] = partitioned_sink(
            out, layout.table(route.table), layout.checkpoint(route.table), fmt, trigger, partition_by,
            query_name=None,
        )
    return queries


def bronze_ingest(
    envelopes: DataFrame,
    layout: StoreLayout,
    payload: str = "value",
    routes: Sequence[Route] | None = None,
    fmt: str = "parquet",
    trigger: dict[str, Any] | None = None,
) -> dict[str, StreamingQuery]:
    """Decode, parse and route a stream of envelopes into the bronze tables."""
    readings = flatten_reading(envelopes, payload)
    return split_stream(readings, layout, routes, fmt, trigger)


def register_bronze(
    spark: SparkSession, layout: StoreLayout, names: dict[str, str], fmt: str = "parquet",
    deadline_seconds: float = 120.0,
) -> dict[str, str]:
    """Register each written table (route name -> catalog name) once data exists."""
    return {
        route: register_table(spark, catalog_name, layout.table(route), fmt, deadline_seconds)
        for route, catalog_name in names.items()
    }


LANDING_TABLE = "iot_raw"
LANDING_SCHEMA = StructType(list(KAFKA_ENVELOPE.fields) + [StructField("arrival_date", DateType())])


def raw_landing(
    envelopes: DataFrame, layout: StoreLayout, fmt: str = "parquet", trigger: dict[str, Any] | None = None,
    name: str = LANDING_TABLE,
) -> StreamingQuery:
    """Store envelopes unchanged, partitioned by the UTC day they arrived."""
    landed = envelopes.withColumn("arrival_date", utc_date("timestamp"))
    return partitioned_sink(landed, layout.table(name), layout.checkpoint(name), fmt, trigger, ("arrival_date",))


def landing_stream(spark: SparkSession, layout: StoreLayout, name: str = LANDING_TABLE,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing table read as a stream, through its sink log."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(layout.table(name))
